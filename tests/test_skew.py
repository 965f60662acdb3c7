"""Tests for joins, ranking and graph operators on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from tests.support import create_df, collect_sorted_rows
from wordtide.operators.components import connected_components
from wordtide.operators.ranking import with_running_totals
from wordtide.operators.similarity import similar_sources
from wordtide.operators.skew import (
    Lookup,
    skew_safe_left_join,
    prefilter_by_keys,
    with_group_totals,
)
from wordtide.operators.spelling import variant_groups
from wordtide.operators.word_graph import rank_words

KEYS = ["hot"] * 600 + [None] * 300 + [f"key{number}" for number in range(100)]


@pytest.fixture(params=["spark", "large_cluster"])
def session(request):
    return request.getfixturevalue(request.param)


def create_skewed_df(session):
    return create_df(session, "id int, key string", enumerate(KEYS))


def reference_components(edges):
    """Return the connected components of an undirected graph using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        components.append(sorted(component))
    return sorted(components)


def test_group_totals_are_added_to_all_rows_including_null_keys(session):
    totals_df = with_group_totals(
        create_skewed_df(session), ["key"], spread_by="id", size=F.count("*")
    )
    sizes = Counter(KEYS)
    assert collect_sorted_rows(totals_df) == [
        (row_id, key, sizes[key]) for row_id, key in enumerate(KEYS)
    ]


def test_skew_safe_left_join_keeps_unmatched_rows(session):
    lookup_df = create_df(
        session, "key string, value int", [("hot", 1), ("key7", 2), ("unused", 3)]
    )
    joined_df = skew_safe_left_join(
        create_skewed_df(session), lookup_df, ["key"], spread_by="id"
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id, key, {"hot": 1, "key7": 2}.get(key)) for row_id, key in enumerate(KEYS)
    ]


def test_hot_key_is_split_and_large_lookup_is_not_broadcast(large_cluster):
    large_cluster.conf.set("spark.sql.shuffle.partitions", "50")
    large_cluster.conf.set("spark.sql.adaptive.enabled", "false")
    df = create_skewed_df(large_cluster)
    joined_df = Lookup(df.groupBy("key").count(), ["key"], "count").join(
        df, spread_by="id"
    )

    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in collect_sorted_rows(
            joined_df.select(spark_partition_id().alias("task"))
        )
    )
    assert len(rows_per_partition) > 20 and max(rows_per_partition.values()) < 200


def test_prefilter_by_keys_keeps_all_matching_rows(spark):
    keys_df = create_df(
        spark, "key string", [("hot",), ("key7",), ("key7",), ("unused",)]
    )
    filtered_df = prefilter_by_keys(create_skewed_df(spark), keys_df, ["key"])
    assert Counter(key for _, key in collect_sorted_rows(filtered_df)) == {
        "hot": 600,
        "key7": 1,
    }


def test_running_totals_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(row_id, 1 if row_id % 3 else row_id) for row_id in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(value for _, value in sorted_rows)

    df = create_df(session, "id int, value bigint", rows)
    totals_df = with_running_totals(
        df, [desc("value"), asc("id")], rank=lit(1), so_far=col("value")
    )
    assert collect_sorted_rows(totals_df) == sorted(
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(sorted_rows, running_totals), 1)
    )


def test_connected_components_on_long_chain_hub_and_random_edges(session):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40), 600)
    chain_edges = list(zip(nodes[:299], nodes[1:300]))
    hub_edges = [(nodes[300], node) for node in nodes[301:450]]
    edges = (
        chain_edges
        + hub_edges
        + hub_edges[:20]
        + [tuple(rng.sample(nodes[450:], 2)) for _ in range(60)]
    )

    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(create_df(session, "a bigint, b bigint", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == reference_components(edges)


def test_pagerank_on_hub_graph_with_excess_shuffle_partitions(large_cluster):
    large_cluster.conf.set(
        "spark.sql.shuffle.partitions",
        3 * large_cluster.sparkContext.defaultParallelism + 10,
    )
    weights = np.zeros((61, 61), dtype=int)
    weights[0, 1:], weights[1, 2] = np.arange(1, 61), 7
    weights += weights.T
    expected = np.full(61, 1 / 61)
    for _ in range(3):
        expected = 0.15 / 61 + 0.85 * weights @ (expected / weights.sum(axis=0))

    edges = [
        (f"w{src:02}", f"w{dst:02}", weights[src, dst])
        for src, dst in np.argwhere(weights)
    ]
    ranks_df = rank_words(
        create_df(large_cluster, "word string, neighbour string, weight bigint", edges),
        iterations=3,
    )
    assert [score for *_, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        expected
    )


def test_variant_groups_match_brute_force_comparison(session):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(0)
    random_words = {
        "".join(rng.choices("abc", k=rng.randint(6, 9))) for _ in range(600)
    }
    long_words = {"z" * length for length in (62, 63, 64, 65, 67)} | {
        "y" * 70 + "a",
        "y" * 70 + "b",
    }
    counts = {
        word: rng.randint(1, 3)
        for word in sorted(
            random_words | long_words | {"aaaaaa1", "aaaaaa2", "aaaaaa_"}
        )
    }

    eligible_words = sorted(
        (word for word in counts if len(word) >= 7 and word.isalpha()), key=len
    )
    expected = []
    for group in reference_components(
        pair for pair in combinations(eligible_words, 2) if is_one_edit_apart(*pair)
    ):
        group_stats = (
            max(group, key=counts.get),
            len(group),
            sum(map(counts.get, group)),
        )
        expected += [(word, counts[word], *group_stats) for word in group]

    assert len(expected) > 100
    assert collect_sorted_rows(
        variant_groups(create_df(session, "word string, count bigint", counts.items()))
    ) == sorted(expected)


def test_similar_sources_are_independent_of_block_size(spark):
    rng = random.Random(0)
    counts = {
        (rng.randrange(30), f"w{rng.randrange(60)}"): rng.randint(1, 9)
        for _ in range(300)
    }
    rows = [(*key, count) for key, count in counts.items()]
    counts_df = create_df(spark, "source_id bigint, word string, count bigint", rows)
    single_block_rows, multi_block_rows = (
        collect_sorted_rows(similar_sources(counts_df, sources_per_block=size))
        for size in (100, 7)
    )
    assert [row[:3] for row in multi_block_rows] == [
        row[:3] for row in single_block_rows
    ]
    assert [row[3] for row in multi_block_rows] == pytest.approx(
        [row[3] for row in single_block_rows]
    )
