"""Tests for source mixing against targets computed by hand or with exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words_of,
    write_tables,
)
from tests.support import assert_same_table, create_df, collect_sorted_rows
from wordtide.llm import queries
from wordtide.llm.mixing import plan_mixture, expand_mixture, water_fill

ROWS = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def exact_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if weight * level > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * level for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (16, [10, 4, 2, 0]),
        (50, [20, 20, 10, 0]),
        (200, [20, 60, 120, 0]),
        (999, [20, 60, 200, 0]),
    ],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, budget, targets):
    rows = [("a", 10, 5.0), ("b", 30, 2.0), ("c", 100, 1.0), ("empty", 0, 9.0)]
    sources = create_df(spark, "source string, source_size bigint, weight double", rows)
    assert [
        row[-1]
        for row in collect_sorted_rows(water_fill(sources, budget, max_epochs=2))
    ] == pytest.approx(targets)


def test_each_source_is_within_half_a_document_of_target(large_cluster, tmp_path):
    rng = random.Random(0)
    sources = ["B", "a", "b", "é", "\uffff", "😀", None]
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(40) for _ in range(500))]
    rows = [
        (doc_id, text, None, rng.choice(sources + ["b"] * 4), None)
        for doc_id, text in enumerate(texts)
    ]
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(words_of(text))
    targets = exact_targets(
        sizes, dict(zip(sources, (5, 2, 1) * 3)), Fraction(3, 2) * sizes.total()
    )

    actual = collect_sorted_rows(
        queries.source_mixture(large_cluster, write_tables(tmp_path, documents=rows))
    )
    assert [row[:3] for row in actual] == [
        (row[0], len(words_of(row[1])), sizes[row[3]]) for row in rows
    ]
    for _, size, _, target, n_words, source, _ in actual:
        assert target == pytest.approx(float(targets[source])) and n_words in (
            0,
            size,
            2 * size,
        )
        sampled_words[source] += n_words
    assert all(abs(sampled_words[source] - targets[source]) <= 20 for source in sources)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = create_df(spark, ROWS, [(doc_id, "a", 1) for doc_id in range(100)])
    weights = create_df(spark, WEIGHTS, [("a", 1.0)])
    plan = plan_mixture(docs, weights, "size", scale=1.3)
    assert Counter(
        epoch for *_, epoch in collect_sorted_rows(expand_mixture(plan))
    ) == {1: 100, 2: 30}
    assert_same_table(
        plan_mixture(docs.repartition(7), weights, "size", scale=1.3), plan
    )
    assert collect_sorted_rows(
        plan_mixture(docs, weights, "size", scale=1.3, seed=1)
    ) != collect_sorted_rows(plan)


def test_handles_nulls_duplicates_missing_weights_and_conflicting_columns(spark):
    docs = create_df(
        spark,
        ROWS,
        [
            (1, "a", 4),
            (1, "a", 4),
            (2, "a", None),
            (3, "unweighted", 8),
            (None, "a", -1),
        ],
    )
    docs = with_conflicting_columns(docs, "draw", "row", "end", "copies", "_shard")
    plan = plan_mixture(
        docs,
        create_df(spark, WEIGHTS, [("a", 1.0), ("a", None), ("absent", 3.0)]),
        "size",
    )
    assert plan.columns == [*docs.columns, "source_size", "target"]
    assert collect_sorted_rows(plan.select("doc_id", "copies")) == [
        (1, 2),
        (1, 2),
        (2, 2),
        (3, 0),
        (None, 2),
    ]
    assert collect_sorted_rows(plan.select("draw", "row", "_shard").distinct()) == [
        ("clash",) * 3
    ]


def test_empty_input_yields_empty_mixture(spark, tmp_path):
    assert (
        collect_sorted_rows(
            queries.source_mixture(spark, write_tables(tmp_path, documents=[]))
        )
        == []
    )
