"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
    write_tables,
)
from tests.support import create_df, large_cluster_session, collect_sorted_rows
from wordtide import settings
from wordtide.llm import queries
from wordtide.llm.near_duplicates import drop_near_duplicates, similarity_groups
from wordtide.llm.set_join import _build_profiles, choose_size_boundary

# (threshold, shingle width, subset size, size boundary): cost-based boundary, all sets large, and two mixed cases.
CASES = [(0.75, 5, 2, None), (0.75, 5, 2, 0), (0.75, 2, 3, 9), (0.5, 1, 2, 4)]


def build_corpus():
    """Build edge cases, short texts, exact and near duplicates, a similarity chain, and shared suffixes and prefixes."""
    rng = random.Random(0)
    base_words = generate_text(60, 0).split()
    short = [
        " ".join(rng.choices("abcdef"[: rng.randint(2, 6)], k=rng.randint(1, 14)))
        for _ in range(120)
    ]
    near_duplicates = [
        " ".join(
            f"{word}-edited" if rng.random() < 0.02 else word for word in base_words
        )
        for _ in range(60)
    ]
    chain = [" ".join(map(str, range(start, start + 32))) for start in range(0, 120, 4)]
    shared_suffix = [
        generate_text(prefix_len, prefix_len) + generate_text(40, -1)
        for prefix_len in range(30)
    ]
    # Texts with a ten-word unique suffix are connected only through the bare prefix, which the second group lacks.
    variants = [(50, 0), (50, 1), (50, 10), (51, 10)] * 4
    shared_prefix = [
        generate_text(40, seed) + generate_text(suffix_len, 1000 + i)
        for i, (seed, suffix_len) in enumerate(variants)
    ]
    duplicates = ["The SAME text"] * 40 + ["the same  text"]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short,
        *near_duplicates,
        *chain,
        *shared_suffix,
        *shared_prefix,
        *duplicates,
    ]


def brute_force_groups(texts, threshold, width):
    """Compare all pairs and return (ID, shingle count, component ID, neighbor count) for each text."""
    shingle_sets = []
    for words in map(words_of, texts):
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    adjacency = []
    for left in shingle_sets:
        adjacency.append(
            [
                i
                for i, right in enumerate(shingle_sets)
                if left and len(left & right) >= threshold * len(left | right)
            ]
        )
    components = list(range(len(texts)))
    for _ in texts:
        components = [
            min(components[i] for i in [node, *neighbors])
            for node, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), components[i], max(len(adjacency[i]) - 1, 0))
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def groups(spark):
    """A result future per case, using tiles of a few sets. Cases run concurrently because small jobs mostly wait."""

    def run_case(case):
        session = large_cluster_session(spark)
        session.conf.set(settings.ROWS_PER_TASK, "800")
        docs = with_conflicting_columns(
            create_documents(session, build_corpus()),
            "size",
            "node",
            "set",
            "component_id",
        )
        return collect_sorted_rows(similarity_groups(docs, *case))

    with ThreadPoolExecutor(len(CASES)) as pool:
        return {case: pool.submit(run_case, case) for case in CASES}


@pytest.mark.parametrize("case", CASES)
def test_similarity_groups_match_brute_force(groups, case):
    assert groups[case].result() == brute_force_groups(build_corpus(), *case[:2])


def test_size_boundary_separates_small_sets_with_long_posting_lists_from_large_sets(
    spark,
):
    rng = random.Random(0)
    small = [rng.sample(range(12), 3) for _ in range(300)]
    large = [rng.sample(range(100, 400), 200) for _ in range(20)]
    rows = [
        (node, len(elements), 1, elements)
        for node, elements in enumerate(small + large)
    ]
    sets = create_df(
        spark, "node bigint, size bigint, copies bigint, elements array<bigint>", rows
    )
    assert (
        choose_size_boundary(_build_profiles(sets, Fraction(3, 4)), subset_size=2) == 3
    )


def test_sets_differing_only_in_unique_elements_share_a_profile(spark):
    rows = [(node, 21, 1, [*range(20), 100 + node]) for node in range(50)]
    sets = create_df(
        spark, "node bigint, size bigint, copies bigint, elements array<bigint>", rows
    )
    profiles = (
        _build_profiles(sets, Fraction(3, 4)).groupBy("size", "needed", "lists").count()
    )
    assert collect_sorted_rows(profiles.select("count")) == [(50,)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(150_000, 1)
    expected = [
        (1, long_text),
        (3, "twice"),
        (4, None),
        (4, None),
        (5, ""),
        (5, "same id, other text"),
        (None, "no id at all"),
    ]
    duplicates = [
        (2, f"{long_text} and a little more"),
        (3, "twice"),
        (9, "TWICE"),
        (None, "twice"),
        (None, "no id at all"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", expected + duplicates),
        "identity",
        "row",
        "rank",
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, *["clash"] * 4) for row in expected
    ]


@pytest.mark.parametrize("rows", [[], [(7, None, None, None, None)]])
def test_handles_empty_input_and_null_text(spark, tmp_path, rows):
    actual = collect_sorted_rows(
        queries.near_duplicate_groups(spark, write_tables(tmp_path, documents=rows))
    )
    assert actual == [(7, 0, 7, 0)] * len(rows)
