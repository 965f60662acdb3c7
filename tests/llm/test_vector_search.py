"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns, write_tables
from tests.support import assert_same_table, create_df, collect_sorted_rows, run_sql
from wordtide import settings
from wordtide.llm import queries
from wordtide.llm.approximate_search import (
    CrossPolytopeHash,
    hadamard,
    nearest_neighbours,
)
from wordtide.llm.exact_search import ApproximationFile, top_inner_products
from wordtide.llm.vectors import VectorBatch
from wordtide.sources.tables import read_table

INVALID_VECTORS = [
    (900, None),
    (1000, []),
    (1100, [1.0, None]),
    (1200, [math.nan, 1.0]),
    (1300, [-math.inf, 1.0]),
]


def table(spark, rows, element_type="double"):
    return create_df(spark, f"vec_id bigint, embedding array<{element_type}>", rows)


def brute_force_top_k(rows, query_rows, k, cost_fn):
    """Yield (query_id, rank, vec_id, cost) for the k lowest-cost candidates of each query."""
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (cost_fn(np.array(query), np.array(vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        yield from (
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(top_k, 1)
        )


def distance(one, other):
    return np.sqrt(np.square(one - other).sum())


@pytest.fixture
def small_tiles(large_cluster):
    large_cluster.conf.set(settings.ROWS_PER_TASK, "200")
    return large_cluster


@pytest.mark.parametrize("bits", [1, 6])
def test_inner_products_are_exact_with_ties_duplicates_and_many_tiles(
    small_tiles, bits
):
    points = np.random.default_rng(0).integers(-3, 4, (300, 5))
    points[:100], points[100], points[101] = points[0], 0, 10**9 + 7
    rows = [
        *enumerate(points.tolist()),
        (200, points[200].tolist()),
        (300, [1, 2]),
        (301, [2, 1]),
    ]
    corpus_df = with_conflicting_columns(
        table(small_tiles, rows, "bigint"), "row", "score", "rank", "dimension"
    )
    actual = collect_sorted_rows(
        top_inner_products(
            corpus_df,
            corpus_df.filter("vec_id % 2 = 0 OR vec_id = 101"),
            k=4,
            bits=bits,
        )
    )
    query_rows = [row for row in rows if row[0] % 2 == 0 or row[0] == 101]
    assert actual == sorted(
        (*row[:3], -row[3])
        for row in brute_force_top_k(rows, query_rows, 4, lambda a, b: -int(a @ b))
    )


def test_approximation_bounds_prune_most_candidates():
    points = np.random.default_rng(0).standard_normal((4000, 32))
    batch = VectorBatch(np.arange(4000), points)
    query_indices, row_indices, distances = ApproximationFile(batch, bits=6).search(
        VectorBatch(batch.ids[:50], points[:50]), k=5
    )
    assert len(row_indices) < 0.03 * 50 * 4000
    products = points[:50] @ points.T
    np.fill_diagonal(products, -np.inf)
    np.testing.assert_allclose(
        [np.sort(distances[query_indices == i])[:5] for i in range(50)],
        np.sort(-products)[:, :5],
    )


def test_largest_inner_products_match_reference_sql(spark, sample_dir, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, [-3.0, 1e4]),
        (50, [1.0, 1.0]),
        (None, [9.0, 9.0]),
        *INVALID_VECTORS,
    ]
    for data_dir in (sample_dir, write_tables(tmp_path, embeddings=rows)):
        expected = run_sql(queries.LARGEST_INNER_PRODUCTS_SQL, data_dir)
        assert_same_table(queries.largest_inner_products(spark, data_dir), expected)


def test_excludes_vectors_whose_products_would_overflow(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, embeddings=[(0, [1.0]), (1, [2.0]), (2, [1e30]), (50, [1e10])]
    )
    assert collect_sorted_rows(queries.largest_inner_products(spark, data_dir)) == [
        (0, 1, 1, 256 * 512)
    ]


def test_fast_hadamard_transform_matches_matrix_multiplication():
    hadamard_matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    columns = np.random.default_rng(0).standard_normal((16, 3))
    np.testing.assert_allclose(hadamard(columns), hadamard_matrix @ columns / 4)


def test_vector_probes_own_bucket_first_regardless_of_norm():
    points = np.random.default_rng(0).standard_normal((200, 20))
    hasher = CrossPolytopeHash(tables=3, bits=15, seed=0)
    probed_buckets = hasher.buckets(points, probes=9)
    assert (probed_buckets[:, :, :1] == hasher.buckets(points * 1024, probes=1)).all()
    assert all(len(set(buckets.ravel())) == 27 for buckets in probed_buckets)


def test_recall_on_sample_data(spark, medium_dir):
    vectors_df = read_table(spark, medium_dir, "embeddings")
    rows = collect_sorted_rows(vectors_df.select("vec_id", "embedding"))
    expected = {
        (row[0], row[2]): row[3]
        for row in brute_force_top_k(rows, rows[::20], 10, distance)
    }
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=10)
    )
    hits = [
        (score, expected[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    np.testing.assert_allclose(*zip(*hits), rtol=1e-12)


def test_recall_with_duplicates_dense_cluster_and_varying_norms(small_tiles):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((600, 8)) * rng.uniform(0.3, 3, (600, 1))
    points[:200], points[200:400] = points[0], points[200] + 0.01 * points[200:400]
    rows = list(enumerate(points.tolist()))
    corpus_df = with_conflicting_columns(
        table(small_tiles, rows + rows[:50]), "row", "bucket", "rank"
    )
    actual = collect_sorted_rows(
        nearest_neighbours(
            corpus_df, corpus_df.filter("vec_id % 10 = 0"), k=5, tables=4
        )
    )
    expected = {row[:3] for row in brute_force_top_k(rows, rows[::10], 5, distance)}
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in expected} & {row[:3:2] for row in actual}
    ) >= 0.9 * len(expected)
    assert {row[:3] for row in actual if row[0] < 200} <= expected


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [5.0]),
        (100, [0.0, -0.0]),
        (None, [1.0, 1.0]),
    ]
    actual = collect_sorted_rows(
        queries.nearest_embeddings(
            spark, write_tables(tmp_path, embeddings=rows + INVALID_VECTORS)
        )
    )
    assert actual == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]


@pytest.mark.parametrize(
    "search", [queries.largest_inner_products, queries.nearest_embeddings]
)
def test_empty_input_returns_no_neighbours(spark, tmp_path, search):
    assert (
        collect_sorted_rows(search(spark, write_tables(tmp_path, embeddings=[]))) == []
    )
