"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for
Angular Distance" (2015).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exists,
    explode,
    lit,
    xxhash64,
)

from wordtide.llm.arrays import even_slices, lengths_to_offsets
from wordtide.llm.vectors import (
    VectorBatch,
    format_search_results,
    top_k_per_query,
    element_types,
    to_matrix,
    with_row_id,
    search_tiles,
    select_valid_vectors,
)
from wordtide.operators.ranking import top_per_group
from wordtide.sources.scratch import materialize, materialize_with_metrics

_ROTATION_STEPS = 3
_MIN_WIDTH = 16
_VALUES_PER_BATCH = 1 << 20

# If the target recall needs more probes than this, tuning enlarges the buckets instead.
_MAX_PROBES = 128


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A family of ``tables`` hash functions of ``bits`` bits each.

    Each function applies a pseudo-random rotation to the normalized vector and returns the nearest signed
    axis. Hashes from several rotations are concatenated to reach ``bits`` bits; the last rotation uses only
    as many leading axes as the remaining bits allow.
    """

    tables: int
    bits: int
    seed: int

    def buckets(self, matrix: np.ndarray, probes: int) -> np.ndarray:
        """Return up to ``probes`` bucket ids per vector and table: its own bucket, then the next closest."""
        width = max(_MIN_WIDTH, 1 << (matrix.shape[1] - 1).bit_length())
        unit_vectors = np.zeros((width, len(matrix)), np.float32)
        unit_vectors[: matrix.shape[1]] = matrix.T / np.abs(matrix).max(axis=1)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=0)
        return np.stack(
            [self._probe(unit_vectors, table, probes) for table in range(self.tables)],
            axis=1,
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        rng, (width, count) = (
            np.random.default_rng([self.seed, table]),
            unit_vectors.shape,
        )
        buckets = np.full((count, 1), table)
        scores = np.zeros((count, 1), np.float32)
        for remaining_bits in range(self.bits, 0, -width.bit_length()):
            bits = min(remaining_bits, width.bit_length())
            rotated = unit_vectors
            for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_STEPS, width, 1)):
                rotated = hadamard(rotated * signs)
            projections = rotated[: 1 << (bits - 1)].T
            axes, axis_scores = _top_k_per_row(
                np.hstack([projections, -projections]), probes
            )
            top_idx, scores = _top_k_per_row(
                (scores[:, :, None] + axis_scores[:, None, :]).reshape(count, -1),
                probes,
            )
            prefix_idx, axis_idx = np.divmod(top_idx, axes.shape[1])
            buckets = np.take_along_axis(
                buckets, prefix_idx, 1
            ) << bits | np.take_along_axis(axes, axis_idx, 1)
        return buckets


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, count << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, count) / math.sqrt(width)


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    tables: int = 8,
    bucket_rows: int = 256,
    recall: float = 0.98,
    tuning_rows: int = 200,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours in ``corpus`` by Euclidean distance.

    Every row is indexed in ``tables`` hash tables, with the hash length chosen to give about ``bucket_rows``
    rows per bucket. Each query probes its highest-scoring buckets, and the candidates are reranked by exact
    distance. The probe count is the minimum that reaches the target ``recall`` on a seeded sample of
    ``tuning_rows`` rows; vectors with widely varying norms need more probes, as only direction is hashed.
    Skewed buckets are split, never truncated. Queries with fewer than ``k`` results fall back to a
    brute-force search.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the distance in double precision. Ties
    are broken by the smaller id, and a query's own id is excluded from its results.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite component. Only vectors of equal dimension are compared. Duplicate rows are removed. Empty
    input gives an empty result, and other columns are ignored.
    """
    if min(k, tables, bucket_rows, tuning_rows) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, tables, bucket_rows and tuning_rows must be positive, and recall a share above 0"
        )
    dtype = (
        "float" if element_types(vector_col, corpus, queries) == {"float"} else "double"
    )

    def clean_vectors(rows: DataFrame) -> DataFrame:
        return (
            select_valid_vectors(rows, id_col, vector_col, dtype)
            .filter(exists("vector", lambda x: x != 0))
            .distinct()
        )

    # Identical vectors tie, so only their k + 1 smallest ids are needed (one may be the query's own id).
    corpus = top_per_group(clean_vectors(corpus), ["vector"], [col("id")], k + 1).drop(
        "rank"
    )
    corpus, metrics = materialize_with_metrics(
        with_row_id(corpus), size=F.count("*"), dimension=F.max("dimension")
    )
    queries = materialize(with_row_id(clean_vectors(queries)))

    def rerank(rows: DataFrame, query_rows: DataFrame, *keys: str) -> DataFrame:
        candidates = search_tiles(
            rows,
            query_rows,
            ["dimension", *keys],
            lambda tile: partial(_exact_distances, tile, k=k),
            k,
        )
        return top_k_per_query(candidates.distinct(), k)

    sample = materialize(
        corpus.orderBy(xxhash64(lit(seed), "id", "vector")).limit(tuning_rows)
    )
    bits_per_rotation = (2 * (metrics["dimension"] or 1) - 1).bit_length()
    bits = max(bits_per_rotation, (metrics["size"] // bucket_rows).bit_length())
    pairs = _vector_pairs(rerank(corpus, sample), corpus)
    lsh, probes = _tune_lsh(pairs, CrossPolytopeHash(tables, bits, seed), recall)

    results = materialize(
        rerank(
            _explode_buckets(corpus, lsh, 1),
            _explode_buckets(queries, lsh, probes),
            "bucket",
        )
    )
    complete = results.filter(col("rank") == k).select("query")
    incomplete, metrics = materialize_with_metrics(
        queries.join(complete.toDF("row"), "row", "left_anti"), size=F.count("*")
    )
    if metrics["size"]:
        results = results.join(complete, "query", "left_semi").unionByName(
            rerank(corpus, incomplete)
        )
    return format_search_results(results, score=col("cost"))


def _explode_buckets(rows: DataFrame, lsh: CrossPolytopeHash, probes: int) -> DataFrame:
    """Explode each row into one row per probed ``bucket``. Bucket ids encode the hash table index."""

    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        index_batches, bucket_lists = [], []
        for indices in _batch_indices(vectors, probes):
            bucket_ids = lsh.buckets(to_matrix(vectors.take(indices)), probes)
            offsets = pa.array(
                lengths_to_offsets([bucket_ids[0].size] * len(indices)), pa.int32()
            )
            index_batches.append(indices)
            bucket_lists.append(pa.ListArray.from_arrays(offsets, bucket_ids.ravel()))
        return pa.concat_arrays(bucket_lists).take(
            np.argsort(np.concatenate(index_batches))
        )

    return materialize(rows.withColumn("bucket", compute_buckets("vector"))).withColumn(
        "bucket", explode("bucket")
    )


def _batch_indices(vectors: pa.Array, probes: int) -> list[np.ndarray]:
    """Group vector indices by dimension, in batches small enough to hash at once."""
    dims = vectors.value_lengths().to_numpy()
    groups = [np.flatnonzero(dims == dim) for dim in np.unique(dims)]
    return [
        group[batch]
        for group in groups
        for batch in even_slices(dims[group] + probes**2, _VALUES_PER_BATCH)
    ]


def _vector_pairs(
    neighbours: DataFrame, corpus: DataFrame
) -> tuple[pa.Array, pa.Array]:
    """Collect the vectors of the sampled rows and their true neighbours (at most ``tuning_rows * k`` pairs)."""
    pairs = materialize(neighbours.select("query", "row"))
    row_ids = pairs.select(explode(array("query", "row")).alias("row"))
    vectors = (
        corpus.join(broadcast(row_ids), "row", "left_semi").toArrow().sort_by("row")
    )
    pair_indices = (
        np.searchsorted(vectors["row"].to_numpy(), column.to_numpy())
        for column in pairs.toArrow()
    )
    return tuple(
        vectors["vector"].take(indices).combine_chunks() for indices in pair_indices
    )


def _tune_lsh(
    pairs: tuple[pa.Array, pa.Array], lsh: CrossPolytopeHash, recall: float
) -> tuple[CrossPolytopeHash, int]:
    """Return the longest hash and fewest probes that reach ``recall`` on the (query, neighbour) pairs."""
    queries, neighbours = pairs
    while len(queries):
        required_probes = []
        for indices in _batch_indices(queries, _MAX_PROBES):
            probed = lsh.buckets(to_matrix(queries.take(indices)), _MAX_PROBES)
            hits = (probed == lsh.buckets(to_matrix(neighbours.take(indices)), 1)).any(
                axis=1
            )
            required_probes.append(
                np.where(hits.any(axis=1), hits.argmax(axis=1), _MAX_PROBES) + 1
            )
        probes = int(
            np.quantile(np.concatenate(required_probes), recall, method="higher")
        )
        if probes <= _MAX_PROBES:
            return lsh, probes
        lsh = CrossPolytopeHash(lsh.tables, lsh.bits - 1, lsh.seed)
    return lsh, 1


def _exact_distances(
    rows: VectorBatch, queries: VectorBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute exact distances for each query's top-``k`` candidates.

    Candidates are selected with a matrix product, allowing for rounding error. Their distances are then
    recomputed from the vector differences.
    """
    row_matrix = rows.matrix.astype(np.float64)
    query_matrix = queries.matrix.astype(np.float64)
    sq_norm_sums = (query_matrix * query_matrix).sum(axis=1)[:, None] + (
        row_matrix * row_matrix
    ).sum(axis=1)
    sq_distances = sq_norm_sums - 2 * query_matrix @ row_matrix.T
    tolerance = 1e-12 * sq_norm_sums
    not_self = queries.ids[:, None] != rows.ids
    kth = min(k, len(row_matrix)) - 1
    threshold = np.partition(
        np.where(not_self, sq_distances + tolerance, np.inf), kth, axis=1
    )[:, [kth]]
    query_idx, row_idx = np.nonzero(not_self & ~(sq_distances - tolerance > threshold))
    distances = np.empty(len(query_idx))
    for batch in even_slices(
        np.full(len(query_idx), row_matrix.shape[1]), _VALUES_PER_BATCH
    ):
        distances[batch] = np.sqrt(
            np.square(query_matrix[query_idx[batch]] - row_matrix[row_idx[batch]]).sum(
                axis=1
            )
        )
    return query_idx, row_idx, distances


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries per row, in descending order."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, 1)
