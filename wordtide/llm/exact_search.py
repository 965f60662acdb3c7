"""Exact maximum inner product search using vector-approximation files (VA-files).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). Distance is the negated inner product.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit

from wordtide.llm.arrays import position_in_run
from wordtide.llm.vectors import (
    VectorBatch,
    format_search_results,
    top_k_per_query,
    element_types,
    with_row_id,
    search_tiles,
    select_valid_vectors,
)
from wordtide.sources.scratch import materialize

# Squared norms below these limits guarantee that inner products do not overflow their type.
_MAX_SQUARE = {"bigint": 9.2e18, "double": 1e300}

# Relative tolerance used to widen the bounds enough to cover rounding error.
_ROUNDING_TOLERANCE = 1e-10
_MAX_VALUES_READ = 1 << 14


class ApproximationFile:
    """A VA-file of vectors and their cells, quantized to ``2 ** bits`` equal-frequency bins per dimension."""

    def __init__(self, rows: VectorBatch, bits: int):
        self.rows = rows
        values = rows.matrix.astype(np.float64)
        bin_edges = np.sort(values, axis=0)[
            np.linspace(0, len(values) - 1, (1 << bits) + 1).astype(int)
        ]
        cells = [
            np.searchsorted(edges, column, side="right")
            for edges, column in zip(bin_edges[1:-1].T, values.T)
        ]
        cells = np.stack(cells, axis=1).astype(np.uint8)
        low = np.take_along_axis(bin_edges[:-1], cells, 0)
        high = np.take_along_axis(bin_edges[1:], cells, 0)
        self._centres = (low + high) / 2
        self._reaches = (high - low) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(low) + np.abs(high)
        )

    def search(
        self, queries: VectorBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and distance of every candidate that was evaluated exactly."""
        query_idx, row_idx, lower = self._scan_cells(queries, k)
        rank = position_in_run(query_idx)
        is_evaluated = np.zeros(len(query_idx), bool)
        distances = np.zeros(len(query_idx), queries.matrix.dtype)
        top_distances = np.full((len(queries.ids), k), np.inf)
        start, step = 0, k
        while True:
            # A candidate whose bound equals the kth distance could still tie and win with a smaller ID.
            batch = np.flatnonzero(
                (rank >= start)
                & (rank < start + step)
                & (lower <= top_distances[query_idx, -1])
            )
            if not len(batch):
                return (
                    query_idx[is_evaluated],
                    row_idx[is_evaluated],
                    distances[is_evaluated],
                )
            distances[batch] = -(
                queries.matrix[query_idx[batch]] * self.rows.matrix[row_idx[batch]]
            ).sum(axis=1)
            is_evaluated[batch] = True
            batch_distances = np.full((len(top_distances), step), np.inf)
            batch_distances[query_idx[batch], rank[batch] - start] = distances[batch]
            top_distances = np.sort(
                np.hstack([top_distances, batch_distances]), axis=1
            )[:, :k]
            start += step
            step = max(1, min(start // 2, _MAX_VALUES_READ // queries.matrix.shape[1]))

    def _scan_cells(
        self, queries: VectorBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune rows by their cell bounds and return the candidates, sorted by query and lower bound."""
        values = queries.matrix.astype(np.float64)
        estimate = -values @ self._centres.T
        max_error = np.abs(values) @ self._reaches.T
        is_not_self = queries.ids[:, None] != self.rows.ids
        lower = estimate - max_error
        upper = np.where(is_not_self, estimate + max_error, np.inf)
        kth = min(k, len(self.rows.ids)) - 1
        query_idx, row_idx = np.nonzero(
            is_not_self & (lower <= np.partition(upper, kth, axis=1)[:, [kth]])
        )
        order = np.lexsort((lower[query_idx, row_idx], query_idx))
        return query_idx[order], row_idx[order], lower[query_idx, row_idx][order]


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int = 6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the exact top ``k`` rows of ``corpus`` by inner product for each query, or all rows if fewer.

    Queries and corpus are joined in bounded-size tiles, so neither side is broadcast. Each tile quantizes
    its rows to ``bits`` per dimension and derives distance bounds from the cells. It then computes exact
    distances in order of lower bound, stopping when the next bound exceeds the kth distance.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, which is an exact bigint if both
    inputs hold integers and a double otherwise. Ties go to the smaller ID. A query never matches its own ID.

    Rows are skipped if the ID or vector is null, or if the vector is empty, has a null or non-finite
    component, or has a squared norm that would overflow. Only vectors of equal dimension are compared.
    Duplicate rows are treated as separate candidates or queries. Empty input returns no rows, and other
    columns are ignored.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits between 1 and 8")
    is_integral = element_types(vector_col, corpus, queries) <= {
        "tinyint",
        "smallint",
        "int",
        "bigint",
    }
    element_type = "bigint" if is_integral else "double"

    def prepare_vectors(df: DataFrame) -> DataFrame:
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        df = select_valid_vectors(df, id_col, vector_col, element_type).filter(
            squared_norm < _MAX_SQUARE[element_type]
        )
        return materialize(with_row_id(df))

    def build_searcher(rows: VectorBatch):
        index = ApproximationFile(rows, bits)
        return lambda query_batch: index.search(query_batch, k)

    candidates = search_tiles(
        prepare_vectors(corpus),
        prepare_vectors(queries),
        ["dimension"],
        build_searcher,
        k,
        cost=element_type,
    )
    return format_search_results(top_k_per_query(candidates, k), score=-col("cost"))
