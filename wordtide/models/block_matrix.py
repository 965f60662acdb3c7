"""Row-blocked sparse matrix for models that store their weights as a table with one row per feature.

Blocks are serialized once and grouped into bundles, one per task. Each pass joins a bundle with a single copy
of the weights for its features and processes it block by block in NumPy. The driver never holds the vocabulary.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wordtide import settings
from wordtide.functions.hashes import hash_bucket
from wordtide.functions.numbers import total
from wordtide.models.packed import (
    scatter_to_matrix,
    pack,
    pack_counts,
    unpack,
    unpack_counts,
)
from wordtide.operators.skew import Lookup
from wordtide.sources.scratch import materialize

# Packed entries are much smaller than rows, so this many count as one row against the per-task row limit.
_ENTRIES_PER_ROW = 4


class Block(NamedTuple):
    """A subset of the matrix's ``rows``, sorted by ascending length. Entry i is in column ``columns[i]``.

    Entries are stored row by row, ``lengths`` per row. ``weights`` has one column per feature in the block.
    """

    rows: pa.Table
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    def bands(
        self, per_feature: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, dense values and feature weights for each group of equal-length rows."""
        weights = np.ascontiguousarray(per_feature.T)
        start = 0
        for first, last in pairwise(
            np.flatnonzero(np.diff(self.lengths, prepend=0, append=0)).tolist()
        ):
            end = start + (last - first) * int(self.lengths[first])
            columns = self.columns[start:end].reshape(last - first, -1)
            yield slice(first, last), self.values[start:end].reshape(
                columns.shape
            ), weights.take(columns, axis=0)
            start = end

    def by_row(self, per_feature: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector in ``per_feature`` with every row of the block."""
        return np.concatenate(
            [
                (values[:, None] @ weights)[:, 0]
                for _, values, weights in self.bands(per_feature)
            ]
        ).T

    def by_feature(self, per_row: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector in ``per_row`` with every column of the block."""
        return np.stack(
            [
                np.bincount(self.columns, self.values * vector.repeat(self.lengths))
                for vector in per_row
            ]
        )


class BlockMatrix:
    """Matrix of materialized ``rows``, unique by ``keys``, with non-empty ``terms`` (``feature``, ``count``) arrays.

    The number of entries per block is the per-task row limit divided by ``effort``, the per-entry cost of a pass.
    A pass may supply ``labels``, a table of every row's keys and ``label``, to attach to the rows of each block.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], width: int, effort: int = 16
    ):
        self._keys = list(keys)
        self._width = width
        spark = rows.sparkSession
        self._names = row_cols = [name for name in rows.columns if name != "terms"]
        (nnz,) = rows.agg(total(size("terms.count"))).first()
        rows_per_task = settings.rows_per_task(spark)
        cores = spark.sparkContext.defaultParallelism
        num_blocks = max(1, math.ceil(nnz * effort / rows_per_task))
        self._tasks = min(
            num_blocks,
            cores * max(1, math.ceil(nnz / (_ENTRIES_PER_ROW * rows_per_task * cores))),
        )
        self._block = hash_bucket(*keys, slots=num_blocks).cast("int").alias("block")

        def pack_block(block):
            block = block.append_column(
                "length", block["features"].combine_chunks().value_lengths()
            )
            block = (
                block.sort_by([(name, "ascending") for name in ("length", *keys)])
                .combine_chunks()
                .to_batches()[0]
            )
            features, columns = np.unique(
                block["features"].flatten().to_numpy(), return_inverse=True
            )
            lengths = block["length"].to_numpy()
            counts = block["counts"].flatten().to_numpy()
            packed = pack_counts(np.diff(features, prepend=0), lengths, columns, counts)
            meta = pack(*block.select(row_cols).columns)
            return pa.table(
                {
                    "block": block["block"][:1],
                    "features": [features],
                    "rows": [meta],
                    "entries": [packed],
                }
            )

        bucketed = rows.select(self._block, *row_cols, *flatten_terms())
        bucketed = bucketed.repartitionById(
            min(num_blocks, settings.tasks_for(spark, nnz)), "block"
        ).groupBy("block")
        packed = bucketed.applyInArrow(
            pack_block, "block int, features array<int>, rows binary, entries binary"
        )
        self._packed = materialize(
            packed.withColumn("bundle", col("block") % self._tasks)
        )
        features = self._packed.select(
            "bundle", explode(col("features").cast("array<bigint>")).alias("feature")
        )
        self._features = materialize(features.distinct())

    def random_weights(self, seed: int, low: float, high: float) -> Lookup:
        """Generate ``width`` seeded random weights per feature, between ``low`` and ``high``."""
        draws = [
            xxhash64(lit(seed), lit(index), "feature") / 2.0**64 + 0.5
            for index in range(self._width)
        ]
        weights = array(*[low + (high - low) * draw for draw in draws])
        features = self._features.groupBy("feature").agg(count("*").alias("bundles"))
        return Lookup(features.withColumn("weights", weights), ["feature"], "bundles")

    def new_weights(
        self,
        weights: Lookup | None,
        func: Callable[[Block], np.ndarray],
        labels: DataFrame | None = None,
    ) -> Lookup:
        """Apply ``func`` to each block and sum the results by feature. ``weights=None`` means all zeros."""
        width = self._width

        def sum_bundle(
            blocks: Iterator[tuple[Block, np.ndarray]], features: np.ndarray
        ) -> pa.Table:
            sums = np.zeros((width, len(features)))
            for block, indices in blocks:
                sums[:, indices] += func(block)
            return pa.table({"feature": features, "share": to_list_array(sums)})

        partials = self._apply(
            weights, labels, sum_bundle, "feature bigint, share array<double>"
        ).groupBy("feature")
        summed = array(*[F.sum(col("share")[index]) for index in range(width)])
        return Lookup(
            partials.agg(count("*").alias("bundles"), summed.alias("weights")),
            ["feature"],
            "bundles",
        )

    def map_blocks(
        self,
        weights: Lookup,
        func: Callable[[Block], pa.Table],
        schema: str,
        labels: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and concatenate the resulting rows."""
        return self._apply(
            weights,
            labels,
            lambda blocks, _: pa.concat_tables(func(b) for b, _ in blocks),
            schema,
        )

    def _apply(
        self,
        weights: Lookup | None,
        labels: DataFrame | None,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        row_cols = self._names
        width = self._width
        sort_keys = [(key, "ascending") for key in self._keys]

        def process_bundle(packed, lookup):
            features, inverse = np.unique(
                lookup["feature"].to_numpy(), return_inverse=True
            )
            weight_matrix, block_labels = np.zeros((width, len(features))), {}
            if "weights" in lookup.column_names:
                weight_matrix = scatter_to_matrix(
                    lookup["weights"], inverse, width, len(features)
                )
            if "labels" in packed.column_names:
                block_labels = {
                    key: arr.values
                    for key, arr in zip(packed["block"], packed["labels"])
                    if arr.is_valid
                }

            def unpack_block(i: int) -> tuple[Block, np.ndarray]:
                deltas, lengths, columns, counts = unpack_counts(packed["entries"][i])
                rows = pa.table(unpack(packed["rows"][i]), row_cols)
                idx = np.searchsorted(features, np.cumsum(deltas))
                if block_labels:
                    ranks = np.argsort(
                        pc.sort_indices(
                            rows, sort_keys, null_placement="at_start"
                        ).to_numpy()
                    )
                    rows = rows.append_column(
                        "label", block_labels[packed["block"][i]].take(ranks)
                    )
                return (
                    Block(
                        rows,
                        lengths,
                        columns,
                        counts.astype(np.float64),
                        weight_matrix.take(idx, axis=1),
                    ),
                    idx,
                )

            block_order = np.argsort(packed["block"].to_numpy()).tolist()
            return func(
                (unpack_block(i) for i in block_order if packed["entries"][i].is_valid),
                features,
            )

        packed, lookup = self._packed.drop("features"), self._features
        if weights is not None:
            lookup = weights.join(lookup, spread_by="bundle").select(
                "bundle", "feature", "weights"
            )
        if labels is not None:
            packed = packed.unionByName(
                self._by_block(labels), allowMissingColumns=True
            )
        packed, lookup = (
            df.repartitionById(self._tasks, "bundle").groupBy("bundle")
            for df in (packed, lookup)
        )
        return packed.cogroup(lookup).applyInArrow(process_bundle, schema)

    def _by_block(self, labels: DataFrame) -> DataFrame:
        """Collect each block's ``labels`` into an array sorted by row key."""
        sorted_labels = sort_array(collect_list(struct(*self._keys, "label")))[
            "label"
        ].alias("labels")
        blocks = (
            labels.select(self._block, *self._keys, "label")
            .repartition("block")
            .groupBy("block")
        )
        return blocks.agg(sorted_labels).withColumn(
            "bundle", col("block") % self._tasks
        )


def flatten_terms() -> list[Column]:
    """Split ``terms`` into ``features`` and ``counts`` arrays, which take a quarter of the space in a shuffle."""
    return [
        col(f"terms.{field}").cast("array<int>").alias(f"{field}s")
        for field in ("feature", "count")
    ]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix)), matrix.T.ravel()
    )
