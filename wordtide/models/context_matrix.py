"""Word-context matrix of positive pointwise mutual information (PPMI), with distributed multiplication.

Co-occurrence is symmetric, so each pair is counted once and stored in the block of its rarer word. This avoids
skew from frequent words, and the vectors of rare words (the majority) are typically shuffled to about one task.
Each task processes a bundle of blocks that share one copy of the vectors.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from wordtide import settings
from wordtide.functions.numbers import total
from wordtide.functions.text import words
from wordtide.models.block_matrix import to_list_array
from wordtide.models.packed import (
    scatter_to_matrix,
    pack,
    pack_counts,
    unpack,
    unpack_counts,
)
from wordtide.operators.ranking import with_running_totals
from wordtide.sources.scratch import materialize, materialize_with_metrics

# Raising context counts to this power keeps rare contexts from dominating.
_SMOOTHING = 0.75

# A frequent word's row is split into shards, sized so that about this many fit the per-task row limit.
_PIECES_PER_TASK = 16

_BLOCKS_PER_BUNDLE = 12

# Pair keys pack (word ID, word ID) and row keys pack (shard, word ID), with the second value in the low bits.
_BITS = 32
_WORD_MASK = (1 << _BITS) - 1


class ContextMatrix:
    """PPMI matrix of words and the context words that occur within ``window`` tokens of them.

    ``vocabulary`` gives each ``word`` that has a context a zero-based ``key``, by descending ``contexts`` count.
    Columns are keyed by context word. Each row is a shard of a word's full row and has its own key.
    """

    def __init__(self, texts: DataFrame, window: int):
        spark = texts.sparkSession
        rows_per_task = settings.rows_per_task(spark)
        cores = spark.sparkContext.defaultParallelism
        chunks = texts.select(words("description").alias("words")).mapInArrow(
            partial(_chunk_texts, window, rows_per_task),
            "words array<string>, contexts array<bigint>, tokens binary",
        )
        chunks = materialize(chunks.withColumn("chunk", monotonically_increasing_id()))
        chunk_words = chunks.select(
            "chunk", posexplode(arrays_zip(col("words").alias("word"), "contexts"))
        )
        chunk_words = chunk_words.select("chunk", "pos", "col.*")
        context_counts = chunk_words.groupBy("word").agg(
            F.sum("contexts").alias("contexts")
        )
        ranked = with_running_totals(
            context_counts, [desc("contexts"), asc("word")], key=lit(1)
        )
        self.vocabulary, metrics = materialize_with_metrics(
            ranked.withColumn("key", col("key") - 1),
            contexts=total("contexts"),
            mass=total(F.pow("contexts", _SMOOTHING)),
        )

        num_blocks = max(1, math.ceil(metrics["contexts"] / 2 / rows_per_task))
        self._tasks = min(
            num_blocks, cores * math.ceil(num_blocks / _BLOCKS_PER_BUNDLE / cores)
        )
        num_blocks = self._tasks * math.ceil(num_blocks / self._tasks)
        self._open = partial(_Bundle, metrics["mass"], rows_per_task)

        keys = (
            chunk_words.drop("contexts")
            .join(self.vocabulary, "word")
            .select("chunk", "pos", "key")
        )
        num_partitions = settings.tasks_for(spark, metrics["contexts"] // (2 * window))
        tokens, keys = (
            df.repartition(num_partitions, "chunk")
            for df in (chunks.select("chunk", "tokens"), keys)
        )
        pairs = tokens.groupBy("chunk").cogroup(
            keys.toDF("of_chunk", "pos", "key").groupBy("of_chunk")
        )
        pairs = pairs.applyInArrow(
            lambda chunk, vocab: _count_pairs(chunk, vocab, window, num_blocks),
            "block int, pairs binary",
        )
        pairs = pairs.withColumn("bundle", col("block") % self._tasks).repartitionById(
            self._tasks, "bundle"
        )
        merged = pairs.groupBy("bundle").applyInArrow(
            _merge, "bundle int, keys array<bigint>, blocks array<binary>"
        )
        self._bundles = self._described(materialize(merged))

    def by_row(self, per_column: DataFrame, transform: np.ndarray) -> DataFrame:
        """Multiply the matrix by the ``weights`` per column ``key``, then apply ``transform`` to each result."""
        return _sum_partial_weights(
            self._shares(per_column, transform, transposed=False), len(transform)
        )

    def by_word(self, per_column: DataFrame, transform: np.ndarray) -> DataFrame:
        """Compute the same product as ``by_row``, summing the shards of each word."""
        partials = self._shares(per_column, transform, transposed=False)
        return _sum_partial_weights(
            partials.withColumn("key", col("key").bitwiseAND(_WORD_MASK)),
            len(transform),
        )

    def by_column(self, per_row: DataFrame, width: int) -> DataFrame:
        """Multiply the transposed matrix by the ``weights`` per row ``key``, each of length ``width``."""
        return _sum_partial_weights(
            self._shares(per_row, np.eye(width), transposed=True), width
        )

    def _shares(
        self, vectors: DataFrame, transform: np.ndarray, transposed: bool
    ) -> DataFrame:
        make_bundle, width = self._open, len(transform)

        def multiply(packed, lookup):
            if not len(lookup):
                return pa.table(
                    {
                        "key": pa.array([], pa.int64()),
                        "share": to_list_array(np.zeros((width, 0))),
                    }
                )
            bundle = make_bundle(*unpack(packed["words"][0]))
            sources, targets = (
                (bundle.rows, bundle.columns)
                if transposed
                else (bundle.columns, bundle.rows)
            )
            weights = scatter_to_matrix(
                lookup["weights"],
                np.searchsorted(sources, lookup["key"].to_numpy()),
                width,
                len(sources),
            )
            sums = np.zeros((width, len(targets)))
            has_entry = np.zeros(len(targets), bool)
            for rows, columns, values in bundle.cells(packed["blocks"][0]):
                source, target = (rows, columns) if transposed else (columns, rows)
                has_entry[target] = True
                for vector, acc in zip(weights, sums):
                    acc += np.bincount(target, values * vector[source], len(targets))
            return pa.table(
                {
                    "key": targets[has_entry],
                    "share": to_list_array((sums.T[has_entry] @ transform.T).T),
                }
            )

        packed = self._bundles.select("bundle", "words", "blocks")
        keys_col = "rows" if transposed else "columns"
        lookup = self._bundles.select("bundle", explode(keys_col).alias("key")).join(
            vectors, "key"
        )
        return self._per_bundle(
            packed, lookup, multiply, "key bigint, share array<double>"
        )

    def _described(self, merged: DataFrame) -> DataFrame:
        """Add each bundle's word statistics (``words``) and the keys of its non-empty ``rows`` and ``columns``."""
        make_bundle = self._open

        def add_metadata(packed, lookup):
            vocab = [
                column.combine_chunks()
                for column in lookup.sort_by("key").select(["key", "contexts", "hash"])
            ]
            bundle = make_bundle(*vocab)
            has_row = np.zeros(len(bundle.rows), bool)
            has_column = np.zeros(len(bundle.columns), bool)
            for rows, columns, _ in bundle.cells(packed["blocks"][0]):
                has_row[rows] = has_column[columns] = True
            meta = {
                "words": [pack(*vocab)],
                "rows": [bundle.rows[has_row]],
                "columns": [bundle.columns[has_column]],
            }
            return pa.table(
                {"bundle": packed["bundle"], "blocks": packed["blocks"], **meta}
            )

        vocab = self.vocabulary.select(
            "key", "contexts", xxhash64(xxhash64("word")).alias("hash")
        )
        lookup = merged.select("bundle", explode("keys").alias("key")).join(
            vocab, "key"
        )
        schema = "bundle int, blocks array<binary>, words binary, rows array<bigint>, columns array<bigint>"
        return materialize(
            self._per_bundle(merged.drop("keys"), lookup, add_metadata, schema)
        )

    def _per_bundle(
        self, packed: DataFrame, lookup: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        packed = packed.repartitionById(self._tasks, "bundle").groupBy("bundle")
        lookup = (
            lookup.withColumnRenamed("bundle", "task")
            .repartitionById(self._tasks, "task")
            .groupBy("task")
        )
        return packed.cogroup(lookup).applyInArrow(func, schema)


class _Bundle:
    """Index of the sorted matrix keys (``rows`` and ``columns``) for the words in a bundle."""

    def __init__(
        self,
        mass: float,
        rows_per_task: int,
        keys: pa.Array,
        contexts: pa.Array,
        hashes: pa.Array,
    ):
        self.columns = keys.to_numpy()
        self._contexts = contexts.to_numpy()
        self._hashes = hashes.to_numpy()
        self._mass, self._pieces = mass, -(
            -self._contexts * _PIECES_PER_TASK // rows_per_task
        )
        # Words are sorted by descending shard count, so those that have a given shard form a prefix.
        sizes = np.searchsorted(-self._pieces, -np.arange(self._pieces[0]))
        self.rows = np.concatenate(
            [shard << _BITS | self.columns[:size] for shard, size in enumerate(sizes)]
        )
        self._starts = np.cumsum(sizes) - sizes

    def cells(
        self, blocks: pa.ListScalar
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of positive PMI entries as (row indices, column indices, values)."""
        smoothed = self._contexts**_SMOOTHING
        for block in blocks:
            rare, common, counts = _unpack_pairs(block)
            off_diag = rare != common
            for word, context, count in (rare, common, counts * (2 - off_diag)), (
                common,
                rare,
                counts * off_diag,
            ):
                lift = count * self._mass / smoothed[context]
                is_positive = lift > self._contexts[word]
                word = word[is_positive]
                context = context[is_positive]
                lift = lift[is_positive]
                values = (
                    np.log(lift / self._contexts[word])
                    .astype(np.float32)
                    .astype(np.float64)
                )
                yield self._starts[
                    self._hashes[context] % self._pieces[word]
                ] + word, context, values


def _sum_partial_weights(partials: DataFrame, width: int) -> DataFrame:
    """Sum partials into ``weights`` by ``key``, skipping map-side aggregation as each task has one row per key."""
    summed = array(*[F.sum(col("share")[index]) for index in range(width)])
    return partials.repartition("key").groupBy("key").agg(summed.alias("weights"))


def _chunk_texts(
    window: int, pairs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine texts of two or more words into single-row chunks of roughly ``pairs`` word pairs each."""
    buffer, num_tokens = [], 0
    for batch in batches:
        texts = batch["words"].filter(batch["words"].value_lengths().to_numpy() > 1)
        buffer.append(texts)
        num_tokens += len(texts.flatten())
        if num_tokens * window >= pairs:
            yield _encode_chunk(pa.concat_arrays(buffer), window)
            buffer, num_tokens = [], 0
    if num_tokens:
        yield _encode_chunk(pa.concat_arrays(buffer), window)


def _encode_chunk(texts: pa.ListArray, window: int) -> pa.RecordBatch:
    """Encode texts as distinct ``words``, ``contexts`` counts, and each token's word index and right context size."""
    encoded = texts.flatten().dictionary_encode()
    lengths = texts.value_lengths().to_numpy()
    tokens = encoded.indices.to_numpy()
    after = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(tokens)) - 1
    before = np.minimum(np.repeat(lengths, lengths) - after - 1, window)
    after = np.minimum(after, window)
    vocab = pa.ListArray.from_arrays([0, len(encoded.dictionary)], encoded.dictionary)
    contexts = np.bincount(tokens, before + after).astype(np.int64)
    return pa.record_batch(
        {"words": vocab, "contexts": [contexts], "tokens": [pack_counts(tokens, after)]}
    )


def _count_pairs(
    chunk: pa.Table, vocab: pa.Table, window: int, num_blocks: int
) -> pa.Table:
    """Count the co-occurring ``pairs`` in one chunk and group them by ``block``."""
    tokens, after = unpack_counts(chunk["tokens"][0])
    tokens = vocab.sort_by("pos")["key"].to_numpy()[tokens]
    pair_keys = []
    for distance in range(1, window + 1):
        positions = np.flatnonzero(after >= distance)
        first = tokens[positions]
        second = tokens[positions + distance]
        pair_keys.append(np.maximum(first, second) << _BITS | np.minimum(first, second))
    pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    block_ids = ((pairs >> _BITS) % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    starts = _run_starts(block_ids[order])
    parts = [order[start:end] for start, end in pairwise([*starts, len(order)])]
    packed = [_pack_pairs(pairs[part], counts[part]) for part in parts]
    return pa.table(
        {"block": block_ids[order[starts]].astype(np.int32), "pairs": packed}
    )


def _merge(parts):
    """Merge partial counts into one bundle: its word ``keys`` and ``blocks`` of summed pairs that index those keys."""
    block_ids, summed, keys = parts["block"].to_numpy(), [], np.zeros(0, np.int64)
    for block in np.unique(block_ids):
        rare, common, counts = map(
            np.concatenate,
            zip(*map(_unpack_pairs, parts["pairs"].filter(block_ids == block))),
        )
        pairs = rare << _BITS | common
        order = np.argsort(pairs, kind="stable")
        starts = _run_starts(pairs[order])
        pairs = pairs[order[starts]]
        summed.append(
            pa.scalar(_pack_pairs(pairs, np.add.reduceat(counts[order], starts)))
        )
        keys = np.sort(
            pa.chunked_array([keys, pairs >> _BITS, pairs & _WORD_MASK])
            .unique()
            .to_numpy()
        )
    blocks = [
        _pack_pairs(
            np.searchsorted(keys, rare) << _BITS | np.searchsorted(keys, common), counts
        )
        for rare, common, counts in map(_unpack_pairs, summed)
    ]
    return pa.table({"bundle": parts["bundle"][:1], "keys": [keys], "blocks": [blocks]})


def _pack_pairs(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted pairs, run-length encoding the rarer word and delta encoding the more common one."""
    rare, common = pairs >> _BITS, pairs & _WORD_MASK
    starts = _run_starts(rare)
    deltas = np.diff(common, prepend=0)
    deltas[starts] = common[starts]
    runs = np.diff(rare[starts], prepend=0), np.diff(starts, append=len(pairs))
    return pack_counts(*runs, deltas >> 8, deltas & 255, counts)


def _unpack_pairs(value: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize packed pairs into (rarer word, more common word, count) arrays."""
    run_deltas, run_lengths, high, low, counts = unpack_counts(value)
    deltas = high << 8 | low
    cumulative = np.cumsum(deltas)
    run_offsets = (cumulative - deltas)[np.cumsum(run_lengths) - run_lengths]
    return (
        np.repeat(np.cumsum(run_deltas), run_lengths),
        cumulative - np.repeat(run_offsets, run_lengths),
        counts,
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
