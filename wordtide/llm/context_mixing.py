"""Score texts with a context-mixing language model, as used in data compression.

Each bit is predicted from several hashed contexts. A mixer combines the predictions as log-odds, using
a weight set selected by context confidence, and an adaptive probability map refines the
result. See Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from wordtide import settings
from wordtide.functions.hashes import hash_bucket
from wordtide.llm.arrays import lengths_to_offsets, is_run_start
from wordtide.llm.bit_mixer import (
    ContextBitCounts,
    OnlineTrainer,
    Mixer,
    iter_byte_ngrams,
)
from wordtide.llm.blocks import (
    MEGABYTE,
    apply_text_udf,
    to_struct_array,
    text_blocks,
    sort_texts_by_hash,
)
from wordtide.llm.frequent import filter_most_frequent
from wordtide.operators.skew import Lookup
from wordtide.sources.scratch import materialize, materialize_with_metrics

# An n-gram and its row index within the block are packed into one 64-bit key.
_ROW_BITS = 16
_MAX_ORDER = 5
_BLOCK_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class ContextModel:
    """A small ``mixer`` and a materialized ``counts`` table with ``size`` rows, one per distinct n-gram.

    The table grows with the corpus, so it stays distributed instead of being loaded by a task or the driver.
    """

    mixer: Mixer
    counts: DataFrame
    size: int

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Add ``bits``, the code length of each n-gram's last byte, to rows of ``gram`` and ``uses``.

        N-grams and counts are co-partitioned by the two bytes preceding the last, so each shard has all the
        counts for its higher-order contexts. Skew is bounded: a byte pair maps to at most 2^24 n-grams at the
        default orders. Lower-order contexts use the byte bigram counts, which have at most 65,536 rows.
        """
        mixer = self.mixer
        max_order = max(self.mixer.orders)
        bigram = col("gram").bitwiseAND(0xFFFF << 8 * max(max_order - 1, 0))
        bigram_counts = [
            column.to_numpy()
            for column in self.counts.groupBy(bigram).sum("count").toArrow()
        ]

        def score_shard(shard):
            shard_counts = [shard["gram"].to_numpy(), shard["count"].to_numpy()]
            queries = shard.filter(pc.field("count") == 0)
            counters = [
                ContextBitCounts(
                    *(bigram_counts if order < 2 else shard_counts), order, max_order
                )
                for order in mixer.orders
            ]
            bits = mixer.code_lengths(queries["gram"].to_numpy(), counters)
            return pa.table(
                {"gram": queries["gram"], "uses": queries["uses"], "bits": bits}
            )

        ngrams, metrics = materialize_with_metrics(
            ngrams.select("gram", col("uses").cast("bigint")), size=count("*")
        )
        rows = self.counts.withColumn("uses", lit(0)).unionByName(
            ngrams.withColumn("count", lit(0))
        )
        num_shards = settings.tasks_for(
            rows.sparkSession, (self.size + metrics["size"]) * len(mixer.orders)
        )
        shard_key = col("gram").bitwiseAND(0xFFFF << 8 * max(max_order - 2, 0))
        rows = rows.withColumn(
            "shard", hash_bucket(shard_key, slots=num_shards).cast("int")
        ).repartitionById(num_shards, "shard")
        return rows.groupBy("shard").applyInArrow(
            score_shard, "gram bigint, uses bigint, bits double"
        )


def train_context_model(
    docs: DataFrame,
    orders: tuple[int, ...] = (0, 1, 2, 3, 4),
    table_bits: int = 22,
    text_col: str = "text",
) -> ContextModel:
    """Train a byte-level model on all texts, with one predictor per context length in ``orders``.

    Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an end marker.
    Each task trains online on its partition, using ``2 ** table_bits`` counters as working memory. The
    exact counts are then summed across tasks, and the mixer weights are averaged, weighted by usage. The
    weights therefore depend slightly on partitioning, but the counts do not.

    Null texts are treated as empty and duplicates are counted. Empty input gives a model of 8 bits per byte.
    """
    if (
        not orders
        or min(orders) < 0
        or max(orders) > _MAX_ORDER
        or not 8 <= table_bits <= 28
    ):
        raise ValueError(
            f"orders must lie between 0 and {_MAX_ORDER}, and table_bits between 8 and 28"
        )
    orders = tuple(sorted(set(orders)))

    def train_partition(batches):
        trainer = OnlineTrainer(orders, table_bits)
        for texts, _ in text_blocks(batches, _BLOCK_BYTES):
            for ngrams, _ in iter_byte_ngrams(texts, max(orders)):
                yield from (
                    _build_stats_batch(keys, frequencies, 0.0)
                    for keys, frequencies in trainer.read(ngrams)
                )
        mixer = trainer.mixer
        usage_counts = np.append(
            np.repeat(trainer.gate_uses, len(orders)),
            np.full(len(mixer.refinement), trainer.bytes_read),
        )
        yield _build_stats_batch(
            np.arange(-len(usage_counts), 0),
            usage_counts,
            np.append(mixer.weights, mixer.refinement),
        )

    stats = sort_texts_by_hash(docs, text_col).mapInArrow(
        train_partition, "key bigint, count bigint, weighted double"
    )
    stats = stats.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("weighted").alias("weighted")
    )
    is_ngram = col("key") >= 0
    stats, metrics = materialize_with_metrics(stats, size=count_if(is_ngram))
    counts = stats.filter(is_ngram).select(col("key").alias("gram"), "count")
    return ContextModel(
        _average_mixers(stats.filter(~is_ngram), orders), counts, metrics["size"]
    )


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    max_broadcast_ngrams: int = 1 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the log10 probability of the text, including its end marker) and ``bits_per_byte``.

    Up to ``max_broadcast_ngrams`` of the most frequent n-grams are broadcast and scored map-side; the rest
    need a shuffle. The limit only affects performance. All columns are materialized, so if the text is not
    needed downstream, drop it between ``add_partial_scores`` and ``finalize_scores``.

    Scoring does not update the model, so rows are scored independently and duplicates get the same score.
    Null or empty text is scored as just the end marker. Empty input returns no rows. Other columns pass
    through, but existing ``score`` and ``bits_per_byte`` columns are overwritten.
    """
    return finalize_scores(
        add_partial_scores(docs, model, max_broadcast_ngrams, text_col), model
    )


def add_partial_scores(
    docs: DataFrame,
    model: ContextModel,
    max_broadcast_ngrams: int = 1 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add a partial ``score`` struct: length in ``bytes``, ``bits`` for frequent n-grams, and unscored ``others``."""
    frequent = (
        model.code_lengths(
            filter_most_frequent(
                model.counts.toDF("gram", "uses"), max_broadcast_ngrams
            )
        )
        .toArrow()
        .sort_by("gram")
    )
    # Append a sentinel larger than any n-gram so that binary search always returns a valid index.
    known_ngrams = np.append(frequent["gram"].to_numpy(), -1).view(np.uint64)
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        (known_ngrams, np.append(frequent["bits"].to_numpy(), 0))
    )
    max_order = max(model.mixer.orders)
    schema = (
        "bytes bigint, bits double, others array<struct<gram: bigint, times: bigint>>"
    )
    partial_score = apply_text_udf(
        text_col,
        lambda texts: _sum_ngram_costs(texts, max_order, *broadcast_costs.value),
        schema,
        _BLOCK_BYTES,
    )
    return docs.withColumn("score", partial_score)


def finalize_scores(partial_scores: DataFrame, model: ContextModel) -> DataFrame:
    """Compute ``score`` and ``bits_per_byte`` from ``add_partial_scores`` output. The text column is not required."""
    rows = materialize(
        partial_scores.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    rare_ngrams = rows.select("number", inline("row.score.others"))
    cost_lookup = Lookup(
        model.code_lengths(rare_ngrams.groupBy("gram").agg(count("*").alias("uses"))),
        ["gram"],
        "uses",
    )
    rare_costs = cost_lookup.join(rare_ngrams, spread_by="number").groupBy("number")
    rare_costs = rare_costs.agg(F.sum(col("times") * col("bits")).alias("rare_bits"))

    rows = rows.withColumn("row", col("row").dropFields("score.others")).join(
        rare_costs, "number", "left"
    )
    bits = col("row.score.bits") + zeroifnull("rare_bits")
    row = col("row").withField("bits_per_byte", bits / col("row.score.bytes"))
    return rows.select(
        row.withField("score", -bits * math.log10(2)).alias("row")
    ).select("row.*")


def _build_stats_batch(
    keys: np.ndarray, counts: np.ndarray, values: np.ndarray | float
) -> pa.RecordBatch:
    """Build a batch of training statistics. Non-negative keys are n-grams; negative keys index mixer parameters."""
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "count": counts.astype(np.int64),
            "weighted": counts * values,
        }
    )


def _average_mixers(stats: DataFrame, orders: tuple[int, ...]) -> Mixer:
    """Average the per-task mixers, collecting a few thousand rows. Unused parameters keep their initial values."""
    initial = Mixer.untrained(orders)
    params = np.append(initial.weights, initial.refinement)
    indices, means = (
        stats.filter(col("count") > 0)
        .select("key", col("weighted") / col("count"))
        .toArrow()
    )
    params[indices.to_numpy()] = means.to_numpy()
    weights, refinement = np.split(params, [initial.weights.size])
    return Mixer(orders, weights.reshape(initial.weights.shape), refinement)


def _sum_ngram_costs(
    texts: pa.Array, max_order: int, known_ngrams: np.ndarray, costs: np.ndarray
) -> pa.Array:
    """For each text, sum the ``costs`` of known n-grams and count the occurrences of each unknown one."""
    bits = np.zeros(len(texts))
    lengths = np.zeros(len(texts), np.int64)
    unknown_keys = []
    for ngrams, rows in iter_byte_ngrams(texts, max_order):
        # Sort so that each distinct n-gram is looked up only once.
        keys = ngrams << _ROW_BITS | rows
        keys.sort()
        ngrams = keys >> _ROW_BITS
        rows = keys.astype(np.uint16)
        run_starts = np.flatnonzero(is_run_start(ngrams))
        indices = np.searchsorted(known_ngrams, ngrams[run_starts])
        counts = np.diff(run_starts, append=len(ngrams))
        is_known = known_ngrams[indices] == ngrams[run_starts]
        bits += np.bincount(
            rows, np.repeat(costs[indices] * is_known, counts), len(texts)
        )
        lengths += np.bincount(rows, minlength=len(texts))
        unknown_keys.append(keys[np.repeat(~is_known, counts)])

    keys, counts = np.unique(np.concatenate(unknown_keys), return_counts=True)
    rows = keys.astype(np.uint16)
    unknown_counts = to_struct_array(
        gram=(keys >> _ROW_BITS).view(np.int64), times=counts
    ).take(np.argsort(rows, kind="stable"))
    offsets = pa.array(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), pa.int32()
    )
    return to_struct_array(
        bytes=lengths,
        bits=bits,
        others=pa.ListArray.from_arrays(offsets, unknown_counts),
    )
