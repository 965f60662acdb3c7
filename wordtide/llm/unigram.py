"""Unigram baseline for evaluating language model scores."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from wordtide.functions.numbers import total
from wordtide.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    run_indices,
    split_words,
)
from wordtide.llm.blocks import (
    MEGABYTE,
    apply_text_udf,
    to_struct_array,
    text_blocks,
    sanitize_text,
)
from wordtide.llm.frequent import filter_most_frequent
from wordtide.operators.skew import Lookup
from wordtide.sources.scratch import materialize

_BLOCK_BYTES = 10 * MEGABYTE
_MAX_COMMON_WORD_LENGTH = 64
_SMOOTHING = 0.5


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    max_common_words: int = 1 << 19,
    text_col: str = "text",
) -> DataFrame:
    """Replace each text with its log10 probability, using exact word counts from the ``is_training`` rows.

    A text's tokens are its words, with A-Z lowercased, plus one EOS token. A token seen c times among N
    training tokens with vocabulary size V has probability (c + 0.5) / (N + 0.5 (V + 1)). Adds ``n_tokens``,
    ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and ``base_score``.

    The vocabulary table can be any size. Up to ``max_common_words`` of its most frequent short words are
    broadcast and scored map-side; only the remaining tokens are shuffled to join with their counts.

    A null or empty text has only the EOS token, duplicate rows are counted separately, and a null
    ``is_training`` is treated as false. Empty input gives empty output. The four output columns are
    overwritten if they exist; other columns pass through.
    """
    is_training = coalesce(is_training, lit(False))
    vocabulary = Lookup(
        _vocabulary(docs.select(sanitize_text(text_col), is_training.alias("trains"))),
        ["word"],
        "uses",
    )
    eos_count = docs.filter(is_training).count()
    word_count, vocab_size = vocabulary.table.agg(
        total("count"), count_if(col("count") > 0)
    ).first()
    train_tokens = word_count + eos_count
    vocab_size = vocab_size + (eos_count > 0)

    short_words = vocabulary.table.filter(
        octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    common_scores = _score_common_words(
        text_col,
        filter_most_frequent(short_words, max_common_words).select("word", "count"),
    )
    scored_docs = docs.select(struct("*").alias("row"), common_scores.alias("common"))
    scored_docs = scored_docs.withColumn(
        "row",
        col("row").withField("n_tokens", col("common.words") + 1).dropFields(text_col),
    )
    scored_docs = materialize(
        scored_docs.withColumn("number", monotonically_increasing_id())
    )

    rare_scores = vocabulary.join(
        scored_docs.select("number", explode("common.others").alias("word")),
        spread_by="number",
    )
    rare_scores = rare_scores.groupBy("number").agg(
        count_if(col("count") > 0).alias("known"),
        F.sum(log10(col("count") + _SMOOTHING)).alias("logs"),
    )
    n_known = col("common.known") + coalesce("known", lit(0)) + int(eos_count > 0)
    log_count_sum = (
        col("common.logs")
        + coalesce("logs", lit(0.0))
        + math.log10(eos_count + _SMOOTHING)
    )
    row = (
        col("row")
        .withField("n_known", n_known)
        .withField("train_tokens", lit(train_tokens).cast("bigint"))
        .withField(
            "base_score",
            log_count_sum
            - col("row.n_tokens")
            * math.log10(train_tokens + _SMOOTHING * (vocab_size + 1)),
        )
    )
    return (
        scored_docs.join(rare_scores, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _vocabulary(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in all texts (``uses``) and in the training texts (``count``)."""

    def count_words(batches):
        for block, rows in text_blocks(batches, _BLOCK_BYTES):
            words = split_words(block)
            dict_encoded = words.values.dictionary_encode()
            is_training = np.repeat(
                rows["trains"].to_numpy(zero_copy_only=False), words.value_lengths()
            )
            codes = dict_encoded.indices.to_numpy()
            size = len(dict_encoded.dictionary)
            total_counts = np.bincount(codes, minlength=size)
            train_counts = np.bincount(codes[is_training], minlength=size)
            yield pa.record_batch(
                {
                    "word": dict_encoded.dictionary,
                    "uses": total_counts,
                    "count": train_counts,
                }
            )

    counts = texts.mapInArrow(count_words, "word string, uses bigint, count bigint")
    return counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _score_common_words(text_col: str, common_words: DataFrame) -> Column:
    """Return each text's ``words`` count, ``known`` and ``logs`` for its common words, and the rest as ``others``."""
    broadcast = common_words.sparkSession.sparkContext.broadcast(
        common_words.toArrow().combine_chunks()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        lengths = words.value_lengths().to_numpy()
        counts = np.append(broadcast.value["count"].to_numpy(), -1)[
            lookup_indices(broadcast.value["word"], dict_encoded.dictionary)
        ]
        log_counts = np.log10(
            counts + _SMOOTHING, out=np.zeros(len(counts)), where=counts >= 0
        )
        codes = dict_encoded.indices.to_numpy()
        rows = run_indices(lengths)
        is_rare = (counts < 0)[codes]
        rare_offsets = pa.array(
            lengths_to_offsets(np.bincount(rows[is_rare], minlength=len(texts))),
            pa.int32(),
        )
        return to_struct_array(
            words=lengths.astype(np.int64),
            known=np.bincount(rows[(counts > 0)[codes]], minlength=len(texts)),
            logs=np.bincount(rows, log_counts[codes], len(texts)).astype(np.float64),
            others=pa.ListArray.from_arrays(rare_offsets, words.values.filter(is_rare)),
        )

    return apply_text_udf(
        text_col,
        score_batch,
        "words bigint, known bigint, logs double, others array<string>",
        _BLOCK_BYTES,
    )
