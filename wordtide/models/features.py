"""Bag-of-words count vectors for articles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
)

from wordtide.operators.ranking import with_running_totals
from wordtide.operators.skew import Lookup
from wordtide.operators.tokens import term_rows, remove_stop_words
from wordtide.sources.scratch import materialize

_BITS = 32


class Features:
    """Count vectors over the words that appear in at least ``min_articles`` articles, excluding stop words.

    ``vocabulary`` maps each ``word`` to a zero-based ``feature`` index, by descending document frequency.
    ``articles`` has one row per ``article_id`` with at least one feature. Its ``terms`` column is an array of
    (``feature``, ``count``) structs sorted by feature.
    """

    def __init__(
        self, articles: DataFrame, stop_words: DataFrame, min_articles: int = 5
    ):
        counts = materialize(
            remove_stop_words(
                term_rows(articles, keep=["article_id"]).drop("term"), stop_words
            )
        )
        doc_freq = (
            counts.groupBy("word")
            .agg(count("*").alias("articles"))
            .filter(col("articles") >= min_articles)
        )
        ranked = with_running_totals(
            doc_freq, [desc("articles"), asc("word")], rank=lit(1)
        )
        vocab = Lookup(
            ranked.select("word", "articles", (col("rank") - 1).alias("feature")),
            ["word"],
            "articles",
        )
        self.vocabulary = vocab.table
        # Pack the feature and count into one integer for the shuffle, a quarter of the size of a struct.
        term = (shiftleft("feature", _BITS) + col("count")).alias("term")
        terms = vocab.join_stored(counts, spread_by="article_id").select(
            "article_id", term
        )
        parts = terms.mapInArrow(
            _group_terms_by_article,
            f"article_id {dict(terms.dtypes)['article_id']}, part array<bigint>",
        )
        terms = parts.groupBy("article_id").agg(
            sort_array(flatten(collect_list("part"))).alias("terms")
        )
        self.articles = materialize(
            terms.withColumn("terms", transform("terms", _decode_term))
        )


def _group_terms_by_article(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collect consecutive terms of the same article into one row, so tasks need not sort individual term rows."""
    for batch in batches:
        article_indices = (
            batch["article_id"].dictionary_encode("encode").indices.to_numpy()
        )
        starts = np.flatnonzero(np.diff(article_indices, prepend=-1))
        parts = pa.ListArray.from_arrays(np.append(starts, len(batch)), batch["term"])
        yield pa.record_batch(
            {"article_id": batch["article_id"].take(starts), "part": parts}
        )


def _decode_term(number: Column) -> Column:
    return struct(
        shiftright(number, _BITS).alias("feature"),
        number.bitwiseAND((1 << _BITS) - 1).alias("count"),
    )
