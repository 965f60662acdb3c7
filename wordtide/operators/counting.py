"""Word counts.

Counts are partially aggregated before the shuffle, so even a hot key like ``the`` shuffles one
row per task and needs no salting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    col,
    count_if,
    desc,
    explode,
    posexplode,
)

from wordtide.functions.text import has_non_ascii, unicode_words, words
from wordtide.operators.ranking import global_top_k
from wordtide.operators.tokens import Columns, word_rows

COUNTS_SCHEMA = "word string, count bigint"


def count_words(
    texts: DataFrame,
    text_col: str = "description",
    by: Columns = (),
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``count`` of each ``word`` within each ``by`` group, optionally restricted to ``targets``.

    A word that does not occur has no row.
    """
    rows = word_rows(texts, text_col, by, targets)
    return rows.groupBy(*rows.columns).count()


def count_unicode_words(
    texts: DataFrame, text_col: str = "description", by: Columns = ()
) -> DataFrame:
    """Like ``count_words``, but preserve accents and non-Latin scripts; ``non_ascii`` flags such words."""
    rows = texts.select(*by, explode(unicode_words(text_col)).alias("word"))
    return (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("non_ascii", has_non_ascii("word"))
    )


def count_title_and_description(articles: DataFrame) -> DataFrame:
    """Count each word's occurrences in titles and in descriptions, and the rows that contain it in both."""
    tokenized = articles.select(
        words("title").alias("title"), words("description").alias("description")
    )
    words_by_metric = {
        "title_count": col("title"),
        "description_count": col("description"),
        "rows_with_both": array_intersect("description", "title"),
    }
    word_arrays = tokenized.select(
        posexplode(array(*words_by_metric.values())).alias("figure", "words")
    )
    rows = word_arrays.select("figure", explode("words").alias("word"))
    return rows.groupBy("word").agg(
        *[
            count_if(col("figure") == index).alias(name)
            for index, name in enumerate(words_by_metric)
        ]
    )


def most_frequent(counts: DataFrame, size: int = 20) -> DataFrame:
    """Return the ``size`` most frequent words with their ``rank``, breaking ties alphabetically."""
    return global_top_k(counts, [desc("count"), asc("word")], size).select(
        "rank", "word", "count"
    )
