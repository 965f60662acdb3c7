"""Sessionization of word mentions per source, with a one-hour inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    unix_micros,
    when,
)

from wordtide.functions.dates import MICROS_PER_HOUR, period_start
from wordtide.functions.text import TARGET_WORDS, target_counts, words

SESSION_KEY = ["source_id", "word"]


def session_fragments(
    articles: DataFrame, targets: Sequence[str] = TARGET_WORDS
) -> DataFrame:
    """Pre-aggregate mentions into one session fragment per source, target word and clock hour.

    Mentions within the same hour always belong to the same session, so even the busiest source is
    reduced to one row per word and hour before any sorting.
    """
    valid_articles = articles.dropna(subset=["source_id", "published_at"])
    tokenized = valid_articles.withColumn("words", words("description", among=targets))
    mentions = tokenized.select(
        "source_id", "published_at", inline(target_counts("words", targets))
    )
    by_hour = mentions.filter(col("count") > 0).groupBy(
        *SESSION_KEY, period_start("published_at", MICROS_PER_HOUR).alias("hour")
    )
    return by_hour.agg(
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
        count("*").alias("records"),
        F.sum("count").alias("count"),
    ).drop("hour")


def session_changes(sessions: DataFrame, fragments: DataFrame) -> DataFrame:
    """Merge new ``fragments`` into ``sessions``, combining intervals that are at most an hour apart.

    Returns only new or updated sessions. A session that was merged into one with an earlier start
    is returned as a tombstone with 0 ``records``.
    """
    intervals = sessions.withColumn("is_new", lit(False)).unionByName(
        fragments.withColumn("is_new", lit(True))
    )
    key_window = Window.partitionBy(*SESSION_KEY).orderBy("first_at", "is_new")
    max_prior_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        unix_micros("first_at") - unix_micros(max_prior_end) > MICROS_PER_HOUR,
        lit(True),
    )
    sessionized = intervals.withColumn("opens", is_session_start).withColumn(
        "session", count_if("opens").over(key_window)
    )

    session_window = Window.partitionBy(*SESSION_KEY, "session")
    totals = {
        name: when(col("opens"), F.sum(name).over(session_window)).otherwise(0)
        for name in ("records", "count")
    }
    merged = sessionized.withColumns(
        {
            **totals,
            "last_at": F.max("last_at").over(session_window),
            "touched": bool_or("is_new").over(session_window),
        }
    )
    return merged.filter(col("touched") & (col("opens") | ~col("is_new"))).select(
        *sessions.columns
    )
