"""Vocabulary statistics: document frequency, coverage and word frequency distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
)

from wordtide import settings
from wordtide.functions.numbers import total
from wordtide.operators.ranking import with_running_totals
from wordtide.operators.tokens import term_rows
from wordtide.sources.scratch import materialize_with_metrics


def document_frequency(articles: DataFrame) -> DataFrame:
    """Return each word's ``count``, number of ``articles`` and ``sources``, ``max_in_article`` and ``idf``.

    The input must have one row per article. Articles with no words count towards the corpus size for ``idf``.
    """
    per_article = term_rows(articles, keep=["source_id"])
    per_source = per_article.groupBy("word", "source_id").agg(
        F.sum("count").alias("count"),
        count("*").alias("articles"),
        F.max("count").alias("most"),
    )
    per_word = per_source.groupBy("word").agg(
        F.sum("count").alias("count"),
        F.sum("articles").alias("articles"),
        count("source_id").alias("sources"),
        F.max("most").alias("max_in_article"),
    )
    total_articles = articles.agg(count("*")).scalar()
    return per_word.withColumn("idf", log(total_articles / col("articles")))


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Return each word's ``rank`` by count, with the ``cumulative_count`` and ``coverage`` up to that rank."""
    counts, metrics = materialize_with_metrics(counts, tokens=total("count"))
    order = [desc("count"), asc("word")]
    ranked = with_running_totals(
        counts, order, rank=lit(1), cumulative_count=col("count")
    )
    return ranked.withColumn("coverage", col("cumulative_count") / metrics["tokens"])


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Count the ``words`` at each ``frequency``, with the words and token share retained at that minimum.

    The unpartitioned windows stay small: N tokens have fewer than sqrt(2N) distinct frequencies.
    """
    spectrum = counts.groupBy(col("count").alias("frequency")).agg(
        count("*").alias("words")
    )
    descending = Window.orderBy(desc("frequency"))
    cumulative = descending.rowsBetween(Window.unboundedPreceding, 0)
    unbounded = descending.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens = F.sum(col("frequency") * col("words"))
    return spectrum.withColumns(
        {
            "words_kept": F.sum("words").over(cumulative),
            "share_kept": tokens.over(cumulative) / tokens.over(unbounded),
        }
    )


def zipf_fit(counts: DataFrame, group_col: str) -> DataFrame:
    """Fit ln(count) = ``intercept`` - ``exponent`` * ln(rank) for each group by least squares.

    Avoids sorting each group's words. Words with equal counts occupy a contiguous rank range derived
    from the group's small frequency spectrum, and large ranges are split into blocks across tasks.
    Groups whose words all have the same count have no slope and are excluded.
    """
    block_size = settings.rows_per_task(counts.sparkSession)
    spectrum = counts.groupBy(group_col, "count").agg(count("*").alias("words"))
    ranges = spectrum.withColumn(
        "last",
        F.sum("words").over(Window.partitionBy(group_col).orderBy(desc("count"))),
    )
    first_rank = col("last") - col("words") + 1
    blocks = ranges.withColumn(
        "first", explode(sequence(first_rank, col("last"), lit(block_size)))
    )
    ranks = sequence("first", least("last", col("first") + block_size - 1))
    points = blocks.repartition(
        settings.shuffle_partitions(counts.sparkSession)
    ).withColumn("rank", explode(ranks))

    x, y = log("rank"), log("count")
    fits = points.groupBy(group_col).agg(
        count("*").alias("words"),
        (-regr_slope(y, x)).alias("exponent"),
        regr_intercept(y, x).alias("intercept"),
        regr_r2(y, x).alias("r_squared"),
        (F.min("count") < F.max("count")).alias("sloped"),
    )
    return fits.filter("sloped").drop("sloped")
