"""Word usage trends by UTC publication date. Articles without a publication timestamp are excluded.

Every window partition in this module has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log2,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wordtide.functions.dates import utc_date, week_start
from wordtide.functions.numbers import total
from wordtide.functions.text import length_in_words, words
from wordtide.operators.counting import count_words
from wordtide.operators.groups import word_shares
from wordtide.operators.ranking import top_per_group


def with_day(articles: DataFrame) -> DataFrame:
    """Add the UTC publication date as ``day``, dropping articles with a null ``published_at``."""
    return articles.dropna(subset="published_at").withColumn(
        "day", utc_date("published_at")
    )


def trending_words(
    articles: DataFrame, top_k: int = 10, lookback_days: int = 7, min_count: int = 3
) -> DataFrame:
    """Return each day's ``top_k`` words by ``score``, defined as ``count / (prior_count + 1)``.

    ``prior_count`` covers the preceding ``lookback_days`` days. The first ``lookback_days`` days are
    excluded because their history is incomplete.
    """
    dated_articles = with_day(articles)
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    history = count_words(dated_articles, by=["day"]).withColumn(
        "prior_count", zeroifnull(F.sum("count").over(lookback_window))
    )
    start_date = dated_articles.agg(date_add(F.min("day"), lookback_days)).scalar()
    candidates = history.filter(
        (col("count") >= min_count) & (col("day") >= start_date)
    )
    scored = candidates.withColumn("score", col("count") / (col("prior_count") + 1))
    ranked = top_per_group(scored, ["day"], [desc("score"), asc("word")], top_k)
    return ranked.select("day", "rank", "word", "count", "prior_count", "score")


def vocabulary_growth(articles: DataFrame) -> DataFrame:
    """Compute daily ``tokens``, ``distinct_words``, first-seen ``new_words`` and the cumulative ``vocabulary`` size."""
    tokens = with_day(articles).select(
        "day", explode_outer(words("description")).alias("word")
    )
    counts = tokens.groupBy("day", "word").agg(count("word").alias("count"))
    counts = counts.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("word"))
    )
    daily = counts.groupBy("day").agg(
        F.sum("count").alias("tokens"),
        count("word").alias("distinct_words"),
        count(when(col("day") == col("first_day"), col("word"))).alias("new_words"),
    )
    return daily.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("day"))
    )


def arrival_completeness(articles: DataFrame) -> DataFrame:
    """Measure late-arriving data: ``tokens`` per day and ``days_late``, with the cumulative ``share_arrived``.

    Articles received before the end of their publication day are 0 days late. Shares are null for days with no words.
    """
    days_late = greatest(datediff(utc_date("received_at"), "day"), lit(0)).alias(
        "days_late"
    )
    delays = (
        with_day(articles)
        .groupBy("day", days_late)
        .agg(F.sum(length_in_words("description")).alias("tokens"))
    )
    day_window = Window.partitionBy("day")
    cumulative_tokens = F.sum("tokens").over(day_window.orderBy("days_late"))
    return delays.withColumn(
        "share_arrived", try_divide(cumulative_tokens, F.sum("tokens").over(day_window))
    )


def weekly_drift(articles: DataFrame, group_col: str) -> DataFrame:
    """Compute the week-over-week Jensen-Shannon ``divergence`` of each group's word distribution.

    Also counts ``gained_words`` and ``lost_words``. A week is reported only if both it and the previous week have words.
    """
    weekly = with_day(articles.dropna(subset=group_col)).withColumn(
        "week_start", week_start("day")
    )
    # Emit each share twice: once for its own week and once as the baseline for the next.
    shares = word_shares(weekly, [group_col, "week_start"]).withColumn(
        "shift", explode(lit([0, 7]))
    )
    paired = shares.groupBy(
        group_col, date_add("week_start", col("shift")).alias("week_start"), "word"
    ).agg(
        total("share", where=col("shift") == 0).alias("now"),
        total("share", where=col("shift") == 7).alias("before"),
    )
    current_share = col("now")
    previous_share = col("before")

    def compute_kl_term(share: Column) -> Column:
        return when(
            share > 0, share * log2(2 * share / (current_share + previous_share))
        ).otherwise(0.0)

    divergence = (
        F.sum(compute_kl_term(current_share) + compute_kl_term(previous_share)) / 2
    )
    drift = paired.groupBy(group_col, "week_start").agg(
        greatest(lit(0.0), least(lit(1.0), divergence)).alias("divergence"),
        count_if(previous_share == 0).alias("gained_words"),
        count_if(current_share == 0).alias("lost_words"),
        ((F.max(current_share) > 0) & (F.max(previous_share) > 0)).alias("comparable"),
    )
    return drift.filter("comparable").drop("comparable")
