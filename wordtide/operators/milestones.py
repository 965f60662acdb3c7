"""Timestamps at which a running count reaches 10, 100, 1,000 and so on.

Sorting the mentions of a common word would run in a single task. Instead, the search narrows to the day on
which a threshold is crossed, then to the second, then to the microsecond. Each window partition has at most
one row per period, and few mentions outside the matching periods are shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from wordtide.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, floor_to
from wordtide.operators.skew import prefilter_by_keys
from wordtide.sources.scratch import cached

# Every power of ten from 10 that a 64-bit count can reach.
THRESHOLDS = [10**exponent for exponent in range(1, 19)]


def milestone_days(daily_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Find each ``threshold`` a ``word`` reaches in ``daily_counts``, with the day's ``start`` and count ``before`` it.

    ``daily_counts`` has a word's ``count`` for the day starting at each ``midnight``, from any date to the present.
    ``totals`` has each word's all-time ``count``, so earlier days need not be read.
    """
    days = daily_counts.select(
        "word", unix_micros("midnight").alias("start"), col("count").alias("within")
    )
    reverse_cumsum = F.sum("within").over(
        Window.partitionBy("word").orderBy(desc("start"))
    )
    days = days.join(totals, "word").withColumn("before", col("count") - reverse_cumsum)
    thresholds = array(*[lit(threshold).cast("long") for threshold in THRESHOLDS])
    return _filter_threshold_crossings(
        days.withColumn("threshold", explode(thresholds))
    )


@contextmanager
def milestone_moments(mentions: DataFrame, days: DataFrame) -> Iterator[DataFrame]:
    """Yield the exact ``reached_at`` timestamp for each row of ``days``, the output of ``milestone_days``.

    ``days`` is read several times. Within the context, ``mentions`` is read only once: both search steps
    reuse the cached mentions from each word's ``days``.
    """
    with (
        cached(
            _filter_candidate_mentions(mentions, days, MICROS_PER_DAY), on_disk=True
        ) as candidates,
        cached(
            _refine_periods(candidates, days, MICROS_PER_SECOND), on_disk=True
        ) as seconds,
    ):
        microseconds = _refine_periods(
            _filter_candidate_mentions(candidates, seconds, MICROS_PER_SECOND),
            seconds,
            1,
        )
        yield microseconds.select(
            "word", "threshold", timestamp_micros("start").alias("reached_at")
        )


def _filter_candidate_mentions(
    mentions: DataFrame, crossings: DataFrame, period_micros: int
) -> DataFrame:
    """Keep the mentions that may fall in the periods in ``crossings``, adding their period's ``start``."""
    bucketed = mentions.select(
        "word", "received_at", "count", _period_start(period_micros).alias("start")
    )
    return prefilter_by_keys(bucketed, crossings, ["word", "start"])


def _refine_periods(
    mentions: DataFrame, crossings: DataFrame, period_micros: int
) -> DataFrame:
    """Narrow each threshold crossing to the sub-period of length ``period_micros`` in which it occurs."""
    periods = mentions.groupBy(
        "word", "start", _period_start(period_micros).alias("at")
    ).agg(F.sum("count").alias("within"))
    cumsum = F.sum("within").over(
        Window.partitionBy("word", "start", "threshold").orderBy("at")
    )
    joined = crossings.join(periods, ["word", "start"]).withColumn(
        "before", col("before") + cumsum - col("within")
    )
    return _filter_threshold_crossings(joined.withColumn("start", col("at")))


def _filter_threshold_crossings(periods: DataFrame) -> DataFrame:
    crosses_threshold = col("threshold").between(
        col("before") + 1, col("before") + col("within")
    )
    return periods.filter(crosses_threshold).select(
        "word", "threshold", "start", "before"
    )


def _period_start(period_micros: int) -> Column:
    return floor_to(unix_micros("received_at"), period_micros)
