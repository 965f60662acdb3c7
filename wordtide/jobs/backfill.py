"""Backfill daily results from archived deliveries."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from wordtide.functions.text import TARGET_WORDS
from wordtide.jobs.word_count import result_table
from wordtide.operators.counting import count_words
from wordtide.sources.json_lines import (
    delivery_dates,
    parse_descriptions,
    read_daily_lines,
)

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    mode: str = "all",
    targets: Sequence[str] = TARGET_WORDS,
    until: date | None = None,
    days_per_job: int = 14,
) -> list[date]:
    """Publish the missing ``mode`` results for delivery dates through ``until`` and return those dates.

    Each Spark job processes ``days_per_job`` days, so low-volume days do not leave the cluster idle and an
    interruption loses at most one batch. A day with no words gets an empty result.
    """
    lines = read_daily_lines(spark, input_dir)
    results = result_table(spark, output_dir, mode)
    published_days = set(results.dates())
    pending_days = [
        day
        for day in delivery_dates(spark, input_dir)
        if day not in published_days and day <= (until or date.max)
    ]

    for start in range(0, len(pending_days), days_per_job):
        batch_days = pending_days[start : start + days_per_job]
        records = parse_descriptions(
            lines.filter(col("delivery_date").isin(*batch_days))
        )
        run_date = col("delivery_date").alias("run_date")
        counts = count_words(
            records, by=[run_date], targets=targets if mode == "targets" else None
        )
        # Rebalance to write one file per small date partition and split large ones across tasks.
        results.publish(counts.hint("rebalance", "run_date"), batch_days)
        log.info("Backfilled %s to %s", batch_days[0], batch_days[-1])
    return pending_days
