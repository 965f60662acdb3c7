"""Cumulative word totals, updated incrementally by batch."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from wordtide.functions.dates import month_start, utc_date
from wordtide.operators.stored import all_words_counts
from wordtide.operators.tokens import word_rows
from wordtide.sources.keyed import KeyedTable


class RunningTotals:
    """Each word's cumulative ``count``, with the ``first_date`` and ``last_date`` it was seen.

    Merges are idempotent by batch name: a replayed batch is skipped without recomputation. If a merge
    is interrupted, the previous totals remain readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "word string, count bigint, first_date date, last_date date",
            ["word"],
        )

    def start_from(self, stored_results: DataFrame) -> None:
        """Bootstrap the totals from the stored all-words results. Subsequent calls are no-ops."""
        counts = all_words_counts(stored_results)
        self._merge(
            counts.withColumns(
                {"first_date": col("run_date"), "last_date": col("run_date")}
            ),
            "stored",
        )

    def merge(self, articles: DataFrame, batch: str) -> None:
        """Add the word counts of a batch of articles, using the UTC date of ``received_at``."""
        received_date = utc_date("received_at")
        dated = articles.withColumns(
            {"first_date": received_date, "last_date": received_date, "count": lit(1)}
        )
        self._merge(
            word_rows(dated, keep=["count", "first_date", "last_date"]),
            f"articles-{batch}",
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _merge(self, new_counts: DataFrame, batch: str) -> None:
        current = self.read()
        merged = current.unionByName(new_counts.select(*current.columns)).groupBy(
            "word"
        )
        self._table.replace(
            merged.agg(
                F.sum("count").alias("count"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            ),
            batch,
        )


def monthly_batches(articles: DataFrame) -> dict[str, DataFrame]:
    """Split articles into batches by UTC month received, oldest first, with keys such as ``2025-01``.

    Each batch is a simple range filter on ``received_at``, so its scan skips the files of other months.
    """

    def month_start_utc(day: date) -> datetime:
        return datetime(day.year, day.month, 1, tzinfo=timezone.utc)

    received = col("received_at")
    months = articles.agg(collect_set(month_start(utc_date(received)))).first()[0]
    return {
        f"{month:%Y-%m}": articles.filter(
            (received >= month_start_utc(month))
            & (received < month_start_utc(month + timedelta(31)))
        )
        for month in sorted(months)
    }
