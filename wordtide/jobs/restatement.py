"""Daily word counts that are restated to include late-arriving articles."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.dates import utc_date
from wordtide.functions.numbers import total
from wordtide.operators.counting import COUNTS_SCHEMA, count_words
from wordtide.operators.trends import with_day
from wordtide.sources.dated import DatedTable
from wordtide.sources.day_log import DayLog
from wordtide.sources.files import Folder, validate_batch_name


def _is_late() -> Column:
    return utc_date("received_at") > col("day")


class DailyCounts:
    """A table of each word's current ``count`` and originally published ``first_count`` by UTC publication ``day``.

    On-time counts and the counts of each late batch are logged by day. Each day partition is rebuilt from
    its own logs, so every step is idempotent, can be retried after a failure and reads or writes no other day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatedTable(
            spark, path, "word string, first_count bigint, count bigint", "day"
        )
        self._on_time = DayLog(spark, f"{path}/_logs/on_time", COUNTS_SCHEMA)
        self._late = DayLog(spark, f"{path}/_logs/late", COUNTS_SCHEMA)
        self._applied = Folder(spark, f"{path}/_logs/applied")

    def publish_on_time(self, articles: DataFrame) -> list[date]:
        """Publish counts for articles received by the end of their publication day and return the affected days.

        Republishing a day overwrites its on-time counts and preserves its restatements.
        """
        counts = count_words(with_day(articles).filter(~_is_late()), by=["day"])
        return self._rebuild(self._on_time.add(counts, "closing"))

    def restate(self, articles: DataFrame, batch: str) -> list[date]:
        """Merge a batch's late-arriving articles into the counts for their publication days and return those days.

        This is a no-op if a batch with the same name has already been applied.
        """
        if self._applied.exists(validate_batch_name(batch)):
            return []
        late_counts = count_words(with_day(articles).filter(_is_late()), by=["day"])
        days = self._rebuild(self._late.add(late_counts, batch))
        self._applied.touch(batch)
        return days

    def read(self) -> DataFrame:
        """Read the counts for all days."""
        return self._table.read()

    def restated(self) -> DataFrame:
        """Return the counts that have changed since they were first published."""
        return self.read().filter(col("count") > col("first_count"))

    def _rebuild(self, days: Collection[date]) -> list[date]:
        on_time_counts = self._on_time.read(days).withColumn(
            "first_count", col("count")
        )
        grouped = on_time_counts.unionByName(
            self._late.read(days), allowMissingColumns=True
        ).groupBy("day", "word")
        counts = grouped.agg(
            total("first_count").alias("first_count"), total("count").alias("count")
        )
        return self._table.publish(counts.hint("rebalance", "day"))
