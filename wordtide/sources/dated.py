"""Date-partitioned output tables with per-partition overwrite."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from wordtide.sources.files import Folder, read_parquet
from wordtide.sources.frames import empty_table
from wordtide.sources.scratch import observe_metrics

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class DatedTable:
    """A Parquet table partitioned by date: ``<path>/<date_column>=YYYY-MM-DD``.

    Spark writes new partitions to a staging directory and commits them once the whole job succeeds,
    so a failed rerun leaves the previous data in place. A partition is considered published once it
    contains a ``_SUCCESS`` marker. Any Parquet reader can read the table or a single partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str = "run_date"
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(f"{date_column} date, {schema}")
        self._date_column = date_column

    def path_of(self, day: date) -> str:
        """Return the partition path for a date."""
        return f"{self._folder.path}/{self._date_column}={day.isoformat()}"

    def dates(self) -> list[date]:
        """Return the published dates in ascending order, including those with empty partitions."""
        markers = self._folder.matches(f"{self._date_column}=*/{SUCCESS_MARKER}")
        return sorted(
            date.fromisoformat(marker.split("/")[0].partition("=")[2])
            for marker in markers
        )

    def publish(
        self,
        df: DataFrame,
        dates: Iterable[date] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> list[date]:
        """Overwrite the partition for every date in ``df`` or ``dates``, and return those dates.

        A listed date with no rows gets an empty partition, so a rerun leaves no stale data. ``verify`` is
        called on each partition as read back from storage; if it raises, that date is not marked published.
        """
        df, observation = observe_metrics(
            df.select(*self._schema.names), dates=collect_set(self._date_column)
        )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self._date_column).parquet(self._folder.path)

        non_empty_dates = set(observation.get["dates"])
        published_dates = sorted(non_empty_dates.union(dates))
        for day in published_dates:
            if day not in non_empty_dates:
                empty_df = empty_table(self._spark, self._schema).drop(
                    self._date_column
                )
                empty_df.write.mode("overwrite").option(
                    _SUCCESS_MARKER_CONF, "false"
                ).parquet(self.path_of(day))
            if verify:
                verify(read_parquet(self._spark, self.path_of(day)))
            self._folder.touch(
                f"{self._date_column}={day.isoformat()}/{SUCCESS_MARKER}"
            )
        return published_dates

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all published partitions, or only those for ``dates``, which must all be published."""
        published_dates = self.dates()
        requested_dates = published_dates if dates is None else sorted(set(dates))
        missing_dates = set(requested_dates).difference(published_dates)
        if missing_dates:
            raise FileNotFoundError(
                f"No published result at {self.path_of(min(missing_dates))}"
            )
        if not requested_dates:
            return empty_table(self._spark, self._schema)
        df = read_parquet(
            self._spark,
            *map(self.path_of, requested_dates),
            schema=self._schema,
            basePath=self._folder.path,
        )
        return df.select(*self._schema.names)
