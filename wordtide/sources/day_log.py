"""Rows from past batches, partitioned by day so that one day can be read without a full scan."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from wordtide.sources.files import Folder, validate_batch_name, read_parquet
from wordtide.sources.frames import empty_table
from wordtide.sources.scratch import observe_metrics


class DayLog:
    """A Parquet table partitioned by day and batch: ``<path>/day=YYYY-MM-DD/batch=<name>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, day date, batch string")

    def add(self, df: DataFrame, batch: str) -> list[date]:
        """Write a batch partitioned by ``day`` and return the days written. A retry overwrites its own partitions."""
        df = df.withColumn("batch", lit(validate_batch_name(batch))).select(
            *self._schema.names
        )
        df, observation = observe_metrics(
            df.hint("rebalance", "day"), days=collect_set("day")
        )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "batch").parquet(self._folder.path)
        return sorted(observation.get["days"])

    def read(self, days: Iterable[date], batch: str | None = None) -> DataFrame:
        """Read the partitions for the given days, optionally limited to one batch."""
        partitions = [
            f"day={day}/batch={batch}" if batch else f"day={day}" for day in days
        ]
        paths = [
            f"{self._folder.path}/{partition}"
            for partition in partitions
            if self._folder.exists(partition)
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return read_parquet(
            self._spark, *paths, schema=self._schema, basePath=self._folder.path
        )
