"""Tuning settings, read from the Spark session config so that ``--conf`` can set them per cluster."""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.wordtide.rowsPerTask"
BROADCAST_BYTES = "spark.wordtide.broadcastBytes"


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key or in-memory step."""
    return int(spark.conf.get(ROWS_PER_TASK, "2000000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes on disk."""
    return int(spark.conf.get(BROADCAST_BYTES, str(16 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for compute-heavy steps with few input rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task(spark)),
    )
