"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wordtide.sources.files import Folder, read_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is shared by all executors and deleted when the application exits."""
    folder = Folder(
        spark, f"{get_checkpoint_folder(spark)}/wordtide-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed while ``rows`` is written, without a second pass.

    Do not shuffle afterwards: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        observation,
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, schema=rows.schema)


class WorkingTable:
    """A scratch table for iterative algorithms that keeps only the latest iteration's rows."""

    def __init__(self, spark: SparkSession):
        self._path = f"{create_scratch_folder(spark, 'table')}/rows"

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. No plan, including ``rows``, may still read the old contents."""
        rows.write.parquet(self._path, mode="overwrite")
        return read_parquet(rows.sparkSession, self._path, schema=rows.schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table so it can be reused without recomputation."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result along with the named aggregate metrics."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def cached(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions on a lost executor are recomputed.

    Use ``on_disk`` for data that grows with the input, so it does not compete with tasks for memory.
    """
    rows.persist(
        StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield rows
    finally:
        rows.unpersist()
