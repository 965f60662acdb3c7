"""Ranks and running totals that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from wordtide.sources.scratch import materialize


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group with their 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so even the largest group shuffles at most
    ``size`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= size)


def global_top_k(rows: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Return the top ``size`` rows with their 1-based ``rank``; the limit is applied before the window."""
    return (
        rows.orderBy(*order)
        .limit(size)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[Column], **exprs: Column
) -> DataFrame:
    """Add the running sum of each expression over all rows; ``order`` must have no ties.

    Pass ``lit(1)`` to get row numbers. Rows are evenly range-partitioned and summed in parallel,
    and each partition is offset by the total of the preceding ones. The broadcast table of
    offsets has one row per shuffle partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )

    totals = partitioned.groupBy("_range").agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = struct(
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in exprs
        ]
    )
    offsets = totals.select("_range", offset.alias("_start"))

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col("_start")[name] + F.sum(expr).over(running_window)
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(sums)
        .drop("_range", "_start")
    )
