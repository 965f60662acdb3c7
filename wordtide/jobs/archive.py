"""Maintenance of date-stamped result files: validation, migration into one table and monthly compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull
from pyspark.sql.types import StructType

from wordtide.functions.text import TARGET_WORDS, is_normalized_word
from wordtide.operators.quality import require_count_schema
from wordtide.operators.stored import (
    missing_results,
    monthly_counts,
    reconcile_modes,
    result_months,
    target_presence,
    validate_files,
    with_run_metadata,
)
from wordtide.sources.dated import DatedTable
from wordtide.sources.files import Folder, read_parquet
from wordtide.sources.frames import empty_table

_MIGRATED_SCHEMA = (
    "dataset_id bigint, mode string, run_date date, word string, count bigint"
)
_QUARANTINE_SCHEMA = "dataset_id bigint, file_name string, word string, count bigint, reason string, copies bigint"
_MONTHLY_SCHEMA = "word string, count bigint, days bigint, peak_date date"


def validate_stored_results(
    stored_results: DataFrame, targets: Sequence[str] = TARGET_WORDS
) -> dict[str, DataFrame]:
    """Return the violations for each data quality check; all DataFrames are empty if the results are valid."""
    return {
        "invalid files": validate_files(stored_results).filter(~col("valid")),
        "missing results": missing_results(stored_results),
        "absent targets": target_presence(stored_results, targets).filter(
            ~col("present")
        ),
        "modes that disagree": reconcile_modes(stored_results, targets).filter(
            ~col("consistent")
        ),
    }


def migrate(stored_results: DataFrame, output_dir: str) -> DataFrame:
    """Migrate stored results into one table partitioned by ``mode`` and ``run_date``, and read it back.

    Invalid data is not repaired: rows from non-result files, unnormalized words and counts below 1 are
    quarantined with a reason. Source files are not modified. Each run appends only the rows missing from
    the counts and quarantine tables, so it can resume an interrupted run or add new datasets.
    """
    require_count_schema(stored_results)
    spark = stored_results.sparkSession
    reason = (
        when(col("run_date").isNull(), "not_a_result")
        .when(~is_normalized_word(col("word")), "bad_word")
        .when(zeroifnull("count") < 1, "bad_count")
    )
    validated = with_run_metadata(stored_results).withColumns(
        {"reason": reason, "count": col("count").cast("long")}
    )

    quarantine_keys = ["dataset_id", "file_name", "word", "count"]
    rejected = (
        validated.dropna(subset="reason")
        .groupBy(*quarantine_keys, "reason")
        .agg(count("*").alias("copies"))
    )
    _find_missing_rows(
        rejected, read_quarantine(spark, output_dir), quarantine_keys
    ).write.mode("append").parquet(f"{output_dir}/quarantine")

    count_keys = ["dataset_id", "mode", "run_date", "word"]
    counts = (
        validated.filter(col("reason").isNull())
        .groupBy(*count_keys)
        .agg(F.sum("count").alias("count"))
    )
    new_counts = _find_missing_rows(
        counts, read_migrated(spark, output_dir), count_keys
    ).hint("rebalance", "mode", "run_date")
    new_counts.write.mode("append").partitionBy("mode", "run_date").parquet(
        f"{output_dir}/counts"
    )
    return read_migrated(spark, output_dir)


def read_migrated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by ``migrate``; filters on ``mode`` or ``run_date`` use partition pruning."""
    return _read_if_exists(spark, f"{output_dir}/counts", _MIGRATED_SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows quarantined by ``migrate``, each with its ``reason`` and number of ``copies``."""
    return _read_if_exists(spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA)


def _read_if_exists(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return read_parquet(spark, path, schema=schema).select(*schema.names)


def _find_missing_rows(
    incoming: DataFrame, existing: DataFrame, join_keys: list[str]
) -> DataFrame:
    return incoming.join(
        existing,
        [incoming[key].eqNullSafe(existing[key]) for key in join_keys],
        "left_anti",
    )


def compact_months(stored_results: DataFrame, table_dir: str) -> DataFrame:
    """Publish monthly rollups of the stored all-words results and read back the full table.

    A rerun overwrites only the month partitions covered by its input.
    """
    table = DatedTable(stored_results.sparkSession, table_dir, _MONTHLY_SCHEMA, "month")
    table.publish(monthly_counts(stored_results), result_months(stored_results))
    return table.read()
