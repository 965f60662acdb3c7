"""Data quality checks for word count results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordtide.functions.text import TARGET_WORDS
from wordtide.sources.frames import word_table


class ResultError(Exception):
    """Raised when a result fails validation."""


def require_count_schema(counts: DataFrame) -> None:
    """Raise ``ResultError`` unless ``word`` is a string column and ``count`` is an int or long column."""
    types = dict(counts.dtypes)
    if types.get("word") != "string" or types.get("count") not in ("int", "bigint"):
        raise ResultError(
            f"Expected word string and count int or long, found {counts.schema.simpleString()}"
        )


def _select_target_counts(
    counts: DataFrame, targets: Sequence[str], output_col: str
) -> DataFrame:
    return counts.filter(col("word").isin(*targets)).select(
        "word", col("count").alias(output_col)
    )


def target_presence(
    counts: DataFrame, targets: Sequence[str] = TARGET_WORDS
) -> DataFrame:
    """Return one row per target, indicating whether it is ``present`` in the result."""
    joined = word_table(counts.sparkSession, targets).join(
        _select_target_counts(counts, targets, "count"), "word", "left"
    )
    return joined.select("word", col("count").isNotNull().alias("present"))


def reconcile(
    target_counts: DataFrame,
    all_counts: DataFrame,
    targets: Sequence[str] = TARGET_WORDS,
) -> DataFrame:
    """Return each target's count in both results (0 if missing) and whether the two are ``consistent``."""
    joined = (
        word_table(all_counts.sparkSession, targets)
        .join(
            _select_target_counts(target_counts, targets, "target_count"),
            "word",
            "left",
        )
        .join(_select_target_counts(all_counts, targets, "all_count"), "word", "left")
        .fillna(0)
    )
    return joined.withColumn("consistent", col("target_count") == col("all_count"))
