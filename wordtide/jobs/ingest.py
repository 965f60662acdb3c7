"""Load delivered JSON Lines files into tables. Malformed lines are preserved and never fail the load."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from wordtide.functions.json import is_blank
from wordtide.functions.text import has_words
from wordtide.operators.quality import ResultError
from wordtide.sources.dated import DatedTable
from wordtide.sources.files import read_parquet
from wordtide.sources.json_lines import (
    delivery_dates,
    read_daily_lines,
    parse_typed_records,
)

log = logging.getLogger(__name__)

_LOADED_SCHEMA = "title string, description string, label bigint, corrupt_line string"


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows written by ``validate_lines``, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def load_deliveries(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Load daily deliveries into a table of typed records partitioned by ``delivery_date``, and read it back.

    ``corrupt_line`` stores the raw text of any line that is not a JSON object or has a non-integer
    label. Reloading a date overwrites its partition.
    """
    lines = read_daily_lines(spark, input_dir).filter(~is_blank(col("raw_line")))
    corrupt_line = when(col("malformed") | col("bad_label"), col("raw_line"))
    table = DatedTable(spark, table_dir, _LOADED_SCHEMA, "delivery_date")
    table.publish(
        parse_typed_records(lines).withColumn("corrupt_line", corrupt_line),
        delivery_dates(spark, input_dir),
    )
    return table.read()


def validate_lines(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Accept lines with countable words and quarantine the rest with a ``reason``.

    Writes to ``output_dir``, which must not already exist, in a single pass: typed records go to
    ``verdict=accepted`` and raw lines to ``verdict=quarantined``. Both retain the other columns of ``lines``.
    """
    reason = (
        when(is_blank(col("raw_line")), "blank")
        .when(col("malformed"), "malformed")
        .when(col("description").isNull(), "no_description")
        .when(col("not_text"), "not_text")
        .when(~has_words("description"), "no_words")
    )
    metadata_cols = [name for name in lines.columns if name != "raw_line"]
    record_cols = ["title", "description", "label"]
    is_valid = col("reason").isNull()
    validated = parse_typed_records(lines).withColumn("reason", reason)
    output_rows = validated.select(
        *metadata_cols,
        *[when(is_valid, col(name)).alias(name) for name in record_cols],
        when(~is_valid, col("raw_line")).alias("raw_line"),
        "reason",
        when(is_valid, "accepted").otherwise("quarantined").alias("verdict"),
    )
    output_rows.write.partitionBy("verdict").parquet(str(output_dir))

    written_rows = read_parquet(
        lines.sparkSession, output_dir, schema=output_rows.schema
    )
    is_accepted = col("verdict") == "accepted"
    accepted_count, quarantined_count = written_rows.agg(
        count_if(is_accepted), count_if(~is_accepted)
    ).first()
    input_count = lines.count()
    if accepted_count + quarantined_count != input_count:
        raise ResultError(
            f"{accepted_count} accepted and {quarantined_count} quarantined lines do not add up to {input_count}"
        )
    log.info("Accepted %d and quarantined %d lines", accepted_count, quarantined_count)
    return ValidationResult(
        written_rows.filter(is_accepted).select(*metadata_cols, *record_cols),
        written_rows.filter(~is_accepted).select(*metadata_cols, "raw_line", "reason"),
    )
