"""Read and parse news records from JSON Lines files.

Files are read as text and parsed with column expressions, so malformed lines are kept with their raw text.
Daily deliveries are partitioned by date: ``<folder>/delivery_date=YYYY-MM-DD/<any name>``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from wordtide.functions.json import (
    is_blank,
    infer_json_type,
    extract_object,
    parse_skeleton,
    parse_line,
)
from wordtide.sources.files import Folder, decode_path, glob_escape
from wordtide.sources.tables import max_batch_bytes

_LINE_SCHEMA = "raw_line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or folder tree into a ``raw_line`` column. Raises if the path does not exist."""
    return spark.read.schema(_LINE_SCHEMA).text(str(path), recursiveFileLookup=True)


def read_daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each delivered ``raw_line`` with its ``file_name``. Filters on ``delivery_date`` prune partitions."""
    lines_df = spark.read.schema(_LINE_SCHEMA).text(glob_escape(str(folder)))
    # Spark only discovers the partition column once at least one partition contains a file.
    no_deliveries = "delivery_date" not in lines_df.columns and lines_df.isEmpty()
    return _with_file_metadata(
        lines_df, lit(None) if no_deliveries else col("delivery_date")
    )


def delivery_dates(spark: SparkSession, folder: str) -> list[date]:
    """Return the dates of all delivery partitions in ascending order."""
    partitions = Folder(spark, folder).matches("delivery_date=*")
    return sorted(date.fromisoformat(name.partition("=")[2]) for name in partitions)


def stream_daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the daily deliveries as ``delivery_date``, ``file_name`` and ``raw_line``."""
    reader = spark.readStream.schema(_LINE_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    # Extract the date from the file path so the stream can start before the first partition exists.
    delivery_date = regexp_extract("_metadata.file_path", "/delivery_date=([^/]+)/", 1)
    return _with_file_metadata(
        reader.text(str(folder), recursiveFileLookup=True), delivery_date
    )


def _with_file_metadata(df: DataFrame, delivery_date: Column) -> DataFrame:
    file_name = decode_path("_metadata.file_name")
    return df.select(
        delivery_date.cast("date").alias("delivery_date"),
        file_name.alias("file_name"),
        "raw_line",
    )


def with_parsed_record(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Add a ``record`` struct with ``fields`` as strings, or null if the line is not a valid JSON object."""
    parsed_df = lines_df.withColumn("record", parse_line(col("raw_line"), list(fields)))
    return parsed_df.withColumn(
        "record", extract_object(col("record"), col("raw_line"), list(fields))
    )


def parse_descriptions(lines_df: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``description`` and a ``malformed`` flag, dropping blank lines."""
    records_df = with_parsed_record(
        lines_df.filter(~is_blank(col("raw_line"))), "description"
    )
    return records_df.withColumns(
        {"description": col("record.description"), "malformed": col("record").isNull()}
    ).drop("raw_line", "record")


def parse_typed_records(lines_df: DataFrame) -> DataFrame:
    """Add the parsed ``title``, ``description`` and ``label`` columns to every line.

    Also adds three validation flags: ``malformed`` (not a valid JSON object), ``bad_label`` (the label
    is not a 64-bit integer) and ``not_text`` (the description is not a JSON string).
    """
    is_valid = col("record").isNotNull()
    records_df = with_parsed_record(
        lines_df, "title", "description", "label"
    ).withColumn(
        "outline",
        when(
            is_valid,
            parse_skeleton(col("raw_line"), "description string, label string"),
        ),
    )
    label = when(
        infer_json_type(col("outline.label")) == "bigint",
        col("record.label").try_cast("long"),
    )
    return records_df.select(
        *lines_df.columns,
        "record.title",
        "record.description",
        label.alias("label"),
        (~is_valid).alias("malformed"),
        (col("record.label").isNotNull() & label.isNull()).alias("bad_label"),
        coalesce(col("outline.description") != "", lit(False)).alias("not_text"),
    )
