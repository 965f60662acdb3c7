"""Read Parquet tables stored at ``<data_dir>/<name>.parquet`` as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wordtide.sources.files import glob_escape, read_parquet

# The schema of any table not listed here is inferred from its files.
SCHEMAS = {
    "news_lines": "line_id bigint, delivery_date date, file_name string, raw_line string",
    "news_articles": (
        "article_id bigint, source_id bigint, published_at timestamp, received_at timestamp, "
        "label bigint, title string, description string"
    ),
    "article_revisions": (
        "revision_id bigint, article_id bigint, revised_at timestamp, change_kind string, "
        "label bigint, title string, description string"
    ),
    "watch_terms": "list_id bigint, term string",
    "news_sources": "source_id bigint, source_name string, area string",
    "stop_words": "word string",
}

# Micro-batch input limit per core. Backlogs are processed incrementally, so a restart does not lose progress.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, without transformations."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schema=SCHEMAS.get(name))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size in bytes for one micro-batch of a file stream."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and new files. Raises if the table does not exist."""
    # The file source requires a folder or a glob. Using a glob also supports single-file tables.
    pattern = f"{glob_escape(str(data_dir))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    return reader.option("maxBytesPerTrigger", max_batch_bytes(spark)).parquet(pattern)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, unless it already uses more than half of them."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    leaves_cores_idle = num_splits <= num_cores / 2 or (
        num_splits <= 2 * num_cores and _has_large_row_groups(df)
    )
    return df.repartition(num_cores) if leaves_cores_idle else df


def _has_large_row_groups(df: DataFrame) -> bool:
    """Estimate whether most splits are empty by checking the first. Reads one row and no columns.

    A Parquet row group is assigned to the split containing its midpoint, so the first split is empty
    if a row group is larger than two splits.
    """
    return df.select(spark_partition_id()).first() != (0,)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered articles, including duplicates from replays."""
    return repartition_small_scan(read_table(spark, data_dir, "news_articles"))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read articles, deduplicated by ``article_id``.

    Duplicates are dropped map-side, so even a heavily replayed article shuffles only one row per
    task. The result is partitioned by ``article_id``, which downstream per-article operations reuse.
    """
    return read_table(spark, data_dir, "news_articles").dropDuplicates(["article_id"])
