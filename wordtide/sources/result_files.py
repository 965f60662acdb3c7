"""Read output folders into one DataFrame, for the checks in ``operators.stored`` and for the migration."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from wordtide.sources.dated import SUCCESS_MARKER
from wordtide.sources.files import Folder, decode_path, read_parquet

# Pattern for the daily job's part files, and templates for their published and unpublished date-stamped names.
_DATED_PART_PATTERN = (
    r"^(word_count(?:_all)?)/run_date=([0-9]{4})-([0-9]{2})-([0-9]{2})/([^/]+)$"
)
_PUBLISHED_NAME_TEMPLATE = "$1_$2$3$4.parquet"
_TEMP_NAME_TEMPLATE = "temp_$1_$2$3$4/$5"


def read_result_files(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Read all files under each dataset's folder as ``dataset_id``, ``file_name``, ``word`` and ``count``.

    ``file_name`` is relative to the folder. The part files of a published result share one name, such
    as ``word_count_all_20250106.parquet``, so single-file and published results are handled the same way.
    Partitions that were written but never published are named like the temp files of an interrupted run.
    """
    by_depth = defaultdict(dict)
    for dataset_id, path in folders.items():
        folder = Folder(spark, path)
        by_depth[len(folder.names())][dataset_id] = folder
    return reduce(
        DataFrame.unionByName,
        [_read_folders(spark, depth, group) for depth, group in by_depth.items()],
    )


def _read_folders(
    spark: SparkSession, depth: int, folders: Mapping[int, Folder]
) -> DataFrame:
    """Read folders whose paths all have ``depth`` components in a single scan."""
    roots = {"/".join(folder.names()): folder for folder in folders.values()}
    datasets = {
        "dataset_id": list(folders),
        "root": ["/".join(folder.names()) for folder in folders.values()],
    }
    markers = [
        f"{root}/{marker}"
        for root in roots
        for marker in roots[root].matches(f"*/run_date=*/{SUCCESS_MARKER}")
    ]
    markers = spark.createDataFrame(pa.table({"mark": pa.array(markers, pa.string())}))

    paths = [folder.path for folder in roots.values()]
    df = read_parquet(
        spark, *paths, schema="word string, count bigint", recursiveFileLookup=True
    )
    df = df.withColumn(
        "path", decode_path(regexp_replace("_metadata.file_path", "/+", "/"))
    )
    df = df.join(
        spark.createDataFrame(pa.table(datasets)),
        substring_index("path", "/", depth) == col("root"),
    )
    expected_marker = concat(
        substring_index("path", "/", depth + 2), lit(f"/{SUCCESS_MARKER}")
    )
    df = df.join(markers, expected_marker == col("mark"), "left")

    name_template = when(col("mark").isNull(), _TEMP_NAME_TEMPLATE).otherwise(
        _PUBLISHED_NAME_TEMPLATE
    )
    file_name = regexp_replace(
        substr("path", length("root") + 2), lit(_DATED_PART_PATTERN), name_template
    )
    return df.select("dataset_id", file_name.alias("file_name"), "word", "count")
