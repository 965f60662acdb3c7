"""File operations built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode
from pyspark.sql.types import StructType


def glob_escape(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def validate_batch_name(batch: str) -> str:
    """Return the batch name, raising ``ValueError`` if it is not safe to use as a file name."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch):
        raise ValueError(
            f"A batch name consists of letters, digits, '_' and '-', not {batch!r}"
        )
    return batch


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read Parquet from literal paths. Spark treats paths literally on write but as globs on read."""
    return spark.read.load(
        [glob_escape(str(path)) for path in paths], "parquet", schema, **options
    )


def decode_path(path: Column | str) -> Column:
    """Decode a percent-encoded file name or path from a scan's ``_metadata`` column."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry within it, exists."""
        return self._fs.exists(self._hadoop_path(f"{self.path}/{name}"))

    def matches(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths that match a glob pattern, in descending name order."""
        depth = pattern.count("/") + 1
        statuses = (
            self._fs.globStatus(
                self._hadoop_path(f"{glob_escape(self.path)}/{pattern}")
            )
            or []
        )
        for index in reversed(range(len(statuses))):
            yield "/".join(statuses[index].getPath().toString().split("/")[-depth:])

    def names(self) -> list[str]:
        """Return the components of the fully qualified path, including the scheme and host."""
        return [
            part
            for part in self._fs.makeQualified(self._root).toString().split("/")
            if part
        ]

    def touch(self, name: str, text: str = "") -> None:
        """Create or overwrite a small file. Creating an empty file is atomic on every file system."""
        with closing(
            self._fs.create(self._hadoop_path(f"{self.path}/{name}"), True)
        ) as stream:
            stream.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._hadoop_path(f"{self.path}/{name}"))) as stream:
            return stream.readAllBytes().decode()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
