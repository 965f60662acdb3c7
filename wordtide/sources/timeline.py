"""Store past micro-batches so that later batches can query them by event time."""

import uuid
from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from wordtide.sources.files import Folder, read_parquet
from wordtide.sources.scratch import observe_metrics


class Timeline:
    """A Parquet table partitioned by micro-batch that can be read from a given timestamp onwards.

    Each batch's maximum timestamp is encoded in the path of an empty marker file, so a lookback lists and
    reads only the batches that overlap its time range, however long the stream has been running.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch bigint, attempt string"
        self._time_column = time_column

    def add(self, df: DataFrame, batch_id: int) -> int | None:
        """Write a batch and return its minimum timestamp in microseconds, or None if it is empty.

        A retried batch contains the same rows, so readers can use any completed attempt.
        """
        event_micros = unix_micros(self._time_column)
        attempt_id = uuid.uuid4().hex[:8]
        df, observation = observe_metrics(
            df, earliest=F.min(event_micros), latest=F.max(event_micros)
        )
        df.write.parquet(self._path_of(batch_id, attempt_id))
        bounds = observation.get
        if bounds["latest"] is not None:
            self._folder.touch(
                f"_latest/{_to_sortable_path(bounds['latest'])}.{batch_id}.{attempt_id}"
            )
        return bounds["earliest"]

    def since(self, micros: int) -> DataFrame:
        """Read the rows at or after ``micros`` with their ``batch`` id. At least one such row must exist."""
        markers = (
            name.partition("/")[2].split(".")
            for name in self._notes("_latest", depth=4)
        )
        matching_markers = takewhile(
            lambda marker: marker[0] >= _to_sortable_path(micros), markers
        )
        paths = {
            batch_id: self._path_of(batch_id, attempt_id)
            for _, batch_id, attempt_id in matching_markers
        }
        df = read_parquet(
            self._spark,
            *paths.values(),
            schema=self._schema,
            basePath=self._folder.path,
        )
        return df.filter(col(self._time_column) >= timestamp_micros(lit(micros))).drop(
            "attempt"
        )

    def _notes(self, folder: str, depth: int) -> Iterator[str]:
        """Yield the marker paths under ``folder``, newest first, listing subfolders lazily."""
        for name in self._folder.matches(f"{folder}/[0-9]*"):
            yield from self._notes(name, depth - 1) if depth > 1 else [name]

    def _path_of(self, batch_id: int | str, attempt_id: str) -> str:
        return f"{self._folder.path}/batch={batch_id}/attempt={attempt_id}"


def _to_sortable_path(micros: int) -> str:
    """Encode a timestamp as a sortable path, with folder levels spanning about four months, a day and 15 minutes."""
    digits = f"{micros + 2**63:020d}"
    return f"{digits[:7]}/{digits[7:9]}/{digits[9:11]}/{digits[11:]}"
