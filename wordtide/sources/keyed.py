"""Keyed tables with batch upserts, backed by plain Parquet."""

import uuid
from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, max_by, struct
from pyspark.sql.types import StructType

from wordtide.sources.files import Folder, validate_batch_name, read_parquet
from wordtide.sources.frames import empty_table

# After this many delta commits, the next upsert compacts the changed partitions to keep reads cheap.
MAX_PENDING_CHANGES = 16

_KEPT = "_kept"


class KeyedTable:
    """A table with one row per key, updated in named batches that are each applied exactly once.

    Each batch writes to its own folder and is committed by an empty marker file of the same name
    under ``_commits``. Nothing is overwritten, so committed rows stay readable if a write is interrupted.
    Concurrent writers are not supported.

    ``ranged_by`` is an integer expression over the keys that assigns rows to range partitions. Most batches
    write only a delta. Periodic compaction starts a new generation: it rewrites the changed partitions
    and records the paths of the others in a manifest. Only the latest generation is ever listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        ranged_by: Column | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._ranged_by = ranged_by
        self._generation = 0

    def has(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        is_live = validate_batch_name(batch) in map(
            _parse_batch_name, self._live_commits()
        )
        return is_live or self._folder.exists(f"_batches/{batch}")

    def replace(self, rows: DataFrame, batch: str) -> None:
        """Replace the table's contents with ``rows``. No-op if the batch is already committed."""
        if not self.has(batch):
            self._commit(rows, "all", batch)

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Upsert ``rows``, which must have unique keys. No-op if the batch is already committed."""
        if self.has(batch):
            return
        commits = self._live_commits()
        if len(commits) <= MAX_PENDING_CHANGES:
            self._commit(rows, "changes" if commits else "all", batch)
        else:
            unchanged, stale, deltas = self._parts(
                [self._write(rows, "changes", batch), *commits]
            )
            self._commit(self._combine(stale, deltas), "all", batch, unchanged)

    def read(self, ranges: Container[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``ranges``. Later batches do not affect the plan."""
        unchanged, stale, deltas = (
            [
                part
                for part in partitions
                if ranges is None or _parse_range_id(part) in ranges
            ]
            for partitions in self._parts(self._live_commits())
        )
        unchanged_df = self._scan(unchanged).drop("commit")
        return (
            unchanged_df.unionByName(self._combine(stale, deltas))
            if deltas
            else unchanged_df
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the range partitions that the keys of ``rows`` belong to."""
        if self._ranged_by is None or not self._live_commits():
            return self.read()
        return self.read(set(rows.agg(collect_set(self._ranged_by)).first()[0]))

    def superseded_folders(self) -> list[str]:
        """List the folders that ``read`` no longer needs, for the caller's retention policy to remove."""
        commits = self._live_commits()
        oldest_live = f"commit={commits[-1]}" if commits else ""
        unchanged = set(self._parts(commits)[0])
        partitions = self._folder.matches("commit=*/range=*")
        return [
            f"{self._folder.path}/{part}"
            for part in partitions
            if part < oldest_live and part not in unchanged
        ]

    def _live_commits(self) -> list[str]:
        """List the latest generation's commits, newest first, using exponential search from the cached generation."""
        step = 1
        while step:
            if self._folder.exists(f"_commits/{self._generation + step}"):
                self._generation, step = self._generation + step, 2 * step
            else:
                step //= 2
        markers = list(self._folder.matches(f"_commits/{self._generation}/[0-9]*"))
        if self._generation and not markers:
            # An interrupted commit created the new generation's folder but not its first marker.
            self._generation -= 1
            markers = self._folder.matches(f"_commits/{self._generation}/[0-9]*")
        return [marker.rpartition("/")[2] for marker in markers]

    def _parts(self, commits: list[str]) -> tuple[list[str], list[str], list[str]]:
        """Return the folders of unchanged base partitions, stale base partitions and deltas."""
        if not commits:
            return [], [], []
        *delta_commits, base = commits
        deltas = [
            part
            for commit in delta_commits
            for part in self._folder.matches(f"commit={commit}/range=*")
        ]
        parts = [
            *self._folder.matches(f"commit={base}/range=*"),
            *self._folder.read(f"commit={base}/{_KEPT}").split(),
        ]
        changed_ranges = set(map(_parse_range_id, deltas))
        unchanged = [
            part for part in parts if _parse_range_id(part) not in changed_ranges
        ]
        return (
            unchanged,
            [part for part in parts if _parse_range_id(part) in changed_ranges],
            deltas,
        )

    def _write(self, rows: DataFrame, kind: str, batch: str) -> str:
        commits = self._live_commits()
        version = int(commits[0].partition(".")[0]) + 1 if commits else 0
        commit = f"{version:010d}.{kind}.{uuid.uuid4().hex[:8]}.{batch}"
        rows = rows.select(*self._schema.names)
        if self._ranged_by is None:
            rows.write.parquet(f"{self._folder.path}/commit={commit}/range=0")
        else:
            rows = rows.withColumn("range", self._ranged_by).hint("rebalance", "range")
            rows.write.partitionBy("range").parquet(
                f"{self._folder.path}/commit={commit}"
            )
        return commit

    def _commit(
        self, rows: DataFrame, kind: str, batch: str, unchanged: Sequence[str] = ()
    ) -> None:
        commit = self._write(rows, kind, batch)
        previous_commits = self._live_commits()
        if kind == "all":
            self._folder.touch(f"commit={commit}/{_KEPT}", "\n".join(unchanged))
            for previous_commit in previous_commits:
                self._folder.touch(f"_batches/{_parse_batch_name(previous_commit)}")
        self._folder.touch(
            f"_commits/{self._generation + (kind == 'all' and bool(previous_commits))}/{commit}"
        )

    def _scan(self, partitions: list[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add("commit", "string")
        if not partitions:
            return empty_table(self._spark, schema)
        paths = [f"{self._folder.path}/{part}" for part in partitions]
        return read_parquet(
            self._spark, *paths, schema=schema, basePath=self._folder.path
        ).drop("range")

    def _combine(self, stale: list[str], deltas: list[str]) -> DataFrame:
        """Merge deltas into their base partitions, keeping the latest row for each key."""
        base_df = self._scan(stale).drop("commit")
        delta_df = self._scan(deltas)
        latest_df = delta_df.groupBy(*self._keys).agg(
            max_by(struct(*base_df.columns), "commit").alias("row")
        )
        return latest_df.select("row.*").unionByName(
            base_df.join(delta_df.select(*self._keys), self._keys, "left_anti")
        )


def _parse_batch_name(commit: str) -> str:
    return commit.rpartition(".")[2]


def _parse_range_id(part: str) -> int:
    return int(part.rpartition("=")[2])
