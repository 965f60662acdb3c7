"""Skew-safe joins for data where one word, source or label accounts for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    sequence,
    xxhash64,
)

from wordtide import settings
from wordtide.functions.hashes import hash_bucket
from wordtide.functions.numbers import total
from wordtide.sources.files import Folder
from wordtide.sources.scratch import observe_metrics, create_scratch_folder, write_table

MAX_HOT_KEYS = 100_000
MAX_BROADCAST_ROWS = 500_000
SHARD = "_shard"

# Shards are hash-partitioned across tasks, so each must be much smaller than a task's input to balance the load.
_SHARDS_PER_TASK = 4

# Maximum number of entries in a broadcast table of hash buckets. More keys only cause more collisions.
MAX_SLOT_ENTRIES = 1 << 22


class Lookup:
    """A lookup table with one row per key, prepared for joining to a much larger, skewed table.

    ``matches`` names the column that holds each key's row count in the larger table. The lookup table
    is materialized once and broadcast if it is small enough. Otherwise a shuffle join is used, and hot
    keys are salted into shards. A hot key must account for more than ``1 / MAX_HOT_KEYS`` of all rows,
    so the broadcast list of hot key hashes has fewer than ``MAX_HOT_KEYS`` entries.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], matches: str):
        spark = table.sparkSession
        path = f"{create_scratch_folder(spark, 'lookup')}/rows"
        self.keys = list(keys)
        table, observation = observe_metrics(
            table, size=count("*"), most=F.max(matches), matches=total(matches)
        )
        self.table = write_table(table, path)
        metrics = observation.get
        self.size: int = metrics["size"]
        self.matches: int = metrics["matches"]
        self._matches = matches
        self._bytes = Folder(spark, path).size()
        self._small = (
            self.size <= MAX_BROADCAST_ROWS
            and self._bytes <= settings.broadcast_bytes(spark)
        )

        balanced_shard_rows = self.matches / (
            _SHARDS_PER_TASK * settings.shuffle_partitions(spark)
        )
        rows_per_shard = max(
            min(settings.rows_per_task(spark), balanced_shard_rows),
            self.matches / MAX_HOT_KEYS,
            1,
        )
        self._hot = None
        if (metrics["most"] or 0) > rows_per_shard:
            hot_keys = self.table.filter(col(matches) > rows_per_shard).groupBy(
                xxhash64(*keys).alias("_hot_key")
            )
            self._hot = hot_keys.agg(
                ceil(F.sum(matches) / rows_per_shard).alias("_shards")
            )

    @property
    def shard_keys(self) -> list[str]:
        """The join keys for the outputs of ``split`` and ``replicate``."""
        return self.keys if self._hot is None else [*self.keys, SHARD]

    def split(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Salt the large side, assigning each row to one of its key's shards by hashing ``spread_by``."""
        return (
            rows
            if self._hot is None
            else _salt_hot_keys(rows, self.keys, self._hot, spread_by)
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of the small side to all of its key's shards."""
        return (
            rows
            if self._hot is None
            else _replicate_hot_keys(rows, self.keys, self._hot)
        )

    def join(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Inner-join ``rows`` to the lookup table using null-safe key equality.

        ``spread_by`` is hashed to salt hot keys, so it should vary among rows with the same key.
        """
        if self._small:
            keys, table = self.keys, broadcast(self.table)
        else:
            keys = self.shard_keys
            table = self.replicate(self.table)
            rows = self.split(rows, spread_by)
        return _null_safe_join(rows, table, keys).drop(SHARD)

    def join_stored(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Like ``join``, but optimized for ``rows`` that are cheap to scan twice.

        If the table is too large to broadcast, try to broadcast its most frequent keys and shuffle only the rest.
        """
        frequent = None if self._small else self._commonest()
        if frequent is None or not frequent._small:
            return self.join(rows, spread_by)
        remaining_rows = _null_safe_join(
            rows, broadcast(frequent.table.select(*self.keys)), self.keys, "left_anti"
        )
        return frequent.join(rows, spread_by).unionByName(
            self.join(remaining_rows, spread_by)
        )

    def _commonest(self) -> "Lookup | None":
        """Return a lookup of the most frequent keys that fit in half the broadcast limit.

        Returns None if those keys match fewer than half of all rows.
        """
        broadcast_capacity = (
            self.size
            * settings.broadcast_bytes(self.table.sparkSession)
            // max(self._bytes, 1)
        )
        key_budget = min(MAX_BROADCAST_ROWS, broadcast_capacity) // 2
        if not key_budget:
            return None
        frequency_bucket = floor(log2(self._matches))
        histogram = (
            self.table.groupBy(frequency_bucket)
            .agg(count("*"), F.sum(self._matches))
            .toDF("level", "keys", "matches")
        )
        min_bucket, matched_rows = None, 0
        for bucket, num_keys, num_matches in sorted(
            histogram.dropna().collect(), reverse=True
        ):
            if num_keys > key_budget:
                break
            min_bucket = bucket
            key_budget = key_budget - num_keys
            matched_rows = matched_rows + num_matches
        if min_bucket is None or 2 * matched_rows < self.matches:
            return None
        return Lookup(
            self.table.filter(frequency_bucket >= min_bucket), self.keys, self._matches
        )


def split_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    fan_out: int = 1,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with about ``fan_out`` rows per key.

    Hot keys are salted as in ``Lookup``, but nothing is materialized, so this can run in every streaming
    micro-batch. ``rows`` is scanned twice.
    """
    rows_per_shard = max(1, settings.rows_per_task(rows.sparkSession) // fan_out)
    shard_counts = rows.groupBy(xxhash64(*keys).alias("_hot_key")).agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    hot_keys = (
        shard_counts.filter(col("_shards") > 1)
        .orderBy(desc("_shards"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    return (
        _salt_hot_keys(rows, keys, hot_keys, spread_by)
        .join(_replicate_hot_keys(table, keys, hot_keys), [*keys, SHARD])
        .drop(SHARD)
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: Column | str, **totals: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without shuffling a group into one task.

    ``rows`` is scanned twice, so it should be materialized.
    """
    aggregates = [expr.alias(name) for name, expr in totals.items()]
    group_totals = rows.groupBy(*keys).agg(count("*").alias("_matches"), *aggregates)
    return (
        Lookup(group_totals, keys, "_matches")
        .join_stored(rows, spread_by)
        .drop("_matches")
    )


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Left-join ``rows``, whose keys may be skewed, to a ``table`` with one row per key.

    ``rows`` is scanned twice, so it should be materialized.
    """
    lookup_table = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_matches"))
        .join(table, list(keys), "left")
    )
    return (
        Lookup(lookup_table, keys, "_matches")
        .join_stored(rows, spread_by)
        .drop("_matches")
    )


def prefilter_by_keys(
    rows: DataFrame, key_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most ``rows`` whose key is not in ``key_table``, without shuffling them. Matching rows are always kept.

    Like a Bloom filter, this compares hash buckets, so the broadcast size is bounded for any number of keys.
    """
    bucket = hash_bucket(*keys, slots=MAX_SLOT_ENTRIES)
    occupied_buckets = key_table.select(bucket.alias("_slot")).distinct()
    return rows.join(broadcast(occupied_buckets), bucket == col("_slot"), "left_semi")


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame, spread_by: Column | str
) -> DataFrame:
    return _with_shard(
        rows,
        keys,
        hot_keys,
        lambda num_shards: hash_bucket(spread_by, slots=num_shards),
    )


def _replicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return _with_shard(
        rows,
        keys,
        hot_keys,
        lambda num_shards: explode(sequence(lit(0), num_shards - 1)),
    )


def _with_shard(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    shard_fn: Callable[[Column], Column],
) -> DataFrame:
    joined = rows.join(broadcast(hot_keys), xxhash64(*keys) == col("_hot_key"), "left")
    return joined.withColumn(SHARD, shard_fn(coalesce("_shards", lit(1)))).drop(
        "_hot_key", "_shards"
    )
