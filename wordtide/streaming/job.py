"""Shared streaming job infrastructure: triggers, checkpoints, state and an exactly-once output table."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordtide.sources.keyed import KeyedTable
from wordtide.sources.tables import read_table, stream_table

# Defaults for sessions that do not configure a state store. State grows with the vocabulary or the
# number of article ids, so use RocksDB with changelog checkpointing to upload only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """Base class for streaming jobs that store their output table and checkpoints under ``folder``.

    Each micro-batch is committed under its batch id. If Spark replays a batch after a restart, the
    table ignores it, so no input is lost or counted twice.

    None of the jobs sets a watermark: their results must not depend on how late a row arrives.
    """

    schema: str
    keys: tuple[str, ...]
    output_mode = "update"

    # Names of the source tables streamed into ``transform`` and the lookup tables passed to the constructor.
    feed_tables: tuple[str, ...] = ("news_articles",)
    lookup_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.keys, self.ranged_by()
        )

    @classmethod
    def on_tables(cls, spark: SparkSession, data_dir: str, folder: str) -> "StreamJob":
        """Create the job, reading its lookup tables from ``data_dir``."""
        return cls(
            spark,
            folder,
            *[read_table(spark, data_dir, name) for name in cls.lookup_tables],
        )

    def feeds_in(self, data_dir: str) -> list[DataFrame]:
        """Return a file stream for each of the job's source tables in ``data_dir``."""
        return [stream_table(self.spark, data_dir, name) for name in self.feed_tables]

    def ranged_by(self) -> Column | None:
        """Return the range partition expression, if any, used to avoid rewriting old rows as the table grows."""
        return None

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""
        raise NotImplementedError

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the output table."""
        self.table.upsert(batch_df, str(batch_id))

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        return {
            "table": self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
        }

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` such as '1 minute'. If omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_state_defaults(self.spark):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new input since the last run, then stop and return the output table."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current results from the output table."""
        return self.table.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(str(batch_id)):
            # The output is already committed, but Spark only saves state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. Queries only need them at startup, when they copy the config."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, however late duplicates arrive. Only the keys are kept in state.

    Streaming deduplication shuffles all rows with the same key to one task. Each Arrow batch is
    therefore deduplicated first, so that a heavily replayed record does not skew the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch.column(key).to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
