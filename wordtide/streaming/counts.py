"""Streaming word count jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    month,
    unix_micros,
    when,
    window,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, period_start
from wordtide.functions.json import is_blank
from wordtide.functions.numbers import total
from wordtide.functions.ranges import time_range
from wordtide.functions.text import TARGET_WORDS, length_in_words
from wordtide.operators.counting import COUNTS_SCHEMA, count_words
from wordtide.operators.ranking import top_per_group
from wordtide.operators.tokens import remove_stop_words, word_rows
from wordtide.sources.json_lines import parse_descriptions, with_parsed_record
from wordtide.sources.scratch import cached
from wordtide.streaming.job import StreamJob, deduplicate_stream


class FileWordCount(StreamJob):
    """Track each word's ``count`` and earliest delivery date (``first_date``) from a stream of JSON lines."""

    schema = "word string, count bigint, first_date date"
    keys = ("word",)
    feed_tables = ("news_lines",)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        words_df = word_rows(parse_descriptions(lines_df), keep=["delivery_date"])
        return words_df.groupBy("word").agg(
            count("*").alias("count"), F.min("delivery_date").alias("first_date")
        )


class IngestMonitor(StreamJob):
    """Track ingestion metrics per JSON Lines file. Sets ``alert`` if it has no words or over 5% malformed records."""

    schema = (
        "delivery_date date, file_name string, lines bigint, records bigint, malformed bigint, "
        "tokens bigint, alert boolean"
    )
    keys = ("delivery_date", "file_name")
    feed_tables = ("news_lines",)

    def ranged_by(self) -> Column:
        return 100 * year("delivery_date") + month("delivery_date")

    def transform(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = with_parsed_record(lines_df, "description").withColumn(
            "is_record", ~is_blank(col("raw_line"))
        )
        metrics_df = parsed_df.groupBy(*self.keys).agg(
            count("*").alias("lines"),
            count_if("is_record").alias("records"),
            count_if(col("is_record") & col("record").isNull()).alias("malformed"),
            total(length_in_words("record.description")).alias("tokens"),
        )
        return metrics_df.withColumn(
            "alert", (col("tokens") == 0) | (20 * col("malformed") > col("records"))
        )


class ReplaySafeCount(StreamJob):
    """Count words in a stream of articles, deduplicating redeliveries by ``article_id``."""

    schema = COUNTS_SCHEMA
    keys = ("word",)

    def transform(self, articles_df: DataFrame) -> DataFrame:
        return count_words(
            deduplicate_stream(
                articles_df.select("article_id", "description"), "article_id"
            )
        )


class HourlyTargets(StreamJob):
    """Count target words per UTC hour of publication in a stream of articles.

    Articles with no publication time, or received more than a day after it, go to a side output. Unlike
    with a watermark, lateness depends only on the article's own timestamps, not on processing order.
    """

    schema = "window_start timestamp, word string, count bigint"
    keys = ("window_start", "word")

    def __init__(
        self, spark: SparkSession, folder: str, targets: Sequence[str] = TARGET_WORDS
    ):
        super().__init__(spark, folder)
        self._targets = targets

    def ranged_by(self) -> Column:
        return time_range("window_start")

    def transform(self, articles_df: DataFrame) -> DataFrame:
        valid_df = self._with_reason(articles_df).filter(col("reason").isNull())
        hourly_df = valid_df.withColumn(
            "window_start", period_start("published_at", MICROS_PER_HOUR)
        )
        return count_words(hourly_df, by=["window_start"], targets=self._targets)

    def writers(self, articles_df: DataFrame) -> dict[str, DataStreamWriter]:
        rejected_df = self._with_reason(articles_df).dropna(subset="reason")
        rejected_writer = rejected_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/set_aside"
        )
        return {**super().writers(articles_df), "set_aside": rejected_writer}

    def read_set_aside(self) -> DataFrame:
        """Read the rejected articles with their ``reason``: ``undated`` or ``late``."""
        return self.spark.read.parquet(f"{self.folder}/set_aside")

    @staticmethod
    def _with_reason(articles_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("published_at")
        reason = when(col("published_at").isNull(), "undated").when(
            delay_micros > MICROS_PER_DAY, "late"
        )
        return articles_df.withColumn("reason", reason)


class SlidingTopWords(StreamJob):
    """Track the top words (ten by default) in 24-hour sliding windows starting at 00:00, 06:00, 12:00 and 18:00 UTC.

    Counts only increase, so a window's new top words must be among its previous top words or those updated
    by the batch. Each batch ranks only these candidates and upserts only the affected windows.
    """

    schema = "window_start timestamp, rank int, word string, count bigint"
    keys = ("window_start", "rank")
    lookup_tables = ("stop_words",)

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: DataFrame, size: int = 10
    ):
        super().__init__(spark, folder)
        self._stop_words = stop_words
        self._size = size

    def ranged_by(self) -> Column:
        return time_range("window_start")

    def transform(self, articles_df: DataFrame) -> DataFrame:
        words_df = remove_stop_words(
            word_rows(articles_df, keep=["published_at"]), self._stop_words
        )
        windowed_df = words_df.select(
            window("published_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            ),
            "word",
        )
        return windowed_df.groupBy("window_start", "word").count()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._top(batch_df)) as top_df:
            previous_df = self.table.read_around(top_df).join(
                top_df, "window_start", "left_semi"
            )
            merged_df = (
                top_df.unionByName(previous_df)
                .groupBy("window_start", "word")
                .agg(F.max("count").alias("count"))
            )
            self.table.upsert(self._top(merged_df), str(batch_id))

    def _top(self, counts_df: DataFrame) -> DataFrame:
        return top_per_group(
            counts_df, ["window_start"], [desc("count"), asc("word")], self._size
        )
