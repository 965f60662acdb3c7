"""A persisted inverted index of words to articles and positions, so new targets need no rescan of the text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from wordtide.operators.tokens import posting_rows
from wordtide.sources.files import read_parquet

_SCHEMA = (
    "word string, article_id bigint, count bigint, positions array<int>, bucket int"
)
_BUCKETS = 64


def _bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_BUCKETS))


class InvertedIndex:
    """An index with one row per ``word`` and ``article_id``, storing the word's ``count`` and ``positions``.

    Words are hash-partitioned and sorted within files, so a lookup reads one partition per word and
    skips most of its row groups. Partitions skewed by very common words are written by multiple tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path)

    def build(self, articles: DataFrame) -> None:
        """Write the index, which must not already exist. ``articles`` must be deduplicated."""
        postings = posting_rows(articles, keep=["article_id"])
        bucketed = postings.withColumn("bucket", _bucket(col("word"))).hint(
            "rebalance", "bucket"
        )
        bucketed.sortWithinPartitions("bucket", "word", "article_id").write.partitionBy(
            "bucket"
        ).parquet(self._path)

    def read(self) -> DataFrame:
        """Read the full index."""
        return self._scan().drop("bucket")

    def look_up(self, words: Sequence[str]) -> DataFrame:
        """Return the postings for the given words."""
        bucket_filter = col("bucket").isin(*[_bucket(lit(word)) for word in words])
        return (
            self._scan().filter(bucket_filter & col("word").isin(*words)).drop("bucket")
        )

    def count(self, words: Sequence[str]) -> DataFrame:
        """Return the total ``count`` and number of ``articles`` for each given word found in the index."""
        return (
            self.look_up(words)
            .groupBy("word")
            .agg(F.sum("count").alias("count"), F.count("*").alias("articles"))
        )

    def _scan(self) -> DataFrame:
        return read_parquet(self._spark, self._path, schema=_SCHEMA)
