"""N-gram counts and collocations."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    log2,
    nullif,
    size,
    spark_partition_id,
    split,
    substring_index,
    when,
)

from wordtide import settings
from wordtide.functions.hashes import hash_bucket
from wordtide.functions.numbers import exact_product, total
from wordtide.operators.skew import Lookup
from wordtide.operators.tokens import ngram_rows
from wordtide.sources.scratch import materialize_with_metrics

# Number of hash buckets used to detect hot bigrams. Bounds the size of the bucket counts and their broadcast.
_PAIR_SLOTS = 1 << 15


def count_ngrams(texts: DataFrame, longest: int = 3, min_count: int = 3) -> DataFrame:
    """Count each ``ngram`` of ``n`` = 2 to ``longest`` words that occurs at least ``min_count`` times.

    Most n-grams occur once, so map-side aggregation needs a hash table many times the size of the text
    and eliminates few rows. They are counted in bounded partitions instead, where rare ones can be dropped.
    ``texts`` is read twice.
    """
    prefixes = [substring_index("run", " ", n) for n in range(2, longest + 1)]
    # A sequence truncated by the end of the text would otherwise emit its last prefix again.
    ngrams = array(
        prefixes[0],
        *[nullif(longer, shorter) for shorter, longer in pairwise(prefixes)],
    )
    rows = (
        _partition_ngrams(texts, longest)
        .select("task", "scattered", explode(ngrams).alias("ngram"))
        .dropna()
    )
    is_frequent = col("count") >= min_count
    partial_counts = (
        rows.groupBy("task", "scattered", "ngram")
        .count()
        .filter(is_frequent | col("scattered"))
    )
    counts = (
        partial_counts.groupBy("ngram")
        .agg(F.sum("count").alias("count"))
        .filter(is_frequent)
    )
    return counts.select("ngram", size(split("ngram", " ")).alias("n"), "count")


def _partition_ngrams(texts: DataFrame, longest: int) -> DataFrame:
    """Return the n-gram (``run``) of up to ``longest`` words starting at each bigram, partitioned by ``task``.

    N-grams with the same leading bigram share a partition unless that would cause skew, in which case
    they are salted across all partitions and flagged as ``scattered``.
    """
    bucket = hash_bucket("first_word", "second_word", slots=_PAIR_SLOTS)
    counts, metrics = materialize_with_metrics(
        word_pairs(texts).groupBy(bucket.alias("slot")).count(), runs=total("count")
    )
    # A task holds its n-grams twice, in Spark's partial and final aggregates.
    num_tasks = settings.tasks_for(
        texts.sparkSession, 2 * (longest - 1) * metrics["runs"]
    )
    # A bucket is hot if it exceeds both a quarter of a task's share of rows and twice the mean bucket size.
    hot_buckets = counts.filter(
        col("count") > metrics["runs"] * max(0.25 / num_tasks, 2 / _PAIR_SLOTS)
    ).select("slot")

    word_cols = [
        "first_word",
        "second_word",
        *[f"word_{index}" for index in range(2, longest)],
    ]
    ngrams = (
        ngram_rows(texts, word_cols)
        .dropna(subset="second_word")
        .withColumn("run", concat_ws(" ", *word_cols))
    )
    ngrams = ngrams.join(broadcast(hot_buckets), bucket == col("slot"), "left")
    is_hot = col("slot").isNotNull()
    # Salt with the input partition ID so that occurrences of a single hot n-gram are spread out too.
    salted_id = hash_bucket("run", spark_partition_id(), slots=num_tasks)
    partition_id = when(is_hot, salted_id).otherwise(
        hash_bucket("first_word", "second_word", slots=num_tasks)
    )
    assigned = ngrams.select(
        partition_id.cast("int").alias("task"), is_hot.alias("scattered"), "run"
    )
    return assigned.repartitionById(num_tasks, "task")


def word_pairs(texts: DataFrame) -> DataFrame:
    """Return one row per bigram occurrence, as ``first_word`` and ``second_word``."""
    return ngram_rows(texts, ["first_word", "second_word"]).dropna()


def collocations(texts: DataFrame, min_count: int = 5, min_lift: int = 8) -> DataFrame:
    """Find bigrams occurring at least ``min_lift`` times as often as expected by chance, with their ``pmi`` in bits."""
    pairs = word_pairs(texts).groupBy("first_word", "second_word").count()
    pairs, metrics = materialize_with_metrics(pairs, pairs=total("count"))
    is_frequent = col("count") >= min_count

    scored = pairs.filter(is_frequent)
    for key, other_key in (
        ("first_word", "second_word"),
        ("second_word", "first_word"),
    ):
        totals = pairs.groupBy(key).agg(
            F.sum("count").alias(f"{key}_total"),
            count_if(is_frequent).alias("frequent"),
        )
        scored = (
            Lookup(totals.filter(col("frequent") > 0), [key], "frequent")
            .join(scored, other_key)
            .drop("frequent")
        )

    scaled_count = exact_product(col("count"), lit(metrics["pairs"]))
    first_total = col("first_word_total")
    second_total = col("second_word_total")
    lift = scaled_count.cast("double") / exact_product(first_total, second_total).cast(
        "double"
    )
    high_lift_pairs = scored.filter(
        scaled_count >= exact_product(first_total * min_lift, second_total)
    )
    return high_lift_pairs.select(
        "first_word", "second_word", "count", log2(lift).alias("pmi")
    )
