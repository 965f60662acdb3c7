"""Approximate word statistics using fixed-size sketches and sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide import settings
from wordtide.functions.dates import week_start
from wordtide.functions.hashes import hash_bucket
from wordtide.functions.text import is_normalized_word
from wordtide.operators.counting import count_words
from wordtide.operators.tokens import word_rows
from wordtide.operators.trends import with_day

# HyperLogLog with 2^15 registers: at most 32 kB a day, with a standard error below 0.6%.
HLL_BITS = 15

# Count-min sketch: an estimate exceeds the true count by more than e / WIDTH (0.004%) of the total
# word count with a probability below exp(-DEPTH) (0.7%).
COUNT_MIN_WIDTH = 1 << 16
COUNT_MIN_DEPTH = 5

# Frequent-items sketch: tracking this many items bounds the error at 0.011% of the total word count.
HEAVY_HITTER_ITEMS = 24_576


def daily_word_sketches(articles: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct words for each publication ``day``."""
    tokens = word_rows(with_day(articles), keep=["day"])
    return tokens.groupBy("day").agg(hll_sketch_agg("word", HLL_BITS).alias("sketch"))


def distinct_word_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate ``distinct_words`` at each ``level`` (day, week and total) using only the daily sketches."""
    estimate = zeroifnull(hll_sketch_estimate(hll_union_agg("sketch"))).alias(
        "distinct_words"
    )
    daily = sketches.select(
        lit("day").alias("level"), "day", hll_sketch_estimate("sketch")
    )
    weekly = sketches.groupBy(lit("week"), week_start("day")).agg(estimate)
    overall = sketches.agg(lit("total"), lit(None).cast("date"), estimate)
    return (
        daily.union(weekly)
        .union(overall)
        .toDF("level", "period_start", "distinct_words")
    )


def heavy_hitters(texts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all words with a relative frequency of at least ``min_share``, in one pass with bounded memory.

    An ``estimate`` never undercounts and overcounts by at most 0.011% of the exact ``total``, so words
    within that margin below the threshold may be false positives. Each task builds one sketch, and
    the sketches are merged in a three-level tree aggregation so that no task has to merge them all.
    """
    top_k = int(1 / min_share) * 2
    if top_k > HEAVY_HITTER_ITEMS:
        raise ValueError(f"min_share must be at least {2 / HEAVY_HITTER_ITEMS:.6f}")
    max_tracked = lit(HEAVY_HITTER_ITEMS)
    num_partitions = settings.shuffle_partitions(texts.sparkSession)
    merged = word_rows(texts).groupBy(
        (spark_partition_id() % num_partitions).alias("bundle")
    )
    merged = merged.agg(
        call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    combined_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_tracked
    ).alias("sketch")
    # Group the last level by a constant key: a global aggregation would combine sketches from empty partitions and fail.
    for num_groups in (math.isqrt(num_partitions), 1):
        grouped = merged.groupBy((col("bundle") % num_groups).alias("bundle"))
        merged = grouped.agg(combined_sketch, F.sum("total").alias("total"))
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    candidates = merged.select(inline(top_items).alias("word", "estimate"), "total")
    return candidates.filter(col("estimate") / col("total") >= min_share)


def _count_min_cells(word_col: str) -> Column:
    """Return the word's flattened cell index for each row of the count-min sketch."""
    buckets = [
        hash_bucket(lit(row), word_col, slots=COUNT_MIN_WIDTH)
        for row in range(COUNT_MIN_DEPTH)
    ]
    return array(
        *[bucket + row * COUNT_MIN_WIDTH for row, bucket in enumerate(buckets)]
    )


def count_min_sketch(counts: DataFrame) -> DataFrame:
    """Build a fixed-size count-min sketch from word counts. Sketches can be merged by summing per ``cell``."""
    cells = counts.select(explode(_count_min_cells("word")).alias("cell"), "count")
    return cells.groupBy("cell").agg(F.sum("count").alias("count"))


def estimate_counts(sketch: DataFrame, terms: DataFrame) -> DataFrame:
    """Return an upper-bound count ``estimate`` for each distinct ``term``, broadcasting the fixed-size sketch."""
    cells = (
        terms.select("term")
        .dropna()
        .distinct()
        .withColumn("cell", explode(_count_min_cells("term")))
    )
    cell_counts = cells.join(broadcast(sketch), "cell", "left")
    estimate = when(
        is_normalized_word(col("term")), F.min(zeroifnull("count"))
    ).otherwise(0)
    return cell_counts.groupBy("term").agg(estimate.alias("estimate"))


def sampled_counts(
    articles: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return a count ``estimate`` per word from a ``1 / sampling_factor`` sample of the articles.

    Sampling hashes the article ID, so it is independent of partitioning and retries. It runs
    before deduplication, so only the sampled text is shuffled.
    """
    normalized_hash = xxhash64(lit(seed), "article_id") / 2.0**64 + 0.5
    sample = articles.filter(normalized_hash < 1 / sampling_factor).dropDuplicates(
        ["article_id"]
    )
    return count_words(sample).select(
        "word", (col("count") * sampling_factor).alias("estimate")
    )
