"""Approximate reports that accept bounded error in exchange for bounded memory or less computation."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import lengths, sketches
from wordtide.plans.counts import word_count_all
from wordtide.plans.sql import words_sql
from wordtide.sources.scratch import create_scratch_folder, write_table
from wordtide.sources.tables import read_deliveries, read_table


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct word counts from one stored sketch per day."""
    daily = sketches.daily_word_sketches(read_deliveries(spark, data_dir))
    return sketches.distinct_word_estimates(
        write_table(daily, f"{create_scratch_folder(spark, 'output')}/daily_sketches")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of all tokens, without counting the whole vocabulary."""
    return sketches.heavy_hitters(read_deliveries(spark, data_dir))


def approx_watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of each watchlist term from a stored, fixed-size Count-Min sketch."""
    sketch = sketches.count_min_sketch(word_count_all(spark, data_dir))
    stored_sketch = write_table(
        sketch, f"{create_scratch_folder(spark, 'output')}/count_min_sketch"
    )
    return sketches.estimate_counts(
        stored_sketch, read_table(spark, data_dir, "watch_terms")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of description word count per source to detect truncated or overly long text."""
    return lengths.length_percentiles(read_deliveries(spark, data_dir), "source_id")


LENGTH_PERCENTILES_SQL = f"""
SELECT source_id, percentile, count(*) AS records,
       list(length ORDER BY length)[(percentile * count(*) + 99) // 100] AS words
FROM (SELECT source_id, len({words_sql("description")}) AS length, unnest([50, 90, 99]) AS percentile FROM news_articles)
GROUP BY source_id, percentile
"""


def sampled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all word counts from a deterministic 10% sample of the articles."""
    return sketches.sampled_counts(read_table(spark, data_dir, "news_articles"))
