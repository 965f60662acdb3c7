"""Tests comparing approximate counts with exact counts computed in pure Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, sqrt, when

from tests.support import assert_same_table, plain_words, collect_sorted_rows
from wordtide.operators import sketches
from wordtide.operators.counting import count_words
from wordtide.plans import estimates
from wordtide.sources.tables import read_table


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def articles(data_dir):
    rows = pq.read_table(f"{data_dir}/news_articles.parquet").to_pylist()
    return [{**row, "words": plain_words(row["description"])} for row in rows]


@pytest.fixture(scope="module")
def counts(articles):
    return Counter(word for article in articles for word in article["words"])


def test_distinct_word_estimates_are_within_five_percent(spark, data_dir, articles):
    words_by_period = defaultdict(set)
    for article in articles:
        if article["published_at"] and article["words"]:
            day = article["published_at"].date()
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("total", None),
            ):
                words_by_period[period].update(article["words"])

    actual = collect_sorted_rows(estimates.approx_distinct_words(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(words_by_period.keys())
    for level, start, estimate in actual:
        assert estimate == pytest.approx(
            len(words_by_period[level, start]), rel=0.05, abs=2
        )


def assert_heavy_hitters(actual, counts):
    total = counts.total()
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        row[0] for row in actual
    }
    for word, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[word] >= 0.0008 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total


def test_heavy_hitters_are_complete_and_within_error_bound(
    large_cluster, data_dir, counts
):
    large_cluster.conf.set("spark.sql.adaptive.enabled", "false")
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_hitters(large_cluster, data_dir)),
        counts,
    )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    common_word = format_string("w%d", floor(sqrt(row_id % 200_000)))
    text = when(row_id % 3 == 0, common_word).otherwise(row_id.cast("string"))
    texts_df = spark.range(600_000, numPartitions=6).select(text.alias("description"))
    counts = Counter(texts_df.toArrow()["description"].to_pylist())
    actual = collect_sorted_rows(sketches.heavy_hitters(texts_df))
    assert len(counts) > 10 * sketches.HEAVY_HITTER_ITEMS and len(actual) > 100
    assert_heavy_hitters(actual, counts)


def test_term_estimates_never_undercount_and_rarely_exceed_error_bound(
    spark, data_dir, counts
):
    terms = set(
        pq.read_table(f"{data_dir}/watch_terms.parquet")["term"].to_pylist()
    ) - {None}
    actual = collect_sorted_rows(estimates.approx_watchlist_counts(spark, data_dir))
    assert [term for term, _ in actual] == sorted(terms)
    errors = [estimate - counts[term] for term, estimate in actual]
    assert min(errors) >= 0
    assert sum(
        error <= math.ceil(counts.total() / 10_000) for error in errors
    ) >= 0.99 * len(errors)


def test_count_min_sketches_are_mergeable(spark, odd_dir):
    articles_df = read_table(spark, odd_dir, "news_articles")
    split_dfs = [
        articles_df.filter("article_id < 99"),
        articles_df.filter("article_id >= 99"),
    ]
    partial_sketches = [sketches.count_min_sketch(count_words(df)) for df in split_dfs]
    merged_df = (
        partial_sketches[0]
        .union(partial_sketches[1])
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    assert_same_table(merged_df, sketches.count_min_sketch(count_words(articles_df)))


def test_sampled_counts_are_deterministic_and_within_error_bound(
    spark, data_dir, articles
):
    exact_counts = Counter()
    doc_frequencies = Counter()
    sum_of_squares = Counter()
    for article in {article["article_id"]: article for article in articles}.values():
        for word, count in Counter(article["words"]).items():
            exact_counts[word] += count
            doc_frequencies[word] += 1
            sum_of_squares[word] += count**2

    actual = dict(collect_sorted_rows(estimates.sampled_word_count(spark, data_dir)))
    assert all(
        0 < estimate <= 10 * exact_counts[word] and estimate % 10 == 0
        for word, estimate in actual.items()
    )
    for word in (word for word, count in doc_frequencies.items() if count >= 200):
        assert abs(actual[word] - exact_counts[word]) <= 18 * math.sqrt(
            sum_of_squares[word]
        )

    repartitioned_df = read_table(spark, data_dir, "news_articles").repartition(7)
    assert (
        dict(collect_sorted_rows(sketches.sampled_counts(repartitioned_df))) == actual
    )
