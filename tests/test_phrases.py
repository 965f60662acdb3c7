"""Tests for n-gram counts against a Python reference and for per-task data volume. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import create_df, plain_words, collect_sorted_rows
from wordtide import settings
from wordtide.operators import phrases

ROWS_PER_TASK = 8000


@pytest.fixture
def table_of(large_cluster):
    large_cluster.conf.set(settings.ROWS_PER_TASK, ROWS_PER_TASK)
    return lambda texts: create_df(
        large_cluster, "description string", [(text,) for text in texts]
    ).repartition(40)


def skewed_texts(count):
    """Generate skewed texts: 20% repeat a single word, 20% start with the same bigram and 60% are random."""
    rng = random.Random(0)
    random_texts = [
        " ".join(f"w{rng.randrange(30)}" for _ in range(10))
        for _ in range(3 * count // 5)
    ]
    shared_prefix_texts = [
        f"of the x{rng.randrange(count // 10)}" for _ in range(count // 5)
    ]
    return ["ha " * 10] * (count // 5) + shared_prefix_texts + random_texts


@pytest.mark.parametrize(("longest", "min_count"), [(2, 1), (3, 3), (4, 2)])
def test_ngram_counts_are_exact_for_skewed_duplicate_short_and_null_texts(
    table_of, longest, min_count
):
    texts = (
        skewed_texts(1000)
        + [None, "", " -- ", "one", "One, two", "of the", "a -- b\tC d"] * 3
        + ["only twice"] * 2
    )
    counts = Counter(
        (" ".join(words[start : start + n]), n)
        for words in map(plain_words, texts)
        for n in range(2, longest + 1)
        for start in range(len(words) - n + 1)
    )
    expected = sorted(
        (*ngram, count) for ngram, count in counts.items() if count >= min_count
    )
    assert (
        collect_sorted_rows(phrases.count_ngrams(table_of(texts), longest, min_count))
        == expected
    )


def test_ngram_count_avoids_map_side_aggregation(table_of, capsys):
    phrases.count_ngrams(table_of(["a b c"])).explain()
    downstream_plan = capsys.readouterr().out.partition("regexp_extract_all")[0]
    assert downstream_plan.rindex("Aggregate") < downstream_plan.rindex("Exchange")


@pytest.mark.parametrize("count", [2000, 8000])
def test_partition_sizes_stay_bounded_as_skewed_input_grows(table_of, count):
    partitioned_df = phrases._partition_ngrams(table_of(skewed_texts(count)), longest=3)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            partitioned_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert 2 * max(partition_sizes) <= ROWS_PER_TASK
