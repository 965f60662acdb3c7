"""Tests that results and metrics stay correct when a task fails and completed stages lose their shuffle files."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, greatest, lit

from tests.support import collect_sorted_rows, write_lines
from wordtide.jobs import word_count
from wordtide.operators.skew import Lookup


@pytest.mark.parametrize("mode", ["all", "both"])
def test_job_counts_each_record_once_after_executor_loss(
    spark, tmp_path, monkeypatch, losing_executor, mode
):
    for name in "abc":
        write_lines(
            tmp_path / f"input/{name}.jsonl",
            {"description": f"the {name}"},
            "a made-up malformed line",
        )
    config = word_count.JobConfig(
        str(tmp_path / "input"), str(tmp_path / "output"), date(2025, 3, 1)
    )
    original_tally = word_count._tally
    monkeypatch.setattr(
        word_count, "_tally", lambda *args: losing_executor(original_tally(*args))
    )

    report = word_count.run(spark, mode, config)[-1]
    assert (report.records, report.malformed, report.tokens, report.distinct_words) == (
        6,
        3,
        6,
        4,
    )
    assert collect_sorted_rows(spark.read.parquet(report.path)) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("the", 3),
    ]


def test_lookup_statistics_and_join_are_exact_after_executor_loss(
    large_cluster, losing_executor
):
    skewed_df = large_cluster.range(900).withColumn(
        "key", greatest(col("id") % 30, lit(10))
    )
    lookup = Lookup(losing_executor(skewed_df.groupBy("key").count()), ["key"], "count")
    assert (lookup.size, lookup.matches) == (20, 900)
    assert Counter(
        count
        for *_, count in collect_sorted_rows(lookup.join(skewed_df, spread_by="id"))
    ) == {330: 330, 30: 570}
