"""Tests for the physical plan properties that determine how reports scale to large inputs."""

import re

import pytest

from wordtide.plans.catalog import REPORTS


@pytest.fixture
def plan_of(large_cluster, odd_dir, capsys):
    """Return a function that captures a report's plan, simulating many-file input that needs no repartitioning."""
    large_cluster.conf.set("spark.sql.files.maxPartitionBytes", "64")

    def explain(name):
        REPORTS[name](large_cluster, odd_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["word_count_all", "word_count_targets"])
def test_word_count_prunes_columns_and_shuffles_only_partial_aggregates(plan_of, name):
    plan = plan_of(name)
    assert "ReadSchema: struct<description:string>" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )
    assert plan.count("regexp_replace") == 1


@pytest.mark.parametrize("name", ["token_table", "nonempty_tokens", "target_tokens"])
def test_token_reports_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["top_words_per_source", "trending_words", "article_keywords"]
)
def test_top_n_reports_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "document_frequency",
        "missing_results_check",
        "source_area_rollup",
        "target_daily_trend",
        "watchlist_phrase_counts",
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(plan_of, name):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(name))
