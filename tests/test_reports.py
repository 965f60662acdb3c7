"""Tests for each report against its reference SQL on sample, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, large_cluster_session, run_sql
from wordtide.plans import counts, estimates
from wordtide.plans.catalog import REPORTS

# Reports whose reference SQL does not follow the <REPORT_NAME>_SQL naming convention.
SQL = {
    "parquet_roundtrip": counts.WORD_COUNT_ALL_SQL,
    "preview": counts.MOST_FREQUENT_WORDS_SQL,
    "result_preview": counts.MOST_FREQUENT_WORDS_SQL,
    "approx_length_quantiles": estimates.LENGTH_PERCENTILES_SQL,
}

# These reports cannot be expressed in SQL; the estimate, model and spelling tests validate their output.
WITHOUT_SQL = {
    "approx_distinct_words",
    "approx_heavy_hitters",
    "approx_watchlist_counts",
    "sampled_word_count",
    "spelling_variant_groups",
    "label_classifier_holdout",
    "article_clusters",
    "topic_model",
    "word_embedding_neighbours",
}
WITH_SQL = sorted(REPORTS.keys() - WITHOUT_SQL)


def get_report_sql(name):
    return SQL.get(name) or getattr(
        inspect.getmodule(REPORTS[name]), f"{name.upper()}_SQL"
    )


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield futures for the selected test cases. Small jobs are mostly idle, so four reports run concurrently."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def run_report(name, tables):
        session = (
            large_cluster_session(spark) if tables == "odd" else spark.newSession()
        )
        return REPORTS[name](session, data_dirs[tables]).toArrow(), data_dirs[tables]

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_report, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_report_matches_reference_sql(results, name, tables):
    actual, data_dir = results[name, tables].result()
    assert_same_table(actual, run_sql(get_report_sql(name), data_dir))
    assert (
        len(actual) > 0 or tables != "odd"
    ), "the odd tables should give every report something to find"


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
@pytest.mark.parametrize("tables", ["empty"])
def test_estimates_and_models_handle_empty_input(results, name, tables):
    actual, _ = results[name, tables].result()
    zero_total_rows = [{"level": "total", "period_start": None, "distinct_words": 0}]
    assert actual.to_pylist() == (
        zero_total_rows if name == "approx_distinct_words" else []
    )


def test_every_report_has_a_docstring():
    assert all(report.__doc__ for report in REPORTS.values())
