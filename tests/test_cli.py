"""End-to-end CLI tests using synthetic input."""

import json

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import add_file
from tests.support import (
    assert_same_table,
    utc_timestamp,
    collect_sorted_rows,
    run_sql,
    write_lines,
)
from wordtide.cli import main
from wordtide.jobs.totals import RunningTotals
from wordtide.plans.counts import WORD_COUNT_TARGETS_SQL
from wordtide.streaming.counts import ReplaySafeCount


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def landing(tmp_path):
    write_lines(
        tmp_path / "landing/delivery_date=2025-03-01/a.jsonl",
        {"description": "The president of Asia"},
        "{",
    )
    write_lines(
        tmp_path / "landing/delivery_date=2025-03-02/a.jsonl",
        {"description": "the end"},
    )
    return tmp_path / "landing"


def test_count_reads_input_path_from_config_file(run, landing, tmp_path):
    config_path = write_lines(
        tmp_path / "job.yaml", f'input_path: "{landing}"', "run_date: 2025-03-02"
    )
    stdout = run(
        "count",
        "targets",
        "--config",
        config_path,
        "--output",
        tmp_path / "output",
        "--preview",
    )

    report = json.loads(stdout.splitlines()[0])
    assert report["path"].endswith("/output/word_count/run_date=2025-03-02")
    assert (
        report["records"],
        report["malformed"],
        report["tokens"],
        report["distinct_words"],
    ) == (3, 1, 4, 3)
    assert "|1   |the      |2    |" in stdout


def test_cli_options_override_config_file(run, landing, tmp_path):
    settings = {
        "input_path": "elsewhere",
        "output_dir": str(tmp_path),
        "run_date": "2025-03-02",
        "targets": ["end"],
    }
    config_path = write_lines(tmp_path / "job.json", settings)
    report = json.loads(
        run("count", "targets", "--config", config_path, "--input", landing)
    )
    assert collect_sorted_rows(pq.read_table(report["path"])) == [("end", 1)]


@pytest.mark.parametrize(
    "settings",
    [
        {"input_path": "input"},
        {"input_path": "input", "output_dir": "output", "typo": 1},
    ],
)
def test_rejects_missing_and_unknown_settings(run, tmp_path, settings):
    with pytest.raises(SystemExit, match="input_path and output_dir"):
        run("count", "all", "--config", write_lines(tmp_path / "job.json", settings))


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        run(
            "count",
            "all",
            "--input",
            tmp_path / "missing",
            "--output",
            tmp_path / "output",
        )


def test_output_path_is_not_treated_as_glob(run, landing, tmp_path):
    output_dir = tmp_path / "counts [1]*"
    assert (
        json.loads(run("count", "all", "--input", landing, "--output", output_dir))[
            "distinct_words"
        ]
        == 5
    )
    assert (
        run("compact", "--input", output_dir, "--output", tmp_path / "{months}")
        == "The table holds 5 counts\n"
    )


def test_rejects_unknown_mode(run):
    with pytest.raises(SystemExit):
        run("count", "some", "--input", "input", "--output", "output")


def test_published_results_can_be_checked_and_migrated(run, landing, tmp_path):
    output_dir = tmp_path / "output"
    assert (
        run("backfill", "--input", landing, "--output", output_dir)
        == "Published 2 days\n"
    )
    with pytest.raises(
        SystemExit, match="missing results, absent targets, modes that disagree"
    ):
        run("check", "--input", output_dir)

    run("backfill", "--input", landing, "--output", output_dir, "--mode", "targets")
    assert "The results are in order" in run(
        "check", "--input", output_dir, "--targets", "the"
    )
    assert (
        run("migrate", "--input", output_dir, "--output", tmp_path / "table")
        == "The table holds 10 counts\n"
    )
    assert (
        run("compact", "--input", output_dir, "--output", tmp_path / "months")
        == "The table holds 5 counts\n"
    )


def test_load_and_watch(run, landing, tmp_path):
    assert (
        run("load", "--input", landing, "--output", tmp_path / "table")
        == "The table holds 3 records\n"
    )
    stdout = run("watch", "--input", landing, "--output", tmp_path / "live")
    assert "word_count holds 5 rows" in stdout and "files holds 2 rows" in stdout


def test_screen_reports_quarantine_reasons(run, landing, tmp_path):
    assert "|malformed|    1|" in run(
        "screen", "--input", landing, "--output", tmp_path / "lines"
    )
    assert pq.read_table(tmp_path / "lines/verdict=quarantined")[
        "file_name"
    ].to_pylist() == ["a.jsonl"]


def test_schemas_reports_renamed_field(run, landing, tmp_path):
    write_lines(landing / "delivery_date=2025-03-03/a.jsonl", {"body": "the end"})
    stdout = run("schemas", "--input", landing, "--output", tmp_path / "schemas")
    assert "|2025-03-03|1      |[body]|[description]|" in stdout


def make_article(article_id, text, received_at="2025-03-01 12:00"):
    return (
        article_id,
        1,
        utc_timestamp("2025-03-01 11:00"),
        utc_timestamp(received_at),
        1,
        None,
        text,
    )


@pytest.fixture
def folders(tmp_path):
    """Write two articles, the second late-arriving and retracted, and return the --tables and --output arguments."""
    add_file(
        tmp_path,
        "news_articles",
        [make_article(1, "the sun"), make_article(2, "the moon", "2025-03-02 01:00")],
    )
    add_file(
        tmp_path,
        "article_revisions",
        [(1, 2, utc_timestamp("2025-03-03"), "retract", None, None, None)],
    )
    return "--tables", tmp_path, "--output", tmp_path / "output"


def test_follow_resumes_after_rows_are_appended(run, spark, folders, tmp_path):
    assert "holds 3 rows" in run("follow", "word-count", *folders)
    add_file(
        tmp_path,
        "news_articles",
        [make_article(1, "the sun"), make_article(3, "the stars")],
    )
    assert "holds 4 rows" in run("follow", "word-count", *folders)
    assert ("the", 3) in collect_sorted_rows(
        ReplaySafeCount(spark, tmp_path / "output").read()
    )


def test_accumulate_bootstraps_from_daily_results_and_is_idempotent(
    run, spark, folders, landing, tmp_path
):
    run("backfill", "--input", landing, "--output", tmp_path / "daily")
    for _ in range(2):
        assert "hold 7 words" in run(
            "accumulate",
            *folders,
            "--batch",
            "2025-03",
            "--start-from",
            tmp_path / "daily",
        )
    assert ("the", 4) in collect_sorted_rows(
        RunningTotals(spark, tmp_path / "output").read().select("word", "count")
    )


def test_revise_is_idempotent_across_batch_names(run, folders):
    assert "of 2 words" in run("revise", *folders, "--batch", "first")
    assert "of 0 words" in run("revise", *folders, "--batch", "second")


def test_restate_updates_closed_day(run, folders, tmp_path):
    assert run("close", *folders) == "Published 1 days\n"
    assert run("restate", *folders, "--batch", "first") == "Restated 1 days\n"
    assert run("restate", *folders, "--batch", "first") == "Restated 0 days\n"
    assert collect_sorted_rows(pq.read_table(tmp_path / "output/day=2025-03-01")) == [
        ("moon", 0, 1),
        ("sun", 1, 1),
        ("the", 1, 2),
    ]


def test_lookup_returns_indexed_words(run, folders, tmp_path):
    run("index", *folders)
    stdout = run("lookup", "the", "absent", "--index", tmp_path / "output")
    assert "|the |2    |2       |" in stdout and "absent" not in stdout


def test_report_prints_or_writes_results(run, sample_dir, tmp_path):
    assert "president" in run("report", "word_count_targets", "--tables", sample_dir)
    run(
        "report",
        "word_count_targets",
        "--tables",
        sample_dir,
        "--output",
        tmp_path / "counts",
    )
    assert_same_table(
        pq.read_table(tmp_path / "counts"), run_sql(WORD_COUNT_TARGETS_SQL, sample_dir)
    )


def test_help_lists_reports(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert "trending_words: Find each day's ten words" in capsys.readouterr().out
