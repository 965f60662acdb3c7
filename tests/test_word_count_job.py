"""End-to-end tests for the daily word count job and the backfill, using synthetic input."""

import gzip
import logging
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import create_df, collect_sorted_rows, write_lines
from wordtide.jobs import word_count
from wordtide.jobs.backfill import backfill
from wordtide.jobs.word_count import JobConfig, read_result, result_table
from wordtide.operators.quality import ResultError, require_count_schema
from wordtide.sources.json_lines import read_lines

DAY = date(2025, 3, 1)
NEXT_DAY = date(2025, 3, 2)
THIRD_DAY = date(2025, 3, 3)
TARGET_COUNTS = [("asia", 1), ("president", 2), ("the", 3)]
ALL_COUNTS = sorted([*TARGET_COUNTS, ("in", 1), ("us", 1)])


@pytest.fixture
def config(tmp_path):
    lines = [
        {
            "title": "the title is not counted",
            "description": "The President in Asia.",
            "label": 1,
        },
        {"description": "the U.S. president", "label": "z"},
        {"description": ["the"]},
        {"description": None},
        "",
        '{"description": "the cut o',
    ]
    return JobConfig(
        str(write_lines(tmp_path / "input/news.jsonl", *lines)),
        str(tmp_path / "output"),
        DAY,
    )


def collect_published_rows(spark, config, mode):
    return collect_sorted_rows(
        read_result(spark, config.output_dir, mode, config.run_date)
    )


def visible_files(folder):
    return sorted(
        path.name for path in Path(folder).iterdir() if not path.name.endswith(".crc")
    )


@pytest.mark.parametrize(
    ("mode", "name", "counts"),
    [("targets", "word_count", TARGET_COUNTS), ("all", "word_count_all", ALL_COUNTS)],
)
def test_run_publishes_date_partition_and_reports_metrics(
    spark, config, mode, name, counts
):
    (report,) = word_count.run(spark, mode, config)

    assert report.path == f"{config.output_dir}/{name}/run_date=2025-03-01"
    assert collect_sorted_rows(pq.read_table(report.path)) == counts
    assert spark.read.parquet(report.path).dtypes == [
        ("word", "string"),
        ("count", "bigint"),
    ]
    assert (report.records, report.malformed) == (5, 1)
    assert (report.tokens, report.distinct_words) == (
        sum(dict(counts).values()),
        len(counts),
    )
    assert report.input_schema == "struct<description:string,label:string,title:string>"
    assert visible_files(config.output_dir) == [name]
    assert set(visible_files(f"{config.output_dir}/{name}")) <= {
        "run_date=2025-03-01",
        "_SUCCESS",
    }


def test_both_modes_share_output_folder_and_are_consistent(spark, config, caplog):
    config = replace(config, targets=("the", "absent"))
    with caplog.at_level(logging.WARNING):
        reports = word_count.run(spark, "both", config)

    assert collect_sorted_rows(word_count.report_table(spark, reports)) == [
        ("all", 5, 1, 8, 5),
        ("targets", 5, 1, 3, 1),
    ]
    assert collect_published_rows(spark, config, "targets") == [("the", 3)]
    assert collect_published_rows(spark, config, "all") == ALL_COUNTS
    assert "missing from the results of 2025-03-01: absent" in caplog.text


def test_mismatched_modes_fail_consistency_check(spark, config, tmp_path):
    word_count.run(spark, "all", config)
    other_input = write_lines(
        tmp_path / "other.jsonl", {"description": "the asia president president"}
    )
    word_count.run(spark, "targets", replace(config, input_path=str(other_input)))
    with pytest.raises(ResultError, match="disagree"):
        word_count.check_mode_consistency(spark, config)


def test_rerun_overwrites_only_its_partition_even_with_empty_input(
    spark, config, tmp_path
):
    word_count.run(spark, "targets", config)
    word_count.run(spark, "targets", replace(config, run_date=NEXT_DAY))
    word_count.run(
        spark, "targets", replace(config, run_date=NEXT_DAY, targets=("asia",))
    )
    (report,) = word_count.run(
        spark,
        "targets",
        replace(config, input_path=str(write_lines(tmp_path / "empty.jsonl"))),
    )

    results = result_table(spark, config.output_dir, "targets")
    assert results.dates() == [DAY, NEXT_DAY]
    assert collect_sorted_rows(results.read()) == [(NEXT_DAY, "asia", 1)]
    assert (report.records, report.tokens, report.distinct_words) == (0, 0, 0)
    assert pq.read_table(report.path).column_names == ["word", "count"]


def test_failed_rerun_preserves_previous_result(spark, config, tmp_path):
    word_count.run(spark, "all", config)
    (tmp_path / "broken.jsonl.gz").write_bytes(b"this is no gzip file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        word_count.run(
            spark, "all", replace(config, input_path=str(tmp_path / "broken.jsonl.gz"))
        )

    assert collect_published_rows(spark, config, "all") == ALL_COUNTS
    assert set(visible_files(f"{config.output_dir}/word_count_all")) <= {
        "run_date=2025-03-01",
        "_SUCCESS",
    }


def test_writes_single_file_for_targets_or_when_requested(spark, config):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run_and_count_files(mode, config):
        return len(
            list(Path(word_count.run(session, mode, config)[0].path).glob("part-*"))
        )

    assert run_and_count_files("targets", config) == 1
    assert run_and_count_files("all", config) > 1
    assert run_and_count_files("all", replace(config, single_file=True)) == 1


def test_reads_nested_compressed_files_with_mixed_line_endings(spark, config, tmp_path):
    (tmp_path / "input/more").mkdir()
    lines = b'{"description":"asia"}\r\n\r\n{"description":"asia"}'
    (tmp_path / "input/more/news.jsonl.gz").write_bytes(gzip.compress(lines))
    (report,) = word_count.run(
        spark, "targets", replace(config, input_path=str(tmp_path / "input"))
    )
    assert (report.records, report.malformed, report.tokens) == (7, 1, 8)


@pytest.mark.parametrize("mode", ["targets", "all"])
def test_report_includes_renamed_field_and_full_wide_schema(spark, config, mode):
    extra_fields = {f"field{i:03}": i for i in range(120)}
    write_lines(Path(config.input_path), {"body": "the x", **extra_fields})
    (report,) = word_count.run(spark, mode, config)
    assert (
        report.input_schema
        == f"struct<body:string,{','.join(f'{name}:bigint' for name in extra_fields)}>"
    )
    assert (report.records, report.malformed, report.tokens) == (1, 0, 0)


def test_input_is_scanned_once(spark, config, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)
    lines_df = read_lines(spark, config.input_path)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr(
        word_count,
        "read_lines",
        lambda *_: lines_df.mapInArrow(count_rows, lines_df.schema),
    )
    word_count.run(spark, "both", config)
    assert rows_scanned.value == lines_df.count()


def test_counting_starts_no_python_worker(spark, config, capsys):
    word_count._tally(read_lines(spark, config.input_path), None).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("targets", [("the",), ("absent",)])
def test_result_is_not_published_when_validation_fails(
    spark, config, monkeypatch, targets
):
    def fail_validation(*_):
        raise ResultError("made to fail")

    monkeypatch.setattr(word_count, "_verify", fail_validation)
    with pytest.raises(ResultError):
        word_count.run(spark, "targets", replace(config, targets=targets))
    assert result_table(spark, config.output_dir, "targets").dates() == []


def test_invalid_arguments_fail_before_writing_output(spark, config):
    with pytest.raises(ValueError, match="Unknown mode"):
        word_count.run(spark, "some", config)
    with pytest.raises(ValueError, match="list of words"):
        replace(config, targets="asia")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        word_count.run(
            spark, "all", replace(config, input_path=f"{config.input_path}.missing")
        )
    with pytest.raises(FileNotFoundError):
        read_result(spark, config.output_dir, "all", DAY)
    assert not Path(config.output_dir).exists()


def test_run_date_defaults_to_today():
    before = date.today()
    assert before <= JobConfig("input", "output").run_date <= date.today()


def test_result_schema_requires_string_word_and_integer_count(spark):
    require_count_schema(create_df(spark, "word string, count int", []))
    for schema in (
        "word string, count double",
        "word int, count bigint",
        "word string",
    ):
        with pytest.raises(ResultError):
            require_count_schema(create_df(spark, schema, []))


def test_resumed_backfill_skips_completed_days_and_retries_the_rest(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    write_lines(landing_dir / f"delivery_date={DAY}/a.jsonl", {"description": "a b a"})
    write_lines(landing_dir / f"delivery_date={THIRD_DAY}/a.jsonl", "not json")
    corrupt_file = write_lines(
        landing_dir / f"delivery_date={NEXT_DAY}/a.jsonl.gz", "this is no gzip file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backfill(spark, landing_dir, output_dir, days_per_job=1)

    # Simulate the partial output of a writer that was killed mid-write.
    results = result_table(spark, output_dir, "all")
    write_lines(Path(results.path_of(NEXT_DAY)) / "part-0.parquet", "half written")
    assert collect_sorted_rows(results.read()) == [(DAY, "a", 2), (DAY, "b", 1)]
    committed_files = visible_files(results.path_of(DAY))

    corrupt_file.write_bytes(gzip.compress(b'{"description": "b"}'))
    assert backfill(spark, landing_dir, output_dir) == [NEXT_DAY, THIRD_DAY]
    assert results.dates() == [DAY, NEXT_DAY, THIRD_DAY]
    assert collect_sorted_rows(results.read()) == [
        (DAY, "a", 2),
        (DAY, "b", 1),
        (NEXT_DAY, "b", 1),
    ]
    assert visible_files(results.path_of(DAY)) == committed_files
    assert backfill(spark, landing_dir, output_dir) == []


def test_targets_backfill_respects_until_date(spark, tmp_path):
    for day in (DAY, NEXT_DAY):
        write_lines(
            tmp_path / f"landing/delivery_date={day}/a.jsonl",
            {"description": "the end"},
        )
    assert backfill(
        spark, tmp_path / "landing", tmp_path / "output", mode="targets", until=DAY
    ) == [DAY]
    assert collect_sorted_rows(
        result_table(spark, tmp_path / "output", "targets").read()
    ) == [(DAY, "the", 1)]
