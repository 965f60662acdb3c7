"""Tests for incrementally updated tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    utc_timestamp,
    with_injected_failure,
    create_df,
    collect_sorted_rows,
)
from wordtide.sources import keyed
from wordtide.sources.files import Folder
from wordtide.sources.keyed import KeyedTable
from wordtide.sources.scratch import materialize_with_metrics, get_checkpoint_folder
from wordtide.sources.tables import repartition_small_scan, stream_table
from wordtide.sources.timeline import Timeline

SCHEMA = "word string, count bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "table", SCHEMA, ["word"])


def test_each_batch_applies_exactly_once(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 1)]), "first")
    snapshot_df = table.read()
    table.upsert(create_df(spark, SCHEMA, [("b", 2), ("c", 2)]), "second")
    table.upsert(create_df(spark, SCHEMA, [("b", 9)]), "first")
    table.replace(create_df(spark, SCHEMA, []), "second")

    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1)]


def test_failed_batch_preserves_existing_rows(spark, table):
    table.replace(create_df(spark, SCHEMA, [("a", 1)]), "first")
    updated_df = create_df(spark, SCHEMA, [("a", 2)])
    with pytest.raises(Exception, match="stopped"):
        table.replace(with_injected_failure(updated_df), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.replace(updated_df, "second")
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_pending_changes_are_compacted_into_one_version(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PENDING_CHANGES", 2)
    for batch_id in range(5):
        table.upsert(
            create_df(spark, SCHEMA, [("all", batch_id), (f"only{batch_id}", 1)]),
            str(batch_id),
        )

    assert collect_sorted_rows(table.read()) == [
        ("all", 4),
        *[(f"only{batch_id}", 1) for batch_id in range(5)],
    ]
    active_folders = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert len(active_folders) == 2
    assert table.superseded_folders() and active_folders.isdisjoint(
        table.superseded_folders()
    )


@pytest.fixture
def listed(monkeypatch):
    """Record every name returned by ``Folder.matches``."""
    names, original_matches = [], Folder.matches

    def record_matches(folder, pattern):
        matches = list(original_matches(folder, pattern))
        names.extend(matches)
        return iter(matches)

    monkeypatch.setattr(Folder, "matches", record_matches)
    return names


def test_commit_marker_listing_does_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(keyed, "MAX_PENDING_CHANGES", 1)
    listing_sizes = []
    for batch_id in range(12):
        listed.clear()
        table = KeyedTable(spark, tmp_path, SCHEMA, ["word"])
        table.upsert(create_df(spark, SCHEMA, [("a", batch_id)]), str(batch_id))
        listing_sizes.append(len(listed))
    assert listing_sizes[-2:] == listing_sizes[2:4]
    assert all(
        table.has(str(batch_id)) for batch_id in range(12)
    ) and collect_sorted_rows(table.read()) == [("a", 11)]


def test_failure_before_first_commit_marker_of_generation_loses_no_data(
    spark, table, tmp_path
):
    table.replace(create_df(spark, SCHEMA, [("a", 1)]), "first")
    (tmp_path / "table/_commits/1").mkdir()
    table.upsert(create_df(spark, SCHEMA, [("b", 1)]), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]
    table.replace(create_df(spark, SCHEMA, [("c", 1)]), "third")
    assert collect_sorted_rows(table.read()) == [("c", 1)] and table.has("second")


def test_lookback_lists_only_latest_markers(spark, tmp_path, listed):
    timeline = Timeline(spark, tmp_path, "at timestamp", "at")
    for day in range(1, 9):
        latest_timestamp = timeline.add(
            create_df(spark, "at timestamp", [(utc_timestamp(f"2025-01-0{day}"),)]), day
        )
    assert collect_sorted_rows(timeline.since(latest_timestamp)) == [
        (utc_timestamp("2025-01-08"), 8)
    ]
    assert sum("." in name for name in listed) == 2


def test_batch_names_cannot_be_paths_or_patterns(table):
    for name in ("", "*", "a/b", "a.b"):
        with pytest.raises(ValueError, match="batch name"):
            table.has(name)


def test_lookback_reads_only_batches_overlapping_time_range(spark, tmp_path):
    timeline = Timeline(spark, tmp_path / "timeline", "at timestamp", "at")
    batches = [
        ["1969-12-31 23:00", "2025-01-05"],
        ["2025-01-01"],
        [],
        ["2025-01-03", "2025-01-04"],
    ]
    min_timestamps = [
        timeline.add(
            create_df(
                spark, "at timestamp", [(utc_timestamp(time),) for time in times]
            ),
            batch_id,
        )
        for batch_id, times in enumerate(batches)
    ]
    assert min_timestamps[0] == -3_600_000_000 and min_timestamps[2] is None

    recent_df = timeline.since(min_timestamps[3])
    assert collect_sorted_rows(recent_df) == [
        (utc_timestamp("2025-01-03"), 3),
        (utc_timestamp("2025-01-04"), 3),
        (utc_timestamp("2025-01-05"), 0),
    ]
    assert not any("batch=1" in file for file in recent_df.inputFiles())


def test_timeline_add_is_idempotent_on_retry(spark, tmp_path):
    timeline = Timeline(spark, tmp_path / "timeline", "at timestamp", "at")
    df = create_df(spark, "at timestamp", [(utc_timestamp("2025-01-01"),)])
    with pytest.raises(Exception, match="stopped"):
        timeline.add(with_injected_failure(df), 0)
    timeline.add(df, 0)
    assert collect_sorted_rows(timeline.since(timeline.add(df, 0))) == [
        (utc_timestamp("2025-01-01"), 0)
    ]


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    df, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("row_groups", [1, 200])
def test_scan_is_repartitioned_only_with_too_few_non_empty_splits(
    spark, tmp_path, capsys, row_groups
):
    cores = spark.sparkContext.defaultParallelism
    file = tmp_path / "rows.parquet"
    pq.write_table(
        pa.table({"id": range(200_000)}), file, row_group_size=200_000 // row_groups
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", file.stat().st_size // cores)

    repartition_small_scan(session.read.parquet(str(file))).explain()
    assert ("Exchange" in capsys.readouterr().out) == (row_groups <= cores / 2)


def test_streaming_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_table(spark, tmp_path, "news_articles")
