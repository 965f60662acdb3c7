"""Tests for streaming jobs with failures, restarts and out-of-order input."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import ROWS, SCHEMAS, add_file
from tests.support import (
    assert_same_table,
    utc_timestamp,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_lines,
)
from wordtide.plans import streams
from wordtide.sources.day_log import DayLog
from wordtide.sources.json_lines import stream_daily_lines
from wordtide.sources.tables import read_table, stream_table
from wordtide.streaming.alerts import MentionSessions, RevisionAlerts, WatchlistAlerts
from wordtide.streaming.counts import (
    FileWordCount,
    HourlyTargets,
    IngestMonitor,
    ReplaySafeCount,
    SlidingTopWords,
)
from wordtide.streaming.job import deduplicate_stream

ARTICLES = ["news_articles"]

# Job class -> (streaming source tables, static lookup tables, SQL for the expected final result).
JOBS = {
    IngestMonitor: (["news_lines"], [], streams.STREAM_INGEST_MONITOR_SQL),
    ReplaySafeCount: (ARTICLES, [], streams.STREAM_REPLAY_SAFE_COUNT_SQL),
    HourlyTargets: (ARTICLES, [], streams.STREAM_TARGET_HOURLY_SQL),
    SlidingTopWords: (ARTICLES, ["stop_words"], streams.STREAM_SLIDING_TOP_WORDS_SQL),
    MentionSessions: (ARTICLES, [], streams.STREAM_MENTION_SESSIONS_SQL),
    WatchlistAlerts: (ARTICLES, ["watch_terms"], streams.STREAM_WATCHLIST_ALERTS_SQL),
    RevisionAlerts: (
        [*ARTICLES, "article_revisions"],
        [],
        streams.STREAM_TARGET_REVISION_ALERTS_SQL,
    ),
}


def inject_commit_failure(job, after):
    """Make the job fail just before or just after the next commit to its output table."""
    original_commit = job.table._commit

    def failing_commit(*args):
        if after:
            original_commit(*args)
        raise RuntimeError("stopped")

    job.table._commit = failing_commit
    return job


def run_with_stops(spark, kind, odd_dir, folder):
    """Stream the edge-case tables in three chunks, failing and restarting the job on the second and third."""
    source_names, lookup_names, _ = JOBS[kind]

    def create_job():
        return kind(
            spark,
            folder / "job",
            *[read_table(spark, odd_dir, name) for name in lookup_names],
        )

    for chunk_index in range(3):
        for name in source_names:
            add_file(folder, name, ROWS[name][chunk_index::3])
        source_dfs = [stream_table(spark, folder, name) for name in source_names]
        if chunk_index > 0:
            with pytest.raises(StreamingQueryException, match="stopped"):
                inject_commit_failure(create_job(), after=chunk_index == 1).catch_up(
                    *source_dfs
                )
        create_job().catch_up(*source_dfs)
    return create_job()


@pytest.fixture(scope="module")
def finished_jobs(spark, odd_dir, tmp_path_factory):
    """Run each job with injected failures. Small streams are mostly idle, so the jobs run concurrently."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            kind: pool.submit(
                run_with_stops,
                spark.newSession(),
                kind,
                odd_dir,
                tmp_path_factory.mktemp("stream"),
            )
            for kind in JOBS
        }


@pytest.mark.parametrize("kind", JOBS)
def test_result_is_unaffected_by_restarts_and_arrival_order(
    finished_jobs, odd_dir, kind
):
    assert_same_table(
        finished_jobs[kind].result().read(), run_sql(JOBS[kind][2], odd_dir)
    )


def test_undated_and_late_articles_are_quarantined_once(finished_jobs):
    expected = [
        (article_id, "late" if published_at else "undated")
        for article_id, _, published_at, received_at, *_ in ROWS["news_articles"]
        if not published_at or (received_at - published_at).total_seconds() > 24 * 3600
    ]
    quarantined_df = finished_jobs[HourlyTargets].result().read_set_aside()
    assert collect_sorted_rows(quarantined_df.select("article_id", "reason")) == sorted(
        expected
    )


def wait_for_batch(job, query, batch_id):
    deadline = time.monotonic() + 120
    while (
        not job.table.has(batch_id) and query.isActive and time.monotonic() < deadline
    ):
        time.sleep(0.2)


def test_counts_update_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_lines(
        landing_dir / "delivery_date=2025-02-02/a.jsonl",
        {"description": "a b"},
        "not json",
    )
    FileWordCount(spark, tmp_path / "job").catch_up(
        stream_daily_lines(spark, landing_dir)
    )

    write_lines(
        landing_dir / "delivery_date=2025-02-01/late.jsonl", {"description": "b c"}
    )
    job = FileWordCount(spark, tmp_path / "job")
    (query,) = job.start(
        stream_daily_lines(spark, landing_dir), interval="100 milliseconds"
    )
    try:
        wait_for_batch(job, query, "1")
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [
        ("a", 1, date(2025, 2, 2)),
        ("b", 2, date(2025, 2, 1)),
        ("c", 1, date(2025, 2, 1)),
    ]


def test_stream_can_start_before_first_delivery(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = FileWordCount(spark, tmp_path / "job")
    (query,) = job.start(
        stream_daily_lines(spark, landing_dir), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        partition_dir = write_lines(
            tmp_path / "delivery_date=2025-02-01/a.jsonl", {"description": "a"}
        ).parent
        partition_dir.rename(landing_dir / partition_dir.name)
        wait_for_batch(job, query, "0")
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [("a", 1, date(2025, 2, 1))]


def create_mentions_df(spark, *publish_times):
    rows = [
        (
            1,
            5,
            utc_timestamp(f"2025-01-01 {publish_time}"),
            utc_timestamp("2025-01-09"),
            None,
            None,
            "Asia asia",
        )
        for publish_time in publish_times
    ]
    return create_df(spark, SCHEMAS["news_articles"], rows)


def test_late_article_merges_two_sessions(spark, tmp_path):
    job = MentionSessions(spark, tmp_path / "job")
    job.store(create_mentions_df(spark, "10:00", "12:00"), 0)
    assert job.read().count() == 2
    job.store(create_mentions_df(spark, "11:00"), 1)
    assert collect_sorted_rows(job.read()) == [
        (
            5,
            "asia",
            utc_timestamp("2025-01-01 10:00"),
            utc_timestamp("2025-01-01 12:00"),
            3,
            6,
        )
    ]


def test_batch_writes_only_changed_sessions(spark, tmp_path):
    job = MentionSessions(spark, tmp_path / "job")
    job.store(create_mentions_df(spark, "01:00", "10:00", "15:00", "20:00"), 0)
    job.store(create_mentions_df(spark, "10:00", "14:30", "15:00", "16:00"), 1)

    sessions = [
        ("01:00", "01:00", 1),
        ("10:00", "10:00", 2),
        ("14:30", "16:00", 4),
        ("20:00", "20:00", 1),
    ]
    expected = [
        (
            utc_timestamp(f"2025-01-01 {first}"),
            utc_timestamp(f"2025-01-01 {last}"),
            records,
        )
        for first, last, records in sessions
    ]
    assert (
        collect_sorted_rows(job.read().select("first_at", "last_at", "records"))
        == expected
    )
    (second_batch_dir,) = (tmp_path / "job/table").glob("commit=*.1")
    assert collect_sorted_rows(
        spark.read.parquet(str(second_batch_dir)).select("records")
    ) == [(0,), (2,), (4,)]


def rows_written(folder, batch_id):
    """Count the rows a batch wrote across all of a job's tables and logs."""
    files = [
        *folder.glob(f"*/commit=*.{batch_id}/*/part-*"),
        *folder.glob(f"*/day=*/batch={batch_id}/part-*"),
    ]
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_batch_writes_only_changed_windows(spark, tmp_path):
    job = SlidingTopWords(spark, tmp_path, create_df(spark, "word string", []))
    for batch_id in range(6):
        counts = [(utc_timestamp(f"2025-0{batch_id + 1}-01"), word, 1) for word in "ab"]
        job.store(
            create_df(
                spark, "window_start timestamp, word string, count bigint", counts
            ),
            batch_id,
        )
    assert [rows_written(tmp_path, batch_id) for batch_id in range(6)] == [2] * 6
    assert job.read().count() == 12


def test_mention_batch_processes_only_affected_words_and_threshold_days(
    large_cluster, tmp_path
):
    def store_mentions(batch_id, *mentions):
        rows = [
            (word, utc_timestamp(received_at))
            for word, received_at, count in mentions
            for _ in range(count)
        ]
        job.store(
            create_df(large_cluster, "word string, received_at timestamp", rows),
            batch_id,
        )

    watch_terms_df = create_df(
        large_cluster, "list_id bigint, term string", [(1, word) for word in "abcd"]
    )
    job = WatchlistAlerts(large_cluster, tmp_path, watch_terms_df)
    for batch_id, word in enumerate("abcd"):
        store_mentions(
            batch_id,
            (word, f"2025-01-0{batch_id + 1} 08:00", 9),
            (word, f"2025-01-0{batch_id + 1} 09:00", 1),
        )
    assert [rows_written(tmp_path, batch_id) for batch_id in range(4)] == [5] * 4

    # Corrupt the later days' log partitions: processing the late mention below must not read them.
    for file in tmp_path.glob("mentions/day=2025-01-0[234]/*/part-*"):
        file.write_text("unreadable")
    store_mentions(4, ("a", "2024-06-01", 1))
    assert rows_written(tmp_path, 4) == 4
    assert collect_sorted_rows(job.read())[:2] == [
        (1, "a", 10, utc_timestamp("2025-01-01 08:00")),
        (1, "b", 10, utc_timestamp("2025-01-02 09:00")),
    ]


def test_batch_scans_mention_log_twice_and_leaves_nothing_cached(
    spark, tmp_path, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = DayLog.read

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_with_row_count(*args):
        df = original_read(*args)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(DayLog, "read", read_with_row_count)
    timestamps = [
        utc_timestamp("2025-01-01 23:59:50") + timedelta(milliseconds=300 * step)
        for step in range(120)
    ]
    job = WatchlistAlerts(
        spark, tmp_path, create_df(spark, "list_id bigint, term string", [(1, "a")])
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    job.store(
        create_df(
            spark,
            "word string, received_at timestamp",
            [("a", timestamp) for timestamp in timestamps],
        ),
        0,
    )

    assert collect_sorted_rows(job.read()) == [
        (1, "a", 10, timestamps[9]),
        (1, "a", 100, timestamps[99]),
    ]
    assert rows_scanned.value == 2 * len(timestamps)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_alerts_ignore_replays_and_null_or_empty_texts_and_terms(spark, tmp_path):
    # Synthetic test data.
    texts = [None, "", " -- ", "a " * 9, "A! " * 91]
    rows = [
        (hour, None, None, utc_timestamp(f"2025-01-01 0{hour}:00"), None, None, text)
        for hour, text in enumerate(texts)
    ]
    add_file(tmp_path, "news_articles", rows * 2)
    add_file(
        tmp_path, "watch_terms", [(1, "a"), (1, "a"), (1, None), (2, ""), (2, "A")]
    )
    actual = collect_sorted_rows(streams.stream_watchlist_alerts(spark, str(tmp_path)))
    assert actual == [
        (1, "a", threshold, utc_timestamp("2025-01-01 04:00"))
        for threshold in (10, 100)
    ]


def test_deduplicate_stream_keeps_one_row_per_id(spark):
    df = create_df(
        spark, "id bigint, text string", [(2**62 + 1, "a"), (2**62, None)] * 50
    )
    assert collect_sorted_rows(deduplicate_stream(df, "id")) == [
        (2**62, None),
        (2**62 + 1, "a"),
    ]
