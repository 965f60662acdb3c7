"""Tests for jobs that incrementally update persisted tables. Articles and corrupt files are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import ROWS, SCHEMAS
from tests.support import (
    arrow_table,
    assert_same_table,
    utc_timestamp,
    with_injected_failure,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from wordtide.jobs import archive
from wordtide.jobs.index import InvertedIndex
from wordtide.jobs.restatement import DailyCounts
from wordtide.jobs.revisions import IncrementalWordCounts, ArticleStore, CurrentSnapshot
from wordtide.jobs.totals import RunningTotals, monthly_batches
from wordtide.operators.counting import count_words
from wordtide.operators.quality import ResultError
from wordtide.operators.stored import validate_files, with_run_metadata
from wordtide.plans.archive import STORED_RESULTS_MIGRATION_SQL
from wordtide.plans.revisions import ARTICLE_REVISION_UPSERT_SQL
from wordtide.sources import keyed
from wordtide.sources.result_files import read_result_files
from wordtide.sources.tables import read_articles, read_table


def create_articles_df(spark, *rows):
    """Create an articles DataFrame from (publication time, arrival time, description) tuples."""
    article_rows = [
        (article_id, 1, utc_timestamp(row[0]), utc_timestamp(row[1]), 1, None, row[2])
        for article_id, row in enumerate(rows)
    ]
    return create_df(spark, SCHEMAS["news_articles"], article_rows)


def create_stored_counts_df(spark, *rows):
    return create_df(spark, SCHEMAS["stored_counts"], rows)


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def test_upsert_handles_out_of_order_and_replayed_revisions(spark, odd_dir, tmp_path):
    revisions = ROWS["article_revisions"]
    store = ArticleStore(spark, tmp_path)
    store.merge(
        create_df(spark, SCHEMAS["article_revisions"], revisions[:50]),
        "before-the-articles",
    )
    store.add(read_table(spark, odd_dir, "news_articles"), "articles")
    store.merge(create_df(spark, SCHEMAS["article_revisions"], revisions[50:]), "rest")
    store.merge(
        create_df(spark, SCHEMAS["article_revisions"], revisions[:70]), "replayed"
    )
    store.add(read_table(spark, odd_dir, "news_articles"), "articles-replayed")
    assert_same_table(store.read(), run_sql(ARTICLE_REVISION_UPSERT_SQL, odd_dir))


def test_count_adjustments_are_idempotent_and_match_full_recompute(
    spark, odd_dir, tmp_path
):
    articles_df, revisions_df = (
        read_table(spark, odd_dir, name)
        for name in ("news_articles", "article_revisions")
    )
    counts = IncrementalWordCounts(spark, tmp_path)
    counts.add(articles_df, "articles")
    assert (
        counts.adjust(articles_df, revisions_df, "first")
        .filter("new_count = 0")
        .count()
        > 0
    )
    assert counts.adjust(articles_df, revisions_df, "first").count() == 0

    current_articles_df = spark.createDataFrame(
        run_sql(ARTICLE_REVISION_UPSERT_SQL, odd_dir)
    )
    assert_same_table(counts.read(), count_words(current_articles_df))


def test_articles_and_counts_stay_consistent_after_unordered_batches_and_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    def create_batch(batch_id):
        tables = [
            create_df(spark, SCHEMAS[name], ROWS[name][batch_id::3])
            for name in ("news_articles", "article_revisions")
        ]
        return *tables, str(batch_id)

    def inject_failure(*_):
        raise RuntimeError("stopped")

    snapshot = CurrentSnapshot(spark, tmp_path)
    snapshot.update(*create_batch(0))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(ArticleStore, "merge", inject_failure)
        snapshot.update(*create_batch(1))
    for batch_id in (1, 2):
        snapshot.update(*create_batch(batch_id))

    assert_same_table(
        snapshot.articles.read(), run_sql(ARTICLE_REVISION_UPSERT_SQL, odd_dir)
    )
    assert_same_table(snapshot.counts.read(), count_words(snapshot.articles.read()))


def test_running_totals_apply_each_month_once_and_recover_from_failure(spark, tmp_path):
    totals = RunningTotals(spark, tmp_path)
    all_words_file = "word_count_all_20241231.parquet"
    targets_file = "word_count_20241231.parquet"
    stored_df = create_stored_counts_df(
        spark, (1, all_words_file, "a", 5), (1, targets_file, "a", 7)
    )
    totals.start_from(stored_df)
    totals.start_from(stored_df)
    batches = monthly_batches(
        create_articles_df(
            spark,
            ("2025-01-01", "2025-01-31 23:59:59", "a b"),
            ("2025-01-01", "2025-02-01 00:00", "b"),
        )
    )
    assert list(batches) == ["2025-01", "2025-02"]

    totals.merge(batches["2025-01"], "2025-01")
    with pytest.raises(Exception, match="stopped"):
        totals.merge(with_injected_failure(batches["2025-02"]), "2025-02")
    expected_a_row = ("a", 6, date(2024, 12, 31), date(2025, 1, 31))
    assert collect_sorted_rows(totals.read()) == [
        expected_a_row,
        ("b", 1, date(2025, 1, 31), date(2025, 1, 31)),
    ]

    for month in ("2025-02", "2025-02", "2025-01"):
        totals.merge(batches[month], month)
    assert collect_sorted_rows(totals.read()) == [
        expected_a_row,
        ("b", 2, date(2025, 1, 31), date(2025, 2, 1)),
    ]


def test_restatement_rewrites_only_partitions_with_late_articles(spark, tmp_path):
    articles_df = create_articles_df(
        spark,
        ("2025-01-01 10:00", "2025-01-01 23:59:59", "a b"),
        ("2025-01-01 23:59", "2025-01-02 00:00", "a c"),
        ("2025-01-02 00:00", "2025-01-01 22:00", "a"),
        ("2025-01-03 10:00", "2025-03-01 00:00", "d"),
    )
    daily_counts = DailyCounts(spark, tmp_path)
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    assert daily_counts.publish_on_time(articles_df) == [day1, day2]
    original_files = list_part_files(tmp_path / f"day={day2}")

    for expected_days in ([day1, day3], []):
        assert daily_counts.restate(articles_df, "late") == expected_days
        assert collect_sorted_rows(daily_counts.restated()) == [
            (day1, "a", 1, 2),
            (day1, "c", 0, 1),
            (day3, "d", 0, 1),
        ]
    assert daily_counts.read().count() == 5
    assert list_part_files(tmp_path / f"day={day2}") == original_files


def test_late_batches_accumulate_across_failure_and_republish(
    spark, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise RuntimeError("stopped")

    on_time_df = create_articles_df(spark, ("2025-01-01", "2025-01-01", "a"))
    first_late_df, second_late_df = (
        create_articles_df(spark, ("2025-01-01", "2025-01-05", text))
        for text in ("a b", "c")
    )
    daily_counts = DailyCounts(spark, tmp_path)
    daily_counts.publish_on_time(on_time_df)
    daily_counts.restate(first_late_df, "earlier")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(daily_counts._applied, "touch", inject_failure)
        daily_counts.restate(second_late_df, "later")
    daily_counts.restate(second_late_df, "later")

    expected = [("a", 1, 2), ("b", 0, 1), ("c", 0, 1)]
    assert collect_sorted_rows(daily_counts.read().drop("day")) == expected
    daily_counts.publish_on_time(on_time_df)
    assert collect_sorted_rows(daily_counts.read().drop("day")) == expected


def test_merges_and_compactions_do_not_rewrite_unaffected_id_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PENDING_CHANGES", 1)
    store = ArticleStore(spark, tmp_path, ids_per_range=10)
    store.add(
        create_articles_df(spark, *[("2025-01-01", "2025-01-01", "old")] * 30),
        "articles",
    )
    original_files = sorted(tmp_path.glob("commit=*/range=[02]/part-*"))
    for i in range(4):
        revision = (
            i,
            10 + i,
            utc_timestamp("2025-01-02"),
            "correct",
            None,
            None,
            "new",
        )
        store.merge(create_df(spark, SCHEMAS["article_revisions"], [revision]), str(i))

    assert len(list(tmp_path.glob("commit=*.all.*"))) == 3
    assert sorted(tmp_path.glob("commit=*/range=[02]/part-*")) == original_files
    assert [row[3] for row in collect_sorted_rows(store.read())] == ["old"] * 10 + [
        "new"
    ] * 4 + ["old"] * 16
    assert all(
        folder.endswith("range=1") for folder in store._table.superseded_folders()
    )


def test_migration_accounts_for_every_row_and_adds_only_missing_data(
    spark, odd_dir, tmp_path
):
    stored_df = read_table(spark, odd_dir, "stored_counts")
    archive.migrate(stored_df.filter("dataset_id = 2"), tmp_path)
    for _ in range(2):
        assert_same_table(
            archive.migrate(stored_df, tmp_path),
            run_sql(STORED_RESULTS_MIGRATION_SQL, odd_dir),
        )

    quarantine_counts_df = (
        archive.read_quarantine(spark, tmp_path).groupBy("reason").sum("copies")
    )
    assert collect_sorted_rows(quarantine_counts_df) == [
        ("bad_count", 3),
        ("bad_word", 4),
        ("not_a_result", 23),
    ]
    assert (tmp_path / "counts/mode=all/run_date=2025-01-02").is_dir()


def test_stored_files_with_mismatched_schema_are_rejected(spark, tmp_path):
    stored_df = create_df(
        spark, "dataset_id bigint, file_name string, word string, count double", []
    )
    with pytest.raises(ResultError):
        validate_files(stored_df)
    with pytest.raises(ResultError):
        archive.migrate(stored_df, tmp_path)


def test_compaction_overwrites_only_months_present_in_input(spark, tmp_path):
    december_file = "word_count_all_20241231.parquet"
    january_file = "word_count_all_20250101.parquet"
    archive.compact_months(
        create_stored_counts_df(
            spark, (1, december_file, "a", 1), (1, january_file, "a", 2)
        ),
        tmp_path,
    )
    monthly_df = archive.compact_months(
        create_stored_counts_df(spark, (1, january_file, "a", 0)), tmp_path
    )
    assert collect_sorted_rows(monthly_df) == [
        (date(2024, 12, 1), "a", 1, 1, date(2024, 12, 31))
    ]


def test_read_result_files_supports_legacy_and_partitioned_layouts(spark, tmp_path):
    files = {
        "old output/word_count_20250101.parquet": ("count int", 1),
        "old output/temp_word_count_20250102/part-0.parquet": ("count bigint", 2),
        "new/word_count_all/run_date=2025-01-03/part-0.parquet": ("count bigint", 3),
        "new/word_count_all/run_date=2025-01-04/part-0.parquet": ("count bigint", 4),
        "new/a+b 100%.parquet": ("count bigint", 5),
    }
    for name, (column_ddl, count) in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(f"word string, {column_ddl}", [("the", count)]), tmp_path / name
        )
    (tmp_path / "new/word_count_all/run_date=2025-01-03/_SUCCESS").touch()

    assert collect_sorted_rows(
        read_result_files(
            spark, {7: tmp_path / "old output", 8: f"file://{tmp_path}/new/"}
        )
    ) == [
        (7, "temp_word_count_20250102/part-0.parquet", "the", 2),
        (7, "word_count_20250101.parquet", "the", 1),
        (8, "a+b 100%.parquet", "the", 5),
        (8, "temp_word_count_all_20250104/part-0.parquet", "the", 4),
        (8, "word_count_all_20250103.parquet", "the", 3),
    ]


def test_index_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, odd_dir, tmp_path, capsys
):
    index = InvertedIndex(spark, tmp_path / "index")
    index.build(read_articles(spark, odd_dir))
    matches_df = index.look_up(["asia", "unseen"])
    assert_same_table(matches_df, index.read().filter("word = 'asia'"))

    matches_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [bucket" in plan and "PushedFilters: [In(word" in plan


def test_run_metadata_requires_exact_file_name_with_valid_date(spark):
    mode_by_file = {
        "word_count_20240229.parquet": "targets",
        "word_count_all_20240229.parquet": "all",
    }
    invalid_date_files = [
        f"word_count_{day}.parquet"
        for day in ("20250229", "20251301", "20250100", "00000101", "2025011")
    ]
    unmatched_files = [
        "2025-01-01",
        "20250101",
        "word_count_20250101.parquet\n",
        "old/word_count_20250101.parquet",
        "",
    ]
    metadata_df = with_run_metadata(
        create_df(
            spark,
            "file_name string",
            [
                (name,)
                for name in [*mode_by_file, *invalid_date_files, *unmatched_files]
            ],
        )
    )
    assert collect_sorted_rows(metadata_df.dropna()) == [
        (*item, date(2024, 2, 29)) for item in mode_by_file.items()
    ]
