"""Validation, reconciliation and maintenance of the results stored by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.jobs import archive
from wordtide.operators import stored
from wordtide.plans.sql import TARGET_TABLE
from wordtide.sources.scratch import create_scratch_folder
from wordtide.sources.tables import read_table

RESULT_ROWS = r"""(
    SELECT * FROM (
        SELECT *, CASE WHEN starts_with(file_name, 'word_count_all_') THEN 'all' ELSE 'targets' END AS mode,
               try_strptime(regexp_extract(file_name, '^word_count_(?:all_)?(\d{8})\.parquet$', 1), '%Y%m%d')::DATE
                   AS run_date
        FROM stored_counts
    ) WHERE run_date >= DATE '0001-01-01'
)"""
RESULTS = f"(SELECT DISTINCT dataset_id, run_date, mode FROM {RESULT_ROWS})"
RESULT_COUNTS = f"""(
    SELECT dataset_id, run_date, mode, word, sum(count)::BIGINT AS count
    FROM {RESULT_ROWS} WHERE word IS NOT NULL AND count > 0 GROUP BY ALL
)"""


def _read_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_counts")


def stored_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the count and rank of 'president' in every stored all-words result."""
    return stored.look_up_word(_read_stored_counts(spark, data_dir), "president")


STORED_WORD_LOOKUP_SQL = f"""
SELECT dataset_id, run_date, coalesce(max(count) FILTER (word = 'president'), 0) AS count,
       max(place) FILTER (word = 'president') AS rank, coalesce(sum(count), 0)::BIGINT AS total
FROM {RESULTS} LEFT JOIN (
    SELECT *, rank() OVER (PARTITION BY dataset_id, run_date, mode ORDER BY count DESC) AS place FROM {RESULT_COUNTS}
) USING (dataset_id, run_date, mode)
WHERE mode = 'all' GROUP BY dataset_id, run_date
"""


def target_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every target word appears in every stored result."""
    return stored.target_presence(_read_stored_counts(spark, data_dir))


TARGET_PRESENCE_CHECK_SQL = f"""
SELECT dataset_id, run_date, mode, target AS word, count(*) FILTER (stored.word = target) > 0 AS present
FROM {RESULT_ROWS} stored, {TARGET_TABLE} targets(target) GROUP BY dataset_id, run_date, mode, target
"""


def mode_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored target counts with the stored all-words counts of every run."""
    return stored.reconcile_modes(_read_stored_counts(spark, data_dir))


MODE_RECONCILIATION_SQL = f"""
SELECT dataset_id, run_date, word, coalesce(few.count, 0) AS target_count, coalesce(every.count, 0) AS all_count,
       target_count = all_count AS consistent
FROM (SELECT DISTINCT dataset_id, run_date, word FROM {RESULTS}, {TARGET_TABLE} targets(word))
LEFT JOIN (SELECT * FROM {RESULT_COUNTS} WHERE mode = 'targets') few USING (dataset_id, run_date, word)
LEFT JOIN (SELECT * FROM {RESULT_COUNTS} WHERE mode = 'all') every USING (dataset_id, run_date, word)
"""


def stored_result_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that every stored file has normalized words, positive counts and one row per word."""
    return stored.validate_files(_read_stored_counts(spark, data_dir))


STORED_RESULT_VALIDATION_SQL = """
SELECT dataset_id, file_name, count(*) AS row_count,
       count(*) FILTER (word IS NULL OR NOT regexp_full_match(word, '[a-z0-9_]+')) AS bad_words,
       count(*) FILTER (count IS NULL OR count < 1) AS bad_counts,
       count(DISTINCT word) FILTER (copies > 1) AS repeated_words, bad_words + bad_counts + repeated_words = 0 AS valid
FROM (SELECT *, count(*) OVER (PARTITION BY dataset_id, file_name, word) AS copies FROM stored_counts)
GROUP BY dataset_id, file_name
"""


def missing_results_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing daily results and flag those left incomplete by an interrupted run."""
    return stored.missing_results(_read_stored_counts(spark, data_dir))


MISSING_RESULTS_CHECK_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM {RESULTS}
), expected AS (
    SELECT * FROM (SELECT DISTINCT dataset_id FROM stored_counts), calendar,
                  (VALUES ('targets', 'temp_word_count_'), ('all', 'temp_word_count_all_')) modes(mode, prefix)
)
SELECT dataset_id, run_date, mode, EXISTS (
    SELECT 1 FROM stored_counts file
    WHERE file.dataset_id = expected.dataset_id AND starts_with(file_name, prefix || strftime(run_date, '%Y%m%d/'))
) AS stopped
FROM expected ANTI JOIN {RESULTS} USING (dataset_id, run_date, mode)
"""


def stored_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored all-words results whose token count is under half or over twice the dataset's median."""
    return stored.run_volumes(_read_stored_counts(spark, data_dir))


STORED_VOLUME_CHECK_SQL = f"""
WITH runs AS (
    SELECT dataset_id, run_date, coalesce(sum(count), 0)::BIGINT AS tokens
    FROM {RESULTS} LEFT JOIN {RESULT_COUNTS} USING (dataset_id, run_date, mode) WHERE mode = 'all' GROUP BY ALL
)
SELECT *, tokens NOT BETWEEN typical_tokens / 2 AND typical_tokens * 2 AS unusual
FROM runs JOIN (SELECT dataset_id, median(tokens) AS typical_tokens FROM runs GROUP BY ALL) USING (dataset_id)
"""


def run_to_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored all-words result against the previous run, listing added, removed and changed words."""
    return stored.diff_runs(_read_stored_counts(spark, data_dir))


RUN_TO_RUN_DIFF_SQL = f"""
WITH runs AS (
    SELECT dataset_id, run_date, lag(run_date) OVER (PARTITION BY dataset_id ORDER BY run_date) AS previous_date
    FROM {RESULTS} WHERE mode = 'all' QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT runs.dataset_id, runs.run_date, word, previous_date,
           coalesce(max(count) FILTER (counts.run_date = previous_date), 0) AS previous_count,
           coalesce(max(count) FILTER (counts.run_date = runs.run_date), 0) AS count
    FROM runs JOIN {RESULT_COUNTS} counts
      ON counts.dataset_id = runs.dataset_id AND mode = 'all' AND counts.run_date IN (runs.run_date, previous_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_count = 0 THEN 'new' WHEN count = 0 THEN 'gone' ELSE 'changed' END AS status
FROM compared WHERE previous_count <> count
"""


def stored_results_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the date-stamped result files into one table by mode and run date, quarantining invalid rows."""
    return archive.migrate(
        _read_stored_counts(spark, data_dir), create_scratch_folder(spark, "output")
    )


STORED_RESULTS_MIGRATION_SQL = f"""
SELECT dataset_id, mode, run_date, word, count FROM {RESULT_COUNTS} WHERE regexp_full_match(word, '[a-z0-9_]+')
"""


def monthly_count_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily all-words results of all datasets into one result per month."""
    return archive.compact_months(
        _read_stored_counts(spark, data_dir), create_scratch_folder(spark, "output")
    )


MONTHLY_COUNT_COMPACTION_SQL = f"""
SELECT date_trunc('month', run_date)::DATE AS month, word, sum(n)::BIGINT AS count, count(*) AS days,
       first(run_date ORDER BY n DESC, run_date) AS peak_date
FROM (SELECT run_date, word, sum(count) AS n FROM {RESULT_COUNTS} WHERE mode = 'all' GROUP BY ALL)
GROUP BY ALL
"""
