"""Reports that merge corrections, retractions and late-arriving data into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.jobs.restatement import DailyCounts
from wordtide.jobs.revisions import IncrementalWordCounts, ArticleStore
from wordtide.plans.sql import (
    ARTICLE_TOKENS,
    ARTICLES,
    DATED_ARTICLES,
    tokens_sql,
    utc_timestamp_sql,
)
from wordtide.sources.scratch import create_scratch_folder
from wordtide.sources.tables import read_deliveries, read_table


def article_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the articles, upsert corrections, apply retractions and return the current snapshot."""
    store = ArticleStore(spark, create_scratch_folder(spark, "output"))
    store.add(read_table(spark, data_dir, "news_articles"), batch="articles")
    store.merge(read_table(spark, data_dir, "article_revisions"), batch="revisions")
    return store.read()


ARTICLE_REVISION_UPSERT_SQL = f"""
WITH winners AS (
    SELECT * FROM article_revisions WHERE change_kind IN ('correct', 'retract')
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT article_id, label, title, description, revision_id FROM winners WHERE change_kind = 'correct'
UNION ALL
SELECT article_id, label, title, description, NULL FROM {ARTICLES} ANTI JOIN winners USING (article_id)
"""


def revision_count_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust published counts for corrected and retracted articles, and return the per-word deltas."""
    articles = read_table(spark, data_dir, "news_articles")
    counts = IncrementalWordCounts(spark, create_scratch_folder(spark, "output"))
    counts.add(articles, batch="articles")
    return counts.adjust(
        articles, read_table(spark, data_dir, "article_revisions"), batch="revisions"
    )


REVISION_COUNT_ADJUSTMENT_SQL = f"""
SELECT word, coalesce(before.n, 0) AS old_count, coalesce(after.n, 0) AS new_count, new_count - old_count AS delta
FROM (SELECT word, count(*) AS n FROM {ARTICLE_TOKENS} GROUP BY word) AS before
FULL JOIN (SELECT word, count(*) AS n FROM {tokens_sql(f"({ARTICLE_REVISION_UPSERT_SQL})")} GROUP BY word) AS after
USING (word) WHERE delta <> 0
"""


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily counts to include late-arriving articles, and return the counts that changed."""
    articles = read_deliveries(spark, data_dir)
    daily_counts = DailyCounts(spark, create_scratch_folder(spark, "output"))
    daily_counts.publish_on_time(articles)
    daily_counts.restate(articles, batch="late")
    return daily_counts.restated()


LATE_ROW_RESTATEMENT_SQL = f"""
SELECT day, word, count(*) FILTER ({utc_timestamp_sql("received_at")}::DATE <= day) AS first_count, count(*) AS count
FROM {tokens_sql(DATED_ARTICLES)} GROUP BY day, word HAVING count(*) > first_count
"""
