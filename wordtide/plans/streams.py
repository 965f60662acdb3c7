"""Reports that run a streaming job over the input tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.ingest import PARSED_LINES
from wordtide.plans.sql import (
    ARTICLE_TOKENS,
    ARTICLES,
    STOP_WORDS,
    TARGET_TABLE,
    TARGETS,
    TOKENS,
    utc_timestamp_sql,
    words_sql,
)
from wordtide.sources.scratch import create_scratch_folder
from wordtide.streaming.alerts import MentionSessions, RevisionAlerts, WatchlistAlerts
from wordtide.streaming.counts import (
    HourlyTargets,
    IngestMonitor,
    ReplaySafeCount,
    SlidingTopWords,
)
from wordtide.streaming.job import StreamJob


def _run_streaming_job(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind.on_tables(spark, data_dir, create_scratch_folder(spark, "stream"))
    return job.catch_up(*job.feeds_in(data_dir))


def _mentions(text: str) -> str:
    return f"len(list_filter({words_sql(text)}, lambda found: found = word))"


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming lines and flag files with over 5% malformed records or no tokens."""
    return _run_streaming_job(IngestMonitor, spark, data_dir)


STREAM_INGEST_MONITOR_SQL = f"""
SELECT delivery_date, file_name, count(*) AS lines, count(*) FILTER (NOT blank) AS records,
       count(*) FILTER (NOT blank AND record IS NULL) AS malformed,
       sum(len({words_sql("description")}))::BIGINT AS tokens, tokens = 0 OR 20 * malformed > records AS alert
FROM {PARSED_LINES} GROUP BY delivery_date, file_name
"""


def stream_target_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target words in hourly tumbling windows, excluding articles more than 24 hours late."""
    return _run_streaming_job(HourlyTargets, spark, data_dir)


STREAM_TARGET_HOURLY_SQL = f"""
SELECT date_trunc('hour', {utc_timestamp_sql("published_at")}) AS window_start, word, count(*) AS count
FROM {TOKENS} WHERE word IN {TARGETS} AND {utc_timestamp_sql("received_at")} <= {utc_timestamp_sql("published_at")} + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_replay_safe_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all words in the stream, deduplicating redelivered records so each article counts exactly once."""
    return _run_streaming_job(ReplaySafeCount, spark, data_dir)


STREAM_REPLAY_SAFE_COUNT_SQL = (
    f"SELECT word, count(*) AS count FROM {ARTICLE_TOKENS} GROUP BY word"
)


def stream_sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per 24-hour window, sliding every six hours and excluding stop words."""
    return _run_streaming_job(SlidingTopWords, spark, data_dir)


STREAM_SLIDING_TOP_WORDS_SQL = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word)::INT AS rank, word, count
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, {utc_timestamp_sql("published_at")}) - to_hours(back) AS window_start, word, count(*) AS count
    FROM {TOKENS}, (VALUES (0), (6), (12), (18)) starts(back)
    WHERE published_at IS NOT NULL AND word NOT IN {STOP_WORDS} GROUP BY ALL
)
QUALIFY rank <= 10
"""


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a watchlist alert when a term's running count reaches a power of ten."""
    return _run_streaming_job(WatchlistAlerts, spark, data_dir)


STREAM_WATCHLIST_ALERTS_SQL = f"""
SELECT list_id, word, threshold, reached_at
FROM (SELECT DISTINCT list_id, term AS word FROM watch_terms) JOIN (
    SELECT word, row_number() OVER (PARTITION BY word ORDER BY received_at) AS threshold,
           {utc_timestamp_sql("received_at")} AS reached_at
    FROM {ARTICLE_TOKENS} QUALIFY regexp_full_match(threshold::VARCHAR, '10+')
) USING (word)
"""


def stream_mention_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize target mentions by source and word, using a one-hour inactivity gap."""
    return _run_streaming_job(MentionSessions, spark, data_dir)


STREAM_MENTION_SESSIONS_SQL = f"""
WITH mentions AS (
    SELECT source_id, word, {utc_timestamp_sql("published_at")} AS moment, {_mentions("description")} AS n
    FROM news_articles, {TARGET_TABLE} targets(word) WHERE source_id IS NOT NULL AND published_at IS NOT NULL
), gaps AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY source_id, word ORDER BY moment) + INTERVAL 1 HOUR AS opens
    FROM mentions WHERE n > 0
)
SELECT source_id, word, min(moment) AS first_at, max(moment) AS last_at, count(*) AS records, sum(n)::BIGINT AS count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_id, word ORDER BY moment) AS burst FROM gaps)
GROUP BY source_id, word, burst
"""


def stream_target_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the article and revision streams within 48 hours, and report revisions that change a target's count."""
    return _run_streaming_job(RevisionAlerts, spark, data_dir)


STREAM_TARGET_REVISION_ALERTS_SQL = f"""
SELECT * FROM (
    SELECT revision_id, word, article_id, {_mentions("article.description")} AS old_count,
           CASE change_kind WHEN 'correct' THEN {_mentions("revision.description")} ELSE 0 END AS new_count
    FROM (SELECT DISTINCT * FROM article_revisions) revision JOIN {ARTICLES} article USING (article_id),
         {TARGET_TABLE} targets(word)
    WHERE change_kind IN ('correct', 'retract') AND abs(epoch_us(revised_at) - epoch_us(received_at)) <= 48 * 3600e6
) WHERE old_count <> new_count
"""
