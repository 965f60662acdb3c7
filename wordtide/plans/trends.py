"""Reports on how word use changes over time."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import trends
from wordtide.plans.sql import DATED_ARTICLES, tokens_sql, utc_timestamp_sql, words_sql
from wordtide.sources.tables import read_deliveries

_DAILY_COUNTS = f"(SELECT day, word, count(*) AS count FROM {tokens_sql(DATED_ARTICLES)} GROUP BY ALL)"


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's ten words that rose most sharply against the week before."""
    return trends.trending_words(read_deliveries(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH daily AS {_DAILY_COUNTS},
scored AS (
    SELECT today.day, today.word, today.count, coalesce(sum(earlier.count), 0)::BIGINT AS prior_count,
           today.count / (prior_count + 1) AS score
    FROM daily today LEFT JOIN daily earlier ON earlier.word = today.word AND today.day - earlier.day BETWEEN 1 AND 7
    WHERE today.count >= 3 AND today.day >= (SELECT min(day) + 7 FROM {DATED_ARTICLES})
    GROUP BY today.day, today.word, today.count
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, word)::INT AS rank, word, count, prior_count, score
FROM scored QUALIFY rank <= 10
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct words, new words and cumulative vocabulary size per day."""
    return trends.vocabulary_growth(read_deliveries(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
SELECT *, sum(new_words) OVER (ORDER BY day)::BIGINT AS vocabulary
FROM (
    SELECT day, coalesce(sum(count), 0)::BIGINT AS tokens, count(word) AS distinct_words,
           count(*) FILTER (day = first_day) AS new_words
    FROM (SELECT DISTINCT day FROM {DATED_ARTICLES})
    LEFT JOIN (SELECT *, min(day) OVER (PARTITION BY word) AS first_day FROM {_DAILY_COUNTS}) USING (day)
    GROUP BY day
)
"""


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of daily counts by arrival delay in days, to help choose a late-data cutoff."""
    return trends.arrival_completeness(read_deliveries(spark, data_dir))


ARRIVAL_COMPLETENESS_SQL = f"""
SELECT *, sum(tokens) OVER (same_day ORDER BY days_late) / nullif(sum(tokens) OVER same_day, 0) AS share_arrived
FROM (
    SELECT day, greatest({utc_timestamp_sql("received_at")}::DATE - day, 0)::INT AS days_late,
           sum(len({words_sql("description")}))::BIGINT AS tokens
    FROM {DATED_ARTICLES} GROUP BY ALL
)
WINDOW same_day AS (PARTITION BY day)
"""


def weekly_word_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each topic's word distribution using Jensen-Shannon divergence."""
    return trends.weekly_drift(read_deliveries(spark, data_dir), "label")


WEEKLY_WORD_DRIFT_SQL = f"""
WITH shares AS (
    SELECT label, week_start, word, count(*) / sum(count(*)) OVER (PARTITION BY label, week_start) AS share
    FROM (SELECT label, date_trunc('week', day)::DATE AS week_start, word FROM {tokens_sql(DATED_ARTICLES)})
    WHERE label IS NOT NULL GROUP BY label, week_start, word
), paired AS (
    SELECT label, week_start, this.share AS p, prior.share AS q, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS m
    FROM shares this
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM shares) prior USING (label, week_start, word)
)
SELECT label, week_start, (sum(p * log2(p / m)) + sum(q * log2(q / m))) / 2 AS divergence,
       count(*) - count(q) AS gained_words, count(*) - count(p) AS lost_words
FROM paired GROUP BY label, week_start HAVING count(p) > 0 AND count(q) > 0
"""
