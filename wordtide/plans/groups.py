"""Reports by topic and by source."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import groups, lengths, similarity, vocabulary
from wordtide.operators.counting import count_words
from wordtide.operators.tokens import remove_stop_words
from wordtide.plans.sql import (
    ARTICLE_TOKENS,
    ARTICLES,
    STOP_WORDS,
    TARGETS,
    TOKENS,
    words_sql,
)
from wordtide.sources.tables import read_articles, read_deliveries, read_table


def word_count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and relative frequency per topic."""
    return groups.word_shares(read_deliveries(spark, data_dir), ["label"])


WORD_COUNT_BY_LABEL_SQL = f"""
SELECT label, word, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM {TOKENS} GROUP BY label, word
"""


def label_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's 25 most overrepresented words relative to other topics, by log-likelihood ratio."""
    return groups.distinctive_words(read_deliveries(spark, data_dir), "label")


LABEL_DISTINCTIVE_WORDS_SQL = f"""
WITH cells AS (
    SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY label) AS inside,
           sum(a) OVER () - sum(a) OVER (PARTITION BY label) AS outside
    FROM (SELECT label, word, count(*) AS a FROM {TOKENS} WHERE label IS NOT NULL GROUP BY ALL)
), scored AS (
    SELECT *, (a + b) / (inside + outside) AS p,
           2 * (a * ln(a / (inside * p)) + CASE WHEN b > 0 THEN b * ln(b / (outside * p)) ELSE 0 END) AS score
    FROM cells WHERE a * outside > b * inside
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(score, 6) DESC, word)::INT AS rank,
       word, a AS count, score
FROM scored QUALIFY rank <= 25
"""


def stop_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new stop words that have a similarly high document frequency in every topic."""
    return groups.suggest_stop_words(
        read_articles(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


STOP_WORD_SUGGESTIONS_SQL = f"""
WITH topics AS (SELECT label, count(*) AS articles FROM {ARTICLES} WHERE label BETWEEN 1 AND 4 GROUP BY label),
shares AS (
    SELECT word, count(DISTINCT article_id) / articles AS share
    FROM {ARTICLE_TOKENS} JOIN topics USING (label) WHERE word NOT IN {STOP_WORDS} GROUP BY word, label, articles
)
SELECT word, min(share) AS lowest_share, max(share) AS highest_share FROM shares GROUP BY word
HAVING count(*) = (SELECT count(*) FROM topics) AND lowest_share >= 0.01 AND highest_share <= 2 * lowest_share
"""


def description_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number of words per description for each topic, with exact percentiles."""
    return lengths.length_profile(read_deliveries(spark, data_dir), "label")


DESCRIPTION_LENGTH_PROFILE_SQL = f"""
SELECT label, count(*) AS records, count(*) FILTER (length = 0) AS wordless, avg(length) AS mean_words,
       list(length ORDER BY length)[(count(*) + 1) // 2] AS median_words,
       list(length ORDER BY length)[(95 * count(*) + 99) // 100] AS p95_words, max(length) AS max_words
FROM (SELECT label, len({words_sql("description")}) AS length FROM news_articles) GROUP BY label
"""


def top_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's ten most frequent words, excluding stop words."""
    ranked = groups.top_words(
        read_deliveries(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
        "source_id",
    )
    enriched = ranked.join(
        read_table(spark, data_dir, "news_sources"), "source_id", "left"
    )
    return enriched.select("source_id", "source_name", "rank", "word", "count")


TOP_WORDS_PER_SOURCE_SQL = f"""
SELECT source_id, source_name, row_number() OVER (PARTITION BY source_id ORDER BY count DESC, word)::INT AS rank,
       word, count
FROM (SELECT source_id, word, count(*) AS count FROM {TOKENS} WHERE word NOT IN {STOP_WORDS} GROUP BY ALL)
LEFT JOIN news_sources USING (source_id) QUALIFY rank <= 10
"""


def source_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record, token, target token and distinct word counts by source, by area and overall."""
    return groups.source_area_rollup(
        read_deliveries(spark, data_dir), read_table(spark, data_dir, "news_sources")
    )


SOURCE_AREA_ROLLUP_SQL = f"""
SELECT CASE grouping(area, source_id) WHEN 0 THEN 'source' WHEN 1 THEN 'area' ELSE 'total' END AS level,
       area, source_id, count(*) - count(word) AS records, count(word) AS tokens,
       count(*) FILTER (word IN {TARGETS}) AS target_tokens, count(DISTINCT word) AS distinct_words
FROM (
    SELECT coalesce(area, 'unknown') AS area, source_id, word
    FROM (SELECT source_id, word FROM {TOKENS} UNION ALL SELECT source_id, NULL FROM news_articles)
    LEFT JOIN news_sources USING (source_id)
)
GROUP BY ROLLUP (area, source_id)
"""


def source_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's five nearest neighbours by cosine similarity of word frequencies."""
    counts = count_words(
        read_deliveries(spark, data_dir).dropna(subset="source_id"), by=["source_id"]
    )
    return similarity.similar_sources(
        remove_stop_words(counts, read_table(spark, data_dir, "stop_words"))
    )


SOURCE_SIMILARITY_SQL = f"""
WITH cells AS (
    SELECT source_id, word, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY source_id)) AS weight
    FROM {TOKENS} WHERE source_id IS NOT NULL AND word NOT IN {STOP_WORDS} GROUP BY source_id, word
), pairs AS (
    SELECT one.source_id, other.source_id AS other_source_id, sum(one.weight * other.weight) AS similarity
    FROM cells one JOIN cells other ON one.word = other.word AND one.source_id <> other.source_id GROUP BY ALL
)
SELECT source_id,
       row_number() OVER (PARTITION BY source_id ORDER BY round(similarity, 9) DESC, other_source_id)::INT AS rank,
       other_source_id, similarity
FROM pairs QUALIFY rank <= 5
"""


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each source's word rank-frequency distribution to detect templated text."""
    return vocabulary.zipf_fit(
        count_words(read_deliveries(spark, data_dir), by=["source_id"]), "source_id"
    )


ZIPF_FIT_SQL = f"""
SELECT source_id, count(*) AS words, -regr_slope(y, x) AS exponent, regr_intercept(y, x) AS intercept,
       corr(y, x) ** 2 AS r_squared
FROM (
    SELECT source_id, ln(count(*)) AS y, ln(row_number() OVER (PARTITION BY source_id ORDER BY count(*) DESC)) AS x
    FROM {TOKENS} GROUP BY source_id, word
)
GROUP BY source_id HAVING min(y) < max(y)
"""
