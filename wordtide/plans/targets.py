"""Reports on target words and user watchlists."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.jobs.digests import publish_digests
from wordtide.jobs.index import InvertedIndex
from wordtide.operators import targets, watchlists
from wordtide.plans.counts import word_count_all
from wordtide.plans.sql import (
    ARTICLE_TOKENS,
    COUNTS,
    DATED_ARTICLES,
    STOP_WORDS,
    TARGET_TABLE,
    TARGETS,
    tokens_sql,
    utc_timestamp_sql,
    words_sql,
)
from wordtide.sources.scratch import create_scratch_folder
from wordtide.sources.tables import read_articles, read_deliveries, read_table


def target_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a target word with five words of context on either side."""
    return targets.concordance(read_articles(spark, data_dir))


TARGET_CONCORDANCE_SQL = f"""
SELECT article_id, position::INT AS position, word,
       coalesce(string_agg(word, ' ') OVER (text ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS left_context,
       coalesce(string_agg(word, ' ') OVER (text ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS right_context
FROM {ARTICLE_TOKENS} WINDOW text AS (PARTITION BY article_id ORDER BY position) QUALIFY word IN {TARGETS}
"""


def target_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target word's daily count, rate per million, seven-day rolling sum and running total."""
    return targets.daily_trend(read_deliveries(spark, data_dir))


TARGET_DAILY_TREND_SQL = f"""
WITH calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM {DATED_ARTICLES}),
daily AS (
    SELECT target AS word, day, count(*) FILTER (tokens.word = target) AS count, count(tokens.word) AS all_words
    FROM (SELECT * FROM calendar, {TARGET_TABLE} targets(target)) LEFT JOIN {tokens_sql(DATED_ARTICLES)} tokens USING (day)
    GROUP BY target, day
)
SELECT word, day, count, 1e6 * count / nullif(all_words, 0) AS per_million,
       sum(count) OVER (PARTITION BY word ORDER BY day ROWS 6 PRECEDING)::BIGINT AS count_7d,
       sum(count) OVER (PARTITION BY word ORDER BY day)::BIGINT AS running_count
FROM daily
"""


def target_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 words that co-occur in articles with each target, ranked by Dice coefficient."""
    return targets.cooccurrence(
        read_articles(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


TARGET_COOCCURRENCE_SQL = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS articles
    FROM (SELECT DISTINCT article_id, word FROM {ARTICLE_TOKENS})
), pairs AS (
    SELECT one.word AS target, other.word, count(*) AS together, 2 * together / (one.articles + other.articles) AS dice
    FROM held one JOIN held other USING (article_id)
    WHERE one.word IN {TARGETS} AND other.word <> one.word AND other.word NOT IN {STOP_WORDS}
    GROUP BY one.word, other.word, one.articles, other.articles HAVING together >= 2
)
SELECT target, row_number() OVER (PARTITION BY target ORDER BY dice DESC, word)::INT AS rank, word, together, dice
FROM pairs QUALIFY rank <= 50
"""


def target_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 articles by BM25 relevance to the target words."""
    return targets.search(read_deliveries(spark, data_dir))


TARGET_ARTICLE_SEARCH_SQL = f"""
WITH tokens AS {ARTICLE_TOKENS},
lengths AS (
    SELECT article_id, count(*) AS length, count(*) OVER () AS articles, avg(count(*)) OVER () AS mean_length
    FROM tokens GROUP BY article_id
), hits AS (
    SELECT article_id, count(*) AS f, count(*) OVER (PARTITION BY word) AS holders
    FROM tokens WHERE word IN {TARGETS} GROUP BY article_id, word
), scores AS (
    SELECT article_id, sum(
        ln(1 + (articles - holders + 0.5) / (holders + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS score
    FROM hits JOIN lengths USING (article_id) GROUP BY article_id
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, article_id)::INT AS rank, * FROM scores QUALIFY rank <= 100
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index mapping each word to its articles and positions, and read it back."""
    index = InvertedIndex(spark, f"{create_scratch_folder(spark, 'output')}/index")
    index.build(read_articles(spark, data_dir))
    return index.read()


INVERTED_INDEX_SQL = f"""
SELECT word, article_id, count(*) AS count, list_sort(list(position::INT)) AS positions
FROM {ARTICLE_TOKENS} GROUP BY word, article_id
"""


def watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term occurrences for all watchlists at once."""
    return watchlists.watchlist_counts(
        word_count_all(spark, data_dir), read_table(spark, data_dir, "watch_terms")
    )


WATCHLIST_COUNTS_SQL = f"SELECT DISTINCT list_id, word, count FROM watch_terms JOIN {COUNTS} ON term = word"


def watchlist_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched watchlist terms with the reason and the occurrence count of their normalized form."""
    return watchlists.audit_terms(
        word_count_all(spark, data_dir), read_table(spark, data_dir, "watch_terms")
    )


WATCHLIST_TERM_AUDIT_SQL = f"""
WITH counts AS {COUNTS},
terms AS (
    SELECT DISTINCT list_id, term, {words_sql("term")} AS words, coalesce(array_to_string(words, ' '), '') AS suggestion
    FROM watch_terms WHERE term IS NOT NULL AND term NOT IN (SELECT word FROM counts)
)
SELECT list_id, term,
       CASE WHEN len(words) = 0 THEN 'no_word' WHEN len(words) > 1 THEN 'phrase'
            WHEN suggestion <> term THEN 'not_clean' ELSE 'unseen' END AS reason,
       suggestion, coalesce(count, 0) AS missed
FROM terms LEFT JOIN counts ON word = suggestion
"""


def watchlist_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of multi-word watchlist terms, which single-token matching misses."""
    return watchlists.phrase_counts(
        read_deliveries(spark, data_dir), read_table(spark, data_dir, "watch_terms")
    )


WATCHLIST_PHRASE_COUNTS_SQL = f"""
WITH listed AS (
    SELECT DISTINCT list_id, words, array_to_string(words, ' ') AS phrase
    FROM (SELECT list_id, {words_sql("term")} AS words FROM watch_terms) WHERE len(words) >= 2
), parts AS (
    SELECT phrase, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT phrase, words FROM listed)
), found AS (
    SELECT phrase, article_id
    FROM parts JOIN {tokens_sql("(SELECT *, row_number() OVER () AS delivery FROM news_articles)")} USING (word)
    GROUP BY phrase, length, article_id, delivery, position - place HAVING count(*) = length
)
SELECT list_id, phrase, count(article_id) AS count, count(DISTINCT article_id) AS articles
FROM listed LEFT JOIN found USING (phrase) GROUP BY list_id, phrase
"""


def watchlist_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten latest matching articles per watchlist and day, and read them back."""
    articles = read_articles(spark, data_dir)
    watch_terms = read_table(spark, data_dir, "watch_terms")
    return publish_digests(
        articles, watch_terms, create_scratch_folder(spark, "output")
    )


WATCHLIST_DAILY_DIGEST_SQL = f"""
SELECT list_id, day,
       row_number() OVER (PARTITION BY list_id, day ORDER BY received_at DESC, article_id DESC)::INT AS rank,
       article_id, title, matched_words, mentions
FROM (
    SELECT list_id, {utc_timestamp_sql("received_at")}::DATE AS day, received_at, article_id, title,
           list_sort(list(DISTINCT word)) AS matched_words, count(*) AS mentions
    FROM {ARTICLE_TOKENS} JOIN (SELECT DISTINCT list_id, term AS word FROM watch_terms) USING (word) GROUP BY ALL
)
QUALIFY rank <= 10
"""
