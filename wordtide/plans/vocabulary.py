"""Reports on vocabulary statistics, phrases and keywords."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import keywords, phrases, vocabulary, word_sets
from wordtide.plans.counts import word_count_all
from wordtide.plans.sql import (
    ARTICLE_TOKENS,
    ARTICLES,
    COUNTS,
    STOP_WORDS,
    trigrams_sql,
)
from wordtide.sources.tables import read_articles, read_deliveries, read_table


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's total count, document frequency, source count and IDF."""
    return vocabulary.document_frequency(read_articles(spark, data_dir))


DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, sum(n)::BIGINT AS count, count(*) AS articles, count(DISTINCT source_id) AS sources,
       max(n) AS max_in_article, ln((SELECT count(*) FROM {ARTICLES}) / count(*)) AS idf
FROM (SELECT word, article_id, source_id, count(*) AS n FROM {ARTICLE_TOKENS} GROUP BY ALL) GROUP BY word
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative token coverage at each rank."""
    return vocabulary.rank_coverage(word_count_all(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, count, row_number() OVER ranking AS rank, sum(count) OVER ranking::BIGINT AS cumulative_count,
       sum(count) OVER ranking / sum(count) OVER () AS coverage
FROM {COUNTS} WINDOW ranking AS (ORDER BY count DESC, word)
"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words at each frequency and report what each minimum-count threshold would retain."""
    return vocabulary.frequency_spectrum(word_count_all(spark, data_dir))


FREQUENCY_SPECTRUM_SQL = f"""
SELECT *, sum(words) OVER kept::BIGINT AS words_kept,
       sum(frequency * words) OVER kept / sum(frequency * words) OVER () AS share_kept
FROM (SELECT count AS frequency, count(*) AS words FROM {COUNTS} GROUP BY count)
WINDOW kept AS (ORDER BY frequency DESC)
"""


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top five keywords by TF-IDF."""
    return keywords.article_keywords(read_articles(spark, data_dir))


ARTICLE_KEYWORDS_SQL = f"""
WITH terms AS (SELECT article_id, word, count(*) AS count FROM {ARTICLE_TOKENS} GROUP BY ALL),
scored AS (
    SELECT *, count * ln((SELECT count(DISTINCT article_id) FROM terms) / count(*) OVER (PARTITION BY word)) AS score
    FROM terms
)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY round(score, 9) DESC, word)::INT AS rank,
       word, count, score
FROM scored QUALIFY rank <= 5
"""


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams and trigrams that occur at least three times."""
    return phrases.count_ngrams(read_deliveries(spark, data_dir))


NGRAM_COUNTS_SQL = f"""
WITH runs AS {trigrams_sql("news_articles")}
SELECT ngram, n, count(*) AS count
FROM (SELECT a || ' ' || b AS ngram, 2 AS n FROM runs UNION ALL SELECT a || ' ' || b || ' ' || c, 3 FROM runs)
WHERE ngram IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams with high pointwise mutual information (PMI)."""
    return phrases.collocations(read_deliveries(spark, data_dir))


COLLOCATIONS_SQL = f"""
SELECT a AS first_word, b AS second_word, count, log2(count * pairs / (opening * closing)) AS pmi
FROM (
    SELECT *, sum(count) OVER () AS pairs, sum(count) OVER (PARTITION BY a) AS opening,
           sum(count) OVER (PARTITION BY b) AS closing
    FROM (SELECT a, b, count(*) AS count FROM {trigrams_sql("news_articles")} WHERE b IS NOT NULL GROUP BY ALL)
)
WHERE count >= 5 AND count * pairs >= 8 * opening * closing
"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four words that co-occur in articles, such as the names in a news story."""
    return word_sets.frequent_word_sets(
        read_articles(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


FREQUENT_WORD_SETS_SQL = f"""
WITH RECURSIVE needed AS (SELECT greatest(5, count(*) / 200) FROM {ARTICLES}),
held AS (
    SELECT * FROM (SELECT DISTINCT article_id, word FROM {ARTICLE_TOKENS} WHERE word NOT IN {STOP_WORDS})
    QUALIFY count(*) OVER (PARTITION BY word) >= (FROM needed)
), grown(article_id, word_set, newest, size) AS (
    SELECT article_id, word, word, 1 FROM held
    UNION ALL
    SELECT article_id, word_set || ' ' || word, word, size + 1 FROM grown JOIN held USING (article_id)
    WHERE word > newest AND size < 4 QUALIFY count(*) OVER (PARTITION BY word_set, word) >= (FROM needed)
)
SELECT word_set, size, count(*) AS articles FROM grown WHERE size > 1 GROUP BY ALL
"""
