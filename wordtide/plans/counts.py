"""Reports on tokens, word counts and totals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from wordtide.functions.numbers import total
from wordtide.functions.text import TARGET_WORDS, length_in_words
from wordtide.operators import counting, quality, tokens
from wordtide.plans.sql import (
    COUNTS,
    TARGET_TABLE,
    TARGETS,
    TOKENS,
    clean_token_sql,
    lowercase_sql,
    raw_tokens_sql,
    tokens_sql,
    words_sql,
)
from wordtide.sources.scratch import create_scratch_folder, write_table
from wordtide.sources.tables import read_deliveries, read_table, repartition_small_scan

# Maps each non-news table to its text column.
TEXT_COLUMNS = {
    "documents": "text",
    "conversations": "text",
    "pages": "html",
    "benchmark": "text",
}


def word_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the news descriptions."""
    return counting.count_words(read_deliveries(spark, data_dir))


WORD_COUNT_ALL_SQL = f"SELECT * FROM {COUNTS}"


def word_count_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target words in the news descriptions."""
    return counting.count_words(read_deliveries(spark, data_dir), targets=TARGET_WORDS)


WORD_COUNT_TARGETS_SQL = f"SELECT * FROM {COUNTS} WHERE word IN {TARGETS}"


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and normalized tokens of every description, with their positions."""
    return tokens.token_table(read_deliveries(spark, data_dir), keep=["article_id"])


TOKEN_TABLE_SQL = f"""
SELECT article_id, position::INT AS position, raw_token, {clean_token_sql("raw_token")} AS word, word IN {TARGETS} AS is_target
FROM (
    SELECT article_id, unnest(pieces) AS raw_token, generate_subscripts(pieces, 1) - 1 AS position
    FROM (SELECT article_id, {raw_tokens_sql("description")} AS pieces FROM news_articles)
)
"""


def raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw whitespace-delimited tokens, including empty ones."""
    return tokens.raw_tokens(read_deliveries(spark, data_dir), keep=["article_id"])


RAW_TOKENS_SQL = f"SELECT article_id, position, raw_token FROM ({TOKEN_TABLE_SQL})"


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens after lowercasing and cleaning, including those that become empty."""
    return token_table(spark, data_dir).select("article_id", "position", "word")


CLEAN_TOKENS_SQL = f"SELECT article_id, position, word FROM ({TOKEN_TABLE_SQL})"


def nonempty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty normalized tokens, one row per occurrence."""
    return tokens.word_rows(read_deliveries(spark, data_dir), keep=["article_id"])


NONEMPTY_TOKENS_SQL = f"SELECT article_id, word FROM {TOKENS}"


def target_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every occurrence of a target word."""
    return tokens.word_rows(
        read_deliveries(spark, data_dir), keep=["article_id"], targets=TARGET_WORDS
    )


TARGET_TOKENS_SQL = f"SELECT article_id, word FROM {TOKENS} WHERE word IN {TARGETS}"


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all input records, including those with no words."""
    return read_table(spark, data_dir, "news_articles").agg(count("*").alias("records"))


RECORD_COUNT_SQL = "SELECT count(*) AS records FROM news_articles"


def token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of word occurrences."""
    return read_deliveries(spark, data_dir).agg(
        total(length_in_words("description")).alias("tokens")
    )


TOKEN_TOTAL_SQL = f"SELECT count(*) AS tokens FROM {TOKENS}"


def target_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of target word occurrences."""
    return target_tokens(spark, data_dir).agg(count("*").alias("tokens"))


TARGET_TOTAL_SQL = f"SELECT count(*) AS tokens FROM {TOKENS} WHERE word IN {TARGETS}"


def unique_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct words."""
    return nonempty_tokens(spark, data_dir).agg(
        count_distinct("word").alias("unique_words")
    )


UNIQUE_WORD_TOTAL_SQL = f"SELECT count(DISTINCT word) AS unique_words FROM {TOKENS}"


def target_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every target word appears in newly computed counts."""
    return quality.target_presence(word_count_targets(spark, data_dir))


TARGET_PRESENCE_SQL = f"""
SELECT word, count IS NOT NULL AS present FROM {TARGET_TABLE} targets(word) LEFT JOIN {COUNTS} USING (word)
"""


def reconcile_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target and all-words counts independently and reconcile them for each target."""
    return quality.reconcile(
        word_count_targets(spark, data_dir), parquet_roundtrip(spark, data_dir)
    )


RECONCILE_TARGETS_SQL = f"""
SELECT word, coalesce(count, 0) AS target_count, coalesce(count, 0) AS all_count, true AS consistent
FROM {TARGET_TABLE} targets(word) LEFT JOIN {COUNTS} USING (word)
"""


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts of all words as Parquet and read them back."""
    return write_table(
        word_count_all(spark, data_dir),
        f"{create_scratch_folder(spark, 'output')}/word_count_all",
    )


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an all-words result and preview its 20 most frequent words."""
    return counting.most_frequent(parquet_roundtrip(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent words in the source text without writing any output."""
    return counting.most_frequent(word_count_all(spark, data_dir))


MOST_FREQUENT_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count FROM {COUNTS} QUALIFY rank <= 20
"""


def text_column_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word in documents, conversations, web pages and benchmark items, per table."""
    texts = [
        repartition_small_scan(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), col(text_col).alias("text")
        )
        for name, text_col in TEXT_COLUMNS.items()
    ]
    return counting.count_words(
        reduce(DataFrame.union, texts), "text", by=["table_name"]
    )


TEXT_COLUMN_WORD_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, word, count(*) AS count FROM {tokens_sql(name, text_col)} GROUP BY word"
    for name, text_col in TEXT_COLUMNS.items()
)


def title_description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts in titles and descriptions to identify words more common in headlines."""
    return counting.count_title_and_description(read_deliveries(spark, data_dir))


TITLE_DESCRIPTION_COUNTS_SQL = f"""
WITH texts AS (SELECT {words_sql("title")} AS head, {words_sql("description")} AS body FROM news_articles)
SELECT word, count(*) FILTER (place = 'title') AS title_count,
       count(*) FILTER (place = 'description') AS description_count, count(*) FILTER (place = 'both') AS rows_with_both
FROM (
    SELECT unnest(head) AS word, 'title' AS place FROM texts
    UNION ALL SELECT unnest(body), 'description' FROM texts
    UNION ALL SELECT unnest(list_intersect(head, body)), 'both' FROM texts
)
GROUP BY word
"""


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the documents by language, preserving accents and non-Latin scripts."""
    return counting.count_unicode_words(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        "text",
        by=["lang"],
    )


UNICODE_WORD_COUNT_SQL = rf"""
SELECT lang, word, count(*) AS count, regexp_matches(word, '[^\x00-\x7F]') AS non_ascii
FROM (
    SELECT lang, regexp_replace({lowercase_sql("piece")}, '[^\pL\pM\p{{Nd}}_]', '', 'g') AS word
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[\t-\r\x85\pZ]+')) AS piece FROM documents)
)
WHERE word <> ''
GROUP BY lang, word
"""
