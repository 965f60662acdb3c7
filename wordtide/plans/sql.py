"""DuckDB SQL fragments shared by the report queries."""

TARGETS = "('president', 'the', 'asia')"
TARGET_TABLE = "(VALUES ('president'), ('the'), ('asia'))"
ARTICLES = "(SELECT DISTINCT * FROM news_articles)"
STOP_WORDS = "(SELECT word FROM stop_words WHERE word IS NOT NULL)"


def raw_tokens_sql(text: str) -> str:
    """Build SQL that splits text on whitespace into a list of raw tokens."""
    return rf"regexp_split_to_array({text}, '[\t-\r ]+')"


def lowercase_sql(text: str) -> str:
    """Build SQL for Unicode-compliant lowercasing; DuckDB's ``lower`` omits the combining dot for U+0130."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def clean_token_sql(token: str) -> str:
    """Build SQL that normalizes a raw token by lowercasing it and removing characters outside ``[a-z0-9_]``."""
    return f"regexp_replace(lower({token}), '[^a-z0-9_]', '', 'g')"


def words_sql(text: str) -> str:
    """Build SQL that tokenizes text into a list of normalized, non-empty words."""
    cleaned_tokens = f"list_transform({raw_tokens_sql(text)}, lambda piece: {clean_token_sql('piece')})"
    return f"coalesce(list_filter({cleaned_tokens}, lambda kept: kept <> ''), [])"


def tokens_sql(table: str, text_column: str = "description") -> str:
    """Build SQL that explodes a text column into one row per token, adding ``word`` and ``position``."""
    return f"""(
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position
        FROM (SELECT * REPLACE (NULL AS {text_column}), {words_sql(text_column)} AS words FROM {table})
    )"""


def trigrams_sql(table: str) -> str:
    """Build SQL that selects each word ``a`` in a table's descriptions with the next two, ``b`` and ``c``."""
    words_query = f"SELECT {words_sql('description')} AS words FROM {table}"
    return f"(SELECT unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c FROM ({words_query}))"


def utc_timestamp_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


TOKENS = tokens_sql("news_articles")
ARTICLE_TOKENS = tokens_sql(ARTICLES)
COUNTS = f"(SELECT word, count(*) AS count FROM {TOKENS} GROUP BY word)"
DATED_ARTICLES = f"(SELECT *, {utc_timestamp_sql('published_at')}::DATE AS day FROM news_articles WHERE published_at IS NOT NULL)"
