"""Audits of text cleaning: which spellings it merges and how much data it loses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    explode,
    explode_outer,
    lower,
    split,
    struct,
    when,
)

from wordtide.functions.numbers import total
from wordtide.functions.text import (
    TARGET_WORDS,
    UNICODE_WORD_CHARACTERS,
    normalize_token,
    has_non_ascii,
    has_words,
    split_on_whitespace,
)
from wordtide.operators.tokens import raw_tokens

# An HTML entity such as '&amp;', or a numeric one missing its ampersand, such as '#39;'.
_HTML_ENTITY_PATTERN = "&[A-Za-z]+;|#[0-9]+;"


def cleaning_collisions(texts: DataFrame, text_col: str = "description") -> DataFrame:
    """Find words that two or more raw ``forms`` normalize to (e.g. 'U.S.' and 'us'), with the most frequent form.

    Forms are counted first, so each distinct form is normalized only once.
    """
    forms = (
        raw_tokens(texts, text_col)
        .groupBy("raw_token")
        .count()
        .withColumn("word", normalize_token("raw_token"))
    )
    per_word = forms.groupBy("word").agg(
        F.sum("count").alias("count"),
        count_if(col("word") != "").alias("forms"),
        F.min(struct(-col("count"), "raw_token"))["raw_token"].alias("top_form"),
        F.max("count").alias("top_form_count"),
        total("count", where=col("raw_token") == col("word")).alias("unchanged_count"),
    )
    return per_word.filter(col("forms") >= 2)


def cleaning_loss(
    texts: DataFrame, group_col: str, text_col: str = "description"
) -> DataFrame:
    """Count each group's non-empty raw tokens (``pieces``) and how many of them cleaning corrupts.

    ``emptied`` tokens lose every character, and ``glued`` tokens lose a character between retained ones.
    ``non_ascii`` and ``entities`` count tokens containing non-ASCII characters and HTML entities.
    A token may be counted in several columns.
    """
    token = col("piece")
    tokens = texts.select(
        group_col, explode_outer(split_on_whitespace(text_col)).alias("piece")
    )
    # Most tokens are plain letters, so one cheap regex lets them skip the remaining checks.
    tokens = tokens.withColumn("touched", token.rlike(r"\W"))
    loss_checks = {
        "emptied": ~has_words(token),
        "glued": lower(token).rlike(r"\w\W++\w"),
        "non_ascii": has_non_ascii(token),
        "entities": token.rlike(_HTML_ENTITY_PATTERN),
    }
    return tokens.groupBy(group_col).agg(
        count_if(token != "").alias("pieces"),
        *[
            count_if(when(col("touched"), condition)).alias(name)
            for name, condition in loss_checks.items()
        ],
    )


def find_missed_targets(
    texts: DataFrame,
    targets: Sequence[str] = TARGET_WORDS,
    text_col: str = "description",
) -> DataFrame:
    """Count the mentions of each ``target`` that the word count misses, by the word they are ``counted_as``.

    Cleaning strips punctuation without splitting on it, so 'AP:Asia' counts as 'apasia' and
    "president's" as 'presidents'.
    """
    token = col("raw_token")
    has_target = array_contains(
        array(*[token.contains(target) for target in targets]), True
    )
    tokens = (
        raw_tokens(texts.select(lower(text_col).alias(text_col)), text_col)
        .filter(has_target)
        .groupBy(token)
        .count()
    )
    subtokens = explode(split(token, f"[^{UNICODE_WORD_CHARACTERS}]+"))
    mentions = tokens.select(
        subtokens.alias("target"), normalize_token(token).alias("counted_as"), "count"
    )
    missed = mentions.filter(
        col("target").isin(*targets) & (col("target") != col("counted_as"))
    )
    return missed.groupBy("target", "counted_as").agg(F.sum("count").alias("count"))
