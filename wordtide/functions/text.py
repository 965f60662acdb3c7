"""Text tokenization and normalization.

Text is split on ASCII whitespace and lowercased. Every character other than a-z, 0-9 and
underscore is removed, even within a token: ``U.S.`` becomes ``us`` and ``Café`` becomes ``caf``.
Tokens that are empty after normalization are dropped.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
)

# Default words to count. Targets are matched verbatim, without normalization.
TARGET_WORDS = ("president", "the", "asia")

# Word and delimiter characters. They are listed explicitly because Java matches an enumerated
# character class by table lookup, up to four times as fast as a union of ranges.
WORD_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789_"
WHITE_SPACE = r" \t\n\x0B\f\r"

# Letters, marks, decimal digits and underscore, in any script.
UNICODE_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"

# A single regex is fastest for a few target words; above this limit, a set lookup per token is faster.
_MAX_WORDS_IN_PATTERN = 16


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on runs of whitespace; leading or trailing whitespace produces an empty token."""
    return split(text, f"[{WHITE_SPACE}]+")


def normalize_token(token: Column | str) -> Column:
    """Lowercase a token and remove non-word characters; the result may be empty."""
    return regexp_replace(lower(token), f"[^{WORD_CHARACTERS}]", "")


def words(text: Column | str, among: Sequence[str] | None = None) -> Column:
    """Tokenize text into an ordered array of words, optionally filtered to those in ``among``.

    Null text yields an empty array. Equivalent to normalizing each raw token and dropping the
    empty ones, but about twice as fast because the whole text is normalized at once.
    """
    normalized = regexp_replace(lower(text), f"[^{WORD_CHARACTERS}{WHITE_SPACE}]", "")
    padded = concat_ws(" ", lit(""), normalized)
    if among is None:
        return regexp_extract_all(padded, lit(f"[{WORD_CHARACTERS}]+"), 0)
    if len(among) > _MAX_WORDS_IN_PATTERN:
        return F.filter(words(text), lambda word: word.isin(*among))
    target_pattern = (
        "|".join(word for word in among if word and not word.strip(WORD_CHARACTERS))
        or "(?!)"
    )
    return regexp_extract_all(
        padded, lit(f"[{WHITE_SPACE}]({target_pattern})(?![{WORD_CHARACTERS}])"), 1
    )


def has_words(text: Column | str) -> Column:
    """Return whether the text contains any words after normalization, or null for null text."""
    return lower(text).rlike(f"[{WORD_CHARACTERS}]")


def length_in_words(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null text."""
    return size(words(text)).cast("long")


def word_array(terms: Iterable[str]) -> Column:
    """Return the deduplicated terms as an array literal."""
    return lit(list(dict.fromkeys(terms))).cast("array<string>")


def count_occurrences(tokens: Column | str, word: str) -> Column:
    """Count the occurrences of a word in a token array."""
    return (size(tokens) - size(array_remove(tokens, word))).cast("long")


def target_counts(tokens: Column | str, targets: Iterable[str]) -> Column:
    """Count each distinct target in a token array, returning an array of ``(word, count)`` structs."""
    counts = [
        struct(lit(target), count_occurrences(tokens, target))
        for target in dict.fromkeys(targets)
    ]
    return array(*counts).cast("array<struct<word:string,count:bigint>>")


def is_normalized_word(word: Column) -> Column:
    """Return whether a value is a valid normalized word, or false for null."""
    return word.isNotNull() & word.rlike(rf"\A[{WORD_CHARACTERS}]+\z")


def has_non_ascii(text: Column | str) -> Column:
    """Return whether the text contains a character above U+007F."""
    return octet_length(text) > length(text)


def unicode_words(text: Column | str) -> Column:
    """Tokenize text in any script on Unicode whitespace, keeping letters, marks, digits and ``_``."""
    normalized = regexp_replace(
        lower(text), rf"[^{UNICODE_WORD_CHARACTERS}\p{{IsWhite_Space}}]", ""
    )
    return regexp_extract_all(normalized, lit(r"\P{IsWhite_Space}+"), 0)
