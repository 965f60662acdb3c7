"""Tokenization of text columns into one row per token."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from wordtide import settings
from wordtide.functions.hashes import hash_bucket
from wordtide.functions.numbers import total
from wordtide.functions.text import (
    TARGET_WORDS,
    normalize_token,
    split_on_whitespace,
    words,
)

Columns = Sequence[Column | str]

_ROW_BYTES = 8
_STOP_WORD_SHARDS = 64


def raw_tokens(
    texts: DataFrame, text_col: str = "description", keep: Columns = ()
) -> DataFrame:
    """Split text on whitespace into one row per ``raw_token`` with its ``position``, including empty tokens."""
    return texts.select(
        *keep, posexplode(split_on_whitespace(text_col)).alias("position", "raw_token")
    )


def token_table(
    texts: DataFrame,
    text_col: str = "description",
    keep: Columns = (),
    targets: Sequence[str] = TARGET_WORDS,
) -> DataFrame:
    """Return the raw tokens with their normalized ``word`` (possibly empty) and an ``is_target`` flag."""
    tokens = raw_tokens(texts, text_col, keep).withColumn(
        "word", normalize_token("raw_token")
    )
    return tokens.withColumn("is_target", col("word").isin(*targets))


def word_rows(
    texts: DataFrame,
    text_col: str = "description",
    keep: Columns = (),
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per ``word`` occurrence, restricted to ``targets`` if given."""
    return texts.select(*keep, explode(words(text_col, among=targets)).alias("word"))


def term_rows(
    texts: DataFrame, text_col: str = "description", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per text and distinct ``word``, with its ``count`` and a zero-based ``term`` index.

    Each text's words are sorted and run-length encoded within the row. Unlike grouping by text and
    word, this needs no shuffle and no hash table that grows with the partition.
    """
    sorted_words = texts.select(*keep, sort_array(words(text_col)).alias("sorted"))
    return _run_length_encode(sorted_words, word_of=lambda item: item).select(
        *keep, "term", "word", "count"
    )


def posting_rows(
    texts: DataFrame, text_col: str = "description", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per text and distinct ``word``, with its ``count`` and ascending ``positions`` in that text."""
    indexed_words = transform(
        words(text_col),
        lambda word, index: struct(word.alias("word"), index.alias("position")),
    )
    runs = _run_length_encode(
        texts.select(*keep, sort_array(indexed_words).alias("sorted")),
        word_of=lambda item: item["word"],
    )
    occurrences = F.slice("sorted", col("start") + 1, col("count").cast("int"))
    return runs.select(
        *keep, "word", "count", occurrences["position"].alias("positions")
    )


def _run_length_encode(
    rows: DataFrame, word_of: Callable[[Column], Column]
) -> DataFrame:
    """Run-length encode the ``sorted`` array into one row per ``word``, with its ``term`` index, ``start`` and ``count``."""

    def get_word(index: Column) -> Column:
        return word_of(get("sorted", index))

    indices = sequence(lit(0), size("sorted"))
    with_boundaries = rows.withColumn(
        "cuts",
        F.filter(
            indices, lambda index: ~get_word(index).eqNullSafe(get_word(index - 1))
        ),
    )
    runs = with_boundaries.select(
        "*", posexplode(F.slice("cuts", 2, size("cuts"))).alias("term", "end")
    )
    start = get("cuts", col("term"))
    return runs.withColumns(
        {
            "start": start,
            "count": (col("end") - start).cast("long"),
            "word": get_word(start),
        }
    )


def ngram_rows(
    texts: DataFrame, output_cols: Sequence[str], text_col: str = "description"
) -> DataFrame:
    """Return the n-gram starting at each word, one word per output column, null-padded past the end of the text."""
    tokenized = texts.select(words(text_col).alias("words"))
    shifted = [
        F.slice("words", start, size("words")).alias(name)
        for start, name in enumerate(output_cols, 1)
    ]
    return tokenized.select(inline(arrays_zip(*shifted)))


def remove_stop_words(
    rows: DataFrame, stop_words: DataFrame, word_col: str = "word"
) -> DataFrame:
    """Remove the rows whose word exactly matches a value in ``stop_words.word``.

    The list is broadcast if its measured size is within the broadcast limit. Otherwise the join is salted
    and the list is replicated to every shard, because stop words are the keys most likely to cause skew.
    """
    stop_list = stop_words.select(col("word").alias("stop_word"))
    is_stop_word = col(word_col) == col("stop_word")
    (size_bytes,) = stop_list.agg(total(octet_length("stop_word") + _ROW_BYTES)).first()
    if size_bytes <= settings.broadcast_bytes(rows.sparkSession):
        return rows.join(broadcast(stop_list), is_stop_word, "left_anti")
    stop_list = stop_list.withColumn(
        "stop_shard", explode(sequence(lit(0), lit(_STOP_WORD_SHARDS - 1)))
    )
    is_same_shard = hash_bucket(*rows.columns, slots=_STOP_WORD_SHARDS) == col(
        "stop_shard"
    )
    return rows.join(stop_list, is_stop_word & is_same_shard, "left_anti")
