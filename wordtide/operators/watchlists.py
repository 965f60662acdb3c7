"""Counts and audits for user watchlists, stored as a table of ``list_id`` and raw ``term``.

Counts are always aggregated by word or phrase before joining to the watchlists, which avoids
per-occurrence fan-out when a common word appears in many lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from wordtide.functions.hashes import hash_bucket
from wordtide.functions.text import is_normalized_word, words
from wordtide.operators.skew import MAX_SLOT_ENTRIES, skew_safe_left_join
from wordtide.sources.scratch import materialize, materialize_with_metrics


def watched_words(watch_terms: DataFrame) -> DataFrame:
    """Return distinct ``list_id`` and ``word`` pairs for terms that are already normalized words."""
    terms = watch_terms.filter(is_normalized_word(col("term")))
    return terms.select("list_id", col("term").alias("word")).distinct()


def watchlist_counts(counts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return the ``count`` of each matched term per watchlist. Terms are matched without normalization."""
    joined = skew_safe_left_join(
        watched_words(watch_terms), counts, ["word"], spread_by="list_id"
    )
    return joined.dropna(subset="count").select("list_id", "word", "count")


def audit_terms(counts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return unmatched terms with a ``reason`` and a normalized ``suggestion``.

    The reason is one of ``no_word``, ``phrase``, ``not_clean`` or ``unseen``. For a ``not_clean``
    term, ``missed`` is the number of occurrences that the suggestion would match.
    """
    terms = (
        watch_terms.select("list_id", "term")
        .dropna()
        .distinct()
        .withColumn("words", words("term"))
    )
    reason = (
        when(size("words") == 0, "no_word")
        .when(size("words") > 1, "phrase")
        .when(col("word") != col("term"), "not_clean")
        .otherwise("unseen")
    )
    normalized = (
        terms.withColumn("word", array_join("words", " "))
        .withColumn("reason", reason)
        .drop("words")
    )
    joined = skew_safe_left_join(
        materialize(normalized), counts, ["word"], spread_by=struct("list_id", "term")
    )
    unmatched = joined.filter((col("reason") != "unseen") | col("count").isNull())
    return unmatched.select(
        "list_id",
        "term",
        "reason",
        col("word").alias("suggestion"),
        zeroifnull("count").alias("missed"),
    )


def phrase_counts(articles: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return the ``count`` and number of ``articles`` for each multi-word ``phrase`` per watchlist.

    Duplicate articles add to ``count`` but not to ``articles``. Both are zero for an unmatched phrase.
    """
    tokenized = watch_terms.select("list_id", words("term").alias("words")).filter(
        size("words") >= 2
    )
    phrases, metrics = materialize_with_metrics(
        tokenized.distinct().withColumn("phrase", array_join("words", " ")),
        lengths=size(collect_set(size("words"))),
    )
    num_buckets = MAX_SLOT_ENTRIES // max(metrics["lengths"], 1)
    per_article = (
        _candidate_phrases(articles, phrases, num_buckets)
        .groupBy("phrase", "article_id")
        .count()
    )
    totals = per_article.groupBy("phrase").agg(
        F.sum("count").alias("count"), count("*").alias("articles")
    )
    joined = skew_safe_left_join(
        phrases.drop("words"), totals, ["phrase"], spread_by="list_id"
    )
    return joined.select("list_id", "phrase", "count", "articles").fillna(0)


def _candidate_phrases(
    articles: DataFrame, phrases: DataFrame, num_buckets: int
) -> DataFrame:
    """Return the n-grams that match a watchlist phrase on leading bigram and length.

    Bigrams are compared by hash bucket, which bounds the broadcast size for any number of phrases.
    Hash collisions only add false positives, which the later exact join on the phrase removes.
    """
    bucket = hash_bucket(
        get("words", col("position")),
        get("words", col("position") + 1),
        slots=num_buckets,
    )
    lengths = phrases.withColumn("position", lit(0)).groupBy(bucket.alias("slot"))
    lengths = lengths.agg(collect_set(size("words")).alias("lengths"))

    tokenized = articles.select("article_id", words("description").alias("words"))
    starts = tokenized.withColumn("position", explode(sequence(lit(0), size("words"))))
    spans = starts.join(broadcast(lengths), bucket == col("slot")).withColumn(
        "length", explode("lengths")
    )
    valid_spans = spans.filter(col("position") + col("length") <= size("words"))
    phrase = array_join(F.slice("words", col("position") + 1, col("length")), " ")
    return valid_spans.select("article_id", phrase.alias("phrase"))
