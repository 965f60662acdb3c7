"""Word usage statistics by topic and by source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    try_divide,
    when,
)

from wordtide.functions.numbers import exact_product, desc_rounded, total
from wordtide.functions.text import TARGET_WORDS, words
from wordtide.operators.counting import count_words
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import with_group_totals
from wordtide.operators.tokens import remove_stop_words
from wordtide.sources.scratch import materialize, materialize_with_metrics

# Labels that map to a topic; any other code is invalid.
TOPIC_LABELS = (1, 2, 3, 4)


def word_shares(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each word's ``count`` within each group, and its ``share`` of the group's tokens."""
    counts = materialize(count_words(texts, by=group_cols))
    with_totals = with_group_totals(
        counts, group_cols, spread_by="word", tokens=F.sum("count")
    )
    return with_totals.select(
        *group_cols, "word", "count", (col("count") / col("tokens")).alias("share")
    )


def top_words(
    texts: DataFrame, stop_words: DataFrame, group_col: str, size: int = 10
) -> DataFrame:
    """Return each group's ``size`` most frequent words with their ``rank``, excluding stop words."""
    counts = remove_stop_words(count_words(texts, by=[group_col]), stop_words)
    return top_per_group(
        counts, [group_col], [desc("count"), asc("word")], size
    ).select(group_col, "rank", "word", "count")


def distinctive_words(texts: DataFrame, group_col: str, size: int = 25) -> DataFrame:
    """Return each group's ``size`` most overrepresented words, by log-likelihood ``score`` against the rest.

    Rows with a null group are excluded. Each word's window partition has only one row per group.
    """
    counts, metrics = materialize_with_metrics(
        count_words(texts.dropna(subset=group_col), by=[group_col]),
        tokens=total("count"),
    )
    counts = with_group_totals(
        counts, [group_col], spread_by="word", group_tokens=F.sum("count")
    )
    counts = counts.withColumn(
        "word_tokens", F.sum("count").over(Window.partitionBy("word"))
    )

    group_count = col("count")
    rest_count = col("word_tokens") - col("count")
    group_tokens = col("group_tokens")
    rest_tokens = metrics["tokens"] - col("group_tokens")
    corpus_rate = col("word_tokens") / metrics["tokens"]

    def llr_term(observed: Column, tokens: Column) -> Column:
        return when(
            observed > 0, observed * log(observed / (tokens * corpus_rate))
        ).otherwise(0.0)

    overused = counts.filter(
        exact_product(group_count, rest_tokens)
        > exact_product(rest_count, group_tokens)
    )
    scored = overused.withColumn(
        "score",
        2 * (llr_term(group_count, group_tokens) + llr_term(rest_count, rest_tokens)),
    )
    ranked = top_per_group(
        scored, [group_col], [desc_rounded("score", decimals=6), asc("word")], size
    )
    return ranked.select(group_col, "rank", "word", "count", "score")


def suggest_stop_words(
    articles: DataFrame,
    stop_words: DataFrame,
    labels: Sequence[int] = TOPIC_LABELS,
    min_share_denominator: int = 100,
    max_ratio: int = 2,
) -> DataFrame:
    """Suggest unlisted words that are evenly common across topics, with their ``lowest_share`` and ``highest_share``.

    A share is the fraction of a topic's articles that contain the word. The lowest must be at least
    ``1 / min_share_denominator``, and the highest at most ``max_ratio`` times the lowest.
    ``articles`` must have one row per article.
    """
    labelled = articles.filter(col("label").isin(*labels))
    topic_counts = array(*[count_if(col("label") == label) for label in labels])
    article_words = labelled.select(
        "label", explode(array_distinct(words("description"))).alias("word")
    )
    doc_freqs = remove_stop_words(
        article_words.groupBy("word").agg(topic_counts.alias("holders")), stop_words
    )

    with_totals = doc_freqs.withColumn("articles", labelled.agg(topic_counts).scalar())
    shares = array(
        *[
            try_divide(get("holders", index), get("articles", index))
            for index in range(len(labels))
        ]
    )
    lowest = array_min(shares)
    highest = array_max(shares)
    candidates = with_totals.filter(
        (lowest >= 1 / min_share_denominator) & (highest <= max_ratio * lowest)
    )
    return candidates.select(
        "word", lowest.alias("lowest_share"), highest.alias("highest_share")
    )


def source_area_rollup(
    articles: DataFrame, sources: DataFrame, targets: Sequence[str] = TARGET_WORDS
) -> DataFrame:
    """Count records, tokens, target tokens and distinct words at each ``level``: source, area and total.

    Each level's word counts are aggregated from the level below. This scans the text once, as
    ``rollup`` would, but does not duplicate every row for every level.
    """
    # Append a null sentinel to each record's words so the same aggregation also counts records.
    with_sentinel = array_append(words("description"), lit(None).cast("string"))
    counts = (
        articles.select("source_id", explode(with_sentinel).alias("word"))
        .groupBy("source_id", "word")
        .count()
    )
    per_source = counts.join(
        sources.select("source_id", "area"), "source_id", "left"
    ).fillna({"area": "unknown"})
    per_area = per_source.groupBy("area", "word").agg(F.sum("count").alias("count"))
    overall = per_area.groupBy("word").agg(F.sum("count").alias("count"))

    def aggregate_level(level: str, counts: DataFrame, *keys: str) -> DataFrame:
        word = col("word")
        return counts.groupBy(*keys).agg(
            lit(level).alias("level"),
            total("count", where=word.isNull()).alias("records"),
            total("count", where=word.isNotNull()).alias("tokens"),
            total("count", where=word.isin(*targets)).alias("target_tokens"),
            count(word).alias("distinct_words"),
        )

    levels = (
        aggregate_level("source", per_source, "area", "source_id")
        .unionByName(
            aggregate_level("area", per_area, "area"), allowMissingColumns=True
        )
        .unionByName(aggregate_level("total", overall), allowMissingColumns=True)
    )
    return levels.select(
        "level",
        "area",
        "source_id",
        "records",
        "tokens",
        "target_tokens",
        "distinct_words",
    )
