"""Reports for a short list of target words. For long lists, see ``watchlists``."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    asc,
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode_outer,
    get,
    lead,
    least,
    lit,
    nullifzero,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    try_divide,
    when,
)

from wordtide.functions.dates import utc_date
from wordtide.functions.numbers import desc_rounded
from wordtide.functions.text import TARGET_WORDS, count_occurrences, word_array, words
from wordtide.operators.ranking import global_top_k, top_per_group
from wordtide.operators.tokens import remove_stop_words
from wordtide.sources.scratch import materialize_with_metrics

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def concordance(
    articles: DataFrame, targets: Sequence[str] = TARGET_WORDS, context_size: int = 5
) -> DataFrame:
    """Return every occurrence of a target, with its ``position`` and up to ``context_size`` words on either side."""
    tokenized = articles.select("article_id", words("description").alias("words"))
    # An outer explode stops Spark from tokenizing each text a second time just to check for an empty array.
    tokens = tokenized.select("*", posexplode_outer("words").alias("position", "word"))
    position = col("position")
    left_size = least(position, lit(context_size))
    return tokens.filter(col("word").isin(*targets)).select(
        "article_id",
        "position",
        "word",
        array_join(F.slice("words", position - left_size + 1, left_size), " ").alias(
            "left_context"
        ),
        array_join(F.slice("words", position + 2, context_size), " ").alias(
            "right_context"
        ),
    )


def daily_trend(
    articles: DataFrame, targets: Sequence[str] = TARGET_WORDS
) -> DataFrame:
    """Build a gap-filled daily time series for each target, from the first to the last publication date.

    Includes the daily ``count``, the rate ``per_million`` words, ``count_7d`` and ``running_count``.
    """
    tokenized = articles.dropna(subset="published_at").select(
        utc_date("published_at").alias("day"), words("description").alias("words")
    )
    counts = array(
        *[
            F.sum(count_occurrences("words", target))
            for target in dict.fromkeys(targets)
        ]
    )
    daily = tokenized.groupBy("day").agg(
        F.sum(size("words")).alias("tokens"), counts.alias("counts")
    )

    # Fill date gaps by expanding each day with articles to cover the missing days that follow it.
    last_gap_day = coalesce(
        date_sub(lead("day").over(Window.orderBy("day")), 1), col("day")
    )
    date_spine = daily.withColumn("until", last_gap_day).select(
        "tokens", "counts", posexplode(sequence("day", "until")).alias("gap", "day")
    )
    target_days = date_spine.select(
        "*", posexplode(word_array(targets)).alias("index", "word")
    )
    count = when(col("gap") == 0, get("counts", col("index")))
    trend = target_days.select(
        "word",
        "day",
        coalesce(count, lit(0)).alias("count"),
        try_divide(count * 1e6, col("tokens")).alias("per_million"),
    )
    word_window = Window.partitionBy("word").orderBy("day")
    return trend.withColumns(
        {
            "count_7d": F.sum("count").over(word_window.rowsBetween(-6, 0)),
            "running_count": F.sum("count").over(
                word_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def cooccurrence(
    articles: DataFrame,
    stop_words: DataFrame,
    targets: Sequence[str] = TARGET_WORDS,
    top_k: int = 50,
) -> DataFrame:
    """Return each target's ``top_k`` co-occurring words, ranked by the Dice coefficient of their article sets.

    A single pass computes each word's document frequency and its co-occurrence count with every target.
    """
    targets = list(dict.fromkeys(targets))
    word_sets = articles.select(array_distinct(words("description")).alias("words"))
    flagged = word_sets.withColumn(
        "holds", array(*[array_contains("words", target) for target in targets])
    )
    rows = flagged.select("holds", explode_outer("words").alias("word"))
    cooccurrence_counts = array(
        *[count_if(col("holds")[index]) for index in range(len(targets))]
    )
    per_word, target_metrics = materialize_with_metrics(
        rows.groupBy("word").agg(
            F.count("*").alias("articles"), cooccurrence_counts.alias("shared")
        ),
        articles=array(
            *[F.sum(when(col("word") == target, col("articles"))) for target in targets]
        ),
    )

    pairs = per_word.select(
        "word", "articles", posexplode("shared").alias("index", "together")
    )
    pairs = pairs.withColumn("target", get(word_array(targets), col("index")))
    candidates = pairs.filter((col("together") >= 2) & (col("word") != col("target")))
    doc_freq_sum = col("articles") + get(
        lit(target_metrics["articles"]).cast("array<long>"), col("index")
    )
    scored = remove_stop_words(candidates, stop_words).withColumn(
        "dice", 2 * col("together") / doc_freq_sum
    )
    ranked = top_per_group(scored, ["target"], [desc("dice"), asc("word")], top_k)
    return ranked.select("target", "rank", "word", "together", "dice")


def search(
    articles: DataFrame, targets: Sequence[str] = TARGET_WORDS, top_k: int = 100
) -> DataFrame:
    """Return the ``top_k`` articles most relevant to the targets, ranked by BM25 ``score``.

    The input may contain duplicates. Articles are reduced to their length and term frequencies before
    deduplication, so no text is shuffled.
    """
    targets_by_col = {
        f"target_{index}": target for index, target in enumerate(dict.fromkeys(targets))
    }
    tokenized = articles.select("article_id", words("description").alias("words"))
    article_stats = tokenized.select(
        "article_id",
        size("words").alias("length"),
        *[
            count_occurrences("words", target).alias(name)
            for name, target in targets_by_col.items()
        ],
    )
    length = nullifzero("length")
    article_stats, corpus_stats = materialize_with_metrics(
        article_stats.distinct(),
        articles=F.count(length),
        mean_length=avg(length),
        **{name: count_if(col(name) > 0) for name in targets_by_col},
    )

    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / lit(corpus_stats["mean_length"])
    )
    score = lit(0.0)
    for name in targets_by_col:
        idf = math.log1p(
            (corpus_stats["articles"] - corpus_stats[name] + 0.5)
            / (corpus_stats[name] + 0.5)
        )
        score += idf * (BM25_K1 + 1) * col(name) / (col(name) + length_norm)
    hits = article_stats.select("article_id", score.alias("score")).filter(
        col("score") > 0
    )
    ranked = global_top_k(hits, [desc_rounded("score"), asc("article_id")], top_k)
    return ranked.select("rank", "article_id", "score")
