"""Frequent itemset mining for words that co-occur in articles."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from wordtide import settings
from wordtide.functions.text import words
from wordtide.operators.skew import Lookup
from wordtide.operators.tokens import remove_stop_words
from wordtide.sources.scratch import materialize, materialize_with_metrics


def frequent_word_sets(
    articles: DataFrame,
    stop_words: DataFrame,
    max_size: int = 4,
    min_articles: int = 5,
    support_divisor: int = 200,
) -> DataFrame:
    """Return each ``word_set`` of 2 to ``max_size`` words that meets the minimum support.

    A set must occur in at least ``min_articles`` articles and 1 / ``support_divisor`` of all articles.

    Sets grow one word at a time, rarest word first. Each row holds a prefix and the article's
    remaining candidate words (``rest``). After each step, candidates whose extended set falls below
    the minimum support are pruned. MLlib's FP-Growth is not used because it cannot limit itemset
    size: one heavily duplicated 40-word text would produce 2^40 sets.
    """
    tokenized = articles.select(
        "article_id", array_distinct(words("description")).alias("words")
    )
    tokenized, metrics = materialize_with_metrics(tokenized, articles=count("*"))
    is_frequent = col("articles") >= max(
        min_articles, math.ceil(metrics["articles"] / support_divisor)
    )

    tokens = tokenized.select("article_id", explode("words").alias("word"))
    word_support = tokens.groupBy("word").agg(count("*").alias("articles"))
    frequent_words = Lookup(
        remove_stop_words(word_support.filter(is_frequent), stop_words),
        ["word"],
        "articles",
    )
    baskets = _build_baskets(frequent_words.join(tokens, spread_by="article_id"))

    levels = []
    prefix = []
    frequent = frequent_words.table
    for size in range(2, max_size + 1):
        item_col = f"word_{size - 1}"
        suffix = F.slice("rest", col("position") + 2, F.size("rest"))
        baskets = baskets.select(
            "*", posexplode_outer("rest").alias("position", item_col)
        )
        baskets = (
            baskets.filter(col("position") < F.size("rest") - 1)
            .withColumn("rest", suffix)
            .drop("position")
        )
        prefix = [*prefix, item_col]
        prefix_support = frequent.withColumnRenamed("word", item_col)

        candidates = baskets.select(
            *prefix, "copies", explode_outer("rest").alias("word")
        ).groupBy(*prefix, "word")
        frequent = materialize(
            candidates.agg(F.sum("copies").alias("articles")).filter(is_frequent)
        )
        word_set = array_join(sort_array(array(*prefix, "word")), " ")
        levels.append(
            frequent.select(
                word_set.alias("word_set"), lit(size).alias("size"), "articles"
            )
        )

        if size < max_size:
            allowed = frequent.groupBy(*prefix).agg(
                collect_list("word").alias("allowed")
            )
            extensions = Lookup(
                allowed.filter(F.size("allowed") > 1).join(prefix_support, prefix),
                prefix,
                "articles",
            )
            baskets = extensions.join(baskets, spread_by="rest")
            baskets = baskets.select(
                *prefix, "copies", array_intersect("rest", "allowed").alias("rest")
            )
    return reduce(DataFrame.unionByName, levels)


def _build_baskets(tokens: DataFrame) -> DataFrame:
    """Collect each article's frequent words, rarest first, and count identical baskets as ``copies``."""
    sorted_words = sort_array(collect_list(struct("articles", "word")))["word"]
    baskets = tokens.groupBy("article_id").agg(sorted_words.alias("rest"))
    # Baskets are small but expensive to process downstream, so AQE must not coalesce these partitions.
    baskets = baskets.repartition(
        settings.shuffle_partitions(tokens.sparkSession), "rest"
    )
    return materialize(baskets.groupBy("rest").agg(count("*").alias("copies")))
