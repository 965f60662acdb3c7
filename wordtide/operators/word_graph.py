"""Algorithms on the word co-occurrence graph, whose edges connect adjacent words."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stack,
)

from wordtide import settings
from wordtide.operators.phrases import word_pairs
from wordtide.operators.skew import Lookup
from wordtide.operators.tokens import remove_stop_words
from wordtide.sources.frames import word_table
from wordtide.sources.scratch import cached, materialize, materialize_with_metrics

# Materialize the scores at this interval to limit the iterations recomputed after losing an executor.
_ITERATIONS_PER_WRITE = 5


def build_word_edges(
    texts: DataFrame, stop_words: DataFrame, min_weight: int = 1
) -> DataFrame:
    """Build a symmetric edge list of ``word``, ``neighbour`` and ``weight``.

    The weight is the number of times two words are adjacent. Self-loops and stop words are excluded.
    """
    pairs = word_pairs(texts).filter(col("first_word") != col("second_word"))
    for word_col in pairs.columns:
        pairs = remove_stop_words(pairs, stop_words, word_col)
    edges = pairs.groupBy(
        least(*pairs.columns).alias("low"), greatest(*pairs.columns).alias("high")
    ).count()
    both_directions = stack(lit(2), "low", "high", "high", "low").alias(
        "word", "neighbour"
    )
    return edges.filter(col("count") >= min_weight).select(
        both_directions, col("count").alias("weight")
    )


def rank_words(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the degree (``links``) and weighted PageRank ``score`` of each word in the graph.

    Words are first mapped to numeric node IDs, which are faster to join and group on than strings.
    """
    edges = materialize(edges.select("word", "neighbour", "weight"))
    degrees = edges.groupBy("word").agg(
        count("*").alias("links"), F.sum("weight").alias("strength")
    )
    word_lookup = Lookup(
        degrees.withColumn("node", monotonically_increasing_id()), ["word"], "links"
    )
    # Edges are symmetric, so each can be reversed: the word's node ID becomes the neighbour ID.
    flipped = (
        word_lookup.join(edges, spread_by="neighbour")
        .select("neighbour", "node", "weight")
        .toDF(*edges.columns)
    )
    probability = col("weight") / col("strength")
    indexed = word_lookup.join(flipped, spread_by="neighbour").select(
        "node", "neighbour", probability.alias("share")
    )

    uniform_score = 1 / max(word_lookup.size, 1)
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    node_lookup = Lookup(word_lookup.table.select("node", "links"), ["node"], "links")
    scores = node_lookup.table.select("node", lit(uniform_score).alias("score"))
    with _edge_joiner(indexed, node_lookup) as join_edges:
        for iteration in range(1, iterations + 1):
            scores = (
                join_edges(scores)
                .groupBy(col("neighbour").alias("node"))
                .agg(next_score.alias("score"))
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = materialize(scores)
    return word_lookup.table.join(scores, "node").select("word", "links", "score")


def association_hops(edges: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the words reachable from each ``target``, with the minimum ``hops`` and predecessor (``via``).

    Runs a breadth-first search until the frontier is empty.
    """
    edges = materialize(edges)
    degrees = Lookup(edges.groupBy("word").count(), ["word"], "count")
    word, hops = col("word"), col("hops")
    layers = [
        word_table(edges.sparkSession, targets).withColumns(
            {"target": word, "hops": lit(0), "via": word}
        )
    ]
    with _edge_joiner(edges, degrees) as join_edges:
        while True:
            expanded = join_edges(layers[-1]).withColumns(
                {"word": col("neighbour"), "hops": hops + 1, "via": word}
            )
            # Edges are symmetric, so any already visited neighbour must be in the last two layers.
            reached = reduce(
                DataFrame.unionByName, layers[-2:], expanded.select(*layers[-1].columns)
            )
            shortest = reached.groupBy("target", "word").agg(
                F.min("hops").alias("hops"), F.min("via").alias("via")
            )
            frontier, metrics = materialize_with_metrics(
                shortest.filter(hops == len(layers)), words=count("*")
            )
            layers.append(frontier)
            if metrics["words"] == 0:
                return reduce(DataFrame.unionByName, layers[1:])


@contextmanager
def _edge_joiner(
    edges: DataFrame, degrees: Lookup
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame of nodes to their outgoing edges.

    The edges are partitioned once and cached, with high-degree nodes sharded across several tasks.
    """
    join_keys = degrees.shard_keys
    shuffle_partitions = settings.shuffle_partitions(edges.sparkSession)
    num_partitions = min(
        settings.tasks_for(edges.sparkSession, degrees.matches), shuffle_partitions
    )
    partitioned_edges = degrees.split(edges, spread_by="neighbour").repartition(
        num_partitions, *join_keys
    )

    def join_edges(df: DataFrame) -> DataFrame:
        df = degrees.replicate(df)
        # Match the partition counts, or Spark would reshuffle the cached edges to match the input.
        copartitioned = (
            df.repartition(num_partitions, *join_keys)
            if num_partitions < shuffle_partitions
            else df
        )
        return partitioned_edges.join(copartitioned.hint("shuffle_hash"), join_keys)

    with cached(partitioned_edges):
        yield join_edges
