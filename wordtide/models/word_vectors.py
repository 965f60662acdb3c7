"""Word vectors from co-occurrence counts, and suggestions for watch lists.

A word's vector is its row of positive pointwise mutual information with its context words, reduced
by a truncated singular value decomposition (Levy and Goldberg, 2014). Unlike MLlib's Word2Vec, which
holds all vectors on one machine, this keeps them in a table and needs no limit on vocabulary size.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from wordtide.models.context_matrix import ContextMatrix
from wordtide.operators.neighbours import WordIndex
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import split_join
from wordtide.operators.watchlists import watched_words
from wordtide.sources.scratch import (
    WorkingTable,
    materialize,
    materialize_with_metrics,
    short_lived_shuffles,
)


def learn_word_vectors(
    texts: DataFrame,
    window: int = 4,
    dimensions: int = 32,
    iterations: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Learn a unit ``vector`` for every ``word`` with co-occurrences, and count its ``contexts``.

    The decomposition uses randomized subspace iteration: each iteration multiplies a random basis by the
    matrix and its transpose, then re-orthonormalizes the result. The basis is a table with one row
    per context word.
    """
    with short_lived_shuffles(texts.sparkSession):
        return _decompose(ContextMatrix(texts, window), dimensions, iterations, seed)


def _decompose(
    matrix: ContextMatrix, dimensions: int, iterations: int, seed: int
) -> DataFrame:
    spark = matrix.vocabulary.sparkSession
    transform = np.eye(dimensions)
    row_table = WorkingTable(spark)
    column_table = WorkingTable(spark)
    init_weights = [
        xxhash64(lit(seed), lit(index), xxhash64("word")) / 2.0**63
        for index in range(dimensions)
    ]
    basis = matrix.vocabulary.select("key", array(*init_weights).alias("weights"))
    for _ in range(iterations):
        projected = row_table.replace(matrix.by_row(basis, transform))
        basis = column_table.replace(matrix.by_column(projected, dimensions))
        transform = _orthonormalization_matrix(basis, dimensions)

    words = row_table.replace(
        matrix.by_word(basis, transform).join(matrix.vocabulary, "key")
    )
    components = [col("weights")[index] for index in range(dimensions)]
    words = words.withColumn("length", sqrt(sum(x * x for x in components)))
    unit_vector = array(
        *[try_divide(x, col("length")).cast("float") for x in components]
    ).alias("vector")
    return materialize(
        words.filter(col("length") > 0).select("word", "contexts", unit_vector)
    )


def suggest_words(
    vectors: DataFrame, watch_terms: DataFrame, size: int = 10, min_contexts: int = 0
) -> DataFrame:
    """For each list and watched ``word``, return ``size`` approximate nearest neighbours not already on the list.

    If a list already contains too many of a word's neighbours, the search is retried with more candidates.
    Any word can be a ``suggestion``; set ``min_contexts`` (e.g. to 30) to filter out typos. A watched word
    that appears in no text has no vector and produces no rows.
    """
    with short_lived_shuffles(vectors.sparkSession):
        return _find_suggestions(
            vectors, materialize(watched_words(watch_terms)), size, min_contexts
        )


def _find_suggestions(
    vectors: DataFrame, watched: DataFrame, size: int, min_contexts: int
) -> DataFrame:
    flagged = vectors.join(
        watched.select("word", lit(True).alias("is_watched")).distinct(), "word", "left"
    )
    index = WordIndex(
        flagged.filter(col("is_watched") | (col("contexts") >= min_contexts))
    )

    pending, depth, results = watched, 4 * size, []
    while True:
        nearest = index.nearest(
            pending.select("word").distinct(), depth
        ).withColumnRenamed("neighbour", "suggestion")
        candidates = split_join(
            pending, materialize(nearest), ["word"], spread_by="list_id", fan_out=depth
        )
        unlisted = candidates.join(
            watched.toDF("list_id", "suggestion"),
            ["list_id", "suggestion"],
            "left_anti",
        )
        ranked = top_per_group(
            unlisted, ["list_id", "word"], [desc("similarity"), asc("suggestion")], size
        )
        ranked = materialize(
            ranked.select("list_id", "word", "rank", "suggestion", "similarity")
        )

        complete = ranked.filter(col("rank") == size).select("list_id", "word")
        incomplete = pending.join(complete, ["list_id", "word"], "left_anti")
        pending, metrics = materialize_with_metrics(
            split_join(
                incomplete, vectors.select("word"), ["word"], spread_by="list_id"
            ),
            pairs=count("*"),
        )
        if not metrics["pairs"] or depth >= index.size:
            return reduce(DataFrame.unionByName, results, ranked)
        results.append(ranked.join(complete, ["list_id", "word"], "left_semi"))
        depth *= 16


def _orthonormalization_matrix(basis: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the small matrix that orthonormalizes ``basis``, using its Gram matrix."""

    def compute_partial_gram(batches):
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            rows = batch["weights"].flatten().to_numpy().reshape(-1, dimensions)
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partial_grams = basis.select("weights").mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    cells, sums = (
        column.to_numpy()
        for column in partial_grams.groupBy("cell").sum("product").toArrow()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.bincount(cells, sums, dimensions**2).reshape(dimensions, -1)
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    return (eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))).T
