"""Topic modelling with latent Dirichlet allocation (LDA), storing the topic-word weights in a table."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lit, posexplode

from wordtide.functions.numbers import total
from wordtide.models.block_matrix import Block, BlockMatrix, to_list_array
from wordtide.models.features import Features
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import Lookup

# Under a flat Dirichlet prior, variational inference weights a count n as exp(digamma(n + 1)), roughly n + 0.5.
_SMOOTHING = 0.5
_INFERENCE_STEPS = 8


class TopicWeights(NamedTuple):
    """Topic-feature ``counts`` and their per-topic totals (``sizes``)."""

    counts: Lookup
    sizes: np.ndarray

    def chances(self) -> Callable[[Block], np.ndarray]:
        """Return an executor-side function that computes the per-topic probabilities of a block's features."""
        divisors = (self.sizes + _SMOOTHING * self.counts.size)[:, None]
        return lambda block: (block.weights + _SMOOTHING) / divisors


class TopicModelResult(NamedTuple):
    """Topic model output: ``top_words`` (theme, rank, word, weight) and ``mixes`` (article_id, theme, weight)."""

    top_words: DataFrame
    mixes: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union both tables, adding a ``kind`` column set to ``theme_word`` or ``article_theme``."""
        top_words = self.top_words.withColumn("kind", lit("theme_word"))
        df = top_words.unionByName(
            self.mixes.withColumn("kind", lit("article_theme")),
            allowMissingColumns=True,
        )
        return df.select("kind", "theme", "rank", "word", "article_id", "weight")


def learn_topics(
    features: Features,
    themes: int = 8,
    top: int = 15,
    steps: Sequence[int] = (30, 20, 10, 1),
    seed: int = 1,
) -> TopicModelResult:
    """Fit LDA and return each topic's ``top`` words and a topic mixture (summing to 1) per article with features."""
    matrix = BlockMatrix(features.articles, ["article_id"], themes)
    weights = fit_topic_weights(matrix, themes, steps, seed)
    get_probs = weights.chances()

    def add_mixtures(block: Block):
        return block.rows.append_column(
            "mix", to_list_array(infer_topic_mixtures(block, get_probs(block)))
        )

    counts = weights.counts.table.select(
        "feature", posexplode("weights").alias("theme", "count")
    )
    ranked = top_per_group(
        counts, ["theme"], [desc("count"), asc("feature")], top
    ).join(features.vocabulary, "feature")
    word_weight = col("count") / lit(weights.sizes.tolist())[col("theme")]
    mixtures = matrix.map_blocks(
        weights.counts, add_mixtures, "article_id bigint, mix array<double>"
    )
    return TopicModelResult(
        ranked.select("theme", "rank", "word", word_weight.alias("weight")),
        mixtures.select("article_id", posexplode("mix").alias("theme", "weight")),
    )


def fit_topic_weights(
    matrix: BlockMatrix, themes: int, steps: Sequence[int], seed: int
) -> TopicWeights:
    """Fit topic weights on all rows and features, making one pass over the matrix per entry in ``steps``.

    In each pass, every block starts from the global topics and runs that many expectation-maximization (EM)
    steps on its own rows. The per-block counts are then summed to form the new global topics.
    """

    def with_totals(counts: Lookup) -> TopicWeights:
        totals = counts.table.agg(
            *[total(col("weights")[topic]) for topic in range(themes)]
        ).first()
        return TopicWeights(counts, np.array(totals))

    weights = with_totals(matrix.random_weights(seed, 0, 1))
    for em_steps in steps:
        weights = with_totals(
            matrix.new_weights(
                weights.counts, partial(_fit_block_topics, weights.chances(), em_steps)
            )
        )
    return weights


def infer_topic_mixtures(block: Block, probs: np.ndarray) -> np.ndarray:
    """Infer each row's topic proportions, returned as a topics x rows array."""
    _, mixtures = _run_e_step(
        block, probs, np.ones((len(probs), len(block.rows))), _INFERENCE_STEPS
    )
    return mixtures / mixtures.sum(axis=0)


def _fit_block_topics(
    common: Callable[[Block], np.ndarray], steps: int, block: Block
) -> np.ndarray:
    """Run EM on one block and return its expected feature counts per topic."""
    probs = common(block)
    mixtures = infer_topic_mixtures(block, probs)
    for _ in range(steps):
        ratio_block, new_mixtures = _run_e_step(block, probs, mixtures)
        counts = probs * ratio_block.by_feature(mixtures)
        mixtures = new_mixtures
        probs = counts + _SMOOTHING
        probs /= probs.sum(axis=1, keepdims=True)
    return counts


def _run_e_step(
    block: Block, probs: np.ndarray, mixtures: np.ndarray, steps: int = 1
) -> tuple[Block, np.ndarray]:
    """Return a block of observed-to-expected count ratios and the updated topic mixtures.

    Each row's word probabilities are looked up once and reused across all ``steps``.
    """
    row_mixtures, band_ratios = mixtures.T.copy(), []
    for rows, counts, word_probs in block.bands(probs):
        mixture = row_mixtures[rows]
        for _ in range(steps):
            ratios = counts / (word_probs @ mixture[:, :, None])[:, :, 0]
            mixture *= (ratios[:, None] @ word_probs)[:, 0]
            mixture += _SMOOTHING
        band_ratios.append(ratios.ravel())
    return block._replace(values=np.concatenate(band_ratios)), row_mixtures.T
