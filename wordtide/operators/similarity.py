"""Exact cosine similarity between sources, computed with block matrix multiplication."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stack,
)

from wordtide import settings
from wordtide.functions.hashes import hash_bucket
from wordtide.functions.numbers import desc_rounded
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import Lookup
from wordtide.sources.scratch import materialize

_WORDS_PER_PRODUCT = 4096


def similar_sources(
    counts: DataFrame, top_k: int = 5, sources_per_block: int = 512
) -> DataFrame:
    """Return each source's ``top_k`` most similar sources, given a ``count`` per ``source_id`` and ``word``.

    A self-join on the word would emit every pair of sources for every word. Instead, sources are
    hashed into blocks and words into shards. A task multiplies two blocks over one shard and emits
    one partial sum per pair that shares a word, so its input and its output are both bounded.
    """
    counts = materialize(counts)
    norm = sqrt(F.sum(F.pow("count", 2)))
    source_norms = counts.groupBy("source_id").agg(
        count("*").alias("words"), norm.alias("norm")
    )
    norm_lookup = Lookup(source_norms, ["source_id"], "words")
    weights = norm_lookup.join(counts, spread_by="word").withColumn(
        "weight", col("count") / col("norm")
    )

    num_blocks = max(1, math.ceil(norm_lookup.size / sources_per_block))
    num_tasks = settings.tasks_for(
        counts.sparkSession, norm_lookup.matches * num_blocks
    )
    partials = _partial_products(
        _replicate_to_block_pairs(
            weights.select("source_id", "word", "weight"), num_blocks, num_tasks
        )
    )

    pairs = partials.groupBy("left", "right").agg(
        least(F.sum("product"), lit(1.0)).alias("similarity")
    )
    symmetric_pairs = pairs.select(
        stack(lit(2), "left", "right", "right", "left").alias(
            "source_id", "other_source_id"
        ),
        "similarity",
    )
    ranked = top_per_group(
        symmetric_pairs,
        ["source_id"],
        [desc_rounded("similarity"), asc("other_source_id")],
        top_k,
    )
    return ranked.select("source_id", "rank", "other_source_id", "similarity")


def _replicate_to_block_pairs(
    weights: DataFrame, num_blocks: int, num_tasks: int
) -> DataFrame:
    """Replicate each row once per ``partner`` block and repartition by ``task`` (block pair and word shard)."""
    num_tiles = num_blocks * (num_blocks + 1) // 2
    num_shards = math.ceil(num_tasks / num_tiles)
    replicated = weights.withColumn("block", hash_bucket("source_id", slots=num_blocks))
    replicated = replicated.withColumn(
        "partner", explode(sequence(lit(0), lit(num_blocks - 1)))
    )

    min_block = least("block", "partner")
    max_block = greatest("block", "partner")
    tile_id = max_block * (max_block + 1) / 2 + min_block
    task_id = (tile_id * num_shards + hash_bucket("word", slots=num_shards)).cast("int")
    # Hash partitioning on so few task IDs would put several in some partitions and leave others empty.
    return replicated.withColumn("task", task_id).repartitionById(
        num_tiles * num_shards, "task"
    )


def _partial_products(replicated: DataFrame) -> DataFrame:
    """Compute the partial dot ``product`` of each (``left``, ``right``) source pair over each task's words."""

    def multiply_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        word_idx, distinct_words = pd.factorize(pdf["word"])
        source_ids, first_row_idx, source_idx = np.unique(
            pdf["source_id"].to_numpy(), return_index=True, return_inverse=True
        )
        weights = pdf["weight"].to_numpy()
        products = np.zeros((len(source_ids), len(source_ids)))
        for batch_rows in (
            pd.Series(word_idx).groupby(word_idx // _WORDS_PER_PRODUCT).indices.values()
        ):
            dense = np.zeros(
                (min(len(distinct_words), _WORDS_PER_PRODUCT), len(source_ids))
            )
            dense[word_idx[batch_rows] % _WORDS_PER_PRODUCT, source_idx[batch_rows]] = (
                weights[batch_rows]
            )
            products += dense.T @ dense
        # A pair belongs to this tile if each source's partner block is the other source's block.
        tile_mask = (
            pdf["partner"].to_numpy()[first_row_idx, None]
            == pdf["block"].to_numpy()[first_row_idx]
        )
        left, right = np.nonzero(np.triu(products * tile_mask, 1))
        return pd.DataFrame(
            {
                "left": source_ids[left],
                "right": source_ids[right],
                "product": products[left, right],
            }
        )

    return replicated.groupBy("task").applyInPandas(
        multiply_blocks, "left bigint, right bigint, product double"
    )
