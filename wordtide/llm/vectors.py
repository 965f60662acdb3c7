"""Shared vector search helpers: input validation, search over bounded-size tiles, and top-k selection."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from wordtide import settings
from wordtide.functions.hashes import hash_bucket
from wordtide.llm.arrays import position_in_run
from wordtide.operators.ranking import top_per_group
from wordtide.operators.skew import Lookup

# Target number of rows on each side of a tile. Tiles are smaller for high-dimensional vectors.
_TILE_ROWS = 8192
_QUERIES_PER_STEP = 128


class VectorBatch(NamedTuple):
    """The ids and vectors from the corpus or query side of a tile."""

    ids: np.ndarray
    matrix: np.ndarray


# Takes a tile's candidates and returns a function that maps a query batch to query indices, candidate
# indices and costs. The result must include the lowest-cost candidates of every query.
TileSearch = Callable[
    [VectorBatch], Callable[[VectorBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Select ``id``, ``vector`` and ``dimension`` for rows with a non-null id and a non-empty, finite vector."""
    df = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
        array_size(vector_col).alias("dimension"),
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    return df.filter(col("id").isNotNull() & (col("dimension") > 0) & is_finite)


def element_types(vector_col: str, *dfs: DataFrame) -> set[str]:
    """Return the element types of a vector column across the given DataFrames."""
    return {
        df.select(vector_col).schema[0].dataType.elementType.simpleString()
        for df in dfs
    }


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id to distinguish duplicate rows. It is stable only after materialization."""
    return df.withColumn("row", monotonically_increasing_id())


def search_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    search: TileSearch,
    k: int,
    cost: str = "double",
) -> DataFrame:
    """Return each query's top ``k`` candidates per tile as ``query``, ``query_id``, ``row``, ``id`` and ``cost``.

    Each query is paired exactly once with every corpus row that matches on ``keys``. Both sides of a key are
    counted and split into bounded-size shards, and each pair of shards forms a tile, so a skewed key is spread
    over many tasks without dropping candidates. Both inputs are read twice and should be materialized.
    """
    spark = corpus.sparkSession
    tagged_keys = corpus.select(*keys, lit(False).alias("asks")).union(
        queries.select(*keys, lit(True))
    )
    tile_rows = greatest(
        least(settings.rows_per_task(spark) / col("dimension"), lit(_TILE_ROWS)), lit(1)
    )
    shard_counts = tagged_keys.groupBy(*keys).agg(
        count("*").alias("matches"),
        ceil(count_if(~col("asks")) / tile_rows).alias("row_shards"),
        ceil(count_if(col("asks")) / tile_rows).alias("query_shards"),
    )
    shard_counts = Lookup(
        shard_counts.filter((col("row_shards") > 0) & (col("query_shards") > 0)),
        keys,
        "matches",
    )
    tile_keys = [*keys, "row_shard", "query_shard"]
    num_partitions = settings.shuffle_partitions(spark)

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        return (
            shard_counts.join(df, spread_by="row")
            .withColumn(
                f"{side}_shard", hash_bucket("row", slots=col(f"{side}_shards"))
            )
            .withColumn(
                f"{other_side}_shard",
                explode(sequence(lit(0), col(f"{other_side}_shards") - 1)),
            )
            .select(
                *[col(name).alias(name) for name in (*tile_keys, "row", "id", "vector")]
            )
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def search_tile(candidates, tile_queries):
        candidates = candidates.sort_by([("id", "ascending"), ("row", "ascending")])
        search_batch = search(_vectors(candidates))
        results = []
        for start in range(0, len(tile_queries), _QUERIES_PER_STEP):
            batch = tile_queries.slice(start, _QUERIES_PER_STEP)
            query_idx, candidate_idx, costs = search_batch(_vectors(batch))
            order = np.lexsort((candidate_idx, costs, query_idx))
            top_k = order[position_in_run(query_idx[order]) < k]
            id_columns = [
                *batch.select(["row", "id"]).take(query_idx[top_k]),
                *candidates.select(["row", "id"]).take(candidate_idx[top_k]),
            ]
            results.append(
                pa.table(
                    [*id_columns, costs[top_k]],
                    names=["query", "query_id", "row", "id", "cost"],
                )
            )
        return pa.concat_tables(results)

    tiles = group_by_tile(corpus, "row", "query").cogroup(
        group_by_tile(queries, "query", "row")
    )
    return tiles.applyInArrow(
        search_tile,
        f"query bigint, query_id bigint, row bigint, id bigint, cost {cost}",
    )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` lowest-cost rows per query with their ``rank``, breaking ties by the smaller id."""
    return top_per_group(candidates, ["query"], [col("cost"), col("id"), col("row")], k)


def format_search_results(top_k: DataFrame, score: Column) -> DataFrame:
    """Select the output columns common to all vector searches."""
    return top_k.select(
        "query_id", "rank", col("id").alias("vec_id"), score.alias("score")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _vectors(table: pa.Table) -> VectorBatch:
    return VectorBatch(table["id"].to_numpy(), to_matrix(table["vector"]))
