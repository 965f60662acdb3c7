"""Approximate nearest neighbours among word vectors, using random-hyperplane locality-sensitive hashing (LSH)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
)

from wordtide import settings
from wordtide.operators.ranking import top_per_group, with_running_totals
from wordtide.operators.skew import prefilter_by_keys
from wordtide.sources.scratch import materialize

_CODE_BITS = 48
_WORDS_PER_PRODUCT = 256


class WordIndex:
    """LSH index with several hash ``tables`` over a materialized DataFrame of ``word`` and unit ``vector``.

    Each hash table sorts all words by their LSH code and is split into equal-sized buckets. In dense
    regions, later hyperplanes separate the words, so each query word is compared with a fixed number
    of candidates, regardless of vocabulary size or skew.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = 8,
        bucket_size: int = 4096,
        seed: int = 1,
    ):
        self.size = vectors.count()
        self._bucket_size = bucket_size
        hashed = materialize(
            vectors.select(
                "word", posexplode(_lsh_codes(tables, seed)).alias("table", "code")
            )
        )
        positions = with_running_totals(
            hashed, [col("table"), col("code"), col("word")], place=lit(1)
        )
        self._places = materialize(
            positions.groupBy("word").agg(collect_list("place").alias("places"))
        )
        self._vectors = vectors

    def buckets(self, depth: int = 1, words: DataFrame | None = None) -> DataFrame:
        """Return each word with its ``bucket`` in every hash table.

        A bucket contains at least ``2 * depth`` words, or the whole vocabulary if that is smaller.
        If ``words`` is given, most buckets that contain none of them are pruned.
        """
        buckets_per_table = max(1, self.size // max(self._bucket_size, 2 * depth))

        def assign_buckets(df: DataFrame) -> DataFrame:
            bucket = call_function(
                "div", (col("place") - 1) * buckets_per_table, lit(self.size)
            )
            return df.withColumn("place", explode("places")).withColumn(
                "bucket", bucket
            )

        bucketed = assign_buckets(self._vectors.join(self._places, "word"))
        if words is not None:
            bucketed = prefilter_by_keys(
                bucketed,
                assign_buckets(self._places.join(words, "word", "left_semi")),
                ["bucket"],
            )
        return bucketed.select("word", "vector", "bucket")

    def nearest(self, words: DataFrame, depth: int) -> DataFrame:
        """Find the ``depth`` nearest neighbours of each distinct ``word`` within its buckets.

        Each row has a ``neighbour`` and its exact cosine ``similarity``.
        """

        def search_bucket(bucket):
            vocab, results = bucket["word"], []
            matrix = (
                bucket["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(bucket), -1)
                .astype(np.float64)
            )
            query_idx = np.flatnonzero(bucket["is_asked"].is_valid())
            k = min(depth + 1, len(bucket))
            for chunk in np.array_split(
                query_idx, 1 + len(query_idx) // _WORDS_PER_PRODUCT
            ):
                similarity = matrix[chunk] @ matrix.T
                top_idx = np.argpartition(similarity, -k)[:, -k:]
                scores = (
                    np.take_along_axis(similarity, top_idx, axis=1).ravel().clip(-1, 1)
                )
                pairs = {
                    "word": vocab.take(np.repeat(chunk, k)),
                    "neighbour": vocab.take(top_idx.ravel()),
                }
                results.append(pa.table({**pairs, "similarity": scores}))
            return pa.concat_tables(results)

        bucketed = self.buckets(depth, words).join(
            words.select("word", lit(True).alias("is_asked")), "word", "left"
        )
        bucketed = bucketed.repartition(
            settings.shuffle_partitions(words.sparkSession), "bucket"
        ).groupBy("bucket")
        candidates = bucketed.applyInArrow(
            search_bucket, "word string, neighbour string, similarity double"
        )
        candidates = candidates.filter(col("word") != col("neighbour")).groupBy(
            "word", "neighbour"
        )
        candidates = candidates.agg(F.max("similarity").alias("similarity"))
        return top_per_group(
            candidates, ["word"], [desc("similarity"), asc("neighbour")], depth
        ).drop("rank")


def _lsh_codes(tables: int, seed: int) -> Column:
    """Hash ``vector`` to one integer per table; each bit records which side of a hyperplane it lies on."""

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        planes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], tables * _CODE_BITS), np.float32
        )
        codes = (matrix @ planes > 0).reshape(-1, _CODE_BITS) @ (
            1 << np.arange(_CODE_BITS)
        )
        return pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, tables), codes)

    return hash_vectors("vector")
