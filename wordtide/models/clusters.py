"""K-means clustering of articles by word counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_set,
    count_if,
    lit,
    sqrt,
    struct,
    when,
)

from wordtide.functions.hashes import digest
from wordtide.functions.numbers import total
from wordtide.models.block_matrix import Block, BlockMatrix, flatten_terms
from wordtide.models.features import Features
from wordtide.models.themes import fit_topic_weights, infer_topic_mixtures
from wordtide.operators.skew import Lookup
from wordtide.sources.scratch import materialize, materialize_with_metrics

# Round squared distances to this many decimals so that summation order does not affect comparisons.
_DECIMALS = 13

_TOPIC_STEPS = (30, 10)
_LOCAL_STEPS = 20


def cluster_articles(
    features: Features, clusters: int = 8, tolerance: float = 0.01, seed: int = 1
) -> DataFrame:
    """Run k-means on L2-normalized count vectors and return each article's ``cluster`` and centroid ``distance``.

    Identical count vectors are deduplicated into one weighted point, so duplicate texts are processed once.
    Clusters are initialized from each point's dominant topic. Lloyd's algorithm, with the centroids stored as
    a table over the full vocabulary, then runs until the fraction of articles with a nearer centroid is at
    most ``tolerance`` and no cluster that could be filled is empty.
    """
    articles = features.articles.withColumn("digest", digest("terms"))
    points = articles.select("article_id", "digest", *flatten_terms()).groupBy(
        "digest", "features", "counts"
    )
    points = points.agg(
        F.min("article_id").alias("point"), F.count("*").alias("copies")
    )
    norm = sqrt(
        aggregate(
            "counts", lit(0.0), lambda acc, count: acc + count.cast("long") * count
        )
    )
    terms = arrays_zip(col("features").alias("feature"), col("counts").alias("count"))
    points = materialize(
        points.select(
            "digest", "point", "copies", norm.alias("norm"), terms.alias("terms")
        )
    )

    # Larger blocks bring the block-local centroids closer to the global ones.
    matrix = BlockMatrix(points.drop("digest"), ["point"], clusters, effort=1)
    assignments = _run_kmeans(
        matrix,
        _initialize_clusters(points, matrix, clusters, seed),
        clusters,
        tolerance,
    )
    by_digest = Lookup(
        assignments.join(points.select("point", "digest"), "point"),
        ["digest"],
        "copies",
    )
    return by_digest.join(articles, spread_by="article_id").select(
        "article_id", "cluster", "distance"
    )


def _initialize_clusters(
    points: DataFrame, matrix: BlockMatrix, clusters: int, seed: int
) -> DataFrame:
    """Assign each ``point`` a ``cluster`` by dominant topic, then refine with block-local Lloyd iterations.

    Sparse vectors are far apart, so seeding centroids with individual texts would produce singleton clusters.
    """
    points = points.drop("digest")
    weights = fit_topic_weights(
        BlockMatrix(points, ["point"], clusters), clusters, _TOPIC_STEPS, seed
    )
    get_probs = weights.chances()

    def assign_block(block: Block) -> pa.Table:
        cluster = infer_topic_mixtures(block, get_probs(block)).argmax(axis=0)
        copies = block.rows["copies"].to_numpy()
        normalized = _normalize_rows(block)
        for _ in range(_LOCAL_STEPS):
            used = np.unique(cluster)
            members = (cluster == used[:, None]) * copies
            means = normalized.by_feature(members / members.sum(axis=1, keepdims=True))
            cluster = used[
                (
                    2 * normalized.by_row(means)
                    - np.square(means).sum(axis=1, keepdims=True)
                ).argmax(axis=0)
            ]
        return block.rows.select(["point", "copies"]).append_column(
            "cluster", pa.array(cluster, pa.int32())
        )

    return materialize(
        matrix.map_blocks(
            weights.counts, assign_block, "point bigint, copies bigint, cluster int"
        )
    )


def _run_kmeans(
    matrix: BlockMatrix, assignments: DataFrame, clusters: int, tolerance: float
) -> DataFrame:
    """Reassign points to the nearest centroid until convergence, reseeding empty clusters with the farthest point.

    Ties go to the first centroid, so multiples of one vector cannot stay split between identical centroids.
    """
    assigned_sq_dist = col("own")
    min_sq_dist = col("nearest")
    best = col("best")
    just_seeded = False
    while True:
        distances, metrics = materialize_with_metrics(
            _squared_distances(matrix, assignments, clusters),
            articles=total("copies"),
            misplaced=total("copies", where=min_sq_dist < assigned_sq_dist),
            tied=count_if((min_sq_dist == assigned_sq_dist) & (col("cluster") != best)),
            used=collect_set("cluster"),
            farthest=F.max(
                when(assigned_sq_dist > 0, struct(assigned_sq_dist, "point"))
            )["point"],
        )
        unused = sorted(set(range(clusters)).difference(metrics["used"]))
        needs_seed = bool(unused) and metrics["farthest"] is not None
        if not (
            needs_seed
            or just_seeded
            or metrics["tied"]
            or metrics["misplaced"] > tolerance * metrics["articles"]
        ):
            return distances.select(
                "point", "copies", "cluster", sqrt(assigned_sq_dist).alias("distance")
            )

        cluster = (
            when(col("point") == metrics["farthest"], unused[0]).otherwise(best)
            if needs_seed
            else best
        )
        assignments = distances.select("point", "copies", cluster.alias("cluster"))
        just_seeded = needs_seed


def _squared_distances(
    matrix: BlockMatrix, assignments: DataFrame, clusters: int
) -> DataFrame:
    """Compute squared distances to each point's assigned centroid (``own``) and ``nearest`` one (cluster ``best``)."""
    cluster_ids = np.arange(clusters)
    sizes = assignments.agg(
        *[total("copies", col("cluster") == index) for index in range(clusters)]
    ).first()
    is_used = np.array(sizes) > 0
    divisors = np.maximum(sizes, 1).astype(np.float64)
    labels = assignments.select("point", col("cluster").alias("label"))

    def sum_by_cluster(block: Block) -> np.ndarray:
        members = (block.rows["label"].to_numpy() == cluster_ids[:, None]) * block.rows[
            "copies"
        ].to_numpy()
        return _normalize_rows(block).by_feature(members)

    sums = matrix.new_weights(None, sum_by_cluster, labels)
    sq_norms = sums.table.agg(
        *[
            total((col("weights")[i] / size) ** 2)
            for i, size in enumerate(divisors.tolist())
        ]
    )
    sq_norms = np.where(is_used, sq_norms.first(), np.inf)

    def compute_distances(block: Block) -> pa.Table:
        dots = _normalize_rows(block).by_row(block.weights / divisors[:, None])
        cluster = block.rows["label"].to_numpy()
        sq_dists = np.abs(np.round(1 - 2 * dots + sq_norms[:, None], _DECIMALS))
        assigned_sq_dist = sq_dists[cluster, np.arange(len(cluster))]
        best = sq_dists.argmin(axis=0).astype(np.int32)
        columns = {
            "cluster": cluster,
            "own": assigned_sq_dist,
            "nearest": sq_dists.min(axis=0),
            "best": best,
        }
        return pa.table(
            {"point": block.rows["point"], "copies": block.rows["copies"], **columns}
        )

    schema = (
        "point bigint, copies bigint, cluster int, own double, nearest double, best int"
    )
    return matrix.map_blocks(sums, compute_distances, schema, labels)


def _normalize_rows(block: Block) -> Block:
    return block._replace(
        values=block.values / block.rows["norm"].to_numpy().repeat(block.lengths)
    )
