"""Connected components by iterative graph contraction."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack

from wordtide import settings
from wordtide.operators.skew import Lookup, skew_safe_left_join
from wordtide.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node``, given undirected edges between bigint columns ``a`` and ``b``.

    Each task takes a bounded range of the edges and contracts each local component to a single
    root. A node assigned different roots in different tasks creates edges between those roots, and
    these edges form the next, much smaller graph. The number of iterations is logarithmic in the
    graph's size rather than proportional to its diameter.
    """
    spark, levels = edges.sparkSession, []
    while True:
        edges, metrics = materialize_with_metrics(edges, edges=count("*"))
        if levels and metrics["edges"] == 0:
            break
        min_tasks = 1 if levels else spark.sparkContext.defaultParallelism
        num_tasks = max(
            min_tasks, math.ceil(2 * metrics["edges"] / settings.rows_per_task(spark))
        )
        roots = materialize(_local_roots(edges, num_tasks, seed=len(levels)))
        if num_tasks == 1:
            levels.append(roots.toDF("node", "component"))
            break
        labels = roots.groupBy("node").agg(
            F.min("root").alias("component"), count("*").alias("roots")
        )
        labels = Lookup(labels, ["node"], "roots")
        levels.append(labels.table.drop("roots"))
        root_edges = labels.join(roots, spread_by="root").select(
            col("component").alias("a"), col("root").alias("b")
        )
        edges = root_edges.where(col("a") != col("b")).distinct()

    components = levels.pop()
    for level in reversed(levels):
        merged = skew_safe_left_join(
            level,
            components.toDF("component", "merged"),
            ["component"],
            spread_by="node",
        )
        components = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _local_roots(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component within each partition.

    The root is the node with the smallest hash, so neighbouring nodes in different partitions tend to pick
    the same one. Range partitioning co-locates a node's edges but still splits those of a high-degree node.
    """

    def contract_partition(batches):
        edge_arrays = [batch.to_numpy() for batch in batches]
        if not edge_arrays:
            return
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        hash_order = np.argsort(pd.util.hash_array(nodes + seed))
        left, right = np.argsort(hash_order)[node_indices.reshape(-1, 2)].T
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            low = np.minimum(parent[left], parent[right])
            high = np.maximum(parent[left], parent[right])
            np.minimum.at(parent, high, low)
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pd.DataFrame(
            {"node": nodes[hash_order], "root": nodes[hash_order][parent]}
        )

    symmetric = edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    return symmetric.repartitionByRange(num_tasks, "a", "b").mapInPandas(
        contract_partition, "node bigint, root bigint"
    )
