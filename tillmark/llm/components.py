"""Connected components, computed in memory for small graphs or distributed across the cluster for large ones."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillmark.llm.frames import find_hot_keys, salted_join
from tillmark.runtime import materialise, new_run_folder


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the minimum node id in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node id, given edges from a ``node`` to a smaller ``root``.

    Returns one row per node, excluding the minimum nodes themselves. A node has not converged if it has several
    roots, or both has a root and is one. Each iteration redirects the edges of such nodes to their minimum roots,
    halving every path, until each component is a star graph. Degrees are aggregated before the shuffle and the
    joins are salted, so high-degree nodes do not cause skew.
    """
    spark = edges.sparkSession
    run_dir = new_run_folder(spark)
    for iteration in count():
        # Use Parquet: a checkpoint would keep the plan's size estimate, which each iteration's joins raise to a power.
        edges.distinct().write.parquet(f"{run_dir}/{iteration}")
        edges = spark.read.schema(edges.schema).parquet(f"{run_dir}/{iteration}")
        endpoints = edges.select("node", "root").union(edges.select("root", lit(None)))
        internal_nodes = materialise(
            endpoints.groupBy("node")
            .agg(F.min("root").alias("lowest"), F.count("*").alias("count"))
            .where("count > 1")
        )
        updates = internal_nodes.where("lowest is not null")
        if updates.count() == 0:
            return edges
        hot_keys = find_hot_keys(internal_nodes, "node")
        for key, other_key in (("node", "root"), ("root", "node")):
            lookup = updates.select(
                col("node").alias(key), col("lowest").alias(f"{key}_moved")
            )
            edges = salted_join(
                edges,
                lookup,
                hot_keys.withColumnRenamed("node", key),
                spread_by=other_key,
                how="left",
            )
        # Keep the edge from each node to its minimum root, otherwise the node would drop out of the graph.
        src = when(col("node_moved") != col("root"), col("node_moved")).otherwise(
            col("node")
        )
        dst = coalesce("root_moved", "root")
        edges = edges.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        ).where("node > root")
