"""Distributed connected components, without loading the graph into a single task or process."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.sources.tables import materialize


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(n_nodes)`` in an in-memory graph."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two node columns. Large-star and small-star steps alternate until only stars
    remain (Kiveris et al., 2014). The edge count never grows, and each step is materialized, so
    losing an executor recomputes at most one step. Partial aggregation reduces the neighbours of
    high-degree nodes, and joins read materialized tables so that AQE can split skewed partitions.
    """
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns), F.least(*edges_df.columns)
    ).toDF("node", "root")
    links_df = materialize(oriented_df.filter("node != root").distinct(), "links")
    while True:
        edges_by_node = links_df.union(links_df.select("root", "node")).groupBy("node")
        stats_df = edges_by_node.agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        # Check convergence: in a star forest, any node with a smaller neighbour has degree 1.
        internal_df = materialize(
            stats_df.filter("lowest < node AND degree > 1"), "inner-nodes"
        )
        if internal_df.isEmpty():
            return links_df
        joined_df = links_df.join(
            internal_df.withColumnRenamed("node", "root"), "root", "left"
        )
        large_star_df = materialize(
            joined_df.selectExpr("node", "coalesce(lowest, root) AS root"), "links"
        )
        min_root_df = materialize(
            large_star_df.groupBy("node").agg(F.min("root").alias("lowest")), "links"
        )
        siblings_df = (
            large_star_df.join(min_root_df, "node")
            .filter("root != lowest")
            .select("root", "lowest")
        )
        links_df = materialize(
            min_root_df.union(siblings_df).toDF("node", "root").distinct(), "links"
        )
