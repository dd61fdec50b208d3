"""Connected components of a graph whose nodes are 64-bit integers. An edge is a row (high, low) with high > low."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import Materializer, with_group_aggregates


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (node, root) for every non-root node in ``edges``. The root is the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which never increase the edge count and converge
    quickly even on long chains. Each iteration is materialized, so losing an executor costs at most that iteration.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        parents_df = materialize(
            edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
        )
        large_star_df = edges.join(parents_df, "low", "left").select(
            "high", F.coalesce("parent", "low").alias("low")
        )
        with_min_df = with_group_aggregates(
            large_star_df, "high", F.min("low").alias("lowest")
        )
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = materialize(
            with_min_df.select(new_high, "lowest").toDF("high", "low").distinct()
        )
    return edges.toDF("node", "root")


def build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's local edges, of shape (2, n), to at most one per node while preserving the components."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.where("is_high = 1 AND degree > 1").isEmpty()
