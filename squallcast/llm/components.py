"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.llm.storage import materialize
from squallcast.operators.skew import skew_aware_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``node``-``parent`` edges, return each node's ``component``: the smallest node id it is connected to.

    The smallest node of each component has no output row. Each step joins the edges to an aggregated minimum and
    never collects adjacency lists.
    """
    oriented_df = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    edges = materialize(oriented_df.where("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node id in their component, in memory within one task."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[left] != labels[right]).any():
        left = left[labels_differ]
        right = right[labels_differ]
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest parent, or to the parent itself if that is a root."""
    min_parent_df = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return skew_aware_join(edges, min_parent_df, ["parent"], "node").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    joined_df = edges.join(
        edges.groupBy("node").agg(F.min("parent").alias("least")), "node"
    )
    child_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child_node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, 1, parent, 0) as (node, has_parent)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("edges")
    )
    return not degrees_df.where("has_parent = 1 and edges > 1").count()
