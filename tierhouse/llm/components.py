"""Local and distributed algorithms for the connected components of a graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.skew import aggregate_for_skew_join
from tierhouse.scratch import Staged, stage


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each of ``num_nodes`` nodes."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(edges: DataFrame) -> Staged:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every component is a star, which takes few iterations even for long chains. Each step is a partial
    aggregate and a join, so the neighbours of a high-degree node are never collected into a list.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current = stage(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(current.rows):
        with current as previous, stage(_large_star(previous.rows)) as large_star_edges:
            current = stage(_small_star(large_star_edges.rows))
    return current


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_roots = aggregate_for_skew_join(edges, "node", F.min("root")).toDF(
        "root", "least"
    )
    return (
        edges.join(min_roots, "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(min_roots, "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
