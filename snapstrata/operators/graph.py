"""Build edge lists and find their connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from snapstrata.operators.joins import lookup_join
from snapstrata.session import materialize


def link_to_min_node(
    df: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build ``(high, low)`` edges from each node in a group to the group's minimum node.

    This connects a group of n nodes with n - 1 edges instead of one edge per pair.
    """
    min_nodes = (
        df.groupBy(*group_cols)
        .agg(F.min(node_col).alias("low"), count("*").alias("_size"))
        .filter("_size > 1")
    )
    return (
        lookup_join(df, min_nodes, group_cols, "inner")
        .select(col(node_col).alias("high"), "low")
        .filter("high > low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(high, low)`` edges to one edge from each non-root node to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Both shorten paths geometrically, neither increases the edge count,
    and no node's adjacency list is ever collected in a single task.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    relinked_edges = (
        lookup_join(edges, min_neighbours, "high", "inner")
        .filter("low > lowest")
        .select("low", "lowest")
    )
    return min_neighbours.union(relinked_edges).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
