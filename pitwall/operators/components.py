"""Connected components of a graph stored as an edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage


def link_by_key(nodes: DataFrame, key_cols: Sequence[str], node_col: str) -> DataFrame:
    """Connect nodes that share a non-null key, with one edge each to their minimum node ID."""
    min_nodes = (
        nodes.groupBy(*key_cols)
        .agg(F.min(node_col).alias("other"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return skew_join(nodes, min_nodes, key_cols).select(
        F.col(node_col).alias("node"), "other"
    )


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum node ID reachable from each node via `edges` (node, other).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about
    log n iterations.
    """
    edges = stage(_canonicalize_links(edges))
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    roots = edges.select(
        F.col("node").alias(node_col), F.col("other").alias(output_col)
    )
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _canonicalize_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return skew_join(edges, min_neighbours, ["other"], "left").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest; the node keeps only that edge."""
    return (
        skew_join(edges, _min_neighbours(edges), ["node"])
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
