"""Connected components for clustering transitively linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from tiffin.operators.joins import lookup
from tiffin.storage.folders import materialize


def build_edges_by_token(df: DataFrame, node_col: str, *token_cols: str) -> DataFrame:
    """Build edges that connect all nodes sharing the same values in ``token_cols``.

    Each node links to the minimum node of its group, giving one edge per row instead of per pair.
    """
    node_tokens = df.select(col(node_col).alias("node"), *token_cols)
    bounds = node_tokens.groupBy(*token_cols).agg(
        F.min("node").alias("root"), F.max("node").alias("highest")
    )
    edges = lookup(node_tokens, bounds.filter("root < highest"), token_cols)
    return edges.filter("node <> root").select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup(edges, min_neighbours, "node")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each iteration at least halves the length of a chain, and no task has to hold
    an entire neighbourhood.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = materialize(oriented_edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_clusters(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the minimum node in the record's component) and ``cluster_size``."""
    members = connected_components(edges).toDF(node_col, "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn(node_col, col("cluster_id"))
    clustered = lookup(members, cluster_sizes, "cluster_id").unionByName(roots)
    return df.join(clustered, node_col, "left").withColumns(
        {
            "cluster_id": coalesce("cluster_id", node_col),
            "cluster_size": coalesce("cluster_size", lit(1)),
        }
    )
