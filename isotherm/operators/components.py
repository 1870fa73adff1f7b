"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and the number of iterations is roughly logarithmic in the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.lookup import lookup_join
from isotherm.workspace import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Roots and isolated nodes are omitted, since each is its own root.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst))
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _with_min_root(edges: DataFrame, key_col: str, salt_col: str) -> DataFrame:
    """Add `least.root`, the minimum smaller neighbour of `key_col`. The join key may be skewed."""
    min_roots = edges.groupBy(F.col("node").alias("key")).agg(
        F.min("root").alias("root")
    )
    return lookup_join(
        edges,
        F.col(key_col),
        materialize(min_roots),
        "least",
        spread_by=F.col(salt_col),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    joined = _with_min_root(edges, "root", "node")
    return joined.select("node", F.coalesce("least.root", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_root = F.col("least.root")
    new_node = F.when(F.col("root") == min_root, F.col("node")).otherwise(F.col("root"))
    joined = _with_min_root(edges, "node", "root")
    return joined.select(new_node.alias("node"), min_root.alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, upper)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("upper").alias("upper")
    )
    return degrees.filter(F.col("upper") & (F.col("links") > 1)).isEmpty()
