"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is logarithmic in the longest path, the edge count never grows,
and high-degree nodes are only aggregated or joined, never collected into adjacency lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shopmart.operators.skew import adaptive_skew_join, salted_join
from shopmart.sources.scratch import IterationCheckpointer, materialize


def build_group_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build edges from each member to its group's minimum node, avoiding all-pairs edges."""
    members = members.select(group_col, node_col).dropna()
    bounds = members.groupBy(group_col).agg(
        F.min(node_col).alias("lowest"), F.max(node_col).alias("highest")
    )
    multi_node_groups = materialize(bounds.filter("lowest < highest").drop("highest"))
    return (
        salted_join(members, multi_node_groups, group_col, "inner")
        .select(node_col, "lowest")
        .distinct()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's minimum node, `root`.

    Root nodes have no row of their own in the result.
    """
    endpoints = [
        greatest(*edges.columns).alias("high"),
        least(*edges.columns).alias("low"),
    ]
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.select(endpoints).filter("high != low"))
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = adaptive_skew_join(edges, _get_min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = adaptive_skew_join(
        edges, _get_min_neighbours(edges, "high"), "high", "inner"
    )
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    roles = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) as (node, parents, is_parent)"
    )
    degrees = roles.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return degrees.filter("roles > 1").isEmpty()
