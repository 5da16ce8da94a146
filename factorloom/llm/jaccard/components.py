"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.lookups import salted_join
from factorloom.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the longest path length,
    and the edges of a high-degree node are never collected in a single task.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = materialize(oriented_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(materialize(_small_star(edges_df))))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "inline(array((node AS id, true AS points), (root AS id, false AS points)))"
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        F.expr("any(points) AND count(*) > 1").alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges_df, _min_neighbours(edges_df), "node", "root")
    return joined_df.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        "root",
        "node",
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root").distinct()
