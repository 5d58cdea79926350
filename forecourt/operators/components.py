"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import HeavyKeys, min_heavy_rows, salted_join
from forecourt.runtime import materialize


def shared_key_edges(
    links_df: DataFrame, key_cols: list[str], node_col: str
) -> DataFrame:
    """Build ``(high, low)`` edges from each node to the smallest node with the same key.

    This gives the same connectivity as generating all pairs, with at most one edge per link.
    """
    bounds_df = links_df.groupBy(*key_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("largest")
    )
    shared_df = bounds_df.filter("low < largest").drop("largest")
    return (
        salted_join(links_df, shared_df, key_cols)
        .select(F.col(node_col).alias("high"), "low")
        .filter("high > low")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)``, mapping each node to the smallest node in its connected component.

    Expects ``(high, low)`` edges with high > low. Root nodes have no row of their own.
    """
    skew_threshold = min_heavy_rows(edges_df.sparkSession)
    edges_df = materialize(edges_df.distinct())
    while True:
        edge_count, unconverged_count = _count_edges_and_unconverged(edges_df)
        if not unconverged_count:
            return edges_df.selectExpr("high AS node", "low AS root")
        heavy_keys = {} if edge_count <= skew_threshold else None
        edges_df = materialize(_large_star(edges_df, heavy_keys))
        edges_df = materialize(_small_star(edges_df, heavy_keys))


def _count_edges_and_unconverged(edges_df: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which are non-root nodes with more than one edge."""
    endpoints_df = edges_df.selectExpr(
        "inline(array((high AS node, 1 AS down), (low AS node, 0 AS down)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("down").alias("down"), F.count("*").alias("degree")
    )
    return tuple(
        degrees_df.selectExpr("sum(down)", "count_if(down > 0 AND degree > 1)").first()
    )


def _large_star(edges_df: DataFrame, heavy_keys: HeavyKeys | None) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    joined_df = salted_join(
        edges_df, min_neighbour_df, ["low"], "left", left_heavy=heavy_keys
    )
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges_df: DataFrame, heavy_keys: HeavyKeys | None) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = salted_join(edges_df, min_neighbour_df, ["high"], left_heavy=heavy_keys)
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
