"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by its smallest node. That root node is omitted."""
    edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("lower")
    )
    edges = materialize(edges.filter("node <> lower").distinct(), "edges")
    while not (
        unconverged := materialize(_unconverged_nodes(edges), "unsettled")
    ).isEmpty():
        edges = materialize(_small_star(_large_star(edges, unconverged)), "edges")
    return edges.withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour. Only ``unconverged`` nodes need this."""
    min_neighbours = unconverged.withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, "lower").selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, "node", "inner")
    return joined.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a smaller neighbour and more than one edge, with its ``lowest`` neighbour.

    If there are none, every component is a star. One aggregation thus checks convergence and feeds the next iteration.
    """
    endpoints = edges.selectExpr("stack(2, node, lower, lower, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("lowest"), count("*").alias("edges")
    )
    return nodes.filter("lowest IS NOT NULL AND edges > 1").drop("edges")
