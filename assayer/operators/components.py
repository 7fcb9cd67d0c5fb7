"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of edges never grows, and long chains collapse in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from assayer.operators.lookups import lookup_join
from assayer.session import pin


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``left``, ``right``) edges, return each ``node`` with its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    directed_edges = input_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("parent")
    )
    edges = pin(_distinct_edges(directed_edges))
    while not _has_converged(edges):
        edges = pin(_small_star(pin(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("parent")).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest node in its parent's neighbourhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges, grandparents, ["parent"], "left")
    return _distinct_edges(
        joined_df.select("node", coalesce("least", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other parents, to its smallest parent."""
    joined_df = lookup_join(edges, _min_parents(edges), ["node"])
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return _distinct_edges(
        joined_df.select(child.alias("node"), col("least").alias("parent"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, is_child)")
    degrees = endpoints.groupBy("member").agg(
        F.sum("is_child").alias("parents"), count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()
