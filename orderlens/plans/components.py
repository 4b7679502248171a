"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve
with each iteration, the edge count never grows, and no task collects an entire component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from orderlens.plans.joins import join_null_safe
from orderlens.plans.lineage import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the component's minimum node.

    Root nodes do not get a row of their own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = checkpoint(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_null_safe(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_null_safe(edges, _find_min_neighbours(edges), ["high"])
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_smaller")
    )
    return degrees.filter(col("has_smaller") & (col("degree") > 1)).isEmpty()
