"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In
practice it converges in a logarithmic number of iterations, even for long chains, and it never
increases the edge count. Each step is a per-node minimum and a lookup join, so no node's
neighbours are collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from fornada.operators.joins import lookup_join
from fornada.storage.scratch import RollingScratchTable


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return node, component and size for each node linked to another in a two-column edge list.

    Each component is identified by its minimum node.
    """
    scratch = RollingScratchTable(edge_list.sparkSession)
    edges = scratch.stage(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(scratch.stage(_large_star(edges))))

    sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    leaves = lookup_join(edges, sizes, ["low"], spread_by=["high"], how="inner")
    members = leaves.unionByName(sizes.withColumn("high", col("low")))
    return members.select(
        col("high").alias("node"), col("low").alias("component"), "size"
    )


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    return edges.filter(col("high") != col("low")).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], spread_by=["high"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    min_neighbours = _lowest_neighbours(edges)
    joined = lookup_join(
        edges, min_neighbours, ["high"], spread_by=["low"], how="inner"
    )
    return _orient_edges(joined.select("low", "lowest").union(min_neighbours))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), count("*").alias("degree")
    )
    return nodes.filter((col("has_lower") == 1) & (col("degree") > 1)).isEmpty()
