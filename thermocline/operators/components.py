"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step
increases the edge count, and a chain of n nodes takes about log n steps. Skew-aware joins keep a
high-degree node's edges spread across tasks during the minimum-neighbour lookup.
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
    when,
)

from thermocline.operators.skew import skew_aware_join
from thermocline.session import materialize


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Label each ``node`` with the minimum node in its ``component``, ignoring self-loops."""
    endpoints = greatest(source, target).alias("high"), least(source, target).alias(
        "low"
    )
    edges = materialize(
        edges.select(*endpoints).where(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = skew_aware_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
