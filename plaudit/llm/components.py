"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond". Each step uses a partial
aggregation and a salted join, so the edges of a high-degree node never all land in one task.
"""

from __future__ import annotations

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

from plaudit.llm.joins import salted_join
from plaudit.plans.shared_storage import checkpointed


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its component's ``smallest`` id."""
    ordered = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "high", "low"
    )
    edges = checkpointed(ordered.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = checkpointed(step(edges).distinct())
    return edges.toDF("node", "smallest")


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update ``connected_components`` output with new edges between roots (the smallest nodes).

    Only the new edges are iterated over. All other nodes are remapped to their root in one join.
    """
    roots = connected_components(new_edges)
    joined = salted_join(
        components, roots.toDF("smallest", "root"), ["smallest"], "left", by="node"
    )
    return joined.select("node", coalesce("root", "smallest").alias("smallest")).union(
        roots
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).toDF("low", "lowest")
    joined = salted_join(edges, min_neighbours, ["low"], "left", by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, _get_min_neighbours(edges), ["high"], by="low")
    return joined.select(new_high, "lowest").toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
