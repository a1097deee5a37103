"""Connected components of a graph given as a table of links.

Each round has two steps.  First every node hands its larger neighbours to
the smallest node it knows; then every node hands its smaller neighbours to
the smallest of them.  The links of a component contract to a star around
its smallest node in a number of rounds that grows with the logarithm of the
component's size, so long chains need no round limit.  Both steps are a
grouped minimum (reduced inside each task first) and an equi-join, whose hot
nodes Spark splits at run time.  Links are checkpointed every round to keep
the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levy.operators.ordering import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component = smallest node reachable) for every node that has a link to another one.

    Links have no direction.  Null ends, self-links and repeated links are ignored.
    """
    edges = materialize(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before:
            return edges.union(edges.select(F.col("component").alias("node"), "component").distinct())
        before = state
        edges = materialize(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("component").alias("other")).union(
        edges.select(F.col("component").alias("node"), F.col("node").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.join(smallest, "node")
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "low").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = edges.join(smallest, "node").filter(F.col("component") > F.col("low"))
    return smallest.select("node", F.col("low").alias("component")).union(
        moved.select(F.col("component").alias("node"), F.col("low").alias("component"))
    ).distinct()


def component_labels(pairs: DataFrame, node: str, key: str) -> DataFrame:
    """One row per node that has a key: (node, label = smallest node among those linked by shared keys).

    Each key links its nodes to the smallest of them, so a key held by many
    nodes gives as many links as nodes, not as many as pairs.
    """
    held = materialize(pairs.select(node, key).filter(F.col(node).isNotNull() & F.col(key).isNotNull()).distinct())
    first = held.groupBy(key).agg(F.min(node).alias("_first"), F.max(node).alias("_last")).filter("_first < _last")
    links = held.join(first, key).select(F.col(node).alias("_a"), F.col("_first").alias("_b")).distinct()
    found = connected_components(links, "_a", "_b").withColumnRenamed("node", node)
    return (
        held.select(node).distinct().join(found, node, "left")
        .select(node, F.coalesce("component", node).alias("label"))
    )
