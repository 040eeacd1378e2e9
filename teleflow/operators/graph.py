"""Connected components of large graphs by random contraction.

Each round gives every node a fresh random rank and merges it into the
neighbour of smallest rank (or leaves it, if its own is smallest).  Links are
then renamed to the merged nodes.  Whatever the graph looks like, a constant
share of the nodes still in links disappears each round, so a chain of n nodes
takes a number of rounds proportional to log n.

The links that are left and the node names are written to the shared
checkpoint folder each round and read back, so the plan of a round never
contains the rounds before it.  The driver only asks whether links are left.
A node with very many links is reduced by partial aggregation, and the joins
on node names leave skewed keys to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.sources.scratch import write_scratch


def _stored(df: DataFrame) -> DataFrame:
    return write_scratch(df, "components")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes in ``links``, whose two columns hold linked nodes.

    ``component`` is the smallest node reachable from ``node``, itself
    included.  Links of a node to itself only make it known; rows with a null
    are ignored.
    """
    first, second = links.columns
    links = _stored(links.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna().distinct())
    names = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    names = _stored(names.withColumn("name", F.col("node")))
    links = links.where("a <> b")
    round_number = 0
    while not links.isEmpty():

        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(round_number), node).alias("rank"), F.col(node).alias("to"))

        ends = links.union(links.select("b", "a"))
        merged = ends.groupBy("a").agg(F.min(ranked("b")).alias("best"))
        merged = _stored(merged.select(F.col("a").alias("from"), F.least(ranked("a"), "best")["to"].alias("to")))
        left = merged.select(F.col("from").alias("a"), F.col("to").alias("x"))
        right = merged.select(F.col("from").alias("b"), F.col("to").alias("y"))
        renamed = links.join(left, "a").join(right, "b").where("x <> y")
        links = _stored(renamed.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        names = names.join(merged, names["name"] == merged["from"], "left")
        names = _stored(names.select("node", F.coalesce("to", "name").alias("name")))
        round_number += 1
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` where ``component`` is the smallest ``left`` value
    linked to it through shared ``right`` values (string order is UTF-8 bytes)."""
    pairs = _stored(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna().distinct())
    # Linking every left node to the smallest one with the same right node is enough.
    centers = pairs.groupBy("r").agg(F.min("l").alias("center"))
    labels = connected_components(pairs.join(centers, "r").select("l", "center"))
    return labels.select(F.col("node").alias(left), "component")
