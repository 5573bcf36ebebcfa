"""Connected components of a graph given as a table of edges.

Rounds of two steps, each a grouped minimum joined back to the edges: every
node hands its larger neighbours to the smallest node it knows, then its
smaller neighbours likewise.  Components shrink to stars around their smallest
node in a number of rounds that grows with the logarithm of their size, not
with the length of their chains.  No neighbour list is ever gathered, so a
node that holds a third of all edges is only a skewed join key, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.session import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.where("v > u").join(least, "u")
    return moved.select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", "m")).distinct()


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Nodes of ``edges`` with the smallest node they can reach: columns node, component.

    Edges have no direction; loops, repeats and edges with a null end add
    nothing.  Nodes may be of any type that Spark can order, structs included.
    A node without an edge to another is absent.
    """
    edges = staged(
        edges.where((F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
        "edges",
    )
    before = _fingerprint(edges)
    while True:
        edges = staged(_small_star(_large_star(edges)), "edges")
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct()
    )
