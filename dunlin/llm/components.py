"""Connected components of a graph given as a table of links.

Alternating rounds of two steps, each a minimum per node and a join, turn any
graph into stars around the smallest id of each component: first every node
hands its smallest neighbour to its larger neighbours, then to its smaller ones.
Links stay one row each and no node's neighbours are ever gathered, so a node
with very many links only makes a hot join key, which is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.stored import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "smallest")
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node itself, to the smallest of them."""
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("m")), "smallest")
    moved = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def component_ids(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component_id)`` of every linked node; the component id is its smallest node.

    ``links`` holds each link once or more, in either direction.  Nodes without
    links are not in the result, nor is a node linked only with itself.  Links
    with a NULL end are ignored.
    """
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x != y")
    edges = stored(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "links")
    seen = _fingerprint(edges)
    while True:
        edges = stored(_to_smaller(stored(_to_larger(edges), "larger")), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
