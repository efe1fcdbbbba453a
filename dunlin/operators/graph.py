"""Fewest hops between the nodes of a directed graph, and the importance of its nodes.

The hops come from a breadth-first search run as joins: round ``k`` joins the pairs first
reached at ``k`` hops with the edge list and keeps the pairs not reached
before.  Each round's frontier is checkpointed into the shared checkpoint
folder, so the plan of round ``k`` does not carry the lineage of all earlier
rounds and a lost executor recomputes at most one round.  The number of
rounds is the graph's diameter; the rows handled are the reachable pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.joins import guarded_broadcast
from dunlin.session import checkpoint_root


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst",
                  from_name: str = "from_node", to_name: str = "to_node") -> DataFrame:
    """All ordered pairs (a, b), a != b, with b reachable from a, and the fewest edges on a path."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    arcs = (edges.select(F.col(src).alias("a_src"), F.col(dst).alias("a_dst"))
            .where(F.col("a_src").isNotNull() & F.col("a_dst").isNotNull()
                   & (F.col("a_src") != F.col("a_dst")))
            .distinct()
            .checkpoint())
    arcs_side = guarded_broadcast(arcs)

    frontier = (arcs.select(F.col("a_src").alias(from_name), F.col("a_dst").alias(to_name))
                .withColumn("hops", F.lit(1)))
    reached = frontier
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(arcs_side, F.col(to_name) == F.col("a_src"))
                .select(F.col(from_name), F.col("a_dst").alias(to_name))
                .where(F.col(from_name) != F.col(to_name))
                .distinct()
                .join(reached.select(from_name, to_name), [from_name, to_name], "left_anti")
                .withColumn("hops", F.lit(hops))
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached


def node_importance(arcs: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
                    precision: float = 1e-4) -> DataFrame:
    """``(node, importance)`` for every node of a weighted graph, adding up to 1.

    A node passes its importance on to the nodes its arcs lead to, in proportion to
    ``weight``; a node without outgoing arcs passes it to all nodes equally.
    ``damping`` of what a node has is what it gets this way, the rest is the same for
    all.  ``arcs`` has one row for each pair of nodes, none of them NULL.

    Each round is one join and one aggregation, checkpointed; the driver only sees
    two sums.  A round shrinks the summed distance to the solution at least by
    ``damping``, so the last change bounds what is left: the rounds end once that is
    below ``precision`` of the smallest importance possible.
    """
    checkpoint_root(arcs.sparkSession)
    out = arcs.groupBy(src).agg(F.sum(weight).alias("out"))
    shares = arcs.join(out, src).select(F.col(src).alias("giver"), F.col(dst).alias("node"),
                                        (F.col(weight) / F.col("out")).alias("share")).checkpoint()
    nodes = (arcs.select(F.col(src).alias("node")).union(arcs.select(dst)).distinct()).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("importance", F.lit(0.0))

    ranks = nodes.withColumn("importance", F.lit(1.0 / n))
    allowed = precision * (1 - damping) / n
    while True:
        passed = (shares.join(ranks.withColumnRenamed("node", "giver"), "giver")
                  .groupBy("node").agg(F.sum(F.col("importance") * F.col("share")).alias("got")))
        step = (ranks.join(passed, "node", "left")
                .select("node", "importance", F.coalesce("got", F.lit(0.0)).alias("got")).checkpoint())
        kept_back = 1 - step.agg(F.sum("got")).first()[0]  # held by nodes that lead nowhere
        after = F.lit((1 - damping + damping * kept_back) / n) + damping * F.col("got")
        change = step.agg(F.sum(F.abs(after - F.col("importance")))).first()[0]
        ranks = step.select("node", after.alias("importance"))
        if change * damping / (1 - damping) <= allowed:
            return ranks
