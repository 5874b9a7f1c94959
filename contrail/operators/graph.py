"""Graph searches over an edge table, as iterated joins.

Each round is one join of the current frontier (or labels) with the edges;
rounds are bounded by the graph's diameter. Every round's result is
checkpointed so the plan stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lineage import cut_lineage


def shortest_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Least number of edges from the source to every reachable node (breadth-first).

    ``edges`` has ``src`` and ``dst``; ``source`` has one ``node`` column with
    one row. Returns ``node`` and ``hops``, the source at 0.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    visited = cut_lineage(source.select("node", F.lit(0).alias("hops")))
    frontier = visited
    hop = 0
    while True:
        hop += 1
        reached = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        reached = cut_lineage(reached)
        if reached.isEmpty():
            return visited
        visited = cut_lineage(visited.unionByName(reached))
        frontier = reached


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node on an edge with the smallest node of its undirected component.

    Min-label propagation with pointer jumping: each round every node takes
    the smallest label among itself and its neighbours, then the label of
    that label, which roughly halves the remaining distance to the minimum.
    The round's change flag is computed with the round's checkpoint, so the
    convergence test only reads the checkpointed rows.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .withColumn("label", F.col("node"))
    )
    while True:
        offered = labels.join(both, labels["node"] == both["src"]).select(F.col("dst").alias("node"), "label")
        best = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("_via"), F.col("label").alias("_next"))
        jumped = best.join(hop, best["label"] == hop["_via"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_next"), F.col("label"))).alias("label")
        )
        rounds = cut_lineage(
            jumped.join(labels.withColumnRenamed("label", "_old"), "node").withColumn(
                "_changed", F.col("label") != F.col("_old")
            ).drop("_old")
        )
        labels = rounds.select("node", "label")
        if rounds.where(F.col("_changed")).isEmpty():
            return labels
