"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) turn every component into a star around its smallest node in
O(log² n) rounds. Each round is a grouped ``min`` and an equi-join on the
node id. A hub node's edges are pre-aggregated map-side for the ``min``, but
meet in one task of the join. Each round's edge set is
checkpointed to the shared checkpoint folder, which cuts the lineage and lets
a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import shared_folder


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of a node to the node's
    smallest neighbourhood member."""
    mins = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = e.where(F.col("v") > F.col("u")).join(mins, "u", "inner")
    out = larger.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _both_ways(out).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    joined = smaller.join(mins, "u", "inner")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        mins.select("u", F.col("m").alias("v"))
    )
    return _both_ways(out.where(F.col("u") != F.col("v"))).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_rounds: int = 200
) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``edges`` has columns ``u`` and ``v``
    (either direction, repeats allowed). Returns ``id, component``. Needs a
    checkpoint directory on the session; per round, the driver only
    receives an edge count and an emptiness check.
    """
    shared_folder(edges.sparkSession)  # fails early without a shared checkpoint folder
    e = edges.where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    ).select("u", "v")
    e = _both_ways(e).distinct().checkpoint()
    size = e.count()
    for _ in range(max_rounds):
        before = e
        e = _large_star(e).checkpoint()
        e = _small_star(e).checkpoint()
        new_size = e.count()
        # A round that leaves the edge set unchanged means every component
        # is a star around its smallest node.
        if new_size == size and e.subtract(before).isEmpty():
            break
        size = new_size
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (
        nodes.select("id")
        .distinct()
        .join(labels, nodes["id"] == labels["u"], "left")
        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    )
