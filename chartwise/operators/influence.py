"""Weighted PageRank of artists who share songs.

The weights are those of an undirected graph, so the rank is the solution of a
linear system whose errors shrink evenly in every direction.  Mixing each round's
result with the one before (Chebyshev's recurrence) then needs about a third of the
rounds of repeated passing, and their number follows from the wanted precision
alone: no round waits for a comparison on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.sources.sinks import stored

#: Rounds between two stored results: lineage stays short, and a lost executor repeats few rounds.
STORED_EVERY = 5


def shared_weights(links: DataFrame, node: str = "artist_id", via: str = "song_id") -> DataFrame:
    """For every two nodes with a common ``via`` value, in both orders, how many they share.

    Returns ``node``, ``partner`` and ``weight``.  Values with the same set of nodes are
    counted first, so each set forms its pairs once however many songs it made.
    """
    sets = links.select(node, via).distinct().groupBy(via).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    counted = sets.where(F.size("nodes") > 1).groupBy("nodes").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.withColumn("node", F.explode("nodes")).withColumn("partner", F.explode("nodes"))
    return pairs.where("node != partner").groupBy("node", "partner").agg(F.sum("n").alias("weight"))


def rounds_for(precision: float, damping: float) -> int:
    """Rounds after which the error is below ``precision`` of the first one."""
    shrinks = damping / (1 + math.sqrt(1 - damping**2))
    return math.ceil(math.log(precision / 2) / math.log(shrinks))


def weighted_pagerank(nodes: DataFrame, weights: DataFrame, damping: float = 0.85, precision: float = 1e-10) -> DataFrame:
    """Influence of every node; all add up to 1.

    ``nodes`` has one column; ``weights`` has ``node``, ``partner`` and ``weight``, each
    pair in both orders.  Nodes without partners share their influence with all
    nodes.  Returns ``node``, ``partners`` and ``influence``.
    """
    (name,) = nodes.columns
    nodes = stored(nodes.select(F.col(name).alias("node")).distinct(), "influence-nodes")
    weights = stored(weights, "influence-weights")
    about = stored(weights.groupBy("node").agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("total")), "influence-partners")
    n, linked = nodes.count(), about.count()
    # What every node has for itself, lone nodes' gifts included.
    base = (1 - damping) / (n - damping * (n - linked)) if n else 0.0

    ranks = about.select("node", "total", F.lit(base / (1 - damping)).alias("now"), F.lit(0.0).alias("before"))
    mix = 1.0
    for done in range(1, rounds_for(precision, damping) + 1):
        given = ranks.select(F.col("node").alias("partner"), (F.col("now") / F.col("total")).alias("gift"))
        parts = weights.join(given, "partner").select("node", (F.col("weight") * F.col("gift")).alias("part"))
        # The ranks join in as rows of their own, so a round shuffles for one join and one sum.
        both = parts.unionByName(ranks, allowMissingColumns=True).groupBy("node")
        summed = both.agg(F.sum("part").alias("part"), *[F.max(kept).alias(kept) for kept in ("total", "now", "before")])
        passed = base + damping * F.col("part")
        ranks = summed.select("node", "total", (mix * (passed - F.col("before")) + F.col("before")).alias("now"), F.col("now").alias("before"))
        mix = 2 / (2 - damping**2) if done == 1 else 4 / (4 - damping**2 * mix)
        if done % STORED_EVERY == 0:
            ranks = stored(ranks, "influence-rounds")
    found = ranks.select("node", "now").join(about, "node")
    return nodes.join(found, "node", "left").select("node", F.coalesce("partners", F.lit(0)).alias("partners"), F.coalesce("now", F.lit(base)).alias("influence"))
