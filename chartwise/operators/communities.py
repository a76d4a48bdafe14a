"""Close circles in a weighted graph, found by raising modularity.

Every node starts as a community of its own.  Communities merge with the neighbour
that raises modularity most, then single nodes move where they fit better, until
neither helps.  Many merges and moves happen at once: a coin per community and round
says whether it gives or receives, so no chain of them meets, and of all that
want to join one community only those go that still fit with the others before
them.  Hence each round raises modularity, however many machines take part.

Every join asks for a merge join.  A broadcast would bring the table of all nodes
through the driver, several times a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.sources.sinks import stored

#: Gains of modularity that count.
LEAST_GAIN = 1e-9


def _gives(community: str, turn: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(turn), community), F.lit(2)) == 0


def _merged(df: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    return df.join(other.hint("merge"), key, how)


def _joining(wishes: DataFrame, total: float, turn: int, sides: tuple[str, ...]) -> DataFrame:
    """Those ``wishes`` (``source``, ``target``, ``gain``, ``strength``) that can be met together in this turn."""
    met = wishes.where(_gives("source", turn) & ~_gives("target", turn))
    before = F.lit(0.0)
    for side in sides:
        order = Window.partitionBy(side).orderBy(F.desc("gain"), *[c for c in ("node", "source") if c in wishes.columns])
        before = before + F.coalesce(F.sum("strength").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return met.withColumn("_before", before).where(F.col("gain") - F.col("strength") * F.col("_before") / (2 * total**2) > LEAST_GAIN)


def _merges(weights: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """For each community the other one with which it gains most, if any."""
    strengths = members.groupBy("community").agg(F.sum("strength").alias("strength"))
    own = members.select("node", F.col("community").alias("source"))
    other = members.select(F.col("node").alias("partner"), F.col("community").alias("target"))
    between = _merged(_merged(weights, own, "node"), other, "partner").where("source != target").groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    known = _merged(between, strengths.withColumnRenamed("community", "source"), "source")
    known = _merged(known, strengths.select(F.col("community").alias("target"), F.col("strength").alias("_other")), "target")
    gain = F.col("weight") / total - F.col("strength") * F.col("_other") / (2 * total**2)
    gains = known.withColumn("gain", gain).where(F.col("gain") > LEAST_GAIN)
    best = gains.groupBy("source", "strength").agg(F.max(F.struct("gain", (-F.col("target")).alias("target"))).alias("best"))
    return best.select("source", "strength", (-F.col("best.target")).alias("target"), "best.gain")


def _moves(weights: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """For each node the other community in which it raises modularity most, if any."""
    strengths = members.groupBy("community").agg(F.sum("strength").alias("_sum"))
    other = members.select(F.col("node").alias("partner"), F.col("community").alias("target"))
    toward = _merged(weights, other, "partner").groupBy("node", "target").agg(F.sum("weight").alias("weight"))
    own = _merged(members, strengths, "community").select("node", F.col("community").alias("source"), "strength", F.col("_sum").alias("_from"))
    known = _merged(_merged(toward, own, "node"), strengths.select(F.col("community").alias("target"), F.col("_sum").alias("_to")), "target")
    at_home = F.coalesce(F.sum(F.when(F.col("source") == F.col("target"), F.col("weight"))).over(Window.partitionBy("node")), F.lit(0))
    gain = (F.col("weight") - F.col("_home")) / total - F.col("strength") * (F.col("_to") - F.col("_from") + F.col("strength")) / (2 * total**2)
    gains = known.withColumn("_home", at_home).where("source != target").withColumn("gain", gain).where(F.col("gain") > LEAST_GAIN)
    best = gains.groupBy("node", "source", "strength").agg(F.max(F.struct("gain", (-F.col("target")).alias("target"))).alias("best"))
    return best.select("node", "source", "strength", (-F.col("best.target")).alias("target"), "best.gain")


def modularity_communities(nodes: DataFrame, weights: DataFrame, restless: float = 0.005) -> DataFrame:
    """The community of every node.

    ``nodes`` has one column; ``weights`` has ``node``, ``partner`` and ``weight``, each
    pair in both orders.  In the result no merge of two communities raises
    modularity, and at most the share ``restless`` of the nodes would raise it by moving.
    Returns ``node``, ``community_id`` (the smallest node) and ``community_size``.
    """
    (name,) = nodes.columns
    nodes = stored(nodes.select(F.col(name).alias("node")).distinct(), "community-nodes")
    weights = stored(weights, "community-weights")
    total = (weights.agg(F.sum("weight")).first()[0] or 0) / 2
    most_restless = restless * nodes.count()
    members = stored(weights.groupBy("node").agg(F.sum("weight").alias("strength")).withColumn("community", F.col("node")), "communities")

    turn, merging = 0, total > 0
    while merging:
        turn += 1
        wishes = stored(_merges(weights, members, total), "community-merges")
        if not wishes.isEmpty():
            joined = _joining(wishes, total, turn, ("target",)).select(F.col("source").alias("community"), "target")
            key = "community"
        else:
            wishes = stored(_moves(weights, members, total), "community-moves")
            if wishes.count() <= most_restless:
                break
            joined = _joining(wishes, total, turn, ("source", "target")).select("node", "target")
            key = "node"
        members = stored(_merged(members, joined, key, "left").select("node", "strength", F.coalesce("target", "community").alias("community")), "communities")

    found = _merged(nodes, members, "node", "left").withColumn("community", F.coalesce("community", "node"))
    named = found.groupBy("community").agg(F.min("node").alias("community_id"), F.count(F.lit(1)).alias("community_size"))
    return _merged(found, named, "community").select("node", "community_id", "community_size")
