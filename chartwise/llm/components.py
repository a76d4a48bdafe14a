"""Connected components of a graph too large for one machine.

Union-find in the form that suits joins: every round hangs the nodes around a
node on the smallest of them, first the larger neighbours, then the smaller
ones with the node itself.  Trees flatten to stars within a few rounds, whatever
the length of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.scratch import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node that it reaches.

    ``links`` has two columns of node ids in any order.  Returns ``node`` and
    ``smallest`` for all nodes but the smallest of each component.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smallest")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("smallest", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("smallest"), "node").alias("low"))
        hung = both.where("smallest > node").join(lowest, "node").select(F.col("smallest").alias("node"), F.col("low").alias("smallest")).distinct()
        lowest = hung.groupBy("node").agg(F.min("smallest").alias("low"))
        moved = hung.join(lowest, "node").where("smallest != low").select(F.col("smallest").alias("node"), F.col("low").alias("smallest"))
        stars = written(moved.union(lowest).distinct(), "components")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "smallest"))).first()
        if now == before:
            return stars
        before = now
