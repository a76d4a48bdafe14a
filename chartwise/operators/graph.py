"""Connected components of artists linked by shared songs.

The graph is kept bipartite (artists and songs) instead of materialising
artist pairs: a song with many artists costs one row per artist, never one
per pair.  Labels spread by alternating min-aggregations, artist -> song ->
artist, and then jump to the label of their label, so the reach of a label
doubles every round and long chains settle in few rounds.  Every round is
checkpointed to the shared folder, so lineage stays short and a lost executor
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.sources.sinks import materialize


def connected_components(links: DataFrame, node: str = "artist_id", via: str = "song_id") -> DataFrame:
    """Label each ``node`` with the smallest node id of its component.

    ``links`` holds (``via``, ``node``) pairs; nodes sharing a ``via`` value
    are connected.  Returns ``node``, ``component_id`` and ``component_size``.
    """
    edges = materialize(links.select(via, node).distinct())
    labels = edges.select(node).distinct().withColumn("label", F.col(node))
    changed = True
    while changed:
        via_label = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("via_label"))
        offered = edges.join(via_label, via).groupBy(node).agg(F.min("via_label").alias("offer"))
        spread = materialize(labels.join(offered, node).select(node, "label", F.least("label", "offer").alias("nearer")))
        roots = spread.select(F.col(node).alias("_root"), F.col("nearer").alias("_next"))
        jumped = materialize(
            spread.join(roots, F.col("nearer") == F.col("_root")).select(node, F.col("_next").alias("label"), (F.col("_next") < F.col("label")).alias("_changed"))
        )
        changed = not jumped.where("_changed").isEmpty()
        labels = jumped.select(node, "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        node, F.col("label").alias("component_id"), "component_size"
    )
