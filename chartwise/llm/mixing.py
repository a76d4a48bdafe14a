"""Mixing sources of documents to target weights.

Every source gets a budget of words.  Its documents are put in a random order
(a hash of the id), their sizes are summed along it, and the source is cut at
exactly its budget.  A budget above the source's own size repeats the source in
whole epochs and cuts the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm import prefix_sums
from chartwise.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_budgets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Per source its share of all words by weight, at most ``most_epochs`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    the order of their names (null last) take the ``weights`` in turn.  What a
    full source can't take is shared by the others by weight, until none is
    above its limit: the full ones are those with the smallest limit per weight,
    so one pass in that order finds them.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_limit_per_weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limits = (
        sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("_limit_per_weight", F.col("_limit") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything).cast("double"))
    )
    left = F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    marked = limits.withColumn("_full", left >= F.col("_limit_per_weight") * F.sum("_weight").over(onwards))
    rest = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    return marked.withColumn(
        "target", F.when(F.col("_full"), F.col("_limit")).otherwise(rest * F.col("_weight") / open_weight)
    ).select("source", "source_size", "target")


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3, seed: int = 5) -> DataFrame:
    """How many words of each document a mix by ``weights`` takes.

    Returns one row per row of ``documents``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (both of its source), ``taken`` (words taken,
    repeats counted) and ``copies`` (times the document appears, the one that the
    cut goes through counted in full).  The taken words of a source sum to its
    target, rounded.  The same input gives the same mix.

    Null and empty texts have size 0 and are never taken; a null source is a
    source of its own; repeated rows count as separate documents; no rows give
    no rows.  The summary with one row per source is ranked in one task.
    """
    sized = written(
        documents.select("doc_id", "source", n_words().alias("size")).withColumn("_key", prefix_sums.random_key("doc_id", seed=seed)),
        "mix-sizes",
    )
    totals = written(prefix_sums.range_totals(sized, "source", "_key", "size"), "mix-ranges")
    budgets = source_budgets(totals.groupBy("source").agg(F.sum("_range_sum").alias("source_size")), weights, most_epochs)
    budgets = budgets.withColumnRenamed("source", "_source")
    ranges = totals.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = prefix_sums.with_sum_before(sized, ranges, "source", "_key", "size", ["doc_id", "size"], "_before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    last_epoch = F.least(F.greatest(budget - epochs * F.col("source_size") - F.col("_before"), F.lit(0)), F.col("size"))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * epochs + last_epoch).alias("taken"),
        F.when(F.col("size") > 0, epochs + (last_epoch > 0).cast("long")).otherwise(F.lit(0)).alias("copies"),
    )
