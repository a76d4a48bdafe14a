"""Runs of consecutive calendar days (gaps and islands).

Within a key, distinct days minus their row number is constant along a run
of consecutive days, so one window and one aggregation label every run.  The
window partitions by the key, whose size is bounded by the number of
calendar days, not by the number of chart rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(df: DataFrame, keys: Sequence[str], day: str = "chart_date") -> DataFrame:
    """Maximal runs of consecutive days per key.

    Returns ``keys``, ``run_start``, ``run_end`` and ``run_days`` (BIGINT).
    Repeated days count once.
    """
    days = df.select(*keys, day).distinct()
    order = Window.partitionBy(*keys).orderBy(day)
    labelled = days.withColumn("_island", F.date_sub(F.col(day), F.row_number().over(order)))
    return labelled.groupBy(*keys, "_island").agg(
        F.min(day).alias("run_start"),
        F.max(day).alias("run_end"),
        F.count(F.lit(1)).alias("run_days"),
    ).drop("_island")


def close_runs(df: DataFrame, keys: Sequence[str], max_gap: int, day: str = "chart_date") -> DataFrame:
    """Longest series of days per key in which each day is at most ``max_gap`` days after the one before.

    Returns ``keys``, ``run_start`` and ``run_end``.  Repeated days count once:
    no gap lies between them, and the window gives them the same run.
    """
    order = Window.partitionBy(*keys).orderBy(day)
    starts = F.coalesce(F.datediff(day, F.lag(day).over(order)) > max_gap, F.lit(True))
    numbered = df.select(*keys, day).withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_run").agg(F.min(day).alias("run_start"), F.max(day).alias("run_end")).drop("_run")
