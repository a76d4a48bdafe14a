"""Keeping the leaders of each group.

Four of the chart questions aggregate and then keep the best rows per group.
All forms here rank with a window and filter on the rank, which Spark plans as
a partial ``WindowGroupLimit`` before the shuffle: every map task forwards only
its local leaders, so a group holding a third of all rows (a hot country or
one of only two charts) never sends its whole aggregate to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Every row tied for its group's largest ``measure`` (ties all kept).

    Rows with a NULL measure never win, and neither do rows with a NULL key
    column, as when leaders are found by joining group maxima back.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    candidates = df.where(F.col(measure).isNotNull())
    for k in keys:
        candidates = candidates.where(F.col(k).isNotNull())
    return (
        candidates.withColumn("_rank", F.rank().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """Exactly one row per group: the first in ``order`` (a total tie-break)."""
    return top_k_per_group(df, keys, order, 1, rank_col=None)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    k: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``order`` should break every tie so the answer is repeatable.
    """
    window = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") <= k)
    if rank_col is None:
        return ranked.drop("_rn")
    return ranked.withColumnRenamed("_rn", rank_col)


def value_match_leaders(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose measure equals any group's maximum, reported under that group.

    The literal reading of "join the maxima back on the value alone": a row of
    another group with an equal measure is reported under each group whose
    maximum it equals.  Output columns: the group ``keys`` (of the group whose
    maximum matched), then the matching row's other columns.
    The maxima table has one row per group, a small aggregate.
    """
    maxima = df.groupBy(*keys).agg(F.max(measure).alias("_best"))
    others = [c for c in df.columns if c not in keys]
    rows = df.select(*[F.col(c).alias(f"_m_{c}") for c in others])
    matched = maxima.join(rows, F.col("_best") == F.col(f"_m_{measure}"), "inner")
    return matched.select(*keys, *[F.col(f"_m_{c}").alias(c) for c in others])
