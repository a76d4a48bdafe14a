"""Running sums over groups of any size.

Rows of a group are ordered by a random key of 64 bits.  The key's leading
bits name one of ``RANGES`` equal key ranges, so the ranges of a group hold
about equally many rows whatever the data look like.  Each range is summed by
itself, and the totals of the ranges before it are added: a group with a third
of all rows is spread over ``RANGES`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10
RANGES = 1 << RANGE_BITS


def random_key(*columns: str, seed: int) -> Column:
    """A repeatable random order of rows: a hash of ``columns`` and ``seed``."""
    return F.xxhash64(F.lit(seed), *columns)


def key_range(key: str) -> Column:
    """The range of a key, in the order of the signed keys."""
    return F.shiftright(F.col(key), 64 - RANGE_BITS)


def range_totals(df: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Per group and key range: ``_range_sum``, and ``_sum_before`` of the group's earlier ranges."""
    totals = df.groupBy(group, key_range(key).alias("_range")).agg(F.sum(value).alias("_range_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_sum_before", F.coalesce(F.sum("_range_sum").over(earlier), F.lit(0)))


def with_sum_before(df: DataFrame, totals: DataFrame, group: str, key: str, value: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one.

    ``totals`` come from :func:`range_totals` and may carry more columns of the
    group, which are added too.  ``order`` settles equal keys.
    """
    earlier = Window.partitionBy(group, "_range").orderBy(key, *order).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("_range", key_range(key)).withColumn("_inside", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    offsets = totals.drop("_range_sum").withColumnsRenamed({group: "_group", "_range": "_of_range"})
    joined = inside.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of_range")))
    return joined.withColumn(name, F.col("_sum_before") + F.col("_inside")).drop("_range", "_inside", "_group", "_of_range", "_sum_before")
