"""Small stored summaries that tell how many different songs charted in any period.

Each country, chart and day has a HyperLogLog sketch of its song ids.  Sketches
merge without counting a song twice, so days, months and countries can be taken
together in any way, and the charts are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.sources.sinks import materialize, read_if_there, write_partitions

#: Two to this power registers: counts are off by less than 1 % as a rule.
PRECISION = 14

SUMMARIES = "country_id int, chart string, chart_date date, songs binary, month date"


def daily_summaries(charts: DataFrame) -> DataFrame:
    """One sketch (``songs``) per country, chart and day, with its ``month``."""
    days = charts.groupBy("country_id", "chart", "chart_date").agg(F.hll_sketch_agg("song_id", F.lit(PRECISION)).alias("songs"))
    return days.withColumn("month", F.trunc("chart_date", "month"))


def add_days(charts: DataFrame, path: str) -> None:
    """Add the days of new chart rows to the summaries stored at ``path``.

    Only the months of these rows are written again, from their summaries; further
    rows of a known day are merged into its sketch, and repeated ones change nothing.
    """
    new = materialize(daily_summaries(charts))
    months = new.select("month").distinct()
    known = stored_summaries(charts.sparkSession, path).join(months, "month", "left_semi")
    both = known.unionByName(new).groupBy("country_id", "chart", "chart_date", "month").agg(F.hll_union_agg("songs").alias("songs"))
    merged = materialize(both.select("country_id", "chart", "chart_date", "songs", "month"))
    write_partitions(merged.repartition("month"), path, ["month"])


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored at ``path``; no rows if there are none yet."""
    return read_if_there(spark, path, SUMMARIES)


def estimate(songs: Column) -> Column:
    return F.hll_sketch_estimate(songs).cast("double").alias("distinct_songs")


def songs_in_period(summaries: DataFrame, first_day, last_day, by: Sequence[str] = ("chart",)) -> DataFrame:
    """Different songs from ``first_day`` to ``last_day`` per value of ``by``, all countries together unless named there."""
    period = summaries.where(F.col("chart_date").between(F.lit(first_day), F.lit(last_day)))
    return period.groupBy(*by).agg(estimate(F.hll_union_agg("songs")))


def distinct_songs_by_month(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per country, chart and month, the different songs of this month and the ``months`` - 1 before it."""
    monthly = summaries.groupBy("country_id", "chart", "month").agg(F.hll_union_agg("songs").alias("songs"))
    number = F.year("month") * 12 + F.month("month")
    period = Window.partitionBy("country_id", "chart").orderBy(number).rangeBetween(1 - months, 0)
    return monthly.select("country_id", "chart", "month", estimate(F.hll_union_agg("songs").over(period)))
