"""How long songs stay on the charts, and which of them chart at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators.runs import close_runs

#: Calendar days of one time bucket of overlapping runs.
BUCKET_DAYS = 32


def song_survival(charts: DataFrame) -> DataFrame:
    """Per country and chart, the share of songs still listed after a number of days (Kaplan-Meier).

    A stay lasts from a song's first to its last day on a country's chart.  It is
    still running if it reaches the chart's last day; such stays count among those
    at risk up to their length, but never as ended.  Stays are counted per length
    first, so the windows hold one row per country, chart and length.
    """
    stays = charts.groupBy("country_id", "chart", "song_id").agg(F.min("chart_date").alias("first_day"), F.max("chart_date").alias("last_day"))
    closing = charts.groupBy("country_id", "chart").agg(F.max("chart_date").alias("closing_day"))
    lengths = (
        stays.join(closing, ["country_id", "chart"])
        .withColumn("days", F.datediff("last_day", "first_day") + 1)
        .groupBy("country_id", "chart", "days")
        .agg(F.count(F.lit(1)).alias("stays"), F.count_if(F.col("last_day") < F.col("closing_day")).alias("ended"))
    )
    by_length = Window.partitionBy("country_id", "chart").orderBy("days")
    at_least = Window.partitionBy("country_id", "chart").orderBy(F.desc("days"))
    counted = lengths.withColumn("at_risk", F.sum("stays").over(at_least)).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length)
    return counted.select("country_id", "chart", "days", "at_risk", "ended", survival.alias("survival"))


def overlapping_runs(charts: DataFrame, song_artists: DataFrame, max_gap: int = 7) -> DataFrame:
    """Pairs of songs of one artist that are listed at the same time in one country and chart.

    Runs bridge gaps of up to ``max_gap`` days.  Each run is entered in every
    time bucket that it touches, and runs meet only inside a bucket; a pair is kept
    in the bucket of its first shared day alone.  Even an artist with very many songs
    is compared piecewise: songs of different years never meet.
    """
    runs = close_runs(charts, ["country_id", "chart", "song_id"], max_gap)
    links = song_artists.select("song_id", "artist_id").distinct()
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    entered = runs.join(links, "song_id").withColumn("bucket", F.explode(F.sequence(bucket("run_start"), bucket("run_end"))))
    keys = ["artist_id", "country_id", "chart", "bucket"]
    a = entered.select(*keys, F.col("song_id").alias("song_a"), F.col("run_start").alias("start_a"), F.col("run_end").alias("end_a"))
    b = entered.select(*keys, F.col("song_id").alias("song_b"), F.col("run_start").alias("start_b"), F.col("run_end").alias("end_b"))
    shared = a.join(b, keys).where("song_a < song_b").withColumns({"first_day": F.greatest("start_a", "start_b"), "last_day": F.least("end_a", "end_b")})
    kept = shared.where((F.col("first_day") <= F.col("last_day")) & (F.col("bucket") == bucket("first_day")))
    return kept.select("artist_id", "country_id", "chart", "song_a", "song_b", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"))
