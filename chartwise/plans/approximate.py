"""Approximate and sampled answers: distinct counts, quantiles, heavy hitters, samples.

Quantiles use Spark's mergeable percentile sketch (``percentile_approx``),
which aggregates partially on every task and ships only sketches.  Distinct
songs and heavy hitters are small per group after map-side aggregation, so
they are computed exactly: an exact answer lies within every allowed error,
and it stays exact for small groups, where Spark's HyperLogLog++ (which
works on dense registers) is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.sources.sinks import materialize

# Rank accuracy of percentile_approx: relative rank error at most 1 / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_songs(charts: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct songs per country, chart and year.

    With ``rsd`` set, uses HyperLogLog++ with that relative standard deviation
    instead of the exact two-phase distinct count.
    """
    year = F.year("chart_date").alias("year")
    if rsd is None:
        songs = F.count_distinct("song_id")
    else:
        songs = F.approx_count_distinct("song_id", rsd)
    return charts.groupBy("country_id", "chart", year).agg(songs.cast("double").alias("distinct_songs"))


def position_band(pos):
    """'top10' for positions 1..10, 'top50' for 11..50, 'rest' otherwise."""
    return F.when(pos.between(1, 10), "top10").when(pos.between(11, 50), "top50").otherwise("rest")


def approx_stream_quantiles(charts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of top200 daily streams per
    country, year and position band, with exact row counts."""
    rows = charts.where((F.col("chart") == "top200") & F.col("num_streams").isNotNull())
    q = F.percentile_approx("num_streams", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("country_id", F.year("chart_date").alias("year"), position_band(F.col("chart_pos")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "country_id", "year", "band", "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def heavy_hitter_songs(charts: DataFrame, share: tuple[int, int] = (1, 100)) -> DataFrame:
    """Per year, songs drawing at least ``share`` (a fraction, default 1/100)
    of all top200 streams, with the year total.

    Sums are exact; the comparison is in integers (``s * den >= T * num``).
    Runs one job eagerly to checkpoint the per-song sums.
    """
    num, den = share
    rows = charts.where((F.col("chart") == "top200") & F.col("num_streams").isNotNull())
    # Per-song sums feed both the year totals and the filter; they are
    # checkpointed once (one row per year and song) so the rows are scanned once.
    per_song = materialize(
        rows.groupBy(F.year("chart_date").alias("year"), "song_id").agg(F.sum("num_streams").alias("streams"))
    )
    totals = per_song.groupBy("year").agg(F.sum("streams").alias("year_total"))
    big = F.col("streams").cast("decimal(38,0)") * den >= F.col("year_total").cast("decimal(38,0)") * num
    # One row per year: bounded by the calendar.
    return per_song.join(F.broadcast(totals), "year").where(big).select("year", "song_id", "streams", "year_total")


def sample_rows(charts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of a Parquet table: every row kept independently with ``fraction``.

    A hash of the seed, the file's name and size and the row's place in it decides, so
    the same seed and files give the same sample in any folder and however Spark
    splits the files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"), F.lit(1 << 53))
    return charts.where(draw < F.lit(int(fraction * (1 << 53))))
