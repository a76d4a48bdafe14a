"""Counting valid lines per chart day as deliveries stream in, with a watermark.

The watermark at an arrival instant is the latest chart day among valid
lines that arrived strictly earlier, minus ``delay_days``; a line whose chart
day is before it is late and is counted apart (and written to a side table).
A day is closed, and its on-time count emitted, once the watermark passes it.

Spark's built-in watermark drops late rows silently, so the rule is kept in
one small record per batch instead: the last arrival instant, its latest chart
day and the latest one before it.  Each batch reads the record of the batch
before, ranks only its own instants, and reads the counts of the days it closes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chartwise.plans.deliveries import valid_lines
from chartwise.sources import sinks
from chartwise.streaming.common import read_changelog, start, write_batch

PROGRESS = T.StructType(
    [T.StructField("day_before", T.DateType()), T.StructField("last_instant", T.TimestampType()), T.StructField("last_day", T.DateType())]
)
COUNTS = T.StructType(
    [
        T.StructField("chart_date", T.DateType()),
        T.StructField("chart", T.StringType()),
        T.StructField("on_time", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)
CLOSED = T.StructType(
    [
        T.StructField("chart_date", T.DateType()),
        T.StructField("chart", T.StringType()),
        T.StructField("on_time", T.LongType()),
    ]
)


def _tables(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/{name}" for name in ("progress", "counts", "late_lines", "closed_days")}


def start_daily_counts(lines: DataFrame, out_dir: str, checkpoint: str, delay_days: int = 7, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start counting the valid lines of the streaming DataFrame ``lines``."""
    valid = valid_lines(lines)
    paths = _tables(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _count_batch(spark, batch, batch_id, paths, delay_days)
        finally:
            batch.unpersist()

    return start(valid, handle, checkpoint, available_now=available_now, processing_time=processing_time)


def watermarks(instants: DataFrame, floor_day: dt.date | None, delay_days: int) -> DataFrame:
    """The watermark at each arrival instant, from the latest day of all earlier ones.

    Instants are ranked within their hour, and hours by their latest day, so the
    one window without a key sees a row per hour.
    """
    hourly = instants.withColumn("hour", F.date_trunc("hour", "received_at"))
    hours = hourly.groupBy("hour").agg(F.max("latest_day").alias("_hour_day"))
    before_hour = F.max("_hour_day").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    within = F.max("latest_day").over(Window.partitionBy("hour").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1))
    ranked = hourly.withColumn("_within", within).join(hours.select("hour", before_hour.alias("_before")), "hour")
    return ranked.select("received_at", F.date_sub(F.greatest(F.lit(floor_day).cast("date"), "_before", "_within"), delay_days).alias("watermark"))


def _count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: dict[str, str], delay_days: int) -> None:
    state = sinks.read_if_there(spark, f"{paths['progress']}/batch_id={batch_id - 1}", PROGRESS)
    before, last_instant, last_day = state.first() or (None, None, None)
    # The last instant of the batch before may go on in this one.
    instants = batch.select("received_at", F.col("chart_date").alias("latest_day")).union(state.select("last_instant", "last_day"))
    instants = instants.where("received_at is not null").groupBy("received_at").agg(F.max("latest_day").alias("latest_day"))
    classified = batch.join(watermarks(instants, before, delay_days), "received_at").withColumn(
        "is_late", F.coalesce(F.col("chart_date") < F.col("watermark"), F.lit(False))
    )
    counts = classified.groupBy("chart_date", "chart").agg(
        F.count(F.when(~F.col("is_late"), 1)).alias("on_time"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
    )
    sinks.write_partitions(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), paths["counts"], ["chart_date", "batch_id"])
    write_batch(classified.where("is_late").drop("is_late"), paths["late_lines"], batch_id)

    newest = instants.agg(F.max("received_at")).first()[0]
    days = instants.agg(
        F.max(F.when(F.col("received_at") < F.lit(newest), F.col("latest_day"))), F.max(F.when(F.col("received_at") == F.lit(newest), F.col("latest_day")))
    ).first()
    now = (max(filter(None, [before, days[0]]), default=None), newest, days[1])

    # Days passed by the watermark in this batch are closed: emit their final on-time counts.
    old_latest, new_latest = (max(filter(None, pair), default=None) for pair in ((before, last_day), (now[0], now[2])))
    if new_latest is not None and (old_latest is None or new_latest > old_latest):
        closing = F.col("chart_date") < F.date_sub(F.lit(new_latest), delay_days)
        if old_latest is not None:
            closing = closing & (F.col("chart_date") >= F.date_sub(F.lit(old_latest), delay_days))
        known = read_changelog(spark, paths["counts"], COUNTS).where(closing & (F.col("batch_id") <= batch_id))
        write_batch(known.groupBy("chart_date", "chart").agg(F.sum("on_time").alias("on_time")), paths["closed_days"], batch_id)
    write_batch(spark.createDataFrame([now], PROGRESS).coalesce(1), paths["progress"], batch_id)


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """On-time and late valid lines per chart day and chart, over all batches so far."""
    log = read_changelog(spark, _tables(out_dir)["counts"], COUNTS)
    return log.groupBy("chart_date", "chart").agg(
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late")
    )


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days whose on-time count is final, as emitted when the watermark passed them."""
    return read_changelog(spark, _tables(out_dir)["closed_days"], CLOSED)
