"""Running per-song totals, current No. 1 per list and viral breakouts, kept by streaming state.

All jobs are streaming aggregations in update mode: Spark keeps the running
aggregate per key in the checkpointed state store and emits only keys that
changed in a batch.  The emitted rows form a changelog; the current answer
is each key's row from its newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chartwise.plans.deliveries import classify_lines
from chartwise.streaming.common import latest_per_key, read_changelog, start, write_batch

SONG_TOTALS = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("total_streams", T.LongType()),
        T.StructField("entries", T.LongType()),
        T.StructField("last_day", T.DateType()),
    ]
)

LIST_NO1 = T.StructType(
    [
        T.StructField("chart_date", T.DateType()),
        T.StructField("country_id", T.IntegerType()),
        T.StructField("chart", T.StringType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BREAKOUTS = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("country_id", T.IntegerType()),
        T.StructField("viral_day", T.DateType()),
        T.StructField("top200_day", T.DateType()),
    ]
)


def start_song_totals(charts: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep top200 totals per song (streams, rows, latest day) from streaming chart rows."""
    totals = (
        charts.where(F.col("chart") == "top200")
        .groupBy("song_id")
        .agg(
            F.sum("num_streams").alias("total_streams"),
            F.count(F.lit(1)).alias("entries"),
            F.max("chart_date").alias("last_day"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/song_totals", batch_id)

    return start(totals, handle, checkpoint, output_mode="update", available_now=available_now, processing_time=processing_time)


def song_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current running totals per song."""
    log = read_changelog(spark, f"{out_dir}/song_totals", SONG_TOTALS)
    return latest_per_key(log, ["song_id"], ["total_streams", "entries", "last_day"])


def start_list_no1(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the current No. 1 of every daily list from streaming delivered lines.

    Among valid position-1 lines of a list, the latest arrival wins, then the
    smallest line number.
    """
    valid = classify_lines(lines).where(F.col("reason").isNull() & (F.col("chart_pos") == 1))
    best = valid.groupBy("chart_date", "country_id", "chart").agg(
        F.max(
            F.struct(
                F.col("received_at"),
                (-F.col("line_no")).alias("neg_line_no"),
                F.col("song_id"),
                F.col("song"),
            )
        ).alias("best")
    )
    current = best.select(
        "chart_date", "country_id", "chart",
        F.col("best.song_id").alias("song_id"),
        F.col("best.song").alias("song"),
        F.col("best.received_at").alias("received_at"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/list_no1", batch_id)

    return start(current, handle, checkpoint, output_mode="update", available_now=available_now, processing_time=processing_time)


def list_no1(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current No. 1 per list."""
    log = read_changelog(spark, f"{out_dir}/list_no1", LIST_NO1)
    return latest_per_key(log, ["chart_date", "country_id", "chart"], ["song_id", "song", "received_at"])


def start_viral_breakouts(charts: DataFrame, out_dir: str, checkpoint: str, within_days: int = 30, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Report songs that enter a country's top200 up to ``within_days`` after a day on its viral50.

    The state of a song in a country is its first top200 day and its viral50
    days.  A row that arrives late may move the first day back, so a breakout
    can be corrected or withdrawn (``viral_day`` NULL) by a later batch.
    """
    days = charts.groupBy("song_id", "country_id").agg(
        F.min(F.when(F.col("chart") == "top200", F.col("chart_date"))).alias("top200_day"),
        F.collect_set(F.when(F.col("chart") == "viral50", F.col("chart_date"))).alias("viral_days"),
    )
    before = F.filter("viral_days", lambda day: F.datediff("top200_day", day).between(1, within_days))
    found = days.where(F.col("top200_day").isNotNull() & (F.size("viral_days") > 0)).select(
        "song_id", "country_id", F.array_min(before).alias("viral_day"), "top200_day"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/viral_breakouts", batch_id)

    return start(found, handle, checkpoint, output_mode="update", available_now=available_now, processing_time=processing_time)


def viral_breakouts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current breakouts, with the ``days`` from the viral50 to the top200."""
    log = read_changelog(spark, f"{out_dir}/viral_breakouts", BREAKOUTS)
    current = latest_per_key(log, ["song_id", "country_id"], ["viral_day", "top200_day"]).where("viral_day is not null")
    return current.withColumn("days", F.datediff("top200_day", "viral_day"))
