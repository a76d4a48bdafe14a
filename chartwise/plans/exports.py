"""Enriching, exporting and rewriting chart tables.

Row-level outputs (enriched rows, partitioned exports) are written in
parallel as Parquet.  The join with artists spreads hot songs over many tasks.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise import schemas
from chartwise.operators import joins
from chartwise.plans import deliveries
from chartwise.sources import sinks


def enrich_with_region(charts: DataFrame, regions: DataFrame, strategy: str = "auto") -> DataFrame:
    """Every chart row whose country is known, with ``region_name`` added."""
    names = regions.select("country_id", F.col("country").alias("region_name"))
    joined = joins.join_with_strategy(charts, names, "country_id", "inner", strategy)
    return joined.select(*schemas.CHARTS_COLUMNS, "region_name")


def enrich_with_artists(charts: DataFrame, song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per chart row and bridge row to an existing artist, with its name.

    A song with a large share of the chart rows is spread over many tasks.
    """
    links = song_artists.select("song_id", "artist_id").join(artists, "artist_id", "inner")
    joined = joins.salted_join(charts, links, "song_id")
    return joined.select(*schemas.CHARTS_COLUMNS, "artist_id", "artist")


@dataclass(frozen=True)
class JoinRun:
    label: str
    seconds: float
    output: str


BROADCAST_SETTINGS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


def compare_join_strategies(
    spark: SparkSession,
    charts: DataFrame,
    regions: DataFrame,
    out_dir: str,
    warm_up: bool = True,
) -> list[JoinRun]:
    """Run the region enrichment with automatic broadcast joins enabled, then disabled.

    Each run joins and writes Parquet to its own folder under ``out_dir``
    (replacing earlier runs), is timed over the join and write, and prints its
    physical plan.  With ``warm_up`` both inputs are read once, untimed,
    before the first run, so the first run does not pay for a cold start
    alone.  The session's broadcast settings are restored afterwards.
    """
    saved = {key: spark.conf.get(key, None) for key in BROADCAST_SETTINGS}
    runs = []
    if warm_up:
        charts.write.format("noop").mode("overwrite").save()
        regions.write.format("noop").mode("overwrite").save()
    try:
        for label, threshold in (("Enabled", "10MB"), ("Disabled", "-1")):
            for key in BROADCAST_SETTINGS:
                spark.conf.set(key, threshold)
            joined = enrich_with_region(charts, regions, strategy="auto")
            target = f"{out_dir}/joined_broadcast_{label.lower()}"
            start = time.perf_counter()
            sinks.write_parquet(joined, target)
            elapsed = time.perf_counter() - start
            print(f"Physical plan with automatic broadcast joins {label.lower()}:")
            joined.explain()
            runs.append(JoinRun(label, elapsed, target))
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return runs


def join_report(spark: SparkSession, runs: list[JoinRun]) -> DataFrame:
    """The timing report of :func:`compare_join_strategies`, one row per run."""
    return spark.createDataFrame(
        [(r.label, float(r.seconds)) for r in runs],
        "optimizer_join_selection string, execution_time double",
    )


def with_year(charts: DataFrame) -> DataFrame:
    """Charts with ``year``, the year of ``chart_date``."""
    return charts.select(*schemas.CHARTS_COLUMNS, F.year("chart_date").alias("year"))


def partitioned_export(charts: DataFrame, path: str) -> DataFrame:
    """Save charts as Parquet in folders per chart and year; return the table read back.

    The overwrite is static: the whole folder is replaced, so no partition of
    an earlier run survives.  Reading with a filter on chart or year prunes
    folders.
    """
    sinks.write_parquet(with_year(charts), path, partition_by=["chart", "year"])
    schema = T.StructType([*schemas.CHARTS.fields, T.StructField("year", T.IntegerType())])
    return charts.sparkSession.read.schema(schema).parquet(path).select(*schema.fieldNames())


TABLE_PARTITIONS = ["chart", "chart_date"]


def by_day(charts: DataFrame) -> DataFrame:
    """Charts with the rows of each chart and day in few tasks, so that a day's folder gets few files."""
    return charts.hint("rebalance", *[F.col(c) for c in TABLE_PARTITIONS])


def write_chart_table(charts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store charts as a table partitioned by chart and day, ready for merges."""
    sinks.write_parquet(by_day(charts.select(*schemas.CHARTS_COLUMNS)), path, mode=mode, partition_by=TABLE_PARTITIONS)


def read_chart_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a chart table written by :func:`write_chart_table`."""
    return spark.read.schema(schemas.CHARTS).parquet(path).select(*schemas.CHARTS_COLUMNS)


def in_partitions(table: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of a chart table in the (chart, day) partitions listed in ``touched``.

    The scan skips all folders outside the span of the touched days.
    """
    first, last = touched.agg(F.min("chart_date"), F.max("chart_date")).first()
    return joins.match_keys(table.where(F.col("chart_date").between(F.lit(first), F.lit(last))), touched, TABLE_PARTITIONS, "left_semi")


def replace_partitions(spark: SparkSession, path: str, staged: str) -> None:
    """Put the staged partitions in the place of those of the table, and note that it is done."""
    rows = read_chart_table(spark, f"{path}/{MERGES}/staged/{staged}")
    sinks.write_partitions(by_day(rows), path, TABLE_PARTITIONS)
    note_merge(spark, path, "done", staged)


# Spark skips folders whose names begin with an underscore when it reads the table.
MERGES = "_merges"


def note_merge(spark: SparkSession, path: str, state: str, staged: str) -> None:
    spark.createDataFrame([(staged,)], "staged string").coalesce(1).write.mode("append").parquet(f"{path}/{MERGES}/{state}")


def pending_merges(spark: SparkSession, path: str) -> list[str]:
    """Merges that were staged in full but not put in place: one at most, after a stop."""
    ready, done = (sinks.read_if_there(spark, f"{path}/{MERGES}/{state}", "staged string") for state in ("ready", "done"))
    return [r["staged"] for r in ready.join(done, "staged", "left_anti").collect()]


def finish_merges(spark: SparkSession, path: str) -> None:
    """Put in place what a stopped merge had staged in full."""
    for staged in pending_merges(spark, path):
        replace_partitions(spark, path, staged)


def merge_into_chart_table(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Upsert delivered lists into the chart table at ``path``, in place.

    Only the (chart, day) partitions that hold a delivered list are read and
    rewritten: each keeps its rows of lists that were not delivered and takes
    the latest delivery of the others.

    The new partitions are first written in full to a folder inside the table
    that its readers skip, and then put in place.  A merge that stopped in
    between is finished by the next one before anything else, so no list is
    lost.  Merging the same deliveries again leaves the same table.  One merge
    may run at a time.
    """
    finish_merges(spark, path)
    table = read_chart_table(spark, path)
    delivered = sinks.materialize(deliveries.delivered_lists(lines))
    if delivered.isEmpty():
        return table
    affected = in_partitions(table, delivered.select(*TABLE_PARTITIONS).distinct())
    kept = joins.match_keys(affected, delivered.select(*deliveries.LIST_KEYS).distinct(), deliveries.LIST_KEYS, "left_anti")
    staged = uuid.uuid4().hex
    write_chart_table(kept.unionByName(delivered), f"{path}/{MERGES}/staged/{staged}")
    note_merge(spark, path, "ready", staged)
    replace_partitions(spark, path, staged)
    return read_chart_table(spark, path)
