"""Tasks, files and joins stay small when the tables grow."""

from __future__ import annotations

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from chartwise import jobs
from chartwise.operators import communities
from chartwise.plans import analytics, exports
from chartwise.sources.tables import TASK_BYTES, load_tables
from tests.compare import assert_same_rows

SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ["dedupe_charts", "song_peak_weeks", "artist_stream_share", "overlapping_runs", "move_label_check", "song_lifetime", "top_k_songs_per_country", "partitioned_charts_export"])
def test_tasks_read_small_parts_of_files(spark, sf0001, query):
    spark.conf.unset(SETTING)
    getattr(jobs, query)(spark, sf0001)
    assert spark.conf.get(SETTING) == TASK_BYTES


@pytest.mark.parametrize("query", ["song_peak_weeks", "artist_stream_share", "overlapping_runs", "move_label_check", "song_lifetime", "top_k_songs_per_country"])
def test_tasks_get_small_parts_of_shuffles(spark, sf0001, query):
    spark.conf.unset(SHUFFLE_SETTING)
    getattr(jobs, query)(spark, sf0001)
    assert spark.conf.get(SHUFFLE_SETTING) == TASK_BYTES


@pytest.mark.parametrize("query", ["artist_stream_share", "overlapping_runs", "move_label_check", "song_lifetime", "top_k_songs_per_country", "song_peak_weeks", "dedupe_charts", "song_stream_spikes"])
def test_tasks_that_read_charts_hold_no_groups(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(analytics, "materialize", lambda df: df)
    monkeypatch.setattr(jobs.sinks, "save_parquet", lambda df, path: df)
    lines = plan_of(getattr(jobs, query)(spark, sf0001)).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "chart#" in line]
    assert scans
    for scan in scans:
        dealt = max(i for i in range(scan) if "Exchange hashpartitioning" in lines[i])
        assert not [line for line in lines[dealt:scan] if "Aggregate" in line]


def test_export_keeps_its_folders_open_instead_of_sorting(spark, sf0001, out_dir, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(setting)
    saved = jobs.partitioned_charts_export(spark, sf0001, out_dir)
    assert seen[0] >= saved.select("chart", "year").distinct().count()
    assert spark.conf.get(setting) == before


def test_own_task_size_is_kept(spark, sf0001):
    spark.conf.set(SETTING, "32m")
    load_tables(spark, sf0001)
    assert spark.conf.get(SETTING) == "32m"
    spark.conf.unset(SETTING)


def test_a_day_of_the_chart_table_is_one_file(spark, sf0001, out_dir):
    charts = load_tables(spark, sf0001).charts
    exports.write_chart_table(charts.repartition(6), f"{out_dir}/table")
    files = glob.glob(f"{out_dir}/table/*/*/*.parquet")
    assert len(files) == charts.select(*exports.TABLE_PARTITIONS).distinct().count()
    assert_same_rows(exports.read_chart_table(spark, f"{out_dir}/table").collect(), charts.collect())


def test_yearly_summary_does_not_multiply_rows(spark, sf0001):
    assert "Expand" not in plan_of(analytics.chart_yearly_summary(load_tables(spark, sf0001).charts))


def test_artist_presence_multiplies_rows_once(spark, sf0001):
    t = load_tables(spark, sf0001)
    assert plan_of(analytics.artist_chart_presence(t.charts, t.song_artists, t.artists)).count("Expand") == 1


def test_rounds_of_communities_broadcast_nothing(spark):
    weights = spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "node long, partner long, weight long")
    members = weights.select("node", F.lit(1.0).alias("strength"), F.col("node").alias("community"))
    for step in (communities._merges, communities._moves):
        assert "Broadcast" not in plan_of(step(weights, members, 1.0))
