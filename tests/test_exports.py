"""Saved answers, partitioned exports, batch reports and text sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chartwise import jobs, schemas
from chartwise.sources.sinks import CSV_WRITE_OPTIONS


def test_saved_answer_is_one_csv_file_equal_to_the_answer(spark, sf001, out_dir):
    answer = jobs.most_charted_songs(spark, sf001, out_dir=out_dir)
    parts = [f for f in os.listdir(out_dir) if f.startswith("part-")]
    assert len(parts) == 1
    saved = spark.read.schema(answer.schema).options(**CSV_WRITE_OPTIONS).csv(out_dir)
    assert [tuple(r) for r in saved.collect()] == [tuple(r) for r in answer.collect()]


def test_rerun_replaces_the_saved_answer(spark, sf0001, out_dir):
    jobs.song_total_streams(spark, sf0001, out_dir=out_dir)
    jobs.song_total_streams(spark, sf0001, out_dir=out_dir)
    assert len([f for f in os.listdir(out_dir) if f.startswith("part-")]) == 1


def test_partitioned_export_prunes_folders(spark, sf001, out_dir):
    target = os.path.join(out_dir, "export")
    table = jobs.partitioned_charts_export(spark, sf001, out_dir=target)
    folders = sorted(f for f in os.listdir(target) if f.startswith("chart="))
    assert folders == ["chart=top200", "chart=viral50"]
    assert all(f.startswith("year=") for f in os.listdir(os.path.join(target, "chart=top200")) if not f.startswith("."))
    charts = spark.read.parquet(os.path.join(sf001, "charts.parquet"))
    filtered = table.where((F.col("chart") == "viral50") & (F.col("year") == 2019))
    assert "PartitionFilters: [isnotnull(chart" in filtered._jdf.queryExecution().executedPlan().toString()
    expected = charts.where((F.col("chart") == "viral50") & (F.year("chart_date") == 2019))
    assert filtered.drop("year").exceptAll(expected).count() == 0
    assert expected.exceptAll(filtered.drop("year")).count() == 0
    assert table.count() == charts.count()


def test_report_batch_same_from_parquet_and_csv(spark, sf001, out_dir):
    from_parquet = jobs.chart_report_batch(spark, sf001, out_dir=os.path.join(out_dir, "p"))
    csv_dir = os.path.join(out_dir, "tables")
    jobs.tables_to_csv(spark, sf001, csv_dir)
    from_csv = jobs.chart_report_batch(spark, csv_dir, out_dir=os.path.join(out_dir, "c"), fmt="csv")
    assert sorted(map(tuple, from_parquet.collect())) == sorted(map(tuple, from_csv.collect()))
    for name in ("most_charted_songs", "no1_holders", "top_artist_per_year"):
        a = spark.read.text(os.path.join(out_dir, "p", name)).collect()
        b = spark.read.text(os.path.join(out_dir, "c", name)).collect()
        assert a == b


def test_sink_text_refuses_existing_folder(spark, sf001, out_dir):
    target = os.path.join(out_dir, "lines")
    lines = jobs.sink_text(spark, sf001, out_dir=target).collect()
    written = spark.read.text(target).collect()
    assert [r[0] for r in written] == [r[0] for r in lines]
    assert all(len(r[0].split(",")) >= 4 for r in lines)
    with pytest.raises(Exception):
        jobs.sink_text(spark, sf001, out_dir=target)


def test_dedupe_keeps_one_of_each_row(spark, odd, out_dir):
    deduped = jobs.dedupe_charts(spark, odd, out_dir=out_dir)
    charts = spark.read.parquet(os.path.join(odd, "charts.parquet"))
    assert deduped.count() == charts.distinct().count()
    assert deduped.schema == schemas.CHARTS


def test_limit_preview_saves_the_whole_answer(spark, sf001, out_dir):
    preview = jobs.limit_preview(spark, sf001, n=5, out_dir=out_dir).collect()
    full = spark.read.text(out_dir).count()
    assert len(preview) == 5 and full > 5


def test_sql_over_views(spark, sf0001):
    df = jobs.sql_over_views(spark, sf0001, "SELECT COUNT(*) AS n FROM charts WHERE chart = :c", args={"c": "top200"})
    charts = spark.read.parquet(os.path.join(sf0001, "charts.parquet"))
    assert df.first()["n"] == charts.where("chart = 'top200'").count()


def test_questions_read_the_partitioned_layout_with_pruning(spark, sf001, out_dir):
    from chartwise.plans import questions
    from chartwise.sources.tables import load_tables

    jobs.partitioned_charts_export(spark, sf001, out_dir=os.path.join(out_dir, "charts.parquet"))
    for name in ("regions", "artists", "chart_artist_mapping"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    laid_out = load_tables(spark, out_dir)
    plain = load_tables(spark, sf001)
    assert laid_out.charts.columns == plain.charts.columns
    answer = questions.most_charted_songs(laid_out.charts, laid_out.regions)
    assert "PartitionFilters: [isnotnull(chart" in answer._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in answer.collect()] == [
        tuple(r) for r in questions.most_charted_songs(plain.charts, plain.regions).collect()
    ]
