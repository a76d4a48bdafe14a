"""The refreshed report, storage formats, stream forecasts and viral breakouts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from chartwise import jobs
from chartwise.plans import exports, prediction
from chartwise.sources.tables import load_tables


def test_refresh_reports_changes_once(spark, sf001, out_dir):
    table = f"{out_dir}/table"
    charts = load_tables(spark, sf001).charts
    exports.write_chart_table(charts, table)
    first = {r["question"]: r for r in jobs.refresh_chart_report(spark, sf001, table, f"{out_dir}/report").collect()}
    assert len(first) == 6 and any(r["added"] for r in first.values())
    assert all(r["rows_before"] - r["removed"] + r["added"] == r["rows_after"] for r in first.values())
    assert spark.read.parquet(f"{out_dir}/report/quarantine").where("reason is null").count() == 0
    for name in first:
        assert len([f for f in os.listdir(f"{out_dir}/report/{name}") if f.endswith(".csv")]) == 1
    again = jobs.refresh_chart_report(spark, sf001, table, f"{out_dir}/report").collect()
    assert all(r["added"] == r["removed"] == 0 and r["rows_after"] == first[r["question"]]["rows_after"] for r in again)


def test_tables_survive_each_csv_style(spark, odd, out_dir):
    original = load_tables(spark, odd)
    for name, (fmt, escape) in jobs.STORAGE_FORMATS.items():
        if fmt == "csv":
            jobs.tables_to_csv(spark, odd, f"{out_dir}/{name}", escape=escape)
            copy = load_tables(spark, f"{out_dir}/{name}", fmt=fmt, escape=escape)
            for a, b in ((original.charts, copy.charts), (original.artists, copy.artists)):
                assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forecasts_beat_the_mean(spark):
    # Made-up streams: a weekly cycle, a level that doubled last year, and a country with a single day.
    start, n = dt.date(2020, 1, 1), 500
    rows = []
    for k in range(n):
        day = start + dt.timedelta(days=k)
        rows.append((1, day, 900 if day.weekday() == 4 else 100))
        rows.append((2, day, 100 if k < 300 else 200))
    rows.append((3, start, 50))
    columns = ["chart_date", "country_id", "num_streams"]
    charts = spark.createDataFrame([(d, c, s) for c, d, s in rows], "chart_date date, country_id int, num_streams long").select(*columns, F.lit("top200").alias("chart"))
    found = prediction.forecast_country_streams(charts).collect()
    held_out = [r for r in found if r["kind"] == "held_out"]
    assert len(held_out) == 2 * 28 and all(abs(r["forecast"] - r["streams"]) < 1 for r in held_out)
    future = [r for r in found if r["kind"] == "future"]
    assert len(future) == 3 * 28 and {r["forecast"] for r in future if r["country_id"] == 3} == {50.0}
    assert min(r["chart_date"] for r in future) == start + dt.timedelta(days=n)
    assert prediction.forecast_country_streams(charts.limit(0)).count() == 0
