"""Parsing, validating, converting and merging raw chart deliveries."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from chartwise import jobs, schemas
from chartwise.plans import exports
from tests import line_parser
from tests.compare import normalize

# Made-up delivery lines covering both quote styles, headers, carriage
# returns, timestamps with offsets, short rows and bad numbers.
MADE_UP_LINES = [
    '1,Shape of You,1,2019-05-02,7,top200,SAME_POSITION,1000',
    '2,"Say ""Hi"", Bye",2,2019-05-02,7,top200,MOVE_UP,900\r',
    '3,"Say \\"Hi\\", Bye",3,2019-05-02T00:00:00.000+02:00,7,top200,MOVE_DOWN,',
    'song_id,song,chart_pos,chart_date,country_id,chart,move,num_streams',
    'song_id,song,chart_pos,chart_date,country_id,chart,move,num_streams\r',
    '',
    '\r',
    '4,Short Row,4',
    '5,Bad,n/a,2019-05-02,7,top200,NEW_ENTRY,12k',
    '6,Bad Streams,6,2019-05-02,7,top200,NEW_ENTRY,NaN',
    '7, Padded ,7,2019-02-30,7,viral50,,',
    '8,Too,Many,2019-05-02,7,top200,MOVE_UP,1,extra',
    '9,Big,1,2019-05-02,99999999999,top200,MOVE_UP,-5',
    '+10,Plus,1,2019-05-02,7,top200,MOVE_UP, 5',
    '11,"Unclosed, quote,1,2019-05-02,7,top200,MOVE_UP,5',
    '12,Ünïcödé 東京,1,2019-05-02,7,viral50,RE_ENTRY,',
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [("deliveries/2019-05-02/007_top200.csv", i + 1, dt.datetime(2019, 5, 3, 12), line)
            for i, line in enumerate(MADE_UP_LINES)]
    return spark.createDataFrame(rows, schemas.CHART_LINES)


def _expected_classes(lines):
    out = []
    for r in lines:
        row, reason = line_parser.classify(r["line"])
        out.append((r["file_name"], r["line_no"], *row, reason))
    return out


def test_tables_round_trip_through_csv(spark, sf001, out_dir):
    csv_dir, parquet_dir = os.path.join(out_dir, "csv"), os.path.join(out_dir, "parquet")
    jobs.tables_to_csv(spark, sf001, csv_dir)
    jobs.csv_files_to_parquet(spark, csv_dir, parquet_dir)
    for name in schemas.TABLES:
        before = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        after = spark.read.parquet(os.path.join(parquet_dir, f"{name}.parquet"))
        assert after.schema == before.schema
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    with pytest.raises(Exception):
        jobs.csv_files_to_parquet(spark, csv_dir, parquet_dir)


def test_validate_writes_valid_quarantine_and_counts(spark, sf0001, out_dir):
    quarantine = jobs.validate_chart_lines(spark, sf0001, out_dir=out_dir).collect()
    lines = spark.read.parquet(os.path.join(sf0001, "chart_lines.parquet"))
    expected_bad = [r for r in _expected_classes(lines.collect()) if r[-1] is not None]
    assert len(quarantine) == len(expected_bad)
    valid = spark.read.parquet(os.path.join(out_dir, "charts"))
    counts = spark.read.parquet(os.path.join(out_dir, "file_counts"))
    assert valid.count() + len(quarantine) == lines.count()
    assert counts.agg(F.sum("valid_lines")).first()[0] == valid.count()
    # A rerun over the same deliveries replaces its own batch.
    n_valid = valid.count()
    jobs.validate_chart_lines(spark, sf0001, out_dir=out_dir)
    assert spark.read.parquet(os.path.join(out_dir, "charts")).count() == n_valid


def test_merge_finishes_a_stopped_one_and_keeps_lists_without_a_chart(spark, out_dir, monkeypatch):
    # Made-up rows: the day's other list must survive a stop between removing and adding folders.
    day = dt.date(2019, 5, 2)
    charts = spark.createDataFrame([(2, "Kept", 1, day, 8, "top200", "SAME_POSITION", 6)], schemas.CHARTS)
    lines = spark.createDataFrame(
        [
            ("deliveries/a.csv", 1, dt.datetime(2019, 5, 3), "9,New,1,2019-05-02,7,top200,MOVE_UP,1"),
            ("deliveries/b.csv", 1, dt.datetime(2019, 5, 3), "10,No chart,1,2019-05-02,7,,MOVE_UP,1"),
        ],
        schemas.CHART_LINES,
    )
    table = os.path.join(out_dir, "table")
    exports.write_chart_table(charts, table)

    def stop(*_):
        shutil.rmtree(os.path.join(table, "chart=top200"))
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(exports, "replace_partitions", stop)
        with pytest.raises(InterruptedError):
            exports.merge_into_chart_table(spark, table, lines)
    assert exports.pending_merges(spark, table)
    merged = exports.merge_into_chart_table(spark, table, lines)
    assert sorted(r["song_id"] for r in merged.collect()) == [2, 9, 10]
    assert not exports.pending_merges(spark, table)
