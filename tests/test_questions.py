"""The six chart questions and their variants on a hand-made fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartwise import schemas
from chartwise.plans import questions as q
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_song_total_streams_sums_days_and_countries(t):
    assert rows(q.song_total_streams(t.charts, song="Alpha")) == [(1380,)]


def test_song_total_streams_without_match_is_one_null_row(t):
    assert rows(q.song_total_streams(t.charts, song="Nothing")) == [(None,)]


def test_top_song_at_no1_keeps_ties(t):
    assert rows(q.top_song_at_no1(t.charts)) == [
        ("viral50", "Beta", 1 / 69), ("viral50", "Gamma", 1 / 69), ("top200", "Alpha", 3 / 69),
    ]


def test_top_song_at_no1_single(t):
    assert rows(q.top_song_at_no1(t.charts, ties="one")) == [
        ("viral50", "Beta", 1 / 69), ("top200", "Alpha", 3 / 69),
    ]


def test_top_song_at_no1_value_match_leaks_other_charts(t):
    assert rows(q.top_song_at_no1(t.charts, ties="value_match")) == [
        ("viral50", "Beta", 1 / 69), ("viral50", "Beta", 1 / 69), ("viral50", "Gamma", 1 / 69),
        ("viral50", 'Say "Hi", Bye', 1 / 69), ("top200", "Alpha", 3 / 69),
    ]


def test_monthly_no1_streams_divides_by_days_with_rows(t):
    assert rows(q.monthly_no1_streams(t.charts)) == [(2020, 1, 690.0), (2020, 2, 828.0), (2021, 3, 828.0)]


def test_most_charted_songs(t):
    assert rows(q.most_charted_songs(t.charts, t.regions)) == [
        ("Greece", 20, "Beta", 1), ("Greece", 40, "Gamma", 1), ("Italy", 30, 'Say "Hi", Bye', 2),
    ]


def test_most_charted_songs_by_title(t):
    assert rows(q.most_charted_songs(t.charts, t.regions, song_key="id_title")) == [
        ("Greece", 20, "Beta", 1), ("Greece", 40, "Gamma", 1), ("Italy", 10, "Alpha", 1),
        ("Italy", 30, 'Say "Hi", Bye', 1), ("Italy", 30, "Say Hi", 1),
    ]


def test_top_artist_per_year_gives_full_credit(t):
    assert rows(q.top_artist_per_year(t.charts, t.song_artists, t.artists)) == [
        (2020, "Ann", Decimal("20.000000")), (2020, "Bo, Jr.", Decimal("20.000000")),
        (2021, "Ann", Decimal("12.000000")),
    ]


def test_top_artist_per_year_by_name_merges_namesakes(t):
    got = rows(q.top_artist_per_year(t.charts, t.song_artists, t.artists, artist_key="name", ties="one"))
    assert got == [(2020, "Cy", Decimal("23.000000")), (2021, "Ann", Decimal("12.000000"))]


def test_top_artist_per_year_value_match(t):
    assert rows(q.top_artist_per_year(t.charts, t.song_artists, t.artists, ties="value_match")) == [
        (2020, "Ann", Decimal("20.000000")), (2020, "Bo, Jr.", Decimal("20.000000")),
        (2021, "Ann", Decimal("12.000000")), (2021, "Cy", Decimal("12.000000")),
    ]


def test_no1_holders_counts_days_and_drops_unmapped_winners(t):
    assert rows(q.no1_holders(t.charts, t.regions, t.song_artists, t.artists)) == [
        ("top200", 2020, "Ann", 2), ("top200", 2020, "Bo, Jr.", 2), ("viral50", 2020, "Cy", 1),
    ]


def test_empty_charts(spark, t):
    empty = spark.createDataFrame([], schemas.CHARTS)
    assert rows(q.song_total_streams(empty)) == [(None,)]
    assert q.top_song_at_no1(empty).count() == 0
    assert q.monthly_no1_streams(empty).count() == 0
    assert q.most_charted_songs(empty, t.regions).count() == 0
    assert q.top_artist_per_year(empty, t.song_artists, t.artists).count() == 0
    assert q.no1_holders(empty, t.regions, t.song_artists, t.artists).count() == 0


def test_all_null_streams(spark, t):
    # A made-up year whose top200 streams are all missing.
    charts = spark.createDataFrame(
        [(10, "Alpha", 1, dt.date(2019, 5, 1), 1, "top200", "SAME_POSITION", None)], schemas.CHARTS
    )
    assert q.top_artist_per_year(charts, t.song_artists, t.artists).count() == 0
    assert rows(q.monthly_no1_streams(charts)) == [(2019, 5, None)]


def test_tied_songs_of_one_artist_give_identical_rows(spark, t):
    # Made-up rows: two songs of artist Ann tied at No. 1 in one year.
    charts = spark.createDataFrame(
        [
            (10, "Alpha", 1, dt.date(2020, 1, 1), 1, "top200", "SAME_POSITION", 1),
            (30, "Other", 1, dt.date(2020, 1, 2), 1, "top200", "SAME_POSITION", 1),
        ],
        schemas.CHARTS,
    )
    got = rows(q.no1_holders(charts, t.regions, t.song_artists, t.artists))
    assert got == [("top200", 2020, "Ann", 1), ("top200", 2020, "Ann", 1), ("top200", 2020, "Bo, Jr.", 1)]


def test_repeated_bridge_rows_count_twice(spark, t):
    bridge = t.song_artists.unionByName(t.song_artists.where(F.col("song_id") == 30))
    got = rows(q.top_artist_per_year(t.charts, bridge, t.artists))
    assert got[-1] == (2021, "Ann", Decimal("24.000000"))


def test_value_too_large_stops_the_job(spark, t):
    # A made-up yearly total whose average does not fit DECIMAL(14,6).
    charts = spark.createDataFrame(
        [(10, "Alpha", 1, dt.date(2020, 1, 1), 1, "top200", "SAME_POSITION", 6_900_000_000)], schemas.CHARTS
    )
    with pytest.raises(PySparkException):
        q.top_artist_per_year(charts, t.song_artists, t.artists).collect()


def test_answers_do_not_depend_on_partitioning(spark, t):
    spread = t.charts.repartition(7)
    assert rows(q.most_charted_songs(spread, t.regions)) == rows(q.most_charted_songs(t.charts, t.regions))
    assert rows(q.no1_holders(spread, t.regions, t.song_artists, t.artists)) == rows(
        q.no1_holders(t.charts, t.regions, t.song_artists, t.artists)
    )


def test_value_too_large_stops_the_job_without_ansi(spark, t):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        # A made-up yearly total whose average does not fit DECIMAL(14,6).
        charts = spark.createDataFrame(
            [(10, "Alpha", 1, dt.date(2020, 1, 1), 1, "top200", "SAME_POSITION", 6_900_000_000)], schemas.CHARTS
        )
        with pytest.raises(PySparkException):
            q.top_artist_per_year(charts, t.song_artists, t.artists).collect()
        fits = charts.withColumn("num_streams", F.lit(6_899_999_965))
        assert rows(q.top_artist_per_year(fits, t.song_artists, t.artists))[0][2] == Decimal("99999999.492754")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_average_keeps_the_decimals_asked_for(spark):
    total = spark.range(1).select(q.average_decimal(F.lit(100), 69, 18, 10)).first()[0]
    assert str(total) == "1.4492753623"
