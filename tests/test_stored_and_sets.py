"""Sets of songs, distinct songs of any period, and tables stored by song."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartwise import jobs
from chartwise.plans import by_song, distinct_songs
from tests.compare import assert_same_rows
from tests.conftest import data_root


def rows_of(spark, folder, *columns):
    return [tuple(row) for row in spark.read.parquet(os.path.join(data_root(), folder, "charts.parquet")).select(*columns).collect()]


@pytest.mark.parametrize("folder, least", [("odd", 0.02), ("sf0.01", 0.01)])
def test_sets_equal_all_combinations(spark, folder, least):
    lists = defaultdict(set)
    for chart, country, day, place, song in rows_of(spark, folder, "chart", "country_id", "chart_date", "chart_pos", "song_id"):
        if 1 <= place <= 10:
            lists[chart, country, day].add(song)
    total = Counter(chart for chart, _, _ in lists)
    counts = Counter()
    often = Counter((chart, song) for (chart, _, _), songs in lists.items() for song in songs)
    for (chart, _, _), songs in lists.items():
        known = sorted(song for song in songs if often[chart, song] >= least * total[chart])
        counts.update((chart, found) for n in range(2, len(known) + 1) for found in itertools.combinations(known, n))
    expected = [(chart, list(songs), n, n / total[chart]) for (chart, songs), n in counts.items() if n / total[chart] >= least]
    assert expected
    assert_same_rows(jobs.songs_listed_together(spark, os.path.join(data_root(), folder), min_share=least).collect(), expected)


def near(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


@pytest.fixture(scope="module")
def listed(spark):
    found = defaultdict(set)
    for country, chart, day, song in rows_of(spark, "sf0.01", "country_id", "chart", "chart_date", "song_id"):
        found[country, chart, day].add(song)
    return found


def test_distinct_songs_of_the_last_months(spark, sf001, listed, out_dir):
    songs = defaultdict(set)
    for (country, chart, day), found in listed.items():
        songs[country, chart, day.year * 12 + day.month - 1] |= found
    rows = jobs.distinct_songs_any_period(spark, sf001, months=3, out_dir=out_dir).collect()
    assert {(row[0], row[1], row[2].year * 12 + row[2].month - 1) for row in rows} == set(songs) and len(rows) == len(songs)
    for country, chart, month, estimate in rows:
        at = month.year * 12 + month.month - 1
        assert month.day == 1 and near(estimate, len(set().union(*(songs.get((country, chart, at - k), set()) for k in range(3)))))


def test_summaries_of_later_days_are_added(spark, sf001, listed, out_dir):
    path = f"{out_dir}/summaries"
    charts = spark.read.parquet(f"{sf001}/charts.parquet")
    later = F.col("chart_date") >= F.lit(dt.date(2020, 3, 10))
    distinct_songs.add_days(charts.where(~later), path)
    old = {file for folder, _, files in os.walk(path) for file in files if "month=2019" in folder}
    # The second delivery repeats some rows and adds others to a month that is known.
    distinct_songs.add_days(charts.where(later | (F.col("song_id") % 5 == 0)).where("chart_date >= '2020-01-01'"), path)
    assert old and old == {file for folder, _, files in os.walk(path) for file in files if "month=2019" in folder}
    summaries = distinct_songs.stored_summaries(spark, path)
    assert summaries.count() == summaries.select("country_id", "chart", "chart_date").distinct().count() == len(listed)
    first, last = dt.date(2019, 12, 24), dt.date(2020, 5, 3)
    for by, key in (("chart",), lambda country, chart: (chart,)), (("country_id", "chart"), lambda *key: key):
        exact = defaultdict(set)
        for (country, chart, day), songs in listed.items():
            if first <= day <= last:
                exact[key(country, chart)] |= songs
        found = {tuple(row)[:-1]: row[-1] for row in distinct_songs.songs_in_period(summaries, first, last, by).collect()}
        assert found.keys() == exact.keys() and all(near(found[k], len(exact[k])) for k in exact)


def test_tables_by_song_join_without_a_shuffle(spark, odd, out_dir):
    for _ in range(2):
        stored = jobs.charts_by_song(spark, odd, out_dir=out_dir, buckets=8)
    charts, links = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("charts", "chart_artist_mapping"))
    assert stored.columns == charts.columns
    assert stored.exceptAll(charts).isEmpty() and charts.exceptAll(stored).isEmpty()
    kept = spark.table("song_artists_by_song")
    assert kept.exceptAll(links).isEmpty() and links.exceptAll(kept).isEmpty()
    joined = by_song.charts_with_artists(spark, "charts_by_song", "song_artists_by_song")
    plain = charts.join(links, "song_id")
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
