"""Approximate answers, samples, artist components and the entry model."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import defaultdict

from pyspark.sql import functions as F

from chartwise import jobs, schemas
from chartwise.operators.graph import connected_components
from chartwise.plans import approximate, prediction
from tests.conftest import data_root


def test_quantiles_within_rank_bounds(spark, odd):
    charts = spark.read.parquet(os.path.join(odd, "charts.parquet"))
    got = {(r["country_id"], r["year"], r["band"]): r for r in approximate.approx_stream_quantiles(charts).collect()}
    rows = charts.where((F.col("chart") == "top200") & F.col("num_streams").isNotNull()).select(
        "country_id", F.year("chart_date").alias("year"), "chart_pos", "num_streams"
    ).collect()
    groups = defaultdict(list)
    for r in rows:
        band = "top10" if 1 <= r["chart_pos"] <= 10 else "top50" if 11 <= r["chart_pos"] <= 50 else "rest"
        groups[(r["country_id"], r["year"], band)].append(r["num_streams"])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[key][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, col)


def test_heavy_hitters_cover_every_one_percent_song(spark, sf001):
    charts = spark.read.parquet(os.path.join(sf001, "charts.parquet"))
    got = {(r["year"], r["song_id"]) for r in approximate.heavy_hitter_songs(charts).collect()}
    rows = charts.where((F.col("chart") == "top200") & F.col("num_streams").isNotNull()).groupBy(
        F.year("chart_date").alias("year"), "song_id"
    ).agg(F.sum("num_streams").alias("s")).collect()
    totals = defaultdict(int)
    for r in rows:
        totals[r["year"]] += r["s"]
    must = {(r["year"], r["song_id"]) for r in rows if r["s"] * 100 >= totals[r["year"]]}
    may = {(r["year"], r["song_id"]) for r in rows if r["s"] * 1000 >= 9 * totals[r["year"]]}
    assert must <= got <= may


def test_distinct_songs_exact_below_100_and_close_above(spark, odd):
    charts = spark.read.parquet(os.path.join(odd, "charts.parquet"))
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in charts.groupBy("country_id", "chart", F.year("chart_date")).agg(F.count_distinct("song_id")).collect()
    }
    for rsd in (None, 0.01):
        got = {(r[0], r[1], r[2]): r[3] for r in approximate.approx_distinct_songs(charts, rsd=rsd).collect()}
        assert set(got) == set(exact)
        for key, n in exact.items():
            if rsd is None or n >= 100:
                assert abs(got[key] - n) <= 0.05 * n


def test_sample_is_repeatable_sub_multiset(spark, sf001):
    charts = spark.read.parquet(os.path.join(sf001, "charts.parquet"))
    a = jobs.sample_chart_rows(spark, sf001, fraction=0.05, seed=7)
    b = jobs.sample_chart_rows(spark, sf001, fraction=0.05, seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.exceptAll(charts).count() == 0
    n, k = charts.count(), a.count()
    sd = (n * 0.05 * 0.95) ** 0.5
    assert abs(k - 0.05 * n) <= 4 * sd


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = set()
    try:
        for size in ("64k", "300k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = jobs.sample_chart_rows(spark, sf001, fraction=0.02, seed=3).collect()
            samples.add(tuple(sorted(map(str, rows))))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(samples) == 1 and len(samples.pop()) > 0


def test_sample_does_not_depend_on_the_folder(spark, sf0001, out_dir):
    shutil.copy(os.path.join(sf0001, "charts.parquet"), out_dir)
    here, there = (
        approximate.sample_rows(spark.read.parquet(os.path.join(folder, "charts.parquet")), fraction=0.05).collect() for folder in (sf0001, out_dir)
    )
    assert here and sorted(map(str, here)) == sorted(map(str, there))


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_song = defaultdict(list)
    for song, artist in pairs:
        by_song[song].append(artist)
        find(artist)
    for artists in by_song.values():
        for other in artists[1:]:
            ra, rb = find(artists[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    return {a: (min(m), len(m)) for m in members.values() for a in m}


def test_components_match_union_find(spark, odd):
    links = spark.read.parquet(os.path.join(odd, "chart_artist_mapping.parquet"))
    artists = spark.read.parquet(os.path.join(odd, "artists.parquet"))
    existing = links.join(artists.select("artist_id"), "artist_id", "left_semi")
    got = {r[0]: (r[1], r[2]) for r in jobs.artist_collaboration_components(spark, odd).collect()}
    expected = _union_find_components([(r["song_id"], r["artist_id"]) for r in existing.collect()])
    assert got == expected


def test_components_follow_long_chains(spark):
    # A made-up chain: song i links artist i and artist i + 1.
    pairs = [(i, i) for i in range(1, 1000)] + [(i, i + 1) for i in range(1, 1000)] + [(5000, 3000)]
    links = spark.createDataFrame(pairs, "song_id bigint, artist_id bigint")
    got = {r[0]: (r[1], r[2]) for r in connected_components(links).collect()}
    assert got == _union_find_components(pairs)


def test_entry_model_beats_chance_on_held_out_days(spark):
    charts = spark.read.parquet(os.path.join(data_root(), "sf0.1", "charts.parquet"))
    scores, model = prediction.chart_entry_prediction(charts)
    assert model.held_out_auc is not None and model.held_out_auc > 0.6
    rows = scores.collect()
    assert rows and all(0.0 <= r["entry_probability"] <= 1.0 for r in rows)
    assert {r["chart_date"] for r in rows} == {model.scored_day}


def test_entry_labels_look_ahead_only_within_horizon(spark):
    day = dt.date(2020, 1, 1)
    # Made-up rows: a viral song reaching top200 after 10 days, another after 40.
    charts = spark.createDataFrame(
        [
            (1, "A", 5, day, 3, "viral50", "NEW_ENTRY", None),
            (1, "A", 150, day + dt.timedelta(days=10), 3, "top200", "NEW_ENTRY", 10),
            (2, "B", 6, day, 3, "viral50", "NEW_ENTRY", None),
            (2, "B", 160, day + dt.timedelta(days=40), 3, "top200", "NEW_ENTRY", 10),
        ],
        schemas.CHARTS,
    )
    labels = {r["song_id"]: r["label"] for r in prediction.entry_examples(charts).collect()}
    assert labels == {1: 1.0, 2: 0.0}


def test_model_report_has_train_and_held_out(spark, sf001):
    rows = {r["split"]: r for r in jobs.chart_entry_model_report(spark, sf001).collect()}
    assert set(rows) == {"train", "held_out"}
    assert rows["train"]["rows"] > 0 and rows["held_out"]["rows"] > 0
    assert 0.0 <= rows["held_out"]["base_rate"] <= 1.0
    assert rows["train"]["area_under_roc"] is None


def test_entry_model_falls_back_to_base_rate_with_one_class(spark):
    day = dt.date(2020, 1, 1)
    # Made-up rows: viral songs that never reach top200, over a long span.
    rows = [
        (i % 5 + 1, "S", 10, day + dt.timedelta(days=i), 3, "viral50", "MOVE_UP", None) for i in range(0, 400, 3)
    ]
    charts = spark.createDataFrame(rows, schemas.CHARTS)
    scores, model = prediction.chart_entry_prediction(charts)
    assert model.model is None and model.held_out_auc is None
    assert all(r["entry_probability"] == 0.0 for r in scores.collect())
