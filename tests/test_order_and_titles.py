"""Answers whose row order matters, and titles taken from any row of a song."""

from __future__ import annotations

from collections import Counter, defaultdict

from chartwise import jobs
from chartwise.plans import analytics, basics
from tests.fixtures import edge_tables


def test_sorts_keep_their_order(spark, odd):
    months = [(r["year"], r["month"]) for r in basics.sort_ascending(spark, odd).collect()]
    assert len(months) > 12 and months == sorted(months)
    saved = [(r["year"], r["month"]) for r in basics.sink_csv_single(spark, odd).collect()]
    assert len(saved) > 12 and saved == sorted(saved)
    rows = [(r["chart"], r["n"], r["song"]) for r in basics.sort_descending(spark, odd).collect()]
    assert len({chart for chart, _, _ in rows}) == 2
    by_title = sorted(rows, key=lambda r: (r[2] is not None, r[2] or ""))
    assert rows == sorted(by_title, key=lambda r: r[:2], reverse=True)


def test_any_title_is_one_of_the_song(spark, odd):
    titles, counts = defaultdict(set), Counter()
    for r in spark.read.parquet(f"{odd}/charts.parquet").select("song_id", "song").collect():
        titles[r["song_id"]].add(r["song"])
        counts[r["song_id"]] += 1
    for found in (jobs.song_title_any(spark, odd).collect(), basics.agg_first_value(spark, odd).collect()):
        assert {r["song_id"]: r["n_rows"] for r in found} == counts and len(found) == len(counts)
        for r in found:
            assert r["song"] in titles[r["song_id"]]
            assert r["song"] is not None or titles[r["song_id"]] == {None}


def test_fixed_answers_of_small_charts(spark):
    t = edge_tables(spark)
    careers = {(r["song_id"], r["chart"]): tuple(r)[4:] for r in analytics.song_lifetime(t.charts).collect()}
    assert careers == {
        (10, "top200"): (2, 2, 1, 2, 1380), (20, "top200"): (1, 1, 1, 1, 828), (21, "top200"): (1, 1, 2, 1, 759),
        (30, "top200"): (1, 1, 1, 1, 828), (20, "viral50"): (1, 1, 1, 1, None), (40, "viral50"): (1, 1, 1, 1, None),
        (30, "viral50"): (2, 1, 2, 1, None), (10, "viral50"): (1, 2, 2, 1, None),
    }
    spread = {(r["artist"], r["chart"], r["country"]): r["days_after_first"] for r in analytics.artist_no1_spread(t.charts, t.regions, t.song_artists, t.artists).collect()}
    assert spread == {
        ("Ann", "top200", "Greece"): 0, ("Ann", "top200", "Italy"): 0, ("Bo, Jr.", "top200", "Greece"): 0,
        ("Bo, Jr.", "top200", "Italy"): 0, ("Cy", "top200", "Greece"): 0, ("Cy", "viral50", "Greece"): 0,
    }
    assert [tuple(r) for r in analytics.country_lead_lag(t.charts, t.regions).collect()] == [("Greece", "Italy", 1, 0, 0, 1, 0.0)]
