"""Survival, overlapping runs, influence and level shifts against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise import jobs, schemas
from chartwise.operators.influence import shared_weights, weighted_pagerank
from chartwise.plans import careers
from chartwise.plans.level_shifts import stream_level_shifts, stretches
from tests.compare import assert_same_rows
from tests.conftest import data_root

DAY = dt.date(2020, 1, 1)


def listed(spark, rows):
    """Chart rows from (song_id, country_id, chart, day number, streams)."""
    full = [(song, "Title", 1, DAY + dt.timedelta(day), country, chart, "MOVE_UP", streams) for song, country, chart, day, streams in rows]
    return spark.createDataFrame(full, schemas.CHARTS)


def test_survival_of_a_small_chart(spark):
    # Lengths 1, 3 and 3 ended, 5 is still running; in the second country nothing ended.
    rows = [(1, 1, "a", 0, 0), (2, 1, "a", 0, 0), (2, 1, "a", 2, 0), (3, 1, "a", 1, 0), (3, 1, "a", 3, 0), (4, 1, "a", 0, 0), (4, 1, "a", 4, 0), (1, 2, "a", 0, 0)]
    found = careers.song_survival(listed(spark, rows + rows[:3])).collect()
    assert_same_rows(found, [(1, "a", 1, 4, 1, 0.75), (1, "a", 3, 3, 2, 0.25)])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_survival_equals_plain_products(spark, folder):
    path = os.path.join(data_root(), folder)
    days = defaultdict(set)
    for row in spark.read.parquet(f"{path}/charts.parquet").select("country_id", "chart", "song_id", "chart_date").collect():
        days[row[:3]].add(row[3])
    closing = defaultdict(lambda: dt.date.min)
    for (country, chart, _), found in days.items():
        closing[country, chart] = max(closing[country, chart], max(found))
    stays = defaultdict(list)
    for (country, chart, _), found in days.items():
        stays[country, chart].append(((max(found) - min(found)).days + 1, max(found) < closing[country, chart]))
    expected = []
    for (country, chart), lengths in stays.items():
        survival = Fraction(1)
        for length in sorted({days for days, ended in lengths if ended}):
            at_risk = sum(days >= length for days, _ in lengths)
            ended = sum(gone for days, gone in lengths if days == length)
            survival *= 1 - Fraction(ended, at_risk)
            expected.append((country, chart, length, at_risk, ended, float(survival)))
    assert_same_rows(jobs.song_survival(spark, path).collect(), expected)


def test_runs_of_one_artist_that_overlap(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(1, 9), rng.randrange(2), rng.choice(["a", "b"]), rng.randrange(150), 0) for _ in range(700)]
    links = [(song, artist) for song in range(1, 9) for artist in range(3) if rng.random() < 0.5]
    days = defaultdict(set)
    for song, country, chart, day, _ in rows:
        days[country, chart, song].add(day)
    runs = defaultdict(list)
    for (country, chart, song), found in days.items():
        found = sorted(found)
        cuts = [0, *[k for k in range(1, len(found)) if found[k] - found[k - 1] > 5], len(found)]
        runs[country, chart] += [(song, found[a], found[b - 1]) for a, b in zip(cuts, cuts[1:])]
    day = lambda k: DAY + dt.timedelta(k)
    expected = [
        (artist, country, chart, a, b, day(max(i, k)), day(min(j, l)), min(j, l) - max(i, k) + 1)
        for (country, chart), found in runs.items()
        for (a, i, j), (b, k, l) in itertools.product(found, found)
        for artist in range(3)
        if a < b and max(i, k) <= min(j, l) and (a, artist) in links and (b, artist) in links
    ]
    table = spark.createDataFrame(links + links[:5], schemas.SONG_ARTISTS)
    assert expected
    assert_same_rows(careers.overlapping_runs(listed(spark, rows), table, max_gap=5).collect(), expected)


def plain_pagerank(links, damping=0.85):
    songs = defaultdict(set)
    for song, artist in links:
        songs[song].add(artist)
    nodes = sorted({artist for _, artist in links})
    weights = np.zeros((len(nodes), len(nodes)))
    for found in songs.values():
        for a, b in itertools.permutations(found, 2):
            weights[nodes.index(a), nodes.index(b)] += 1
    total = weights.sum(axis=0)
    passes = np.where(total > 0, weights / np.where(total > 0, total, 1), 1 / len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - damping * passes, np.full(len(nodes), (1 - damping) / len(nodes)))
    return {node: (int((weights[k] > 0).sum()), rank) for k, (node, rank) in enumerate(zip(nodes, ranks))}


def check_influence(found, links):
    expected = plain_pagerank(links)
    assert sorted(row[0] for row in found) == sorted(expected)
    for node, partners, influence in found:
        assert partners == expected[node][0] and math.isclose(influence, expected[node][1], rel_tol=1e-6)
    assert math.isclose(sum(row[2] for row in found), 1)


def test_influence_equals_the_solved_equations(spark):
    rng = random.Random(4)
    # A chain, a star, a close circle, artists alone and repeated links.
    links = [(k, k + j) for k in range(30) for j in (0, 1)] + [(100 + k, a) for k in range(20) for a in (500, 600 + k)]
    links += [(rng.randrange(200, 230), rng.randrange(700, 712)) for _ in range(90)] + [(300 + k, 800 + k) for k in range(9)] + [(1, 2)] * 3
    table = spark.createDataFrame(links, schemas.SONG_ARTISTS)
    check_influence(weighted_pagerank(table.select("artist_id"), shared_weights(table)).collect(), links)


def test_influence_of_lone_artists_and_of_none(spark):
    table = spark.createDataFrame([(1, 1), (2, 2)], schemas.SONG_ARTISTS)
    assert [tuple(row)[1:] for row in weighted_pagerank(table.select("artist_id"), shared_weights(table)).collect()] == [(0, 0.5), (0, 0.5)]
    nobody = table.where("artist_id = 0")
    assert weighted_pagerank(nobody.select("artist_id"), shared_weights(nobody)).count() == 0


def test_influence_of_the_tables(spark, odd):
    known = {row[0] for row in spark.read.parquet(f"{odd}/artists.parquet").select("artist_id").collect()}
    links = [tuple(row) for row in spark.read.parquet(f"{odd}/chart_artist_mapping.parquet").select("song_id", "artist_id").collect() if row[1] in known]
    found = jobs.artist_influence(spark, odd)
    assert found.columns == ["artist_id", "partners", "influence"]
    check_influence(found.collect(), links)


def cheapest(values, min_days, penalty):
    """Every division of a few days, in exact fractions but for the logarithm."""
    n = len(values)
    apart = lambda x: sum((Fraction(v) - Fraction(sum(x), len(x))) ** 2 for v in x)
    step = penalty * math.log(n) * float(apart(values) / n)
    best = None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if k and min(b - a for a, b in zip(edges, edges[1:])) < min_days:
                continue
            cost = round(float(sum(apart(values[a:b]) for a, b in zip(edges, edges[1:]))) + k * step, 6)
            best = min(best or (cost, k, edges[:-1]), (cost, k, edges[:-1]))
    return best[2]


def test_stretches_equal_the_cheapest_division():
    rng = random.Random(6)
    seen = set()
    for _ in range(150):
        levels = [rng.choice([0, 5, 40, 41]) for _ in range(3)]
        values = [levels[k * 3 // 12] + rng.randrange(3) for k in range(rng.randint(1, 12))]
        least = rng.randint(1, 4)
        expected = cheapest(values, least, 1)
        seen.add(len(expected))
        assert stretches(np.array(values), least, 1) == expected, (values, least)
        assert stretches(np.array(values) * 10**9, least, 1) == expected
    assert len(seen) > 2


def test_level_shifts_of_countries(spark):
    low, high = [100, 101, 99, 100, 102, 98, 100, 101], [500, 499, 501, 500, 502, 498, 500, 499]
    rows = [(1, 1, "top200", 2 * k, value) for k, value in enumerate(low + high)]
    rows += [(1, 2, "top200", k, 7) for k in range(3)] + [(1, 2, "top200", 9, None), (1, 1, "viral50", 3, 10**9), (2, 2, "top200", 0, 7)]
    found = stream_level_shifts(listed(spark, rows)).collect()
    day = lambda k: DAY + dt.timedelta(k)
    assert_same_rows(found, [(1, day(0), day(14), 8, 100.125), (1, day(16), day(30), 8, 499.875), (2, day(0), day(2), 3, 28 / 3)])


def test_level_shifts_cover_all_days_of_the_tables(spark, sf001):
    charts = spark.read.parquet(f"{sf001}/charts.parquet").where("chart = 'top200' AND num_streams IS NOT NULL")
    days = charts.groupBy("country_id").agg(F.count_distinct("chart_date"), F.sum("num_streams")).collect()
    found = defaultdict(list)
    for row in jobs.stream_level_shifts(spark, sf001).collect():
        found[row["country_id"]].append(row)
    for country, n_days, streams in days:
        parts = sorted(found[country], key=lambda row: row["first_day"])
        assert sum(row["days"] for row in parts) == n_days and all(a["last_day"] < b["first_day"] for a, b in zip(parts, parts[1:]))
        assert math.isclose(sum(row["days"] * row["mean_streams"] for row in parts), streams)
