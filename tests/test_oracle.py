"""Every job with answer SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from chartwise import jobs, oracle
from chartwise.plans import basics
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

NAMES = sorted(oracle.all_sql())


def job(name):
    return getattr(jobs, name, None) or getattr(basics, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_answer_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = job(name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, oracle.sql_for(name))
    assert_same_rows(rows, expected, ordered=False)


# Jobs whose answers are sorted: the order of the Spark answer equals the
# order of the answer SQL's ORDER BY.
ORDERED = [
    "top_song_at_no1", "top_song_at_no1_single", "top_song_at_no1_value_match",
    "monthly_no1_streams", "most_charted_songs", "most_charted_songs_by_title",
    "top_artist_per_year", "top_artist_per_year_by_name", "top_artist_per_year_single",
    "top_artist_per_year_value_match", "no1_holders", "no1_holders_all_countries",
    "limit_preview", "sink_text",
]
