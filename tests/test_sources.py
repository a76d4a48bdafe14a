"""Reading chart tables as CSV with either quote escape."""

from __future__ import annotations

import datetime as dt
import os

from chartwise import schemas
from chartwise.sources.tables import read_csv_table

# Made-up chart rows whose titles hold commas, quotes and padding.
ROWS = [
    (1, 'Say "Hi", Bye', 1, dt.date(2020, 1, 1), 7, "top200", "SAME_POSITION", 5),
    (2, " Padded ", 2, dt.date(2020, 1, 1), 7, "top200", None, None),
    (3, "Ünïcödé, 東京", 3, dt.date(2020, 1, 2), 8, "viral50", "MOVE_UP", None),
]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_doubled_and_backslash_quotes(spark, out_dir):
    doubled = (
        '1,"Say ""Hi"", Bye",1,2020-01-01,7,top200,SAME_POSITION,5\n'
        "2, Padded ,2,2020-01-01,7,top200,,\n"
        '3,"Ünïcödé, 東京",3,2020-01-02,8,viral50,MOVE_UP,\n'
    )
    backslash = doubled.replace('""Hi""', '\\"Hi\\"')
    _write(os.path.join(out_dir, "doubled", "charts.csv"), doubled)
    _write(os.path.join(out_dir, "backslash", "charts.csv"), backslash)
    a = read_csv_table(spark, os.path.join(out_dir, "doubled", "charts.csv"), schemas.CHARTS)
    b = read_csv_table(spark, os.path.join(out_dir, "backslash", "charts.csv"), schemas.CHARTS, escape="\\")
    assert sorted(tuple(r) for r in a.collect()) == ROWS
    assert sorted(tuple(r) for r in b.collect()) == ROWS
