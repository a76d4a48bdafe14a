"""A twelve-row chart fixture that separates the tie and grouping variants.

All rows are made up for the tests.  Titles hold quotes and commas; one song
id prints two titles; one winner has no artist; two artists share a name.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from chartwise import schemas
from chartwise.sources.tables import ChartTables

CHARTS_CSV = '''10,Alpha,1,2020-01-01,1,top200,SAME_POSITION,690
10,Alpha,1,2020-01-01,2,top200,MOVE_UP,69
10,Alpha,1,2020-01-05,1,top200,SAME_POSITION,621
20,Beta,1,2020-02-01,1,top200,SAME_POSITION,828
21,Beta,2,2020-02-01,1,top200,MOVE_DOWN,759
30,"Say ""Hi"", Bye",1,2021-03-01,2,top200,MOVE_UP,828
20,Beta,1,2020-01-01,1,viral50,SAME_POSITION,
40,Gamma,1,2020-01-02,1,viral50,SAME_POSITION,
30,"Say ""Hi"", Bye",2,2021-03-01,2,viral50,MOVE_UP,
30,Say Hi,3,2021-03-02,2,viral50,MOVE_DOWN,
10,Alpha,4,2021-03-02,2,viral50,MOVE_UP,
10,Alpha,2,2021-03-02,9,viral50,MOVE_UP,
'''

REGIONS_CSV = '''1,Greece
2,Italy
3,Peru
'''

ARTISTS_CSV = '''1,Ann
2,"Bo, Jr."
3,Cy
4,Cy
'''

MAPPING_CSV = '''10,1
10,2
20,3
21,4
30,1
'''


def _convert(value: str, data_type):
    if value == "":
        return None
    name = data_type.typeName()
    if name in ("long", "integer"):
        return int(value)
    if name == "date":
        return dt.date.fromisoformat(value)
    return value


def rows(text: str, schema) -> list[tuple]:
    out = []
    for record in csv.reader(io.StringIO(text)):
        out.append(tuple(_convert(v, f.dataType) for v, f in zip(record, schema.fields)))
    return out


def edge_tables(spark) -> ChartTables:
    return ChartTables(
        charts=spark.createDataFrame(rows(CHARTS_CSV, schemas.CHARTS), schemas.CHARTS),
        regions=spark.createDataFrame(rows(REGIONS_CSV, schemas.REGIONS), schemas.REGIONS),
        artists=spark.createDataFrame(rows(ARTISTS_CSV, schemas.ARTISTS), schemas.ARTISTS),
        song_artists=spark.createDataFrame(rows(MAPPING_CSV, schemas.SONG_ARTISTS), schemas.SONG_ARTISTS),
    )
