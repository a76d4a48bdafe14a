"""Schemas of the chart tables, with real column names and types."""

from pyspark.sql import types as T

CHARTS = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("chart_pos", T.IntegerType()),
        T.StructField("chart_date", T.DateType()),
        T.StructField("country_id", T.IntegerType()),
        T.StructField("chart", T.StringType()),
        T.StructField("move", T.StringType()),
        T.StructField("num_streams", T.LongType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("country_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist", T.StringType()),
    ]
)

SONG_ARTISTS = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
    ]
)

CHART_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CHARTS_COLUMNS = [f.name for f in CHARTS.fields]

# Table name (file stem) -> schema.  The song-to-artist bridge keeps the file
# stem it is delivered under.
TABLES = {
    "charts": CHARTS,
    "regions": REGIONS,
    "artists": ARTISTS,
    "chart_artist_mapping": SONG_ARTISTS,
}
