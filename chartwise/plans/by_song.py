"""Charts and the song-to-artist bridge stored in the same buckets of songs.

Joins on ``song_id`` read matching buckets side by side; neither table is moved
between machines, however often they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tasks that write one bucket, so that an evergreen song doesn't keep a single one busy.
WRITERS = 4


def store_by_song(df: DataFrame, table: str, path: str, buckets: int = 64) -> DataFrame:
    """Store ``df`` as ``table`` at ``path`` in ``buckets`` of ``song_id``, replacing an earlier run.

    Choose ``buckets`` so that one fits a task (about 200 MB), and the same number for
    all tables that are joined.
    """
    bucket, writer = F.pmod(F.hash("song_id"), F.lit(buckets)), F.pmod(F.xxhash64(*df.columns), F.lit(WRITERS))
    dealt = df.repartition(buckets * WRITERS, bucket, writer)
    dealt.write.mode("overwrite").bucketBy(buckets, "song_id").sortBy("song_id").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def charts_with_artists(spark: SparkSession, charts_table: str, links_table: str) -> DataFrame:
    """Each chart row with the artist ids of its song, joined bucket by bucket."""
    return spark.table(charts_table).join(spark.table(links_table).hint("merge"), "song_id")
