"""Sets of songs that are often in a top ten together."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.sources.sinks import materialize

RESULT = "chart string, song_ids array<bigint>, lists bigint, share double"


def songs_listed_together(charts: DataFrame, min_share: float = 0.01, top: int = 10) -> DataFrame:
    """Per chart, the sets of two or more songs in the first ``top`` places of at least ``min_share`` of its lists.

    Frequent-pattern trees grow only sets whose parts are frequent themselves, each
    below its rarest song, so no task sees all lists.  A chart has its own number
    of lists and hence its own run; there are a handful of charts.
    """
    lists = charts.where(F.col("chart_pos").between(1, top)).groupBy("chart", "country_id", "chart_date").agg(F.collect_set("song_id").alias("songs"))
    lists = materialize(lists.select("chart", "songs"))
    found = [lists.sparkSession.createDataFrame([], RESULT)]
    for chart, total in lists.groupBy("chart").count().collect():
        # The smallest number of lists that is a share of ``min_share``, without rounding errors.
        least = max(math.ceil(Fraction(str(min_share)) * total), 1)
        grown = FPGrowth(itemsCol="songs", minSupport=(least - 0.5) / total).fit(lists.where(F.col("chart") == chart)).freqItemsets
        sets = grown.where(F.size("items") > 1)
        found.append(sets.select(F.lit(chart).alias("chart"), F.sort_array("items").alias("song_ids"), F.col("freq").alias("lists"), (F.col("freq") / total).alias("share")))
    return reduce(DataFrame.union, found)
