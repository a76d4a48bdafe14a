"""Days on which a country's streams change level for good."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this part of the whole variation are equal.
EQUAL = 1e-12


def stretches(values: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """Where the stretches of the cheapest division of ``values`` start.

    A division costs the squared differences from the means of its stretches, and
    ``penalty * ln(n)`` times the mean squared difference of all values for every stretch
    but one.  The best division of what follows is found for each day from the
    last one back; of equally cheap ones the one with fewer, then earlier starts wins.
    """
    n = len(values)
    # Whole numbers are centred before they become floats, which keeps the sums of squares exact enough.
    centred = (values - int(values.sum()) // n).astype(float)
    centred -= centred.mean()
    spread = float((centred**2).sum())
    if spread == 0:
        return [0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    step = penalty * math.log(n) * spread / n
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -step
    for start in [*range(n - min_days, 0, -1), 0]:
        ends = np.arange(start + min_days, n + 1) if start + min_days < n else np.array([n])
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        whole = inside + step + cost[ends]
        equal = whole <= whole.min() + EQUAL * spread
        best = ends[equal][count[ends[equal]].argmin()]
        cost[start], count[start], following[start] = whole[best - ends[0]], count[best] + 1, best
    found = [0]
    while following[found[-1]] < n:
        found.append(int(following[found[-1]]))
    return found


def stream_level_shifts(charts: DataFrame, min_days: int = 7, penalty: float = 2) -> DataFrame:
    """Stretches of days between which a country's daily top200 streams change their level.

    The rows are summed to one per country and day by Spark; the days of a
    country, at most a few thousand, are then divided in one task.
    """
    daily = charts.where("chart = 'top200' AND num_streams IS NOT NULL").groupBy("country_id", "chart_date").agg(F.sum("num_streams").alias("streams"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("chart_date", ignore_index=True)
        streams = days["streams"].to_numpy()
        starts = stretches(streams, min_days, penalty)
        ends = [*starts[1:], len(days)]
        return pd.DataFrame(
            {
                "country_id": days["country_id"].iloc[0],
                "first_day": days["chart_date"].to_numpy()[starts],
                "last_day": days["chart_date"].to_numpy()[[end - 1 for end in ends]],
                "days": [end - start for start, end in zip(starts, ends)],
                "mean_streams": [float(streams[start:end].mean()) for start, end in zip(starts, ends)],
            }
        )

    return daily.groupBy("country_id").applyInPandas(divide, "country_id int, first_day date, last_day date, days long, mean_streams double")
