"""Days on which a city's mood shifted for good."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.dates import utc_day

SHORTEST_ERA = 7


def best_cuts(posts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shortest: int = SHORTEST_ERA) -> list[int]:
    """First days (by place) of the eras with the least total cost.

    Each day has its number of posts, their summed level and summed squared level.  An era costs the squared
    distance of its posts' levels from their mean, and a fixed sum that grows with the spread of all levels and
    the number of days, so that only lasting shifts pay off.  Of equal cuts the one with fewer eras is
    taken, then the one that starts its next era first.
    """
    days = len(posts)
    if days < 2 * shortest:
        return [0]
    n, s, q = (np.r_[0.0, np.cumsum(x, dtype=float)] for x in (posts, sums, squares))
    spread = q[-1] - s[-1] ** 2 / n[-1]
    price, tolerance = 2 * spread / n[-1] * math.log(days), 1e-11 * max(1.0, q[-1])
    cost, eras, follow = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    cost[days] = 0
    for first in range(days - shortest, -1, -1):
        ends = np.arange(first + shortest, days + 1)
        total = q[ends] - q[first] - (s[ends] - s[first]) ** 2 / (n[ends] - n[first]) + price + cost[ends]
        least = ends[total <= total.min() + tolerance]
        chosen = least[np.argmin(eras[least])]
        cost[first], eras[first], follow[first] = total[chosen - first - shortest], eras[chosen] + 1, chosen
    found = [0]
    while follow[found[-1]] < days:
        found.append(int(follow[found[-1]]))
    return found


def mood_eras(levels: DataFrame) -> DataFrame:
    """(city, start_day, end_day, posts, mean_level): runs of days between lasting shifts of a city's mood.

    ``levels`` holds (city, created_at, level) of the stored posts; those without a date that a calendar holds are left out.  Posts are
    summed up by day first, so each city's search sees one row a day however many posts it has.
    """
    day = utc_day(F.col("created_at")).alias("day")
    level = F.col("level")
    by_day = levels.where((F.col("created_at") != 0) & day.isNotNull()).groupBy("city", day).agg(
        F.count("*").alias("posts"), F.sum(level).alias("level_sum"), F.sum(level * level).alias("squares")
    )

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day").reset_index(drop=True)
        starts = best_cuts(*(days[x].to_numpy() for x in ("posts", "level_sum", "squares")))
        era = np.searchsorted(starts, days.index, side="right")
        found = days.groupby(era).agg(city=("city", "first"), start_day=("day", "first"), end_day=("day", "last"), posts=("posts", "sum"), total=("level_sum", "sum"))
        found["mean_level"] = found.pop("total") / found["posts"]
        return found

    return by_day.groupBy("city").applyInPandas(cut, "city string, start_day date, end_day date, posts long, mean_level double")
