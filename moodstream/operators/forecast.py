"""Hourly mood forecasts, for past days and the next."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.dates import utc_day, utc_hour

DAYS_NEEDED = 7


def forecast_days(moods: np.ndarray) -> np.ndarray:
    """A forecast for each day (row) and the one after the last, each from the days before it only.

    Four simple forecasts compete: the day before, the mean of each hour over all days and over the last seven, and one
    mean for all hours.  Each day takes the one with the smallest squared errors so far; the first of equals, so long means
    come first.  The first day has no forecast but 0.
    """
    days, hours = moods.shape
    out = np.zeros((days + 1, hours))
    sums = np.vstack([np.zeros(hours), np.cumsum(moods, axis=0, dtype=float)])
    errors = np.zeros(4)
    for day in range(1, days + 1):
        week = max(0, day - 7)
        rivals = np.vstack([sums[day] / day, np.full(hours, sums[day].mean() / day), (sums[day] - sums[week]) / (day - week), moods[day - 1]])
        out[day] = rivals[np.argmin(errors)]
        if day < days:
            errors += ((rivals - moods[day]) ** 2).sum(axis=1)
    return out


def mood_forecast(levels: DataFrame) -> DataFrame:
    """(city, hour, forecast, actual): each city's mood hour by hour, as forecast on the eve and as it was.

    ``levels`` holds (city, created_at, level) of the stored posts; those without a date that a calendar holds are left out.  Days
    without posts don't count.  Days with at least seven before them are forecast, and the date after the
    latest, whose actual mood is null.  Posts are summed up by hour first, so a city's forecasts see 24 numbers a day.
    """
    day = F.unix_date(utc_day(F.col("created_at"))).alias("day")
    dated = levels.where((F.col("created_at") != 0) & day.isNotNull())
    by_hour = dated.groupBy("city", day, utc_hour(F.col("created_at")).alias("hour")).agg(F.sum("level").alias("level"))

    def forecast(found: pd.DataFrame) -> pd.DataFrame:
        days, place = np.unique(found["day"], return_inverse=True)
        moods = np.zeros((len(days), 24), dtype=np.int64)
        moods[place, found["hour"]] = found["level"]
        out = forecast_days(moods)[DAYS_NEEDED:]
        dates = np.append(days, days[-1] + 1)[DAYS_NEEDED:]
        actual = pd.array(np.append(moods, np.zeros((1, 24), np.int64), axis=0)[DAYS_NEEDED:].ravel(), dtype="Int64")
        actual[-24:] = pd.NA
        hours = (dates[:, None].astype(np.int64) * 24 + np.arange(24)).ravel()
        return pd.DataFrame({"city": found["city"].iloc[0], "hours": hours, "forecast": out.ravel(), "actual": actual})[: len(hours)]

    rows = by_hour.where("level is not null").groupBy("city").applyInPandas(forecast, "city string, hours long, forecast double, actual long")
    return rows.select("city", F.timestamp_seconds(F.col("hours") * 3600).alias("hour"), "forecast", "actual")
