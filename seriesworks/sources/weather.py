"""Daily station observations and day-ahead forecasts.

Both tables may hold several rows per (station, day): re-sent corrections and
re-issued forecasts.  The latest row wins, chosen with one grouped ``max`` over
a struct led by the ordering keys (partial aggregation, no window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.functions.text import normalize_category

WEATHER_COLUMNS = ["station_id", "obs_date", "day", "weather", "humidity", "max_temp", "min_temp"]


def latest_per_day(df: DataFrame, time_col: str, id_col: str) -> DataFrame:
    """One row per (station_id, obs_date): latest ``time_col``, ties to the greater ``id_col``.

    The weather text is trimmed of Unicode white space, lower-cased, and empty
    text becomes NULL.
    """
    payload = ["day", "weather", "humidity", "max_temp", "min_temp"]
    best = df.groupBy("station_id", "obs_date").agg(
        F.max(F.struct(time_col, id_col, *payload)).alias("w")
    )
    return best.select(
        "station_id", "obs_date",
        *[F.col(f"w.{c}").alias(c) for c in (id_col, time_col)],
        F.col("w.day").alias("day"),
        normalize_category(F.col("w.weather")).alias("weather"),
        *[F.col(f"w.{c}").alias(c) for c in ("humidity", "max_temp", "min_temp")],
    )


def latest_observations(obs: DataFrame) -> DataFrame:
    return latest_per_day(obs, "recorded_at", "obs_id")


def latest_forecasts(fcst: DataFrame) -> DataFrame:
    return latest_per_day(fcst, "issued_at", "fcst_id")
