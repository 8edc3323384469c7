"""Feature preparation on station weather: fitted scaling and encoding, replay, windows.

State is fitted once on observations (global bounds, a vocabulary, per-station
bounds) and replayed unchanged on forecasts or new data.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.operators import encoding as E
from seriesworks.operators import scaling as S
from seriesworks.operators.sequences import masked_windows
from seriesworks.operators.series import Series
from seriesworks.session import cut_lineage, fresh_dir
from seriesworks.sources.tables import read_table
from seriesworks.sources.weather import latest_forecasts, latest_observations

SCALED = ["humidity", "max_temp", "min_temp"]
FEATURE_COLUMNS = [
    "station_id", "obs_date", "day", "weather",
    "humidity_scaled", "max_temp_scaled", "min_temp_scaled", "weather_onehot",
]
STATIONS = Series(("station_id",), "obs_date")

# The supplied weather vocabulary: category name and id.
WEATHER_CATEGORIES = [("cloudy", 0), ("fog", 1), ("rain", 2), ("snow", 3), ("sunny", 4)]


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_observations(read_table(spark, tables_dir, "weather_obs"))


def forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_forecasts(read_table(spark, tables_dir, "weather_fcst"))


def stored_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observations, chosen once for jobs that fit on them and use them again."""
    return cut_lineage(observations(spark, tables_dir))


def fit_state(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Global bounds ``(column, min, max)`` and the weather vocabulary, fitted once.

    The three bound rows become a local table and the vocabulary a checkpointed
    one: every later use replays the same state without rescanning ``obs``.
    """
    bounds = S.fit_minmax(obs, SCALED).collect()
    spark = obs.sparkSession
    bounds = spark.createDataFrame([tuple(r) for r in bounds], "column string, min double, max double")
    return bounds, E.fit_vocabulary(obs, "weather")


def apply_state(df: DataFrame, bounds: DataFrame, vocabulary: DataFrame,
                columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Scale and encode with fitted state; unseen weather gets all zeros."""
    scaled = S.apply_minmax(df, bounds, SCALED)
    encoded = E.onehot_array(scaled, "weather", vocabulary, "weather_onehot", unseen="zeros")
    return encoded.select(*columns)


def prepare_weather_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit bounds and vocabulary on observations and write bounds, vocabulary and features."""
    obs = stored_observations(spark, tables_dir)
    bounds, vocabulary = fit_state(obs)
    out = fresh_dir(spark, "weather-features")
    bounds.write.parquet(f"{out}/bounds")
    vocabulary.write.parquet(f"{out}/vocabulary")
    bounds, vocabulary = spark.read.parquet(f"{out}/bounds"), spark.read.parquet(f"{out}/vocabulary")
    apply_state(obs, bounds, vocabulary).write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features").select(*FEATURE_COLUMNS)


def weather_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation features as a lazy DataFrame (state fitted on the same rows)."""
    obs = stored_observations(spark, tables_dir)
    bounds, vocabulary = fit_state(obs)
    return apply_state(obs, bounds, vocabulary)


def replay_weather_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast features with the state fitted on observations, not refitted."""
    bounds, vocabulary = fit_state(stored_observations(spark, tables_dir))
    return apply_state(forecasts(spark, tables_dir), bounds, vocabulary)


def save_state(bounds: DataFrame, vocabulary: DataFrame, columns: list[str], path: str) -> None:
    """Persist bounds, vocabulary and feature column order under ``path``."""
    bounds.write.parquet(os.path.join(path, "bounds"))
    vocabulary.write.parquet(os.path.join(path, "vocabulary"))
    spark = bounds.sparkSession
    spark.createDataFrame([(json.dumps({"columns": columns, "scaled": SCALED}),)], "params string") \
        .write.text(os.path.join(path, "params"))


def load_state(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, list[str]]:
    bounds = spark.read.schema("column string, min double, max double").parquet(os.path.join(path, "bounds"))
    vocabulary = spark.read.schema("cat_name string, cat_id int") \
        .parquet(os.path.join(path, "vocabulary"))
    params = json.loads(spark.read.text(os.path.join(path, "params")).first()["value"])
    return bounds, vocabulary, params["columns"]


def fitted_state_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, reload in a new session and apply without refitting."""
    bounds, vocabulary = fit_state(stored_observations(spark, tables_dir))
    path = fresh_dir(spark, "weather-state")
    save_state(bounds, vocabulary, FEATURE_COLUMNS, path)
    fresh = spark.newSession()
    b2, v2, columns = load_state(fresh, path)
    return apply_state(observations(fresh, tables_dir), b2, v2, columns)


def minmax_fit_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    bounds = S.fit_minmax_by_group(observations(spark, tables_dir), ["station_id"], ["max_temp", "humidity"])
    return bounds.select("station_id", "max_temp_min", "max_temp_max", "humidity_min", "humidity_max")


def minmax_scale_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = observations(spark, tables_dir)
    bounds = S.fit_minmax_by_group(obs, ["station_id"], ["max_temp"])
    out = S.apply_minmax_by_group(obs, bounds, ["station_id"], ["max_temp"])
    return out.select("station_id", "obs_date", "max_temp", "max_temp_scaled")


def replay_station_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    bounds = S.fit_minmax_by_group(observations(spark, tables_dir), ["station_id"], ["max_temp"])
    out = S.apply_minmax_by_group(forecasts(spark, tables_dir), bounds, ["station_id"], ["max_temp"])
    return out.select("station_id", "obs_date", "max_temp", "max_temp_scaled")


def onehot_columns(spark: SparkSession, tables_dir: str, positional: bool = False) -> DataFrame:
    obs = observations(spark, tables_dir)
    out = E.onehot_columns(obs, "weather", WEATHER_CATEGORIES, positional=positional)
    return out.select("station_id", "obs_date", "weather", *[f"weather_{j}" for j in range(5)])


def onehot_columns_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return onehot_columns(spark, tables_dir, positional=True)


WINDOW_FEATURES = ["humidity_scaled", "min_temp_scaled", "max_temp_scaled"]


def station_windows(spark: SparkSession, tables_dir: str, in_len: int = 6, out_len: int = 1,
                    mask_value: float | None = -1.0, max_rows_per_task: int | None = None) -> DataFrame:
    """Six-in one-out station windows; the last step replaced by the forecast, its target masked.

    Forecast features are joined onto each observation row before windowing,
    so the replacement comes from the window's own last row.
    """
    obs = stored_observations(spark, tables_dir)
    bounds, vocabulary = fit_state(obs)
    feats = apply_state(obs, bounds, vocabulary)
    fc = apply_state(forecasts(spark, tables_dir), bounds, vocabulary).select(
        "station_id", "obs_date", F.lit(True).alias("_has_fcst"),
        *[F.col(c).alias(f"f_{c}") for c in WINDOW_FEATURES],
    )
    joined = feats.join(fc, ["station_id", "obs_date"], "left").withColumn(
        "_has_fcst", F.coalesce(F.col("_has_fcst"), F.lit(False))
    )
    width = in_len + out_len
    return masked_windows(
        joined, STATIONS, WINDOW_FEATURES, width,
        replace_with=[f"f_{c}" for c in WINDOW_FEATURES], replace_count=out_len,
        mask_value=mask_value, mask_count=out_len, mask_features=[2], hidden_feature=2,
        supplements=["obs_date"], supplement_count=out_len, where_last="_has_fcst",
        max_rows=max_rows_per_task,
    )


def build_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = station_windows(spark, tables_dir)
    return w.select(
        "station_id", F.col("start_obs_date").alias("start_date"), "x", "hidden",
        F.transform("supplements", lambda s: s["obs_date"]).alias("out_dates"),
    )


def weather_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: days with both a forecast and an observed maximum temperature, and the
    forecast's mean error (bias), mean absolute error and root mean squared error.

    Both sides are the latest row per (station, day); the comparison is an
    equi-join on those keys followed by one aggregate per station.
    """
    obs = observations(spark, tables_dir).select("station_id", "obs_date", F.col("max_temp").alias("observed"))
    fc = forecasts(spark, tables_dir).select("station_id", "obs_date", F.col("max_temp").alias("forecast"))
    both = obs.join(fc, ["station_id", "obs_date"]).where(F.col("observed").isNotNull() & F.col("forecast").isNotNull())
    err = F.col("forecast") - F.col("observed")
    return both.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(err).alias("bias"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
