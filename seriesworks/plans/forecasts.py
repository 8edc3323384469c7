"""Evaluation jobs over model forecasts and their later-known truth.

Every job first keeps one row per ``forecast_id`` (repeats are identical
copies), selecting only the columns it needs so the de-duplicating shuffle
stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.functions.times import convert_offset, epoch_seconds, from_epoch_seconds, shift_hours
from seriesworks.operators import metrics as M
from seriesworks.session import fresh_dir
from seriesworks.sources.forecasts import unique_forecasts
from seriesworks.sources.tables import read_table

RATE = 0.1


def _forecasts(spark, tables_dir, cols):
    return unique_forecasts(read_table(spark, tables_dir, "forecasts"), cols)


def _flags(spark, tables_dir, cols, **kw):
    base = _forecasts(spark, tables_dir, cols + ["truth", "pred"])
    return M.tolerance_flags(base, "truth", "pred", RATE, **kw)


def flagged_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row band and flag: ``range_min_of_truth``, ``range_max_of_truth``, ``is_correct``."""
    return _flags(spark, tables_dir, ["model_name", "target_name", "symbol", "horizon", "run_id"])


def forecast_accuracy_report(spark: SparkSession, tables_dir: str, write_rows: bool = True) -> DataFrame:
    """Ten-percent accuracy per (model, target) plus one overall row.

    The per-row flag table is written to the shared folder first and the
    summary is computed from it, so the flags are computed once.
    """
    flags = _flags(spark, tables_dir, ["model_name", "target_name"])
    if write_rows:
        path = fresh_dir(spark, "forecast-flags")
        flags.write.parquet(path)
        flags = spark.read.parquet(path)
    return M.accuracy_by_sets(flags, [["model_name", "target_name"], []])


def accuracy_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags = _flags(spark, tables_dir, ["model_name", "horizon"])
    out = M.accuracy_by_sets(flags, [["model_name", "horizon"], ["model_name"], []])
    return out.select("model_name", "horizon", "n_rows", "n_correct", "accuracy")


def rounded_band_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags = _flags(spark, tables_dir, ["model_name", "target_name"], round_bounds=True)
    return M.accuracy_by_sets(flags, [["model_name", "target_name"], []])


def symmetric_band_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags = _flags(spark, tables_dir, ["model_name", "target_name"], symmetric=True)
    return M.accuracy_by_sets(flags, [["model_name", "target_name"], []])


def worst_forecast_symbols(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols least often within the band; ties to more rows, then symbol."""
    flags = _flags(spark, tables_dir, ["symbol"])
    per = flags.groupBy("symbol").agg(*M.accuracy_columns())
    order = [F.col("accuracy").asc(), F.col("n_rows").desc(), F.col("symbol").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "symbol", "n_rows", "n_correct", "accuracy")


def mean_squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _forecasts(spark, tables_dir, ["run_id", "model_name", "target_name", "truth", "pred"])
    # A run has one model and one target, so grouping by all three gives one row per run
    # and keeps the aggregate hash-based.
    out = M.mean_squared_error(base, ["run_id", "model_name", "target_name"])
    return out.select("run_id", "model_name", "target_name", "n_used", "mse")


def to_local_time(spark: SparkSession, tables_dir: str, offset_hours: int = 9) -> DataFrame:
    """Issue times at a fixed offset from UTC, with local date and epoch seconds."""
    base = _forecasts(spark, tables_dir, ["issued_at"])
    local = shift_hours(F.col("issued_at"), offset_hours)
    return base.select(
        "forecast_id", "issued_at", local.alias("issued_local"),
        F.to_date(local).alias("issued_local_date"), epoch_seconds(F.col("issued_at")).alias("issued_epoch"),
    )


def forecast_error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (model, horizon): rows with truth and prediction, mean error, mean absolute error, RMSE.

    The signed mean error shows bias that tolerance accuracy hides; the
    breakdown by horizon shows how error grows with lead time.
    """
    base = _forecasts(spark, tables_dir, ["model_name", "horizon", "truth", "pred"])
    both = F.col("truth").isNotNull() & F.col("pred").isNotNull()
    err = F.when(both, F.col("pred") - F.col("truth"))
    out = base.groupBy("model_name", "horizon").agg(
        F.count_if(both).alias("n_used"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
    return out


def parse_local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast's day and issue time written as text, and read again as times at UTC+09:00."""
    rows = read_table(spark, tables_dir, "forecasts").select("forecast_id", "target_date", "issued_at").distinct()
    texts = rows.select(
        "forecast_id", F.date_format("target_date", "yyyy-MM-dd").alias("day_text"),
        epoch_seconds(F.col("issued_at")).cast("string").alias("epoch_text"))
    return read_local_times(texts)


def read_local_times(texts: DataFrame) -> DataFrame:
    """Times at UTC+09:00 and in UTC from ``day_text`` and ``epoch_text``, and the seconds between.

    A day starts at its local midnight. Text that can't be read gives NULL.
    """
    seconds = F.expr("try_cast(epoch_text AS bigint)")
    local = convert_offset(from_epoch_seconds(seconds), 0, 9)
    day = F.expr("CAST(try_cast(day_text AS date) AS timestamp_ntz)")
    return texts.withColumn("issued_local", local).withColumn("issued_utc", convert_offset(F.col("issued_local"), 9, 0)).withColumn(
        "day_start_utc", convert_offset(day, 9, 0)).withColumn("lead_seconds", F.timestamp_diff("SECOND", "issued_utc", "day_start_utc"))
