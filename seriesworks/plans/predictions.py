"""Jobs that learn to forecast series and test themselves on days they have not seen.

One model serves all symbols or stations. It is fitted on every row before a
cut-off, saved, and read back for forecasting, so tomorrow's run can use it as it is.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.operators.regression import fit_linear, load_model, product_sums, roll_out, solve
from seriesworks.operators.series import BARS, Series, position
from seriesworks.plans.bars import clean
from seriesworks.session import fresh_dir
from seriesworks.sources.tables import read_table
from seriesworks.sources.weather import latest_observations

TEST_FROM = "2022-02-01"
BARS_IN = 6
DAYS_IN = 7
STEPS = 20
# A daily return beyond this is a split or a faulty price; it counts as this much.
LARGEST_RETURN = 0.5
STATIONS = Series(("station_id",), "obs_date")


# ---------------------------------------------------------------------------
# Next close of every symbol
# ---------------------------------------------------------------------------

def bounded_return(old: Column, new: Column, most: float = LARGEST_RETURN) -> Column:
    """Logarithm of new over old, kept within plus or minus ``most``."""
    return F.greatest(F.lit(-most), F.least(F.lit(most), F.log(new) - F.log(old)))


def close_windows(bars: DataFrame, bars_in: int = BARS_IN) -> DataFrame:
    """One row per bar with ``bars_in - 1`` bars before it: its last returns and the next bar.

    ``return_1`` is the newest return. ``trade_date`` and ``close`` are those of the
    next bar, NULL after a symbol's newest one. ``target`` is its return.
    """
    by_day = BARS.window()
    closes = [F.col("close"), *[F.lag("close", k).over(by_day) for k in range(1, bars_in)]]
    windows = bars.select(
        "symbol", F.lead("trade_date").over(by_day).alias("trade_date"), F.col("close").alias("last_close"), F.lead("close").over(by_day).alias("next_close"),
        F.log(F.col("high") / F.col("low")).alias("day_range"), position(BARS).alias("place"),
        *[bounded_return(closes[k], closes[k - 1]).alias(f"return_{k}") for k in range(1, bars_in)])
    windows = windows.where(F.col("place") >= bars_in - 1).drop("place").withColumnRenamed("next_close", "close")
    return windows.withColumn("target", bounded_return(F.col("last_close"), F.col("close")))


def forecast_next_close(spark: SparkSession, tables_dir: str, test_from: str = TEST_FROM) -> DataFrame:
    """Forecasts of closes from ``test_from`` on and of every symbol's next, unseen close.

    The next return is a linear function of the last returns and the last day's
    range, fitted on all symbols' bars before ``test_from``. A symbol with fewer
    than six bars gets no forecast.
    """
    windows = close_windows(clean(spark, tables_dir))
    inputs = [*[f"return_{k}" for k in range(1, BARS_IN)], "day_range"]
    past = windows.where(F.col("trade_date") < F.lit(test_from).cast("date"))
    path = fresh_dir(spark, "next-close-model")
    fit_linear(past, inputs, "target", bars_in=BARS_IN, largest_return=LARGEST_RETURN, fitted_before=test_from).save(spark, path)

    model = load_model(spark, path)
    most = model.parameters["largest_return"]
    change = F.greatest(F.lit(-most), F.least(F.lit(most), model.predict()))
    asked = windows.where(F.col("trade_date").isNull() | (F.col("trade_date") >= F.lit(test_from).cast("date")))
    return asked.select("symbol", "trade_date", "last_close", "close", (F.col("last_close") * F.exp(change)).alias("forecast"))


# ---------------------------------------------------------------------------
# Temperatures of every station, several days ahead
# ---------------------------------------------------------------------------

def known_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of every station and day that holds a finite maximum temperature."""
    value = F.col("max_temp")
    latest = latest_observations(read_table(spark, tables_dir, "weather_obs"))
    known = latest.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))))
    return known.select("station_id", "obs_date", value.alias("value"))


def start_days(known: DataFrame, days_in: int = DAYS_IN, steps: int = STEPS) -> DataFrame:
    """One row per known day of a station with ``days_in - 1`` known days before it.

    ``last`` holds the temperatures of these days, oldest first. ``ahead`` holds the
    known days among the next ``steps`` as structs of ``step`` and ``value``.
    """
    days = known.withColumn("day", F.unix_date("obs_date"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    days = days.select(
        "station_id", "obs_date", "value",
        F.collect_list("value").over(by_day.rowsBetween(1 - days_in, 0)).alias("last"),
        F.lead("day").over(by_day).isNull().alias("newest"),
        F.transform(F.collect_list(F.struct("day", "value")).over(by_day.rangeBetween(1, steps)),
                    lambda d: F.struct((d["day"] - F.col("day")).alias("step"), d["value"].alias("value"))).alias("ahead"))
    return days.where(F.size("last") == days_in)


def next_day_terms(days_in: int = DAYS_IN) -> tuple[list[str], list[Column]]:
    """Names and values of a start day's last temperatures, each less their mean, oldest first.

    The newest follows from the others and is left out.
    """
    mean = F.aggregate("last", F.lit(0.0), lambda a, b: a + b) / days_in
    return [f"day_{k}" for k in range(days_in - 1)], [F.col("last")[k] - mean for k in range(days_in - 1)] + [mean]


def weights_of_days(deviations: np.ndarray) -> list[float]:
    """Weights of the temperatures themselves from those of their deviations; they add up to 1."""
    weights = np.append(deviations, 0.0)
    return (weights + (1 - weights.sum()) / len(weights)).tolist()


def next_day_pairs(starts: DataFrame) -> DataFrame:
    """The start days whose next calendar day is known, with the terms and the ``target`` of a fit."""
    names, terms = next_day_terms()
    return starts.where(F.get("ahead", F.lit(0))["step"] == 1).select(
        F.date_add("obs_date", 1).alias("target_date"), *[t.alias(n) for n, t in zip(names, terms)], (F.col("ahead")[0]["value"] - terms[-1]).alias("target"))


def forecast_station_temperatures(spark: SparkSession, tables_dir: str, test_from: str = TEST_FROM) -> DataFrame:
    """Temperatures of the next 20 days for every start day from ``test_from`` on and each station's newest.

    Tomorrow's temperature is a weighted mean of the last seven known ones, with
    weights fitted on all stations' days before ``test_from``; each forecast is fed back
    for the day after. A station with fewer than seven known days gets no forecast.
    """
    starts = start_days(known_days(spark, tables_dir))
    cutoff = F.lit(test_from).cast("date")
    names, _ = next_day_terms()
    path = fresh_dir(spark, "station-model")
    fit_linear(next_day_pairs(starts).where(F.col("target_date") < cutoff), names, "target", days_in=DAYS_IN, steps=STEPS, fitted_before=test_from).save(spark, path)

    model = load_model(spark, path)
    slopes, constant = model.unscaled()
    steps = model.parameters["steps"]
    weights = F.array(*[F.lit(w) for w in weights_of_days(slopes)])
    asked = starts.where((F.col("obs_date") >= cutoff) | F.col("newest"))
    rolled = asked.withColumn("forecasts", roll_out(F.col("last"), weights, steps, constant)).withColumn(
        "known", F.map_from_entries("ahead")).select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    return rolled.select(
        "station_id", F.col("obs_date").alias("start_date"), "step", F.date_add("obs_date", F.col("step")).alias("target_date"),
        F.col("value").alias("last_temp"), F.try_element_at("known", F.col("step")).alias("observed"), F.col("forecasts")[F.col("step") - 1].alias("forecast"))


def backtest_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error of forecasts per month and step, each month judged by a model of earlier months alone.

    Beside it stands the error of repeating the start day's temperature. Every month
    adds its sums to those before it, so all models come from one aggregate over
    the days. The first month with a known day has no model and no rows.
    """
    known = known_days(spark, tables_dir)
    starts = start_days(known)
    names, _ = next_day_terms()
    pairs = next_day_pairs(starts).groupBy(F.trunc("target_date", "month").alias("month"))
    sums = {r["month"]: np.array(r["sums"]) for r in pairs.agg(product_sums([F.col(n) for n in names], F.col("target")).alias("sums")).collect()}
    first, last = known.agg(F.min("obs_date"), F.max("obs_date")).first()

    models, total = [], None
    month = first and first.replace(day=1)
    while month and month <= last:
        if month > first:
            models.append((month, weights_of_days(solve(total, len(names)))))
        if month in sums:
            total = sums[month] if total is None else total + sums[month]
        month = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    models = spark.createDataFrame(models, "month date, weights array<double>")

    judged = starts.withColumn("month", F.trunc("obs_date", "month")).join(models, "month").withColumn(
        "forecasts", roll_out(F.col("last"), F.col("weights"), STEPS))
    squared = lambda a, b: (a - b) * (a - b)
    errors = F.transform("ahead", lambda d: F.struct(
        d["step"].alias("step"), squared(F.get("forecasts", d["step"] - 1), d["value"]).alias("error"), squared(F.col("value"), d["value"]).alias("naive")))
    return judged.select("month", F.explode(errors).alias("e")).groupBy("month", "e.step").agg(
        F.count("*").alias("n_values"), F.avg("e.error").alias("mse"), F.avg("e.naive").alias("naive_mse"))
