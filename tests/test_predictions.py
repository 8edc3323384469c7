"""Forecasting jobs: fits against NumPy, forecasts repeated in plain Python, accuracy on unseen days."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesworks.operators.regression import fit_linear, load_model, roll_out
from seriesworks.plans import predictions
from seriesworks.sources.weather import latest_observations
from tests.conftest import data_dir


def test_weights_equal_numpy_and_survive_saving(spark, tmp_path):
    draws = np.random.default_rng(3)
    x = draws.normal(size=(500, 3)) * [1, 100, 0.01]
    y = x @ [2, -0.3, 40] + 5 + draws.normal(size=500)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double")
    fit_linear(rows, ["a", "b", "c"], "y", note="x").save(spark, f"{tmp_path}/model")
    model = load_model(spark, f"{tmp_path}/model")
    expected = np.linalg.lstsq(np.column_stack([x, np.ones(500)]), y, rcond=None)[0]
    slopes, constant = model.unscaled()
    assert [*slopes, constant] == pytest.approx(expected, rel=1e-4) and model.parameters == {"note": "x"}
    got = rows.select(model.predict()).toPandas().to_numpy()[:, 0]
    assert got == pytest.approx(x @ expected[:3] + expected[3], abs=1e-4)


def test_no_rows_and_constant_inputs_give_no_change(spark):
    rows = spark.createDataFrame([(1.0, 2.0)], "a double, y double")
    assert fit_linear(rows.limit(0), ["a"], "y").weights == [0.0, 0.0]
    assert rows.select(fit_linear(rows, ["a"], "y").predict()).first()[0] == pytest.approx(2.0)


def test_predictions_are_fed_back(spark):
    weights, last = [0.2, 0.3, 0.5], [1.0, 4.0, 2.0]
    row = spark.range(1).select(roll_out(F.array(*map(F.lit, last)), F.array(*map(F.lit, weights)), 5, 0.1).alias("f")).first()
    series = list(last)
    for _ in range(5):
        series.append(0.1 + sum(w * x for w, x in zip(weights, series[-3:])))
    assert row.f == pytest.approx(series[3:])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_next_closes(spark, tables):
    tables_dir = data_dir(tables)
    rows = predictions.forecast_next_close(spark, tables_dir).collect()
    bars = {}
    for r in predictions.clean(spark, tables_dir).orderBy("trade_date").collect():
        bars.setdefault(r.symbol, []).append((r.trade_date, r.close))
    expected = set()
    for symbol, days in bars.items():
        following = [*days[6:], (None, None)] if len(days) >= 6 else []
        expected |= {(symbol, day, last, close) for (_, last), (day, close) in zip(days[5:], following) if day is None or day >= dt.date(2022, 2, 1)}
    assert {(r.symbol, r.trade_date, r.last_close, r.close) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.forecast > 0 and math.isfinite(r.forecast) for r in rows)
    seen = [r for r in rows if r.close]
    assert sum(abs(r.forecast / r.close - 1) for r in seen) <= 1.2 * sum(abs(r.last_close / r.close - 1) for r in seen)


def temperatures(spark, tables_dir):
    """Known temperatures by station and day."""
    found = {}
    for r in latest_observations(predictions.read_table(spark, tables_dir, "weather_obs")).collect():
        if r.max_temp is not None and math.isfinite(r.max_temp):
            found.setdefault(r.station_id, {})[r.obs_date] = r.max_temp
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_station_temperatures(spark, tables):
    tables_dir = data_dir(tables)
    rows = predictions.forecast_station_temperatures(spark, tables_dir).collect()
    known = temperatures(spark, tables_dir)
    expected = {}
    for station, days in known.items():
        starts = sorted(days)[6:]
        for start in starts:
            if start >= dt.date(2022, 2, 1) or start == starts[-1]:
                for step in range(1, 21):
                    day = start + dt.timedelta(step)
                    expected[station, start, step] = (day, days[start], days.get(day))
    assert {(r.station_id, r.start_date, r.step): (r.target_date, r.last_temp, r.observed) for r in rows} == expected and len(rows) == len(expected)
    assert all(math.isfinite(r.forecast) for r in rows)
    seen = [r for r in rows if r.observed is not None]
    assert sum(abs(r.forecast - r.observed) for r in seen) <= 1.1 * sum(abs(r.last_temp - r.observed) for r in seen)


def test_backtest_by_month(spark):
    tables_dir = data_dir("sf0.01")
    rows = {(r.month, r.step): r for r in predictions.backtest_by_month(spark, tables_dir).collect()}
    known = temperatures(spark, tables_dir)
    first = min(min(days) for days in known.values()).replace(day=1)
    naive = {}
    for days in known.values():
        for start in sorted(days)[6:]:
            for step in range(1, 21):
                seen = days.get(start + dt.timedelta(step))
                if start.replace(day=1) > first and seen is not None:
                    naive.setdefault((start.replace(day=1), step), []).append((days[start] - seen) ** 2)
    assert rows.keys() == naive.keys()
    assert all(r.n_values == len(naive[k]) and r.naive_mse == pytest.approx(np.mean(naive[k])) for k, r in rows.items())
    assert sum(r.mse * r.n_values for r in rows.values()) <= 1.1 * sum(r.naive_mse * r.n_values for r in rows.values())

    # One month's model, fitted with NumPy on the days before it alone.
    month, x, y = sorted(naive)[len(naive) // 2][0], [], []
    for days in known.values():
        order = sorted(days)
        for i in range(6, len(order) - 1):
            if order[i + 1] - order[i] == dt.timedelta(1) and order[i + 1] < month:
                last = np.array([days[d] for d in order[i - 6:i + 1]])
                x.append((last - last.mean())[:6])
                y.append(days[order[i + 1]] - last.mean())
    slopes, errors = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0], []
    for days in known.values():
        order = sorted(days)
        for i in range(6, len(order)):
            seen = days.get(order[i] + dt.timedelta(1))
            if order[i].replace(day=1) == month and seen is not None:
                last = np.array([days[d] for d in order[i - 6:i + 1]])
                errors.append((last.mean() + (last - last.mean())[:6] @ slopes - seen) ** 2)
    assert rows[month, 1].mse == pytest.approx(np.mean(errors), rel=1e-4)
