"""Segmented recurrences over long series agree with one sequential pass."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesworks.operators import indicators as ind
from seriesworks.operators.segmented import series_positions
from seriesworks.operators.series import BARS, position

RECS = [
    ind.MACD, ind.RSI, ind.FORCE, ind.EMA_14, ind.ATR_EMA, ind.ATR_EMA_FILLED, ind.ATR_WILDER_ZERO,
    ind.ATR_WILDER,
]


def _long_bars(spark, symbols=3, length=450, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    day0 = dt.date(2015, 1, 1)
    for k in range(symbols):
        n = length if k else 40  # one short series stays a single segment
        close = 100 + np.cumsum(rng.normal(size=n))
        for i in range(n):
            vol = None if rng.random() < 0.05 else int(rng.integers(1, 10_000_000))
            rows.append((f"S{k}", day0 + dt.timedelta(days=i), float(close[i]), float(close[i] + rng.random()),
                         float(close[i] - rng.random()), float(close[i]), vol))
    schema = "symbol string, trade_date date, open double, high double, low double, close double, volume bigint"
    return spark.createDataFrame(rows, schema).repartition(4)


def test_positions_are_exact(spark):
    bars = _long_bars(spark)
    got = series_positions(bars, BARS).select("symbol", "trade_date", "_pos")
    seq = {r.symbol: r.n for r in bars.groupBy("symbol").count().withColumnRenamed("count", "n").collect()}
    per = {}
    for r in got.collect():
        per.setdefault(r.symbol, []).append((r.trade_date, r._pos))
    for sym, rows in per.items():
        rows.sort()
        assert [p for _, p in rows] == list(range(seq[sym]))


def test_segmented_scan_matches_one_pass(spark):
    bars = _long_bars(spark)
    outs = [o for r in RECS for o in r.outputs]
    whole = {(r.symbol, r.trade_date): r for r in ind.scan(bars, RECS).collect()}
    parts = {(r.symbol, r.trade_date): r for r in ind.scan(bars, RECS, max_rows=100).collect()}
    assert whole.keys() == parts.keys()
    for key, w in whole.items():
        p = parts[key]
        for o in outs:
            if w[o] is None:
                assert p[o] is None, (key, o)
            else:
                assert p[o] == pytest.approx(w[o], rel=1e-9, abs=1e-9), (key, o)
    short = [k for k in whole if k[0] == "S0"]
    assert all(tuple(whole[k]) == tuple(parts[k]) for k in short)


@pytest.mark.parametrize("max_rows", [1, 7, 250])
def test_any_segment_length_gives_the_same_table(spark, max_rows):
    """Also with volumes missing at a series' start and over whole segments."""
    bars = _long_bars(spark, symbols=2, length=260)
    day = F.dayofyear("trade_date")
    gaps = F.when((day > 60) & ((day < 150) | (day > 170)), F.col("volume"))
    bars = bars.withColumn("volume", F.when(F.col("symbol") == "S1", gaps).otherwise(F.col("volume")))
    key = ["symbol", "trade_date"]
    whole = ind.indicator_table(bars).toPandas().sort_values(key).reset_index(drop=True)
    parts = ind.indicator_table(bars, max_rows=max_rows).toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(whole, parts, rtol=1e-9, atol=1e-9)
    assert whole["force"].notna().sum() > 50


def test_all_recurrences_in_short_segments(spark):
    bars = _long_bars(spark, symbols=2, length=60)
    key = ["symbol", "trade_date"]
    whole, parts = (ind.scan(bars, RECS, max_rows=m).toPandas().sort_values(key).reset_index(drop=True) for m in (None, 5))
    pd.testing.assert_frame_equal(whole, parts, rtol=1e-9, atol=1e-9)


def test_segments_are_not_turned_into_pandas(spark):
    bars = _long_bars(spark, symbols=2, length=60).withColumn("open", F.when(F.dayofyear("trade_date") == 9, float("nan")).otherwise(F.col("open")))
    parts = ind.scan(bars, RECS, max_rows=5)
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "CoGroupsInArrow" in plan and "InPandas" not in plan
    assert parts.where("isnan(open)").isEmpty() and parts.where("open is null").count() == 2


def test_indicator_table_segmented(spark):
    bars = _long_bars(spark)
    a = {(r.symbol, r.trade_date): r for r in ind.indicator_table(bars).collect()}
    b = {(r.symbol, r.trade_date): r for r in ind.indicator_table(bars, max_rows=150).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("bb_2_upper", "bb_2_mid", "bb_2_lower", "vortex_pos", "vortex_neg", "awesome", "choppiness"):
            assert b[k][c] == a[k][c], (k, c)
        for c in ("macd", "macd_signal", "rsi", "force"):
            if a[k][c] is None:
                assert b[k][c] is None
            else:
                assert b[k][c] == pytest.approx(a[k][c], rel=1e-9, abs=1e-9)
    assert F is not None


def test_rows_without_key_or_date_keep_their_place(spark):
    bars = _long_bars(spark, symbols=2, length=90)
    bars = bars.withColumn("symbol", F.when(F.col("symbol") != "S1", F.col("symbol")))
    bars = bars.withColumn("trade_date", F.when(F.dayofyear("trade_date") != 35, F.col("trade_date")))
    found = series_positions(bars, BARS).select("symbol", "trade_date", "_pos")
    wanted = bars.select("symbol", "trade_date", position(BARS).cast("long"))
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    key = ["symbol", "trade_date"]
    whole, parts = (ind.indicator_table(bars.dropna(subset="trade_date"), max_rows=m).toPandas() for m in (None, 7))
    whole, parts = (t.sort_values(key).reset_index(drop=True) for t in (whole, parts))
    pd.testing.assert_frame_equal(whole, parts, rtol=1e-9, atol=1e-9)
    assert whole["symbol"].isna().sum() == 89
    assert ind.indicator_table(bars.limit(0), max_rows=7).isEmpty()


def test_segments_are_shuffled_once_for_frames_and_recurrences(spark):
    bars = _long_bars(spark, symbols=2, length=60)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        positions = series_positions(bars, BARS)._jdf.queryExecution().executedPlan().toString()
        table = ind.indicator_table(bars, max_rows=20)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The rows themselves, their counts, the counts by series, and the offsets.
    assert positions.count("Exchange hashpartitioning") == 4
    rows = table.split("FlatMapCoGroupsInArrow")[1]
    shuffle = rows.index("Exchange hashpartitioning")
    assert "bb_2" in rows[:shuffle] and rows[:shuffle].count("Window [") == 2
    assert "Scan ExistingRDD" in rows[shuffle:].split("Exchange hashpartitioning")[1]


def test_segmented_windows_equal_whole_series(spark):
    from seriesworks.operators.sequences import sliding_windows

    bars = _long_bars(spark)
    whole = sorted(tuple(r) for r in sliding_windows(bars, BARS, "close", 20).collect())
    parts = sorted(tuple(r) for r in sliding_windows(bars, BARS, "close", 20, max_rows=100).collect())
    assert whole == parts


def test_plan_jobs_in_segments_equal_whole_series(spark):
    from seriesworks.plans import bars as plan_bars
    from seriesworks.plans import weather as plan_weather
    from tests.conftest import data_dir

    tables = data_dir("sf0.01")
    for job in (plan_bars.sliding_windows, plan_bars.stock_training_windows):
        whole = job(spark, tables)
        parts = job(spark, tables, max_rows_per_task=150)
        assert whole.count() == parts.count()
        assert whole.exceptAll(parts).count() == 0
    whole = plan_weather.station_windows(spark, tables)
    parts = plan_weather.station_windows(spark, tables, max_rows_per_task=150)
    assert whole.count() == parts.count() and whole.exceptAll(parts).count() == 0
