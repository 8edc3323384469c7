"""Indicators on small worked series, and properties over random series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesworks.operators import indicators as ind
from seriesworks.operators.series import BARS

HIGH = [11, 13, 12, 15, 14, 18]
LOW = [9, 10, 8, 12, 12, 15]
CLOSE = [10, 12, 9, 14, 13, 17]
VOLUME = [100, 200, 150, 300, 100, 250]
N = None
SCHEMA = "symbol string, trade_date date, open double, high double, low double, close double, volume bigint"


def _bars(spark, series):
    rows = []
    day0 = dt.date(2020, 1, 1)
    for sym, (h, lo, c, v) in series.items():
        for i in range(len(c)):
            rows.append((sym, day0 + dt.timedelta(days=i), float(c[i]), float(h[i]), float(lo[i]), float(c[i]),
                         None if v[i] is None else int(v[i])))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def worked(spark):
    # Series A is the worked example; series B is interleaved noise that must not leak into A.
    b = ([5, 6, 7, 8, 9, 10, 11], [4, 5, 6, 7, 8, 9, 10], [4.5, 5.5, 6.5, 7.5, 8.5, 9.5, 10.5], [1] * 7)
    return _bars(spark, {"A": (HIGH, LOW, CLOSE, VOLUME), "B": b}).repartition(3)


def _col(df, name):
    return [r[name] for r in df.where(F.col("symbol") == "A").orderBy("trade_date").select(name).collect()]


def _check(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, abs=5e-5)


def test_frame_indicators(worked):
    df = ind.bollinger_bands(worked, n=3)
    _check(_col(df, "bb_2_mid"), [N, N, 10.3333, 11.6667, 12, 14.6667])
    _check(_col(df, "bb_2_upper"), [N, N, 12.8278, 15.7763, 16.3205, 18.0660])
    v = ind.vortex(worked, n=3)
    _check(_col(v, "vortex_pos"), [N, N, N, 1, 0.9167, 1.1538])
    _check(_col(v, "vortex_neg"), [N, N, N, 0.4615, 0.6667, 0.3077])
    _check(_col(ind.awesome_oscillator(worked, fast=2, slow=3), "awesome"), [N, N, 0.25, 0.0833, 1.0833, 0.4167])
    _check(_col(ind.with_true_range(worked), "true_range"), [N, 3, 4, 6, 2, 5])
    _check(_col(ind.choppiness(worked, n=3), "choppiness"), [N, N, N, 56.3474, 49.0616, 70.3788])


def test_recurrences(worked):
    recs = [
        ind.Recurrence("macd", ("close",), ("m", "s", "h"), {"fast": 2, "slow": 3, "signal": 2}),
        ind.Recurrence("rsi", ("close",), ("rsi",), {"n": 3}),
        ind.Recurrence("force", ("close", "volume"), ("force",), {"n": 3}),
        ind.Recurrence("ema", ("close",), ("ema",), {"n": 3}),
        ind.Recurrence("atr_ema", ("high", "low", "close"), ("atr_ema",), {"n": 3}),
        ind.Recurrence("atr_ema", ("high", "low", "close"), ("atr_fill",), {"n": 3, "fill": 1.0}),
        ind.Recurrence("atr_wilder", ("high", "low", "close"), ("w0",), {"n": 3, "zero_warmup": True}),
        ind.Recurrence("atr_wilder", ("high", "low", "close"), ("w",), {"n": 3}),
    ]
    df = ind.scan(worked, recs)
    _check(_col(df, "m"), [N, N, N, 0.6667, 0.3611, 0.8565])
    _check(_col(df, "s"), [N, N, N, 0.4167, 0.3796, 0.6975])
    _check(_col(df, "rsi"), [N, N, N, 70, 60.8696, 78.0488])
    _check(_col(df, "force"), [N, N, N, 737.5, 318.75, 659.375])
    _check(_col(df, "ema"), [10, 11, 10, 12, 12.5, 14.75])
    _check(_col(df, "atr_ema"), [N, N, N, 6, 4, 4.5])
    _check(_col(df, "atr_fill"), [1, 1, 1.5, 3.75, 2.875, 3.9375])
    _check(_col(df, "w0"), [0, 0, 3, 4, 3.3333, 3.8889])
    _check(_col(df, "w"), [N, N, N, 4.3333, 3.5556, 4.0370])


def test_short_flat_and_gappy_series(spark):
    df = _bars(spark, {
        "ONE": ([5], [4], [4.5], [10]),
        "FLAT": ([2] * 25, [2] * 25, [2] * 25, [0] * 25),
        "GAP": ([3, 4, 5, 6, 7, 8], [2, 3, 4, 5, 6, 7], [2.5, 3.5, 4.5, 5.5, 6.5, 7.5], [1, None, 1, 1, 1, 1]),
    })
    out = ind.indicator_table(df)
    assert out.count() == 32
    one = out.where("symbol = 'ONE'").first()
    assert one.bb_2_mid is None and one.macd is None and one.rsi is None
    flat = out.where("symbol = 'FLAT'").orderBy("trade_date").collect()
    assert flat[-1].bb_2_upper == flat[-1].bb_2_mid == flat[-1].bb_2_lower == 2.0
    assert flat[-1].rsi == 0.0 and flat[-1].choppiness is None
    force = ind.scan(df.where("symbol = 'GAP'"), [ind.Recurrence("force", ("close", "volume"), ("f",), {"n": 2})])
    got = [r.f for r in force.orderBy("trade_date").collect()]
    # p = [-, NULL, 1, 1, 1, 1]: the NULL product is skipped; the second product shows.
    assert got[:3] == [None, None, None] and got[3] == pytest.approx(1.0)


def _random_bars(spark, seed, symbols=3, length=60):
    rng = np.random.default_rng(seed)
    series = {}
    for k in range(symbols):
        close = 50 + np.cumsum(rng.normal(size=length))
        high = close + rng.uniform(0, 1, length)
        low = close - rng.uniform(0, 1, length)
        vol = rng.integers(0, 1000, length)
        series[f"S{k}"] = (high.tolist(), low.tolist(), close.tolist(), vol.tolist())
    return _bars(spark, series)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [0, 1])
def test_partitioning_prefix_and_isolation(spark, seed):
    bars = _random_bars(spark, seed)
    full = _rows(ind.indicator_table(bars))
    assert _rows(ind.indicator_table(bars.repartition(5))) == full
    cutoff = dt.date(2020, 1, 1) + dt.timedelta(days=40)
    prefix = _rows(ind.indicator_table(bars.where(F.col("trade_date") < F.lit(cutoff))))
    assert prefix == [r for r in full if r[1] < cutoff]
    alone = _rows(ind.indicator_table(bars.where("symbol = 'S0'")))
    assert alone == [r for r in full if r[0] == "S0"]
    rsi = [r.rsi for r in ind.indicator_table(bars).collect() if r.rsi is not None]
    assert all(0 <= v <= 100 for v in rsi)


def test_indicator_plan_shuffles_series_once(spark):
    plan = ind.indicator_table(_random_bars(spark, 3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "FlatMapGroupsInPandas" in plan
    assert BARS.keys == ("symbol",)
