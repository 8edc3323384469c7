"""Properties of the recurrence kernels, checked on generated series without Spark."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesworks.operators.indicators import KERNELS

PARAMS = {
    "ema": {"n": 5}, "macd": {"fast": 3, "slow": 5, "signal": 3}, "rsi": {"n": 4}, "force": {"n": 3},
    "atr_ema": {"n": 4}, "atr_wilder": {"n": 4},
}
INPUTS = {"ema": 1, "macd": 1, "rsi": 1, "force": 2, "atr_ema": 3, "atr_wilder": 3}

series = st.lists(st.floats(min_value=1.0, max_value=500.0, allow_nan=False), min_size=12, max_size=60)


def _arrays(name, closes, rng):
    c = np.asarray(closes, dtype=np.float64)
    if INPUTS[name] == 1:
        return [c]
    if INPUTS[name] == 2:
        return [c, rng.integers(1, 1000, size=len(c)).astype(np.float64)]
    return [c + rng.uniform(0, 1, len(c)), c - rng.uniform(0, 1, len(c)), c]


def _carry(name, arrays, upto):
    spec = KERNELS[name].carry
    out = []
    for inp, mode in spec:
        x = arrays[inp][:upto]
        if mode == "last":
            out.append(float(x[-1]))
        else:
            present = [v for v in x if v == v]
            out.append(float(present[-1]))
    return out


@settings(max_examples=40, deadline=None)
@given(closes=series, split=st.integers(min_value=0, max_value=100), seed=st.integers(0, 1000))
def test_full_run_equals_prefix_then_steady(closes, split, seed):
    rng = np.random.default_rng(seed)
    for name, params in PARAMS.items():
        arrays = _arrays(name, closes, rng)
        kern = KERNELS[name]
        whole, _ = kern.full(*arrays, **params)
        cut = 8 + split % (len(closes) - 8)
        head, state = kern.full(*[a[:cut] for a in arrays], **params)
        if state is None:
            continue
        tail, _ = kern.steady(*[a[cut:] for a in arrays], state, _carry(name, arrays, cut), **params)
        for w, h, t in zip(whole, head, tail):
            joined = np.concatenate([h, t])
            assert np.allclose(joined, w, rtol=1e-12, atol=1e-12, equal_nan=True), name


@settings(max_examples=30, deadline=None)
@given(closes=series, seed=st.integers(0, 1000))
def test_steady_is_affine_in_its_state(closes, seed):
    rng = np.random.default_rng(seed)
    for name, params in PARAMS.items():
        arrays = _arrays(name, closes, rng)
        kern = KERNELS[name]
        d = kern.state_size
        carry = [float(arrays[i][0]) for i, _ in kern.carry]
        s1, s2 = list(rng.normal(size=d) * 10), list(rng.normal(size=d) * 10)
        mid = [(a + b) / 2 for a, b in zip(s1, s2)]
        y1 = kern.steady(*arrays, s1, carry, **params)[1]
        y2 = kern.steady(*arrays, s2, carry, **params)[1]
        ym = kern.steady(*arrays, mid, carry, **params)[1]
        for a, b, m in zip(y1, y2, ym):
            assert math.isclose((a + b) / 2, m, rel_tol=1e-9, abs_tol=1e-9), name


@settings(max_examples=40, deadline=None)
@given(closes=series)
def test_rsi_stays_in_range(closes):
    (out,) = KERNELS["rsi"](np.asarray(closes, dtype=np.float64), n=4)
    vals = out[~np.isnan(out)]
    assert ((vals >= 0) & (vals <= 100)).all()
