"""Technical indicators over many daily price series at once.

Two kinds of computation are used:

* **Frames** (moving sums, means, deviations, extremes) are Spark window
  aggregates over ``rowsBetween(1 - n, 0)``.  Spark also evaluates partial
  frames at the start of a series, so each full-window value is guarded by
  ``count(x) == n``; a frame holding a NULL therefore gives NULL.
* **Recurrences** (exponential and Wilder smoothing) have no Spark function.
  They run as one ordered pass per series in ``groupBy(keys).applyInPandas``,
  sharing one shuffle with the frames that precede them.  The pass sorts each
  series itself, because Spark does not promise row order inside a group.

Positions count rows of a series, not calendar days.  Means used as seeds are
plain left-to-right sums divided by the count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesworks.operators.series import BARS, Series, full_frame

NAN = float("nan")


# ---------------------------------------------------------------------------
# Row-level inputs (previous-row terms)
# ---------------------------------------------------------------------------

def true_range_expr(spec: Series = BARS, high="high", low="low", close="close") -> Column:
    """max(H - L, |H - C[i-1]|, |L - C[i-1]|); NULL on a series' first row."""
    h, lo = F.col(high), F.col(low)
    prev = F.lag(close).over(spec.window())
    return F.when(
        prev.isNotNull() & h.isNotNull() & lo.isNotNull(),
        F.greatest(h - lo, F.abs(h - prev), F.abs(lo - prev)),
    )


def with_true_range(df: DataFrame, spec: Series = BARS, name: str = "true_range") -> DataFrame:
    return df.withColumn(name, true_range_expr(spec))


def stage_terms(df: DataFrame, spec: Series = BARS) -> DataFrame:
    """Add the previous-row terms shared by several indicators in one window pass.

    ``_tr`` (true range), ``_vm_pos`` = |H - L[i-1]|, ``_vm_neg`` = |L - H[i-1]|
    and ``_mid`` = (H + L) / 2.  Indicators reuse them when present, so a table
    of many indicators needs one pass for these terms and one for the frames.
    """
    w = spec.window()
    return df.withColumns({
        "_tr": true_range_expr(spec),
        "_vm_pos": F.abs(F.col("high") - F.lag("low").over(w)),
        "_vm_neg": F.abs(F.col("low") - F.lag("high").over(w)),
    }).withColumn("_mid", (F.col("high") + F.col("low")) / F.lit(2.0))  # After the window, so that it is not shuffled.


STAGED = ["_tr", "_vm_pos", "_vm_neg", "_mid"]


def _staged(df: DataFrame, spec: Series) -> tuple[DataFrame, bool]:
    if all(c in df.columns for c in STAGED):
        return df, False
    return stage_terms(df, spec), True


# ---------------------------------------------------------------------------
# Frame indicators
# ---------------------------------------------------------------------------

def bollinger_bands(df: DataFrame, spec: Series = BARS, col: str = "close", n: int = 20,
                    k: float = 2.0, prefix: str = "bb_2") -> DataFrame:
    """Mean of the last ``n`` values and mean plus or minus ``k`` population deviations.

    Over equal values the bands are that value itself, free of rounding.
    """
    # Spark evaluates a window function once per mention, so each gets a column of its own.
    terms = {"_bb_n": F.count(col), "_bb_low": F.min(col), "_bb_high": F.max(col), "_bb_mean": F.avg(col), "_bb_dev": F.stddev_pop(col)}
    framed = df.withColumns({name: term.over(spec.frame(n)) for name, term in terms.items()})
    full, level = F.col("_bb_n") == n, F.col("_bb_low") == F.col("_bb_high")
    mid = F.when(full, F.when(level, F.col("_bb_low")).otherwise(F.col("_bb_mean")))
    dev = F.when(full, F.when(level, F.lit(0.0)).otherwise(F.col("_bb_dev")))
    return framed.withColumns({
        f"{prefix}_mid": mid,
        f"{prefix}_upper": mid + F.lit(k) * dev,
        f"{prefix}_lower": mid - F.lit(k) * dev,
    }).drop(*terms)


def vortex(df: DataFrame, spec: Series = BARS, n: int = 14) -> DataFrame:
    """Positive and negative vortex indicators over ``n`` rows.

    ``vortex_pos = sum|H[j] - L[j-1]| / sum TR[j]`` and
    ``vortex_neg = sum|L[j] - H[j-1]| / sum TR[j]``; NULL when the sum of TR is 0.
    """
    staged, own = _staged(df, spec)
    fr = spec.frame(n)
    terms = {"_vx_n_tr": F.count("_tr"), "_vx_n_vm": F.count("_vm_pos"), "_vx_tr": F.sum("_tr"), "_vx_pos": F.sum("_vm_pos"), "_vx_neg": F.sum("_vm_neg")}
    framed = staged.withColumns({name: term.over(fr) for name, term in terms.items()})
    ok = (F.col("_vx_n_tr") == n) & (F.col("_vx_n_vm") == n) & (F.col("_vx_tr") != 0)
    out = framed.withColumns({
        "vortex_pos": F.when(ok, F.col("_vx_pos") / F.col("_vx_tr")),
        "vortex_neg": F.when(ok, F.col("_vx_neg") / F.col("_vx_tr")),
    }).drop(*terms)
    return out.drop(*STAGED) if own else out


def awesome_oscillator(df: DataFrame, spec: Series = BARS, fast: int = 5, slow: int = 34) -> DataFrame:
    """Mean of the bar midpoint over ``fast`` rows minus its mean over ``slow`` rows."""
    staged, own = _staged(df, spec)
    mid = F.col("_mid")
    value = F.when(
        (F.count(mid).over(spec.frame(slow)) == slow) & (F.count(mid).over(spec.frame(fast)) == fast),
        F.avg(mid).over(spec.frame(fast)) - F.avg(mid).over(spec.frame(slow)),
    )
    out = staged.withColumn("awesome", value)
    return out.drop(*STAGED) if own else out


def choppiness(df: DataFrame, spec: Series = BARS, n: int = 14, name: str = "choppiness") -> DataFrame:
    """``100 * log10(sum TR / (max H - min L)) / log10(n)``; NULL on a zero range."""
    staged, own = _staged(df, spec)
    fr = spec.frame(n)
    rng = F.max("high").over(fr) - F.min("low").over(fr)
    ok = (F.count("_tr").over(fr) == n) & (F.count("high").over(fr) == n) \
        & (F.count("low").over(fr) == n) & (rng != 0)
    value = F.lit(100.0) * F.log10(F.sum("_tr").over(fr) / rng) / F.lit(math.log10(n))
    out = staged.withColumn(name, F.when(ok, value))
    return out.drop(*STAGED) if own else out


def sma(df: DataFrame, spec: Series = BARS, col: str = "close", n: int = 14,
        name: str | None = None) -> DataFrame:
    """Full-window mean (NULL before ``n`` rows) and partial-window mean (from one row)."""
    name = name or f"sma_{n}"
    x = F.col(col)
    return df.withColumns({
        name: full_frame(F.avg(x), x, spec, n),
        f"{name}_partial": F.avg(x).over(spec.frame(n)),
    })


def rolling_high_low(df: DataFrame, spec: Series = BARS, n: int = 14) -> DataFrame:
    """Highest high and lowest low of the last ``n`` rows, full and partial forms."""
    hi, lo = F.col("high"), F.col("low")
    fr = spec.frame(n)
    return df.withColumns({
        f"high_{n}": full_frame(F.max(hi), hi, spec, n),
        f"low_{n}": full_frame(F.min(lo), lo, spec, n),
        f"high_{n}_partial": F.max(hi).over(fr),
        f"low_{n}_partial": F.min(lo).over(fr),
    })


# ---------------------------------------------------------------------------
# Recurrence kernels: one series as float arrays (NaN = NULL) -> float arrays
#
# Each recurrence has a warm-up (seeds) followed by a steady part in which its
# state is updated by an affine map of the previous state.  ``*_steady``
# continues a series from a given state (a list of floats) and carry (exact
# values of the previous row, such as its close), and returns the outputs and
# the state after the last row.  ``*_full`` runs a whole series: the warm-up,
# then the same steady loop, so both paths do identical arithmetic.
# ---------------------------------------------------------------------------

def _mean(values) -> float:
    s = 0.0
    for v in values:
        s += v
    return s / len(values)


def _present(x) -> tuple[list[int], list[float]]:
    idx = [i for i, v in enumerate(x) if v == v]
    return idx, [float(x[i]) for i in idx]


def _nans(size: int, k: int = 1) -> list[np.ndarray]:
    return [np.full(size, NAN) for _ in range(k)]


def smooth(x: np.ndarray, seed: float, alpha: float) -> tuple[np.ndarray, float]:
    """``e += alpha * (x - e)`` from ``seed``; a missing value gives NaN and keeps the state."""
    levels = pd.Series(np.concatenate([[seed], x])).ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
    return np.where(np.isnan(x), NAN, levels[1:]), float(levels[-1])


def ema_steady(x, state, carry, n: int = 14):
    out, e = smooth(x, state[0], 2.0 / (n + 1))
    return (out,), [e]


def ema_full(x, n: int = 14):
    """EMA with ``a = 2/(n+1)`` seeded with the first present value.

    A missing value gives NULL for its row and leaves the state unchanged.
    """
    (out,) = _nans(len(x))
    idx, _ = _present(x)
    if not idx:
        return (out,), None
    f = idx[0]
    out[f] = float(x[f])
    (rest,), state = ema_steady(x[f + 1:], [float(x[f])], [], n)
    out[f + 1:] = rest
    return (out,), state


def macd_steady(x, state, carry, fast: int = 12, slow: int = 26, signal: int = 9):
    quick, e_fast = smooth(x, state[0], 2.0 / (fast + 1))
    slack, e_slow = smooth(x, state[1], 2.0 / (slow + 1))
    line = quick - slack
    sig_out, s = smooth(line, state[2], 2.0 / (signal + 1))
    return (line, sig_out, line - sig_out), [e_fast, e_slow, s]


def macd_full(x, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD line, signal and histogram with mean seeds.

    The slow EMA is seeded at position ``slow-1`` with the mean of the first
    ``slow`` values and the fast EMA at the same position with the mean of the
    ``fast`` values ending there; the signal EMA is seeded ``signal-1`` rows
    later with the mean of the line.  Positions count present values.
    """
    line, sig_out, hist = _nans(len(x), 3)
    idx, vals = _present(x)
    start = slow - 1 + signal - 1
    if len(vals) <= start:
        return (line, sig_out, hist), None
    af, aslow = 2.0 / (fast + 1), 2.0 / (slow + 1)
    e_slow = _mean(vals[0:slow])
    e_fast = _mean(vals[slow - fast:slow])
    m = [NAN] * (start + 1)
    m[slow - 1] = e_fast - e_slow
    for j in range(slow, start + 1):
        v = vals[j]
        e_fast = e_fast + af * (v - e_fast)
        e_slow = e_slow + aslow * (v - e_slow)
        m[j] = e_fast - e_slow
    s = _mean(m[slow - 1:start + 1])
    i = idx[start]
    line[i], sig_out[i], hist[i] = m[start], s, m[start] - s
    rest, state = macd_steady(x[i + 1:], [e_fast, e_slow, s], [], fast, slow, signal)
    for arr, part in zip((line, sig_out, hist), rest):
        arr[i + 1:] = part
    return (line, sig_out, hist), state


def _rsi_value(g: float, lo: float) -> float:
    return 0.0 if g + lo == 0 else 100.0 * g / (g + lo)


def rsi_steady(x, state, carry, n: int = 14):
    (out,) = _nans(len(x))
    present = ~np.isnan(x)
    change = np.diff(x[present], prepend=carry[0])
    gains, g = smooth(np.maximum(change, 0.0), state[0], 1.0 / n)
    losses, lo = smooth(np.maximum(-change, 0.0), state[1], 1.0 / n)
    total = gains + losses
    out[present] = np.divide(100.0 * gains, total, out=np.zeros(len(total)), where=total != 0)
    return (out,), [g, lo]


def rsi_full(x, n: int = 14):
    """Relative strength index with Wilder smoothing, seeded with mean gain and loss."""
    (out,) = _nans(len(x))
    idx, vals = _present(x)
    if len(vals) <= n:
        return (out,), None
    gains, losses = [], []
    for j in range(1, n + 1):
        d = vals[j] - vals[j - 1]
        gains.append(d if d > 0 else 0.0)
        losses.append(-d if d < 0 else 0.0)
    g, lo = _mean(gains), _mean(losses)
    i = idx[n]
    out[i] = _rsi_value(g, lo)
    (rest,), state = rsi_steady(x[i + 1:], [g, lo], [vals[n]], n)
    out[i + 1:] = rest
    return (out,), state


def force_steady(close, volume, state, carry, n: int = 13):
    out, e = smooth(np.diff(close, prepend=carry[0]) * volume, state[0], 2.0 / (n + 1))
    return (out,), [e]


def force_full(close, volume, n: int = 13):
    """EMA of (C[i] - C[i-1]) * V[i], starting at the first present product.

    A missing product leaves the EMA unchanged and gives NULL; values show once
    ``n`` products have been seen.
    """
    a = 2.0 / (n + 1)
    c, v = close.tolist(), volume.tolist()
    (out,) = _nans(len(c))
    e, seen = None, 0
    for i in range(1, len(c)):
        p = (c[i] - c[i - 1]) * v[i]
        if p != p:
            continue
        e = p if e is None else e + a * (p - e)
        seen += 1
        if seen >= n:
            out[i] = e
            (rest,), state = force_steady(close[i + 1:], volume[i + 1:], [e], [c[i]], n)
            out[i + 1:] = rest
            return (out,), state
    return (out,), None


def _true_range(h: float, lo: float, prev: float) -> float:
    return max(h - lo, abs(h - prev), abs(lo - prev))


def _atr_steady(high, low, close, state, carry, n: int, wilder: bool):
    """EMA (``atr += a*(TR - atr)``) or Wilder (``atr += (TR - atr)/n``) steps of true range."""
    previous = np.concatenate([[carry[0]], close[:-1]])[: len(close)]
    ranges = np.maximum(high - low, np.maximum(np.abs(high - previous), np.abs(low - previous)))
    out, atr = smooth(ranges, state[0], 1.0 / n if wilder else 2.0 / (n + 1))
    return (out,), [atr]


def atr_ema_steady(high, low, close, state, carry, n: int = 14, fill: float | None = None):
    return _atr_steady(high, low, close, state, carry, n, wilder=False)


def atr_wilder_steady(high, low, close, state, carry, n: int = 14, zero_warmup: bool = False):
    return _atr_steady(high, low, close, state, carry, n, wilder=True)


def _true_ranges(high, low, close) -> list[float]:
    h, lo, c = high.tolist(), low.tolist(), close.tolist()
    return [NAN] + [_true_range(h[i], lo[i], c[i - 1]) for i in range(1, len(h))]


def _continue(out, high, low, close, i, atr, steady, **params):
    """Fill rows after ``i`` with the steady loop, starting from ``atr`` at row ``i``."""
    (rest,), state = steady(high[i + 1:], low[i + 1:], close[i + 1:], [atr], [float(close[i])], **params)
    out[i + 1:] = rest
    return (out,), state


def atr_ema_full(high, low, close, n: int = 14, fill: float | None = None):
    """Average true range as an EMA (``a = 2/(n+1)``) of true range.

    Without ``fill`` the value is NULL before position ``n``, seeded with
    ``TR[n]`` there.  With ``fill`` the EMA input is ``fill`` up to ``n-2``,
    ``((n-1)*fill + TR[n-1])/n`` at ``n-1`` and TR afterwards, from position 0.
    """
    if n < 2:
        raise ValueError("average true range needs n >= 2")
    a = 2.0 / (n + 1)
    size = len(close)
    (out,) = _nans(size)
    if fill is None:
        if size <= n:
            return (out,), None
        e = _true_ranges(high[n - 1:n + 1], low[n - 1:n + 1], close[n - 1:n + 1])[1]
        out[n] = e
        return _continue(out, high, low, close, n, e, atr_ema_steady, n=n)
    tr = _true_ranges(high[:n], low[:n], close[:n])
    e = None
    for i in range(min(size, n)):
        xi = fill if i <= n - 2 else ((n - 1) * fill + tr[i]) / n
        e = xi if e is None else e + a * (xi - e)
        out[i] = e
    if size < n:
        return (out,), None
    return _continue(out, high, low, close, n - 1, e, atr_ema_steady, n=n)


def atr_wilder_full(high, low, close, n: int = 14, zero_warmup: bool = False):
    """Wilder average true range, ``atr += (TR - atr) / n``.

    With ``zero_warmup`` the first TR is ``H - L``, rows before ``n-1`` hold 0
    and the seed at ``n-1`` is the mean of TR[0..n-1].  Otherwise rows before
    ``n`` are NULL and the seed at ``n`` is the mean of TR[1..n].
    """
    size = len(close)
    if zero_warmup:
        out = np.zeros(size)
        if size < n:
            return (out,), None
        tr = _true_ranges(high[:n], low[:n], close[:n])
        tr[0] = float(high[0]) - float(low[0])
        atr = _mean(tr[0:n])
        out[n - 1] = atr
        return _continue(out, high, low, close, n - 1, atr, atr_wilder_steady, n=n)
    (out,) = _nans(size)
    if size <= n:
        return (out,), None
    atr = _mean(_true_ranges(high[:n + 1], low[:n + 1], close[:n + 1])[1:n + 1])
    out[n] = atr
    return _continue(out, high, low, close, n, atr, atr_wilder_steady, n=n)


def previous_full(x):
    """The value of the row before."""
    return (np.concatenate([[NAN], x])[:-1],), None


def present_rows(x, carry):
    """Rows that an unfinished warm-up has to remember: those with a value."""
    return (x[~np.isnan(x)],)


def all_rows(high, low, close, carry):
    return high, low, close


def product_rows(close, volume, carry):
    """Rows with a product, each after a row that only brings the close before it."""
    before = np.concatenate([[carry[0]], close])[:-1]
    known = ~np.isnan((close - before) * volume)
    gap = np.full(known.sum(), NAN)
    return np.column_stack([before[known], close[known]]).ravel(), np.column_stack([gap, volume[known]]).ravel()


@dataclass(frozen=True)
class Kernel:
    """A recurrence: whole-series run, steady continuation, state size and carried inputs.

    ``carry`` lists, per carried value, the input index and whether it is the
    input's last value (``"last"``) or its last present value (``"present"``)
    in the preceding rows. ``used`` reduces rows to those that the warm-up needs: ``full``
    reaches the same state over them.
    """

    full: object
    steady: object
    state_size: int
    carry: tuple = ()
    used: object = present_rows

    def __call__(self, *arrays, **params):
        return self.full(*arrays, **params)[0]


KERNELS = {
    "ema": Kernel(ema_full, ema_steady, 1),
    "macd": Kernel(macd_full, macd_steady, 3),
    "rsi": Kernel(rsi_full, rsi_steady, 2, ((0, "present"),)),
    "force": Kernel(force_full, force_steady, 1, ((0, "last"),), product_rows),
    "atr_ema": Kernel(atr_ema_full, atr_ema_steady, 1, ((2, "last"),), all_rows),
    "atr_wilder": Kernel(atr_wilder_full, atr_wilder_steady, 1, ((2, "last"),), all_rows),
    "previous": Kernel(previous_full, None, 0),
}


def ema_kernel(x, n: int = 14):
    return KERNELS["ema"](x, n=n)


def macd_kernel(x, fast: int = 12, slow: int = 26, signal: int = 9):
    return KERNELS["macd"](x, fast=fast, slow=slow, signal=signal)


def rsi_kernel(x, n: int = 14):
    return KERNELS["rsi"](x, n=n)


def force_kernel(close, volume, n: int = 13):
    return KERNELS["force"](close, volume, n=n)


def atr_ema_kernel(high, low, close, n: int = 14, fill: float | None = None):
    return KERNELS["atr_ema"](high, low, close, n=n, fill=fill)


def atr_wilder_kernel(high, low, close, n: int = 14, zero_warmup: bool = False):
    return KERNELS["atr_wilder"](high, low, close, n=n, zero_warmup=zero_warmup)


@dataclass(frozen=True)
class Recurrence:
    """One recursive indicator: kernel name, input columns, output columns, parameters."""

    kernel: str
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    params: dict = field(default_factory=dict)


def scan(df: DataFrame, recurrences: list[Recurrence], spec: Series = BARS,
         max_rows: int | None = None) -> DataFrame:
    """Add every recurrence's outputs in one ordered pass per series.

    All input columns pass through unchanged.  Placed after window operators on
    the same keys, the pass reuses their shuffle and sort.  A whole series is
    one task here; with ``max_rows`` set, series are cut into segments of at
    most that many rows (see :mod:`seriesworks.operators.segmented`).
    """
    if max_rows:
        from seriesworks.operators.segmented import segmented_scan

        return segmented_scan(df, recurrences, spec, max_rows)
    outputs = [T.StructField(o, T.DoubleType(), True) for r in recurrences for o in r.outputs]
    schema = T.StructType(list(df.schema.fields) + outputs)
    order_by = spec.order_by
    kernels = {r.kernel: KERNELS[r.kernel] for r in recurrences}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by, kind="mergesort").reset_index(drop=True)
        for r in recurrences:
            arrays = [pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in r.inputs]
            results = kernels[r.kernel](*arrays, **r.params)
            for name, values in zip(r.outputs, results):
                pdf[name] = values
        return pdf

    return df.groupBy(*spec.keys).applyInPandas(run, schema=schema)


# Recurrences of the indicator table and the standalone indicators.
MACD = Recurrence("macd", ("close",), ("macd", "macd_signal", "macd_hist"),
                  {"fast": 12, "slow": 26, "signal": 9})
# Takes an output of MACD, so it must follow it in a scan.
PREVIOUS_HIST = Recurrence("previous", ("macd_hist",), ("previous_hist",))
RSI = Recurrence("rsi", ("close",), ("rsi",), {"n": 14})
FORCE = Recurrence("force", ("close", "volume"), ("force",), {"n": 13})
EMA_14 = Recurrence("ema", ("close",), ("ema_14",), {"n": 14})
ATR_EMA = Recurrence("atr_ema", ("high", "low", "close"), ("atr_ema",), {"n": 14})
ATR_EMA_FILLED = Recurrence("atr_ema", ("high", "low", "close"), ("atr_ema_filled",),
                            {"n": 14, "fill": 0.0})
ATR_WILDER_ZERO = Recurrence("atr_wilder", ("high", "low", "close"), ("atr_wilder_zero",),
                             {"n": 14, "zero_warmup": True})
ATR_WILDER = Recurrence("atr_wilder", ("high", "low", "close"), ("atr_wilder",), {"n": 14})

INDICATOR_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "volume",
    "bb_2_upper", "bb_2_mid", "bb_2_lower", "macd", "macd_signal", "macd_hist", "rsi",
    "vortex_pos", "vortex_neg", "awesome", "force", "choppiness",
]


def _indicator_frames(df: DataFrame, spec: Series) -> DataFrame:
    base = stage_terms(df, spec)
    framed = choppiness(awesome_oscillator(vortex(bollinger_bands(base, spec), spec), spec), spec)
    return framed.drop(*STAGED)


# Rows an indicator-table frame reaches back: 33 for the 34-row awesome mean.
INDICATOR_LOOKBACK = 34


def indicator_table(bars: DataFrame, spec: Series = BARS, max_rows: int | None = None) -> DataFrame:
    """Every bar with Bollinger, MACD, RSI, vortex, awesome, force and choppiness columns.

    All frames share one window partitioning; the recurrences follow in one
    ordered pass on the same partitioning, so the bars are shuffled once.
    With ``max_rows``, frames and recurrences both run per segment of at most
    that many rows, so no task holds a whole long series.
    """
    base = bars.select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    if max_rows:
        from seriesworks.operators.segmented import segmented_frames

        framed = segmented_frames(base, spec, max_rows, INDICATOR_LOOKBACK, _indicator_frames, keep_segments=True)
    else:
        framed = _indicator_frames(base, spec)
    scanned = scan(framed, [MACD, RSI, FORCE], spec, max_rows)
    return scanned.select(*INDICATOR_COLUMNS)
