"""Ordered recurrences over series too long for one task.

The ordinary scan sorts a whole series inside one ``applyInPandas`` group.
When one series may hold a large share of all rows, this module cuts every
series into segments of at most ``max_rows`` rows and never gathers more than
one segment's rows in a task:

1. **Positions.** Each row's 0-based position in its series comes from counts
   per (series, month) bucket, running offsets over that small table, and a
   ``row_number`` inside each bucket - no window over a whole series.  Positions
   are kept in the shared folder, as every later step starts from them.
2. **Warm-ups.** Every recurrence starts from seeds over its first few present
   values. Each segment reports its first such rows. Chained per series,
   they tell where each warm-up ends, and what a segment before that end has to know
   of the rows before it.
3. **Transfer maps.** After its warm-up every recurrence updates its state by
   an affine map.  Segments measure theirs, ``state_out = M @ state_in + b``, in
   parallel by running the steady loop from scaled basis states.
4. **Chaining.** Per series, on a table of one row per segment, the maps are
   applied in order to get each segment's entering state.
5. **Replay.** Every segment runs again from what it enters with.

Segments are many and short, so tasks get them as Arrow tables, with only the columns that a
step reads; turning every column of every segment into pandas would take most of the time.
Only the replay needs whole rows.  Steps 2 and 3 share one shuffle of the input columns, and what
a segment learns of the others reaches it as a few rows beside its own, not as columns of each row.

Any segment length gives the result of one pass over the series. Entering
states come from chained maps, so values after the first segments may differ in
the last few bits (about 1e-15 relative).
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesworks.operators.indicators import KERNELS, Recurrence, product_rows
from seriesworks.operators.series import Series
from seriesworks.session import cut_lineage

# More than any warm-up here uses; it bounds what a segment reports of its rows.
WARM_UP_ROWS = 100

# What steps tell each other about a recurrence in a segment. ``_carry`` holds the values that it reads from
# the rows before; ``_history`` the rows that an unfinished warm-up remembers, NULL once it is over.
_FIELDS = {
    "_seg": (pa.int64(), T.LongType()), "_rec": (pa.int32(), T.IntegerType()),
    **dict.fromkeys(["_carry", "_history", "_values"], (pa.list_(pa.float64()), T.ArrayType(T.DoubleType()))),
}


def series_positions(df: DataFrame, spec: Series, bucket: Column | None = None, out_col: str = "_pos") -> DataFrame:
    """Add the exact 0-based position of each row within its series.

    ``bucket`` groups consecutive order values (by default the month of a date
    or time order column); a series is counted per bucket, so no task sees a
    whole series.
    """
    keys = list(spec.keys)
    b = bucket if bucket is not None else F.date_trunc("month", F.col(spec.order_by))
    # One struct, in which NULL keys are equal, lets the row numbers and the join share a shuffle and a sort.
    staged = df.withColumn("_bucket", F.struct(*keys, b.alias("_start")))
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[f"_bucket.{k}" for k in keys]).orderBy("_bucket._start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = staged.withColumn("_row", F.row_number().over(Window.partitionBy("_bucket").orderBy(spec.order_by)))
    position = (F.col("_offset") + F.col("_row") - 1).cast("long")
    return numbered.join(offsets, "_bucket").withColumn(out_col, position).drop("_bucket", "_offset", "_row")


def _segment(place: Column, max_rows: int) -> Column:
    return F.floor(place / F.lit(max_rows)).cast("long")


def _floats(values) -> list[float]:
    return [float("nan") if v is None else float(v) for v in values]


def _told(spec: Series, df: DataFrame, *names: str) -> T.StructType:
    return T.StructType([*[df.schema[k] for k in spec.keys], *[T.StructField(n, _FIELDS[n][1]) for n in names]])


def _by_recurrence(table: pa.Table, *names: str):
    """Per recurrence, its rows (number, segment, ``names``) in segment order."""
    rows = zip(*[table[n].to_pylist() for n in ("_rec", "_seg", *names)])
    return itertools.groupby(sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0])


def _carries(df: DataFrame, recurrences: list[Recurrence], spec: Series) -> tuple[DataFrame, dict[int, list[str]]]:
    """One row per segment with the values that each recurrence reads from rows before it, however far back."""
    keys, columns, ends, shifted = list(spec.keys), {}, [], []
    before = Window.partitionBy(*keys).orderBy("_seg")
    for ri, r in enumerate(recurrences):
        columns[ri] = []
        for ci, (place, mode) in enumerate(KERNELS[r.kernel].carry):
            name, value = f"_c{ri}_{ci}", F.col(r.inputs[place])
            order = F.col("_pos") if mode == "last" else F.when(value.isNotNull(), F.col("_pos"))
            ends.append(F.max_by(value, order).cast("double").alias(name))
            passed = F.lag(name).over(before) if mode == "last" else F.last(name, True).over(before.rowsBetween(Window.unboundedPreceding, -1))
            shifted.append(passed.alias(name))
            columns[ri].append(name)
    segments = df.groupBy(*keys, "_seg")
    return (segments.agg(*ends) if ends else segments.agg(F.count("*"))).select(*keys, "_seg", *shifted), columns


def segmented_scan(df: DataFrame, recurrences: list[Recurrence], spec: Series, max_rows: int) -> DataFrame:
    """Add every recurrence's outputs with at most ``max_rows`` rows of a series per task.

    Segments that :func:`segmented_frames` has kept are used as they are.
    """
    if max_rows < 1:
        raise ValueError("a segment needs a row")
    keys = list(spec.keys)
    kernels = [KERNELS[r.kernel] for r in recurrences]
    if "_seg" not in df.columns:
        df = cut_lineage(series_positions(df, spec)).withColumn("_seg", _segment(F.col("_pos"), max_rows))
    # NaN is a missing value, as in a scan of whole series.
    doubles = {f.name: F.nanvl(f.name, F.lit(None).cast("double")) for f in df.schema.fields if f.dataType == T.DoubleType()}
    staged = df.withColumns(doubles)
    narrow = staged.select(*dict.fromkeys([*keys, "_seg", "_pos", *[c for r in recurrences for c in r.inputs]]))
    carries, carry_cols = _carries(narrow, recurrences, spec)

    def read(table, ri):
        """Inputs of a recurrence in a segment."""
        return [table[c].cast(pa.float64(), safe=False).to_numpy() for c in recurrences[ri].inputs]

    def rows_of(table, names, rows):
        same = pa.array([0] * len(rows), pa.int64())
        own = {n: pa.array([row[i] for row in rows], _FIELDS[n][0]) for i, n in enumerate(names)}
        return pa.table({k: table[k].take(same) for k in keys} | own)

    def warmed(ri, arrays, history, carry):
        """Outputs and end state of a segment that starts within the warm-up, after its remembered rows."""
        kern, r = kernels[ri], recurrences[ri]
        past = list(np.reshape(history, (len(arrays), -1)))
        if kern.used is product_rows:
            past = [np.append(past[0], carry[0]), np.append(past[1], np.nan)]
        results, state = kern.full(*[np.concatenate(pair) for pair in zip(past, arrays)], **r.params)
        return [values[len(past[0]):] for values in results], state

    first_names = ["_seg", "_rec", "_carry", "_values"]
    entering_names = ["_seg", "_rec", "_carry", "_history"]
    names = [*entering_names, "_values"]

    def first_rows(table: pa.Table, before: pa.Table) -> pa.Table:
        table, rows = table.sort_by("_pos"), []
        for ri, kern in enumerate(kernels):
            carry = _floats(before[c][0].as_py() for c in carry_cols[ri])
            used = np.concatenate([a[:WARM_UP_ROWS] for a in kern.used(*read(table, ri), carry)])
            rows.append((table["_seg"][0].as_py(), ri, carry, used))
        return rows_of(table, first_names, rows)

    def warm_ups(table: pa.Table) -> pa.Table:
        """What each segment remembers of the rows before it."""
        rows = []
        for ri, own in _by_recurrence(table, "_carry", "_values"):
            width, over = len(recurrences[ri].inputs), False
            history = np.zeros((width, 0))
            for _, seg, carry, used in own:
                rows.append((seg, ri, carry, None if over else history.ravel()))
                if not over:
                    history = np.hstack([history, np.reshape(used, (width, -1))])
                    over = kernels[ri].full(*history, **recurrences[ri].params)[1] is not None
        return rows_of(table, entering_names, rows)

    def transfer(table: pa.Table, known: pa.Table) -> pa.Table:
        """The state after a segment that starts within the warm-up, or else the segment's map."""
        table, rows = table.sort_by("_pos"), []
        for seg, ri, carry, history in zip(*[known[c].to_pylist() for c in entering_names]):
            arrays, carry = read(table, ri), _floats(carry)
            if history is not None:
                _, state = warmed(ri, arrays, history, carry)
                rows.append((seg, ri, carry, history, state))
                continue
            kern, params = kernels[ri], recurrences[ri].params
            _, b = kern.steady(*arrays, [0.0] * kern.state_size, carry, **params)
            slopes = np.zeros((kern.state_size, kern.state_size))
            for k in range(kern.state_size):
                basis = np.zeros(kern.state_size)
                basis[k] = max(1.0, abs(b[k]))
                _, y = kern.steady(*arrays, basis.tolist(), carry, **params)
                slopes[:, k] = (np.array(y) - b) / basis[k]
            rows.append((seg, ri, carry, None, [*b, *slopes.ravel()]))
        return rows_of(table, names, rows)

    def chain(table: pa.Table) -> pa.Table:
        """The state in which each segment after the warm-up starts."""
        rows = []
        for ri, own in _by_recurrence(table, "_carry", "_history", "_values"):
            d, state = kernels[ri].state_size, None
            for _, seg, carry, history, v in own:
                if history is not None:
                    rows.append((seg, ri, carry, history, None))
                    state = None if v is None else np.array(v)
                else:
                    rows.append((seg, ri, carry, None, state))
                    state = np.reshape(v[d:], (d, d)) @ state + v[:d]
        return rows_of(table, names, rows)

    segments = narrow.groupBy(*keys, "_seg")
    firsts = segments.cogroup(carries.groupBy(*keys, "_seg")).applyInArrow(first_rows, _told(spec, df, *first_names))
    entering = firsts.groupBy(*keys).applyInArrow(warm_ups, _told(spec, df, *entering_names))
    maps = segments.cogroup(entering.groupBy(*keys, "_seg")).applyInArrow(transfer, _told(spec, df, *names))
    states = maps.groupBy(*keys).applyInArrow(chain, _told(spec, df, *names))

    outputs = [T.StructField(o, T.DoubleType(), True) for r in recurrences for o in r.outputs]
    result_schema = T.StructType([f for f in df.schema.fields if f.name not in ("_pos", "_seg")] + outputs)

    def replay(table: pa.Table, known: pa.Table) -> pa.Table:
        table = table.sort_by("_pos")
        for _, ri, carry, history, state in zip(*[known[c].to_pylist() for c in names]):
            arrays, carry = read(table, ri), _floats(carry)
            if history is not None:
                results, _ = warmed(ri, arrays, history, carry)
            else:
                results, _ = kernels[ri].steady(*arrays, state, carry, **recurrences[ri].params)
            for name, column in zip(recurrences[ri].outputs, results):
                table = table.append_column(name, pa.array(column, from_pandas=True))
        return table.select(result_schema.names)

    return staged.groupBy(*keys, "_seg").cogroup(states.groupBy(*keys, "_seg")).applyInArrow(replay, result_schema)


def segmented_frames(df: DataFrame, spec: Series, max_rows: int, lookback: int, build, keep_segments: bool = False) -> DataFrame:
    """Apply frame operators to long series one segment at a time, exactly.

    ``build(df, spec)`` adds window columns using ``spec.window()`` and
    ``spec.frame(n)``; it receives a spec whose keys include the segment.  Each
    segment also gets copies of the ``lookback`` rows before it, so every frame
    reaching back at most that far (lags included) sees the same rows as over
    the whole series; the copies are dropped afterwards.

    ``keep_segments`` leaves each row its position and segment and stores the positions, for
    a :func:`segmented_scan` that follows on the same segments without moving the rows again.
    """
    placed = series_positions(df, spec)
    if keep_segments:
        placed = cut_lineage(placed)
    own = _segment(F.col("_pos"), max_rows)
    reach = F.explode(F.sequence(own, _segment(F.col("_pos") + lookback, max_rows)))
    built = build(placed.withColumn("_seg", reach), Series(tuple(spec.keys) + ("_seg",), spec.order_by)).where(F.col("_seg") == own)
    return built if keep_segments else built.drop("_pos", "_seg")
