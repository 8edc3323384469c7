"""Min-max scaling whose fitted bounds can be saved and replayed on new data.

Fitting is one aggregate; applying is one projection against a one-row bounds
table (global) or a join on the group keys (per group).  A constant column
(``hi = lo``) scales to NULL rather than failing under ANSI mode.  Replayed
values are not clipped and may leave [0, 1].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minmax_expr(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; NULL when x is NULL, a bound is NULL, or hi = lo."""
    return F.when(hi != lo, (x - lo) / (hi - lo))


def fit_minmax(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bounds table ``(column, min, max)`` over the non-NULL values of each column."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {rows}) as (column, min, max)")


def apply_minmax(df: DataFrame, bounds: DataFrame, cols: list[str], suffix: str = "_scaled") -> DataFrame:
    """Add ``{c}{suffix}`` for each column using a bounds table from :func:`fit_minmax`.

    The bounds table holds one row per column, so it is read once and its
    values enter the plan as literals: applying is a plain projection, with no
    join and no exchange, and the values are replayed exactly.
    """
    rows = bounds.where(F.col("column").isin(cols)).select("column", "min", "max").collect()
    found = {r["column"]: (r["min"], r["max"]) for r in rows}

    def lit(v):
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    scaled = {}
    for c in cols:
        lo, hi = found.get(c, (None, None))
        scaled[f"{c}{suffix}"] = minmax_expr(F.col(c).cast("double"), lit(lo), lit(hi))
    return df.withColumns(scaled)


def fit_minmax_by_group(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per-group bounds ``{c}_min``, ``{c}_max``; NULL when a group has no value.

    Partial aggregation combines rows map-side, so a hot group costs no more
    shuffle than a small one.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]
    return df.groupBy(*keys).agg(*aggs)


def apply_minmax_by_group(df: DataFrame, bounds: DataFrame, keys: list[str], cols: list[str],
                          suffix: str = "_scaled") -> DataFrame:
    """Scale with per-group bounds; a group without bounds scales to NULL.

    The bounds table is joined on the keys.  Adaptive execution broadcasts it
    when its measured size is small and splits skewed key partitions otherwise.
    """
    names = [f"{c}_{b}" for c in cols for b in ("min", "max")]
    b = bounds.select(*keys, *[F.col(n).alias(f"__{n}") for n in names])
    joined = df.join(b, on=keys, how="left")
    scaled = {
        f"{c}{suffix}": minmax_expr(F.col(c).cast("double"), F.col(f"__{c}_min"), F.col(f"__{c}_max"))
        for c in cols
    }
    return joined.withColumns(scaled).drop(*[f"__{n}" for n in names])


def minmax_scale_by_group(df: DataFrame, keys: list[str], col: str, result: str) -> DataFrame:
    """Scale ``col`` within each group using that group's own bounds.

    Uses an unordered window, which shares its shuffle with any later ordered
    window on the same keys.
    """
    w = Window.partitionBy(*keys)
    x = F.col(col).cast("double")
    return df.withColumn(result, minmax_expr(x, F.min(x).over(w), F.max(x).over(w)))


def minmax_scale(df: DataFrame, col: str, result: str | None = None, lo: float | None = None,
                 hi: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Scale one column; each bound is used as supplied or fitted when not given.

    Returns the scaled table and the bounds table ``(column, min, max)`` that
    was applied, so it can be saved and replayed with :func:`apply_minmax`.
    """
    result = result or f"{col}_scaled"
    fitted = fit_minmax(df, [col])
    bounds = fitted.select(
        "column",
        (F.lit(float(lo)) if lo is not None else F.col("min")).alias("min"),
        (F.lit(float(hi)) if hi is not None else F.col("max")).alias("max"),
    )
    scaled = apply_minmax(df, bounds, [col], suffix="__scaled").withColumnRenamed(f"{col}__scaled", result)
    return scaled, bounds
