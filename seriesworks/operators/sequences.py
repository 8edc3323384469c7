"""Sliding and supervised sequence windows over ordered series.

A window of ``w`` steps is built at its last row from ``collect_list`` over the
frame ``rowsBetween(1 - w, 0)``, so windows come out where their rows already
are: no self-join and no extra shuffle beyond the series partitioning.  Each
step is wrapped in a struct, because ``collect_list`` drops bare NULLs; a NULL
feature therefore stays in place.  A series shorter than ``w`` yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.operators.series import Series


def with_steps(df: DataFrame, spec: Series, width: int, step: Column, name: str = "_steps",
               max_rows: int | None = None) -> DataFrame:
    """Keep rows that end a full window of ``width`` rows; add the steps as an array.

    With ``max_rows``, long series are windowed one segment at a time, each
    segment carrying the previous segment's last ``width - 1`` rows.
    """
    def build(d: DataFrame, s: Series) -> DataFrame:
        return d.withColumn(name, F.collect_list(step).over(s.frame(width)))

    if max_rows:
        from seriesworks.operators.segmented import segmented_frames

        built = segmented_frames(df, spec, max_rows, width - 1, build)
    else:
        built = build(df, spec)
    return built.where(F.size(F.col(name)) == F.lit(width))


def sliding_windows(df: DataFrame, spec: Series, value: str, width: int,
                    out_col: str = "values", max_rows: int | None = None) -> DataFrame:
    """All ``N - w + 1`` windows of ``width`` consecutive values per series, stride 1.

    Returns the keys, ``start_{order}`` and ``end_{order}`` and the values in order.
    """
    order = spec.order_by
    step = F.struct(F.col(order).alias("k"), F.col(value).alias("v"))
    rows = with_steps(df, spec, width, step, max_rows=max_rows)
    return rows.select(
        *spec.keys,
        F.col("_steps")[0]["k"].alias(f"start_{order}"),
        F.col(order).alias(f"end_{order}"),
        F.transform("_steps", lambda s: s["v"]).alias(out_col),
    )


def feature_array(cols: list[str]) -> Column:
    """Features of one step in the stated order, as doubles (target last by convention)."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def supervised_windows(
    df: DataFrame,
    spec: Series,
    features: list[str],
    target: str,
    in_len: int,
    out_len: int = 1,
    supplements: list[str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Windows of ``in_len + out_len`` steps: inputs ``x``, targets ``y``.

    ``x`` holds the feature vectors of the first ``in_len`` steps; ``y`` the
    target of the last ``out_len`` steps; ``supplements`` carries other columns
    of the output steps (for example dates) as an array of structs.
    """
    width = in_len + out_len
    parts = {"f": feature_array(features), "t": F.col(target).cast("double"),
             "k": F.col(spec.order_by)}
    if supplements:
        parts["s"] = F.struct(*[F.col(c) for c in supplements])
    step = F.struct(*[v.alias(k) for k, v in parts.items()])
    rows = with_steps(df, spec, width, step, max_rows=max_rows)
    out = [
        F.col("_steps")[0]["k"].alias(f"start_{spec.order_by}"),
        F.col(spec.order_by).alias(f"end_{spec.order_by}"),
        F.transform(F.slice("_steps", 1, in_len), lambda s: s["f"]).alias("x"),
        F.transform(F.slice("_steps", in_len + 1, out_len), lambda s: s["t"]).alias("y"),
    ]
    if supplements:
        out.append(F.transform(F.slice("_steps", in_len + 1, out_len), lambda s: s["s"]).alias("supplements"))
    return rows.select(*spec.keys, *out)


def masked_windows(
    df: DataFrame,
    spec: Series,
    features: list[str],
    width: int,
    replace_with: list[str] | None = None,
    replace_count: int = 0,
    mask_value: float | None = None,
    mask_count: int = 1,
    mask_features: list[int] | None = None,
    hidden_feature: int | None = None,
    supplements: list[str] | None = None,
    supplement_count: int = 1,
    where_last: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Windows of ``width`` steps with the tail replaced, then masked.

    * ``replace_with`` names, per feature, the column of a second table already
      joined on the row (for example a forecast); the last ``replace_count``
      steps take those values in place of the originals.
    * Then the last ``mask_count`` steps have the features at positions
      ``mask_features`` (all by default) overwritten by ``mask_value``;
      ``None`` turns masking off.
    * ``hidden`` holds the original (unreplaced, unmasked) value of feature
      ``hidden_feature`` (all features when NULL is given) for those steps.
    * ``supplements`` carries other columns of the last ``supplement_count``
      steps, such as dates.
    * ``where_last`` names a boolean column of the last row; windows whose last
      row has it false are left out (the series still counts every row).

    Requires ``0 <= replace_count, mask_count <= width``.
    """
    if not (0 <= replace_count <= width and 0 <= mask_count <= width):
        raise ValueError("replace and mask counts must lie in 0..width")
    nf = len(features)
    parts = [feature_array(features).alias("f"), F.col(spec.order_by).alias("k")]
    if replace_with:
        if len(replace_with) != nf:
            raise ValueError("replace_with needs one column per feature")
        parts.append(feature_array(replace_with).alias("r"))
    if supplements:
        parts.append(F.struct(*[F.col(c) for c in supplements]).alias("s"))
    rows = with_steps(df, spec, width, F.struct(*parts), max_rows=max_rows)
    if where_last:
        rows = rows.where(F.col(where_last))

    first_replaced = width - replace_count
    first_masked = width - mask_count
    masked = set(range(nf)) if mask_features is None else set(mask_features)

    def build_step(s, i):
        vec = s["f"]
        if replace_with and replace_count:
            vec = F.when(i >= F.lit(first_replaced), s["r"]).otherwise(vec)
        if mask_value is not None and mask_count:
            masked_vec = F.transform(
                vec,
                lambda v, j: F.when(j.isin(list(masked)), F.lit(float(mask_value))).otherwise(v),
            )
            vec = F.when(i >= F.lit(first_masked), masked_vec).otherwise(vec)
        return vec

    out = [
        *spec.keys,
        F.col("_steps")[0]["k"].alias(f"start_{spec.order_by}"),
        F.col(spec.order_by).alias(f"end_{spec.order_by}"),
        F.transform("_steps", build_step).alias("x"),
    ]
    if mask_count:
        tail = F.slice("_steps", first_masked + 1, mask_count)
        if hidden_feature is None:
            out.append(F.transform(tail, lambda s: s["f"]).alias("hidden"))
        else:
            out.append(F.transform(tail, lambda s: s["f"][hidden_feature]).alias("hidden"))
    if supplements:
        tail = F.slice("_steps", width - supplement_count + 1, supplement_count)
        out.append(F.transform(tail, lambda s: s["s"]).alias("supplements"))
    return rows.select(*out)


def assemble_features(df: DataFrame, features: list[str], target: str | None = None,
                      out_col: str = "features") -> DataFrame:
    """One ``array<double>`` of the features in the stated order, the target last.

    Columns not named are left out of the array; the target is moved to the
    end even when it is also listed among the features.
    """
    cols = [c for c in features if c != target] + ([target] if target else [])
    return df.withColumn(out_col, feature_array(cols))
