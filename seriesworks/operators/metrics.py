"""Evaluation of predictions: tolerance accuracy, squared error and classifier metrics.

Group-level and overall results come from one aggregate with grouping sets,
so the flagged rows are read once.  Every count treats a NULL flag as wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.functions import vectors as V


def tolerance_flags(df: DataFrame, truth: str, pred: str, rate: float, round_bounds: bool = False,
                    symmetric: bool = False) -> DataFrame:
    """Add ``range_min_of_{truth}``, ``range_max_of_{truth}`` and ``is_correct``.

    The band is ``t - t*r`` to ``t + t*r`` (both ends included), so a negative
    truth inverts it and no prediction is correct; ``symmetric`` uses
    ``abs(t)*r`` instead.  ``round_bounds`` rounds the ends, not the
    prediction, to whole numbers, half away from zero.
    """
    t, p, r = F.col(truth).cast("double"), F.col(pred).cast("double"), F.lit(float(rate))
    width = F.abs(t) * r if symmetric else t * r
    lo, hi = t - width, t + width
    if round_bounds:
        lo, hi = F.round(lo, 0), F.round(hi, 0)
    lo_name, hi_name = f"range_min_of_{truth}", f"range_max_of_{truth}"
    return df.withColumns({lo_name: lo, hi_name: hi}).withColumn(
        "is_correct", (p >= F.col(lo_name)) & (p <= F.col(hi_name))
    )


def accuracy_columns(flag: str = "is_correct") -> list[Column]:
    n_rows = F.count(F.lit(1))
    n_correct = F.count_if(F.col(flag))
    return [n_rows.alias("n_rows"), n_correct.alias("n_correct"),
            (n_correct / n_rows).alias("accuracy")]


def accuracy_by_sets(flagged: DataFrame, sets: list[list[str]], flag: str = "is_correct") -> DataFrame:
    """Share of true flags per grouping set; columns absent from a set are NULL.

    ``sets`` lists the grouping sets, for example ``[["model", "target"], []]``
    for per-group rows plus one overall row.
    """
    cols = []
    for s in sets:
        for c in s:
            if c not in cols:
                cols.append(c)
    grouped = flagged.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in cols])
    return grouped.agg(*accuracy_columns(flag))


def mean_squared_error(df: DataFrame, keys: list[str], truth: str = "truth", pred: str = "pred",
                       carry: list[str] | None = None) -> DataFrame:
    """Per group: rows with both values present and the mean of their squared error."""
    both = F.col(truth).isNotNull() & F.col(pred).isNotNull()
    sq = F.when(both, (F.col(pred) - F.col(truth)) * (F.col(pred) - F.col(truth)))
    aggs = [F.first(c, ignorenulls=True).alias(c) for c in (carry or [])]
    aggs += [F.count_if(both).alias("n_used"), F.avg(sq).alias("mse")]
    return df.groupBy(*keys).agg(*aggs)


def with_predictions(df: DataFrame, logits: str = "logits", label: str = "label") -> DataFrame:
    """Add ``pred_label`` (argmax) and ``loss`` (cross-entropy against ``label``)."""
    return df.withColumns({
        "pred_label": V.argmax(F.col(logits)),
        "loss": V.cross_entropy(F.col(logits), F.col(label)),
    })


def classifier_summary(df: DataFrame, keys: list[str], batch: str | None = None,
                       logits: str = "logits", label: str = "label") -> DataFrame:
    """Per group: kept and skipped rows, accuracy, mean loss and mean of batch means.

    Rows with NULL logits or NULL label are skipped.  The mean of batch means
    weighs each batch equally, so a short last batch counts as much as a full
    one; it needs a first aggregate per batch and a second per group.
    """
    kept = F.col(logits).isNotNull() & F.col(label).isNotNull()
    scored = with_predictions(df, logits, label).withColumn("_kept", kept)
    lvl1_keys = keys + ([batch] if batch else [])
    lvl1 = scored.groupBy(*lvl1_keys).agg(
        F.count_if(F.col("_kept")).alias("n_rows"),
        F.count_if(~F.col("_kept")).alias("n_skipped"),
        F.count_if(F.col("_kept") & (F.col("pred_label") == F.col(label))).alias("n_correct"),
        F.sum(F.when(F.col("_kept"), F.col("loss"))).alias("loss_sum"),
    )
    batch_mean = F.col("loss_sum") / F.col("n_rows")
    out = lvl1.groupBy(*keys).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_skipped").cast("bigint").alias("n_skipped"),
        F.sum("n_correct").alias("_correct"),
        F.sum("loss_sum").alias("_loss"),
        F.avg(F.when(F.col("n_rows") > 0, batch_mean)).alias("batch_mean_loss"),
    )
    return out.select(
        *keys, "n_rows", "n_skipped",
        F.when(F.col("n_rows") > 0, F.col("_correct") / F.col("n_rows")).alias("accuracy"),
        F.when(F.col("n_rows") > 0, F.col("_loss") / F.col("n_rows")).alias("mean_loss"),
        "batch_mean_loss",
    )
