"""Seeded shuffling and minibatching that do not depend on partitioning.

Each row's sort value is the MD5 digest of ``"{seed}:{epoch}:{id}"``.  An exact
global rank without a single-partition window: rows are bucketed by a digest
prefix (buckets are ordered ranges of the digest), each bucket is counted, the
bucket offsets are a running sum over at most ``16**prefix`` rows, and a
``row_number`` inside each bucket finishes the rank.  MD5 spreads rows evenly,
so no bucket is hot.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seeded_digest(id_col: str, seed: int = 0, epoch: int = 0):
    return F.md5(F.concat(F.lit(f"{seed}:{epoch}:"), F.col(id_col).cast("string")))


def seeded_rank(df: DataFrame, id_col: str, seed: int = 0, epoch: int = 0, prefix: int = 3,
                out_col: str = "pos") -> DataFrame:
    """Add the 0-based rank of each row by digest, ties by ``id_col``."""
    if not 1 <= prefix <= 6:
        raise ValueError("prefix must be 1..6 hex digits")
    staged = df.withColumn("_digest", seeded_digest(id_col, seed, epoch)).withColumn(
        "_bucket", F.conv(F.substring("_digest", 1, prefix), 16, 10).cast("int")
    )
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # At most 16**prefix rows: a proven bound, so the offsets are broadcast.
    joined = staged.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy("_digest", id_col)
    ranked = joined.withColumn(out_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
    return ranked.drop("_digest", "_bucket", "_offset")


def minibatches(ranked: DataFrame, batch_size: int, pos_col: str = "pos", drop_last: bool = False) -> DataFrame:
    """``batch_id = pos div b`` and ``pos_in_batch = pos mod b``.

    With ``drop_last`` the short last batch (rows with ``pos >= N - N mod b``)
    is dropped; ``N`` comes from a one-row aggregate joined by broadcast.
    """
    b = int(batch_size)
    out = ranked.withColumns({
        "batch_id": F.floor(F.col(pos_col) / F.lit(b)).cast("bigint"),
        "pos_in_batch": F.pmod(F.col(pos_col), F.lit(b)).cast("int"),
    })
    if drop_last:
        total = ranked.agg(F.count(F.lit(1)).alias("_total"))
        out = out.crossJoin(F.broadcast(total)).where(
            F.col(pos_col) < F.col("_total") - F.pmod(F.col("_total"), F.lit(b))
        ).drop("_total")
    return out


def rank_by_ranges(df: DataFrame, order_col: str, buckets: int = 256, out_col: str = "pos") -> DataFrame:
    """0-based rank by a numeric column (unique), without a single-partition window.

    Rows are bucketed between approximate quantiles of the column, so buckets
    are of like size whatever its distribution, then ranked as in
    :func:`seeded_rank`.
    """
    cuts = df.approxQuantile(order_col, [i / buckets for i in range(1, buckets)], 0.25 / buckets)
    splits = [-math.inf, *sorted({0.0, *cuts}), math.inf]
    bucket = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket", handleInvalid="keep")
    staged = bucket.transform(df)
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # At most ``buckets`` rows: a proven bound, so the offsets are broadcast.
    joined = staged.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy(order_col)
    ranked = joined.withColumn(out_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
    return ranked.drop("_bucket", "_offset")
