"""Key-by-key blending and stacking of chunked vector tables (model checkpoints)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.functions import vectors as V


def blend_tables(a: DataFrame, b: DataFrame, keys: list[str], chunk: str, alpha: float,
                 include: str | None = None, exclude: str | None = None,
                 key_name: str = "tensor_name") -> DataFrame:
    """Blend two chunked tables: ``(1-alpha)*a + alpha*b`` where both have the key.

    ``a`` and ``b`` carry ``keys``, ``chunk``, ``shape`` and ``v``.  Rules by key
    (``key_name``, matched by case-sensitive substrings):

    * in both, containing ``include`` and not ``exclude``: blended (source ``blend``);
    * in both otherwise, or only in A: A's values (source ``a``);
    * only in B and containing ``include`` (even if excluded): B's values (``b``);
    * only in B otherwise: dropped.

    A blended key whose chunk vectors differ in length, or whose chunks are
    not all present on both sides, fails the job.
    """
    ja = a.select(*keys, chunk, F.col("shape").alias("_sa"), F.col("v").alias("_va"), F.lit(True).alias("_ina"))
    jb = b.select(*keys, chunk, F.col("shape").alias("_sb"), F.col("v").alias("_vb"), F.lit(True).alias("_inb"))
    j = ja.join(jb, on=keys + [chunk], how="full_outer")
    # Key-level presence: one row per key, aggregated map-side, then joined back.
    # It is far smaller than the chunk rows, so adaptive execution can broadcast it.
    ka = a.select(*keys).distinct().withColumn("_ka", F.lit(True))
    kb = b.select(*keys).distinct().withColumn("_kb", F.lit(True))
    presence = ka.join(kb, on=keys, how="full_outer").select(
        *keys, F.coalesce(F.col("_ka"), F.lit(False)).alias("_ka"),
        F.coalesce(F.col("_kb"), F.lit(False)).alias("_kb"))
    j = j.join(presence, on=keys, how="left")
    name = F.col(key_name)
    included = name.contains(include) if include else F.lit(True)
    excluded = name.contains(exclude) if exclude else F.lit(False)
    blend = F.col("_ka") & F.col("_kb") & included & ~excluded
    mismatch = F.col("_va").isNull() | F.col("_vb").isNull() | (F.size("_va") != F.size("_vb"))
    failed = F.raise_error(F.concat(F.lit("blended key has unequal lengths: "), name.cast("string")))
    source = (F.when(blend, F.lit("blend"))
              .when(F.col("_ka"), F.lit("a"))
              .when(included, F.lit("b")))
    values = (F.when(blend & mismatch, failed.cast("array<double>"))
              .when(blend, V.blend(F.col("_va"), F.col("_vb"), alpha))
              .when(F.col("_ka"), F.col("_va"))
              .otherwise(F.col("_vb")))
    shape = F.when(F.col("_ka"), F.col("_sa")).otherwise(F.col("_sb"))
    out = j.withColumn("source", source).where(F.col("source").isNotNull())
    # A-side keys may still lack a chunk on A (only B had it): those rows are B-only chunks
    # of a key A holds, which a non-blended key keeps from A alone.
    out = out.where(~(F.col("_ka") & (F.col("source") == "a") & F.col("_va").isNull()))
    return out.select(*keys, chunk, shape.alias("shape"), values.alias("values"), "source")


def append_rows(frames: list[DataFrame], source_col: str = "source") -> DataFrame:
    """Stack tables by column name, keeping duplicates, with the 0-based table ordinal."""
    tagged = [f.withColumn(source_col, F.lit(i)) for i, f in enumerate(frames)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f)
    return out
