"""How far the tensors of fine-tuned checkpoints moved from those of their base."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions import vectors as V

BLOCK_VALUES = 256


def value_blocks(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Tensors cut anew into blocks of 256 values, whatever the lengths of their chunks.

    Offsets are summed over chunk lengths alone, so a large tensor's values are
    never sorted together. A block may come in several parts, each with its ``start``.
    """
    before = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    lengths = chunks.select(*keys, "chunk", F.size("v").alias("n"))
    starts = lengths.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    block = F.explode(F.sequence(F.expr(f"start div {BLOCK_VALUES}"),
                                 F.expr(f"(start + greatest(n, 1) - 1) div {BLOCK_VALUES}")))
    cut = chunks.join(starts, [*keys, "chunk"]).withColumn("block", block)
    first = F.greatest(F.col("block") * BLOCK_VALUES - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK_VALUES - F.col("start"), F.col("n"))
    part = F.slice("v", (first + 1).cast("int"), (end - first).cast("int"))
    return cut.select(*keys, "shape", "block", (F.col("start") + first).alias("start"), part.alias("part"))


def tensor_changes(chunks: DataFrame, base: str, tuned: list[str]) -> DataFrame:
    """Change of every tensor from the ``base`` checkpoint of its family to each ``tuned`` one.

    ``chunks`` has ``family, role, tensor_name, chunk, shape, v``. A tensor that
    only one side has, or whose shape or number of values differs, gets a status
    and no figures. Families without one of the two checkpoints give no rows.
    """
    chunks = chunks.where(F.col("role").isin(base, *tuned)).select("family", "role", "tensor_name", "chunk", "shape", "v")
    blocks = value_blocks(chunks, ["family", "role", "tensor_name"])

    def side(role: str):
        own = F.col("role") == role
        parts = F.array_sort(F.collect_list(F.when(own, F.struct("start", "part"))))
        return F.struct(F.max(F.when(own, F.col("shape"))).alias("shape"), F.flatten(parts["part"]).alias("v"))

    sides = blocks.groupBy("family", "tensor_name", "block").agg(
        side(base).alias("a"), F.array(*[F.struct(F.lit(t).alias("tuned"), side(t).alias("b")) for t in tuned]).alias("others"))
    roles = chunks.groupBy("family").agg(F.collect_set("role").alias("roles")).where(F.array_contains("roles", base))
    pairs = sides.join(roles, "family").select("family", "tensor_name", "roles", "a", F.inline("others"))
    pairs = pairs.where("array_contains(roles, tuned)").where("a.shape IS NOT NULL OR b.shape IS NOT NULL")

    change = F.zip_with("a.v", "b.v", lambda x, y: y - x)
    sums = pairs.withColumn("change", change).groupBy("family", "tuned", "tensor_name").agg(
        F.max("a.shape").alias("shape_a"), F.max("b.shape").alias("shape_b"),
        F.sum(F.size("a.v")).alias("n_a"), F.sum(F.size("b.v")).alias("n_b"),
        F.sqrt(F.sum(V.dot(F.col("change"), F.col("change")))).alias("l2"),
        F.coalesce(F.max(F.array_max(F.transform("change", F.abs))), F.lit(0.0)).alias("most"),
        F.sqrt(F.sum(V.dot(F.col("a.v"), F.col("a.v")))).alias("norm"),
    )
    status = (F.when(F.col("shape_b").isNull(), "base only").when(F.col("shape_a").isNull(), "tuned only")
              .when((F.col("shape_a") != F.col("shape_b")) | (F.col("n_a") != F.col("n_b")), "shape differs")
              .when(F.col("most") == 0, "same").otherwise("changed"))
    comparable = F.col("status").isin("same", "changed")
    return sums.withColumn("status", status).select(
        "family", "tuned", "tensor_name", "status",
        F.when(comparable, F.col("l2")).alias("l2_change"),
        F.when(comparable, F.col("most")).alias("max_change"),
        F.when(comparable & (F.col("norm") != 0), F.col("l2") / F.col("norm")).alias("relative_change"),
    )
