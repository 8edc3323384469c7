"""Jobs over model checkpoints stored as chunked tensors.

A family ``T`` has checkpoints ``base-T``, ``tuned-a-T`` and ``tuned-b-T``.
Chunk vectors are de-duplicated first; joins between checkpoints are equi-joins
on ``(family, tensor_name, chunk)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.functions import vectors as V
from seriesworks.operators.blending import blend_tables
from seriesworks.operators.comparison import tensor_changes
from seriesworks.session import fresh_dir
from seriesworks.sources import checkpoints as CK
from seriesworks.sources.tables import read_table

KEYS = ["family", "tensor_name"]


def _chunks(spark, tables_dir):
    return CK.chunk_vectors(read_table(spark, tables_dir, "checkpoint_tensors"))


def blended_checkpoints(chunks: DataFrame, a_role: str = "base", b_role: str = "tuned-b",
                        alpha: float = 0.5, include: str | None = "model",
                        exclude: str | None = "first_stage_model") -> DataFrame:
    """Blend checkpoint ``b_role`` into ``a_role`` within every family."""
    a = chunks.where(F.col("role") == a_role).select(*KEYS, "chunk", "shape", "v")
    b = chunks.where(F.col("role") == b_role).select(*KEYS, "chunk", "shape", "v")
    return blend_tables(a, b, KEYS, "chunk", alpha, include, exclude)


def merge_checkpoints_job(spark: SparkSession, source: str, output: str, a_role: str = "base",
                          b_role: str = "tuned-b", alpha: float = 0.5, without_first_stage: bool = True) -> None:
    """Blend two checkpoints of every family in ``source`` and write the result to ``output``.

    Refuses to overwrite an existing output; fails on unequal lengths of a blended key.
    """
    chunks = CK.chunk_vectors(spark.read.parquet(source))
    exclude = "first_stage_model" if without_first_stage else None
    merged = blended_checkpoints(chunks, a_role, b_role, alpha, "model", exclude)
    merged.write.mode("errorifexists").parquet(output)


def merge_checkpoint_pair(spark: SparkSession, source: str, a_name: str, b_name: str, output: str,
                          alpha: float = 0.5, without_first_stage: bool = True) -> None:
    """Blend checkpoint ``b_name`` into checkpoint ``a_name`` (both in ``source``) and write it.

    Refuses to overwrite an existing output; fails on unequal lengths of a blended key.
    """
    chunks = CK.chunk_vectors(spark.read.parquet(source))
    a = chunks.where(F.col("ckpt_name") == a_name).withColumn("family", F.lit(a_name))
    b = chunks.where(F.col("ckpt_name") == b_name).withColumn("family", F.lit(a_name))
    exclude = "first_stage_model" if without_first_stage else None
    merged = blend_tables(a.select(*KEYS, "chunk", "shape", "v"), b.select(*KEYS, "chunk", "shape", "v"),
                          KEYS, "chunk", alpha, "model", exclude)
    merged.write.mode("errorifexists").parquet(output)


def merge_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seriesworks.sources.tables import table_path

    out = fresh_dir(spark, "merged-checkpoint")
    merge_checkpoints_job(spark, table_path(tables_dir, "checkpoint_tensors"), out)
    return spark.read.parquet(out).select("family", "tensor_name", "chunk", "shape", "values", "source")


def compare_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tensor, how far each fine-tuned checkpoint moved from its base, to see before blending them."""
    return tensor_changes(_chunks(spark, tables_dir), "base", ["tuned-a", "tuned-b"])


def vector_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chunks(spark, tables_dir).select(
        "ckpt_id", "tensor_name", "chunk",
        V.first_value(F.col("v")).alias("first_value"), V.tail(F.col("v"), 4).alias("tail"))


def vector_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chunks(spark, tables_dir).select(
        "ckpt_id", "tensor_name", "chunk",
        V.set_component(F.col("v"), 1, 0.0).alias("v_set"), V.zeros_like(F.col("v")).alias("zeros"))


def _pairs(spark, tables_dir):
    chunks = _chunks(spark, tables_dir)
    a = CK.pick(chunks, "base", "a")
    b = CK.pick(chunks, "tuned-a", "b")
    return a.join(b, KEYS + ["chunk"], "inner")


def vector_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir).select(*KEYS, "chunk", F.concat("a", "b").alias("v"))


def vector_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    return _pairs(spark, tables_dir).select(
        *KEYS, "chunk",
        V.elementwise(a, b, lambda x, y: x * y).alias("prod"),
        V.elementwise(a, b, lambda x, y: x + y).alias("sum"),
        V.add_scalar(a, 1.0).alias("plus_one"),
    )


def vector_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    chunks = _chunks(spark, tables_dir)
    return chunks.groupBy("ckpt_id").agg(
        F.first("ckpt_name").alias("ckpt_name"),
        F.sum(V.total(F.col("v"))).alias("total"),
        F.sum(F.size("v")).cast("bigint").alias("n_values"),
    )


def chunk_dots(chunks: DataFrame, block_chunks: int = 64) -> DataFrame:
    """Dot products of every ordered pair of equal-length chunks of a tensor.

    ``chunks`` has ``ckpt_id, tensor_name, chunk, v``.  A tensor's chunks are cut
    into blocks and joined block by block, so a large tensor spreads over many
    tasks; one of a single block is joined as it is.
    """
    tensor = ["ckpt_id", "tensor_name"]
    blocks = chunks.select(*tensor, "chunk", "v", F.size("v").alias("n"), F.floor(F.col("chunk") / block_chunks).alias("own"))
    last = blocks.groupBy(*tensor).agg(F.max("own").alias("last"))
    spread = blocks.join(last, tensor).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"))))
    left = spread.select(*tensor, "n", F.col("own").alias("block_a"), F.col("other").alias("block_b"),
                         F.col("chunk").alias("chunk_a"), F.col("v").alias("va"))
    right = spread.select(*tensor, "n", F.col("other").alias("block_a"), F.col("own").alias("block_b"),
                          F.col("chunk").alias("chunk_b"), F.col("v").alias("vb"))
    pairs = left.join(right, [*tensor, "n", "block_a", "block_b"])
    return pairs.select(*tensor, "chunk_a", "chunk_b", V.dot(F.col("va"), F.col("vb")).alias("dot"))


def pairwise_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot products of every ordered pair of equal-length chunks within each tensor."""
    return chunk_dots(_chunks(spark, tables_dir))


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of both fine-tuned checkpoints of each family, repeats kept."""
    raw = read_table(spark, tables_dir, "checkpoint_tensors")
    r = CK.role(F.col("ckpt_name"))
    source = F.when(r == "tuned-a", F.lit(0)).when(r == "tuned-b", F.lit(1))
    out = raw.withColumn("source", source).where(F.col("source").isNotNull())
    return out.select("source", "ckpt_id", "tensor_name", "chunk", "values")
