"""Model checkpoints stored as chunked tensors ``(name, shape, chunk, values)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def family(ckpt_name: Column) -> Column:
    """The text after the last '-' of a checkpoint name."""
    return F.substring_index(ckpt_name, "-", -1)


def role(ckpt_name: Column) -> Column:
    """The text before the last '-' (``base``, ``tuned-a``, ``tuned-b``)."""
    return F.regexp_extract(ckpt_name, r"^(.*)-[^-]*$", 1)


def chunk_vectors(raw: DataFrame) -> DataFrame:
    """One row per (ckpt_id, tensor_name, chunk), with ``family``, ``role`` and ``v``.

    Rows sharing that key are whole copies, so a distinct (a hash aggregate)
    keeps one of each.
    """
    dedup = raw.select("ckpt_id", "ckpt_name", "tensor_name", "shape", "chunk", "values").distinct()
    return dedup.select(
        "ckpt_id", "ckpt_name", "tensor_name", "shape", "chunk",
        family(F.col("ckpt_name")).alias("family"), role(F.col("ckpt_name")).alias("role"),
        F.col("values").alias("v"),
    )


def pick(chunks: DataFrame, which: str, prefix: str) -> DataFrame:
    """Chunks of the checkpoint with role ``which`` in each family, columns prefixed."""
    part = chunks.where(F.col("role") == F.lit(which))
    return part.select(
        "family", "tensor_name", "chunk",
        F.col("ckpt_id").alias(f"{prefix}_ckpt_id"), F.col("shape").alias(f"{prefix}_shape"),
        F.col("v").alias(prefix),
    )
