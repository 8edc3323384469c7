"""Grey-scale images stored as nested pixel arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE = 28


def well_formed(pixels: Column, side: int = SIDE) -> Column:
    """True when the image has exactly ``side`` rows of ``side`` values."""
    rows_ok = F.forall(pixels, lambda r: F.coalesce(F.size(r) == side, F.lit(False)))
    return F.coalesce((F.size(pixels) == side) & rows_ok, F.lit(False))


def malformed_reason(pixels: Column, side: int = SIDE) -> Column:
    return (
        F.when(pixels.isNull(), F.lit("no pixels"))
        .when(F.size(pixels) != side, F.concat(F.lit("rows: "), F.size(pixels).cast("string")))
        .when(~well_formed(pixels, side), F.lit("row length"))
    )


def pixel_features(pixels: Column, scale: float = 255.0) -> Column:
    """Row-major flattening of the grid, each value divided by ``scale``, as doubles."""
    return F.transform(F.flatten(pixels), lambda p: p.cast("double") / F.lit(float(scale)))


def unique_images(df: DataFrame) -> DataFrame:
    """One row per ``image_id``; its repeats are identical copies.

    A distinct over whole rows keeps one of each copy and runs as a hash
    aggregate (arrays are valid grouping keys).
    """
    return df.distinct()


def image_features(images: DataFrame) -> DataFrame:
    """Well-formed images as ``(image_id, split, label, features)``."""
    ok = unique_images(images.where(well_formed(F.col("pixels"))))
    return ok.select("image_id", "split", "label", pixel_features(F.col("pixels")).alias("features"))


def quarantined_images(images: DataFrame) -> DataFrame:
    """Malformed images as ``(image_id, reason)``."""
    bad = images.select("image_id", malformed_reason(F.col("pixels")).alias("reason"))
    return unique_images(bad.where(F.col("reason").isNotNull()))


def image_labels(images: DataFrame) -> DataFrame:
    """Well-formed images as ``(image_id, split, label)``; no pixels are shuffled."""
    ok = images.where(well_formed(F.col("pixels")))
    return unique_images(ok.select("image_id", "split", "label"))
