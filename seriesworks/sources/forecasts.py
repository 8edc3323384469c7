"""Model forecasts with their later-known truth."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_forecasts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``forecast_id``; its repeats are identical copies.

    Because repeats are whole-row copies, de-duplicating the selected columns
    (``forecast_id`` among them) keeps exactly one row per id.  A ``distinct``
    groups by plain columns, which Spark runs as a hash aggregate combined
    map-side; ``dropDuplicates`` on the id alone would keep the other columns
    with ``first()`` and fall back to a sort-based aggregate.
    """
    keep = ["forecast_id"] + [c for c in (cols or df.columns) if c != "forecast_id"]
    return df.select(*keep).distinct()
