"""Ordered series: a key that identifies a series and a column that orders it.

Frame operators use one ``Window`` per series; Catalyst evaluates all frames of
the same partitioning and ordering in one shuffle and one sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """Identity (``keys``) and order (``order_by``, unique within a series)."""

    keys: tuple[str, ...] = ("symbol",)
    order_by: str = "trade_date"

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.order_by)

    def frame(self, n: int) -> WindowSpec:
        """The last ``n`` rows up to and including the current one."""
        return self.window().rowsBetween(1 - n, 0)

    def whole(self) -> WindowSpec:
        """All rows of the series, unordered."""
        return Window.partitionBy(*self.keys)


BARS = Series(("symbol",), "trade_date")


def full_frame(agg: Column, x: Column, spec: Series, n: int) -> Column:
    """``agg`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    w = spec.frame(n)
    return F.when(F.count(x).over(w) == F.lit(n), agg.over(w))


def position(spec: Series) -> Column:
    """0-based position of a row within its series."""
    return F.row_number().over(spec.window()) - F.lit(1)
