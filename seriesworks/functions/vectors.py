"""Helpers for vectors stored as ``array<double>`` columns.

These are thin expressions over Spark's higher-order array functions, so they
run inside the JVM and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_value(v: Column) -> Column:
    """Component 0, NULL for an empty vector."""
    return F.get(v, 0)


def tail(v: Column, n: int) -> Column:
    """The last ``n`` components in order, or the whole vector when it is shorter."""
    return F.when(F.size(v) >= n, F.slice(v, -n, n)).otherwise(v)


def set_component(v: Column, index: int, value: float) -> Column:
    """``v`` with the component at 0-based ``index`` replaced; shorter vectors unchanged."""
    return F.transform(v, lambda x, i: F.when(i == index, F.lit(float(value))).otherwise(x))


def zeros_like(v: Column) -> Column:
    """A vector of 0.0 with the length of ``v``."""
    return F.array_repeat(F.lit(0.0), F.size(v))


def same_length(a: Column, b: Column) -> Column:
    return F.size(a) == F.size(b)


def elementwise(a: Column, b: Column, op) -> Column:
    """``op(a_j, b_j)`` per component; NULL when the lengths differ."""
    return F.when(same_length(a, b), F.zip_with(a, b, op))


def add_scalar(v: Column, c: float) -> Column:
    return F.transform(v, lambda x: x + F.lit(float(c)))


def total(v: Column) -> Column:
    """Sum of the components, left to right."""
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two vectors of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def blend(a: Column, b: Column, alpha: float) -> Column:
    """``(1 - alpha) * a + alpha * b`` per component."""
    wa, wb = F.lit(1.0 - alpha), F.lit(float(alpha))
    return F.zip_with(a, b, lambda x, y: wa * x + wb * y)


def argmax(v: Column) -> Column:
    """0-based index of the largest component, the lowest index on ties; NULL for NULL."""
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def sigmoid(v: Column) -> Column:
    return F.transform(v, lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))


def softmax(v: Column) -> Column:
    """Softmax with the maximum subtracted first, so large scores do not overflow."""
    m = F.array_max(v)
    e = F.transform(v, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / s)


def logsumexp(v: Column) -> Column:
    """``ln(sum exp(v_j))``; the max-shifted form is used when the direct sum overflows."""
    direct = F.ln(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.exp(x)))
    m = F.array_max(v)
    shifted = m + F.ln(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return F.when(direct < F.lit(float("inf")), direct).otherwise(shifted)


def cross_entropy(logits: Column, label: Column) -> Column:
    """``logsumexp(z) - z[label]`` with a 0-based label; NULL when either is NULL."""
    return logsumexp(logits) - F.get(logits, label)


def to_columns(v: Column, n: int, prefix: str) -> list[Column]:
    """The first ``n`` components as columns ``{prefix}_0 .. {prefix}_{n-1}`` (NULL past the end)."""
    return [F.get(v, j).alias(f"{prefix}_{j}") for j in range(n)]
