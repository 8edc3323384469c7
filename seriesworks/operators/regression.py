"""Least squares on tables of any size, with a fitted state that can be saved and replayed.

Spark sums the products of all pairs of columns in one aggregate, map-side first.
What reaches the driver is one row of such sums per model, however many rows
were fitted, and the small system they form is solved there.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RIDGE = 1e-8
_WEIGHTS = "place int, input string, weight double, low double, high double"


def product_sums(inputs: list[Column], target: Column) -> Column:
    """Aggregate that holds all of a table that least squares needs to know.

    Rows on which an input or the target is NULL must be filtered out before.
    """
    columns = [*inputs, target]
    return F.array(*[F.sum(a * b) for i, a in enumerate(columns) for b in columns[i:]])


def solve(sums, n_inputs: int) -> np.ndarray:
    """Weights of the inputs that fit the target best; zeros if no row was summed."""
    if sums is None or sums[0] is None:
        return np.zeros(n_inputs)
    system = np.zeros((n_inputs + 1, n_inputs + 1))
    system[np.triu_indices(n_inputs + 1)] = sums
    system += np.triu(system, 1).T
    left = system[:-1, :-1]
    return np.linalg.lstsq(left + RIDGE * max(np.trace(left), 1e-300) / n_inputs * np.eye(n_inputs), system[:-1, -1], rcond=None)[0]


@dataclass(frozen=True)
class LinearModel:
    """Weights of min-max scaled inputs in their order, the bounds of the scaling, and the job's parameters."""

    inputs: list[str]
    low: list[float]
    high: list[float]
    weights: list[float]
    parameters: dict

    def scaled(self) -> list[Column]:
        """The inputs scaled by the fitted bounds, 0 for an input that was constant."""
        spans = [hi - lo for lo, hi in zip(self.low, self.high)]
        return [(F.col(c) - F.lit(lo)) / F.lit(span) if span else F.lit(0.0) for c, lo, span in zip(self.inputs, self.low, spans)]

    def predict(self) -> Column:
        """The weighted sum of the scaled inputs plus the last weight."""
        total = F.lit(self.weights[-1])
        for column, weight in zip(self.scaled(), self.weights):
            total = total + column * F.lit(weight)
        return total

    def unscaled(self) -> tuple[np.ndarray, float]:
        """Weights for the inputs as they are, and the constant to add."""
        spans = np.array(self.high) - np.array(self.low)
        slopes = np.divide(self.weights[:-1], spans, out=np.zeros(len(spans)), where=spans > 0)
        return slopes, self.weights[-1] - float(slopes @ np.array(self.low))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights with bounds and column order, and the parameters, into a new folder."""
        rows = [(i, *row) for i, row in enumerate(zip([*self.inputs, None], self.weights, [*self.low, None], [*self.high, None]))]
        spark.createDataFrame(rows, _WEIGHTS).coalesce(1).write.parquet(os.path.join(path, "weights"))
        spark.createDataFrame([(json.dumps(self.parameters),)], "value string").write.text(os.path.join(path, "parameters"))


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """The model saved under ``path``."""
    rows = spark.read.schema(_WEIGHTS).parquet(os.path.join(path, "weights")).orderBy("place").collect()
    parameters = json.loads(spark.read.text(os.path.join(path, "parameters")).first()["value"])
    inputs = rows[:-1]
    return LinearModel([r["input"] for r in inputs], [r["low"] for r in inputs], [r["high"] for r in inputs], [r["weight"] for r in rows], parameters)


def fit_linear(rows: DataFrame, inputs: list[str], target: str, **parameters) -> LinearModel:
    """Fit ``target`` on the scaled ``inputs`` over all rows, bounds first.

    Without rows the weights are 0.
    """
    bounds = rows.agg(*[f(c).cast("double") for c in inputs for f in (F.min, F.max)]).first()
    low, high = ([v or 0.0 for v in bounds[start::2]] for start in (0, 1))
    unfitted = LinearModel(inputs, low, high, [0.0] * (len(inputs) + 1), parameters)
    sums = rows.agg(product_sums([*unfitted.scaled(), F.lit(1.0)], F.col(target))).first()[0]
    return LinearModel(inputs, low, high, solve(sums, len(inputs) + 1).tolist(), parameters)


def roll_out(values: Column, weights: Column, steps: int, constant: float = 0.0) -> Column:
    """The next ``steps`` values of a series, each ``constant`` plus the weighted sum of the values before it.

    ``values`` holds as many last values as there are ``weights``, oldest first.
    Every prediction is fed back as the newest value for the next step.
    """
    size = F.size(weights)

    def step(done: Column, _: Column) -> Column:
        last = F.slice(done, F.size(done) - size + 1, size)
        following = F.aggregate(F.zip_with(last, weights, lambda x, w: x * w), F.lit(constant), lambda a, b: a + b)
        return F.concat(done, F.array(following))

    return F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), values, step), size + 1, steps)
