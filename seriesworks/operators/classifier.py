"""Dense ReLU image classifiers: loading saved weights, scoring and fitting.

Weights are stored as chunked tensors ``(name, shape, chunk, values)``. With
``score_saved``, tasks get blocks of images together with a few models each, so
any number of saved models can be scored. ``score_dense`` ships given models to
every task with the task function, for one model at a time or a stream.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LAYER = re.compile(r"^layer(\d+)\.(weight|bias)$")


def load_dense_models(weights: DataFrame, name_col: str = "model_name") -> dict[str, list[tuple[np.ndarray, np.ndarray]]]:
    """Assemble and validate each model's layers from chunked tensors.

    Each tensor's chunks are joined in chunk order and reshaped row-major by its
    shape.  Layers ``layer1..layerK`` must have weight ``[out, in]`` and bias
    ``[out]``, chain in width, and hold exactly ``prod(shape)`` values.
    """
    return assembled(_tensors(weights, name_col).collect(), name_col)


def _tensors(weights: DataFrame, name_col: str) -> DataFrame:
    """One row per tensor, its chunks in order."""
    chunks = weights.dropDuplicates([name_col, "tensor_name", "chunk"])
    return chunks.groupBy(name_col, "tensor_name").agg(
        F.first("shape").alias("shape"),
        F.sort_array(F.collect_list(F.struct("chunk", "values"))).alias("parts"),
    )


def assembled(tensors, name_col: str) -> dict[str, list[tuple[np.ndarray, np.ndarray]]]:
    """Layers by model from rows of tensors, checked as in :func:`load_dense_models`."""
    models: dict[str, dict[int, dict[str, np.ndarray]]] = {}
    for row in tensors:
        m = _LAYER.match(row["tensor_name"])
        if not m:
            raise ValueError(f"unexpected tensor {row['tensor_name']!r}")
        chunk_ids = [p["chunk"] for p in row["parts"]]
        if chunk_ids != list(range(len(chunk_ids))):
            raise ValueError(f"{row[name_col]}/{row['tensor_name']}: chunks are not 0..n-1")
        flat = np.array([v for p in row["parts"] for v in p["values"]], dtype=np.float64)
        shape = tuple(int(s) for s in row["shape"])
        if int(np.prod(shape)) != flat.size:
            raise ValueError(f"{row[name_col]}/{row['tensor_name']}: {flat.size} values for shape {shape}")
        models.setdefault(row[name_col], {}).setdefault(int(m.group(1)), {})[m.group(2)] = flat.reshape(shape)
    out = {}
    for name, layers in models.items():
        ids = sorted(layers)
        if ids != list(range(1, len(ids) + 1)):
            raise ValueError(f"{name}: layers are not layer1..layer{len(ids)}")
        stack, width = [], None
        for i in ids:
            w, b = layers[i].get("weight"), layers[i].get("bias")
            if w is None or b is None or w.ndim != 2 or b.shape != (w.shape[0],):
                raise ValueError(f"{name}: layer{i} weight/bias shapes do not match")
            if width is not None and w.shape[1] != width:
                raise ValueError(f"{name}: layer{i} expects {w.shape[1]} inputs, gets {width}")
            width = w.shape[0]
            stack.append((w, b))
        out[name] = stack
    return out


def forward(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Logits of a dense network with ReLU between layers (none after the last)."""
    h = x
    for k, (w, b) in enumerate(layers):
        h = h @ w.T + b
        if k < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h


SCORE_FIELDS = [
    T.StructField("model_name", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("pred_label", T.IntegerType()),
]


def score_dense(df: DataFrame, models: dict, features: str = "features",
                keep: list[str] | None = None) -> DataFrame:
    """One row per (model, input row): ``model_name``, kept columns, ``logits``, ``pred_label``.

    ``pred_label`` is the first index of the largest logit.  Scoring never
    changes the weights.
    """
    keep = keep or []
    kept_fields = [df.schema[c] for c in keep]
    schema = T.StructType([SCORE_FIELDS[0], *kept_fields, *SCORE_FIELDS[1:]])
    names = sorted(models)
    payload = {n: models[n] for n in names}

    def run(batches):
        for pdf in batches:
            for name in names:
                yield _scored(pdf, name, payload[name], features, keep)

    return df.select(*keep, features).mapInPandas(run, schema=schema)


def _scored(pdf: pd.DataFrame, name: str, layers, features: str, keep: list[str]) -> pd.DataFrame:
    """Scores of one batch of rows under one model."""
    z = forward(np.stack([np.asarray(v, dtype=np.float64) for v in pdf[features]]), layers) if len(pdf) else np.zeros((0, 1))
    out = pd.DataFrame({"model_name": [name] * len(pdf), **{c: pdf[c].to_numpy() for c in keep}})
    return out.assign(logits=list(z), pred_label=np.argmax(z, axis=1).astype(np.int32))


def score_saved(df: DataFrame, weights: DataFrame, key: str, features: str = "features", keep: list[str] | None = None,
                models_at_once: int = 8, rows_at_once: int = 4000) -> DataFrame:
    """Scores as of :func:`score_dense` under every model of a table of saved weights.

    Rows are dealt into blocks by the hash of ``key``, models into groups by that of
    their name. Every block meets every group in a task of its own, which
    assembles and checks the group's models. No model passes through the driver.
    """
    keep = keep or [key]
    tensors = _tensors(weights, "model_name")
    n_models = weights.agg(F.count_distinct("model_name")).first()[0]
    groups = -(-n_models // models_at_once) or 1
    blocks = max(-(-df.count() // rows_at_once), df.sparkSession.sparkContext.defaultParallelism)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    rows = df.select(*keep, features, dealt(key, blocks).alias("_block"), every(groups).alias("_group"))
    models = tensors.withColumn("_group", dealt("model_name", groups)).withColumn("_block", every(blocks))
    schema = T.StructType([SCORE_FIELDS[0], *[df.schema[c] for c in keep], *SCORE_FIELDS[1:]])

    def score(rows: pd.DataFrame, tensors: pd.DataFrame) -> pd.DataFrame:
        models = assembled(tensors.to_dict("records"), "model_name") if len(rows) else {}
        return pd.concat([_scored(rows, name, models[name], features, keep) for name in sorted(models)] or [pd.DataFrame(columns=schema.names)])

    return rows.groupBy("_block", "_group").cogroup(models.groupBy("_block", "_group")).applyInPandas(score, schema)


def nearest_means(rows: DataFrame) -> tuple[list[int], tuple[np.ndarray, np.ndarray]]:
    """The labels of ``rows`` in order, and a layer whose largest output is the label of the nearest mean.

    ``rows`` has ``label`` and ``features``. Every partition sums its own rows, so
    only sums are shuffled. The squared distance to a mean m is least where
    ``m @ x - m @ m / 2`` is greatest.
    """

    def sums(batches):
        totals = {}
        for batch in batches:
            for label, own in batch.groupby("label"):
                total = np.append(np.stack(own["features"].to_numpy()).sum(axis=0), len(own))
                totals[label] = totals.get(label, 0) + total
        yield pd.DataFrame({"label": list(totals), "total": list(totals.values())})

    parts = rows.select("label", "features").mapInPandas(sums, "label int, total array<double>")
    entries = parts.select("label", F.posexplode("total")).groupBy("label", "pos").agg(F.sum("col").alias("v"))
    totals = entries.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("v")).orderBy("label").collect()
    if not totals:
        return [], (np.zeros((0, 0)), np.zeros(0))
    means = np.array([[e["v"] for e in r["v"]] for r in totals])
    means = means[:, :-1] / means[:, -1:]
    return [r["label"] for r in totals], (means, -(means * means).sum(axis=1) / 2)


# ---------------------------------------------------------------------------
# Fitting by minibatch gradient descent
# ---------------------------------------------------------------------------

def init_layers(widths: list[int], seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Uniform(-1/sqrt(in), 1/sqrt(in)) weights and biases, the usual default for dense layers."""
    rng = np.random.default_rng(seed)
    layers = []
    for n_in, n_out in zip(widths[:-1], widths[1:]):
        bound = 1.0 / np.sqrt(n_in)
        layers.append((rng.uniform(-bound, bound, (n_out, n_in)), rng.uniform(-bound, bound, n_out)))
    return layers


def loss_and_grads(x: np.ndarray, y: np.ndarray, layers):
    """Mean cross-entropy of a batch and its gradients with respect to every layer."""
    acts = [x]
    pre = []
    h = x
    for k, (w, b) in enumerate(layers):
        z = h @ w.T + b
        pre.append(z)
        h = np.maximum(z, 0.0) if k < len(layers) - 1 else z
        acts.append(h)
    logits = acts[-1]
    m = logits.max(axis=1, keepdims=True)
    e = np.exp(logits - m)
    s = e.sum(axis=1, keepdims=True)
    n = x.shape[0]
    loss = float(np.mean(np.log(s[:, 0]) + m[:, 0] - logits[np.arange(n), y]))
    d = e / s
    d[np.arange(n), y] -= 1.0
    d /= n
    grads = [None] * len(layers)
    for k in range(len(layers) - 1, -1, -1):
        w, _ = layers[k]
        grads[k] = (d.T @ acts[k], d.sum(axis=0))
        if k:
            d = (d @ w) * (pre[k - 1] > 0)
    return loss, grads


def sgd_epoch(x: np.ndarray, y: np.ndarray, layers, lr: float, batch_size: int, log_every: int):
    """One pass of plain minibatch gradient descent in the given row order.

    Returns the new layers and ``(batch_index, loss)`` for every batch index
    that is a multiple of ``log_every``.
    """
    layers = [(w.copy(), b.copy()) for w, b in layers]
    logged = []
    for bi, start in enumerate(range(0, len(x), batch_size)):
        xb, yb = x[start:start + batch_size], y[start:start + batch_size]
        loss, grads = loss_and_grads(xb, yb, layers)
        if bi % log_every == 0:
            logged.append((bi, loss))
        layers = [(w - lr * gw, b - lr * gb) for (w, b), (gw, gb) in zip(layers, grads)]
    return layers, logged
