"""Fitting a dense ReLU image classifier by minibatch gradient descent on Spark.

Each epoch: the current weights go to every task; the training rows stream
through in file order (``image_id``), one minibatch after the other. By default
that is one sequential run at every size of input. With more ``shards``, equal
runs of consecutive minibatches are trained side by side and their weights
averaged in Spark, weighted by rows (parameter averaging, as in Zinkevich et
al., 2010). Test loss and accuracy are computed by scoring the test rows.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.functions import vectors as V
from seriesworks.operators import batching as B
from seriesworks.operators import classifier as C
from seriesworks.session import cut_lineage, fresh_dir
from seriesworks.sources import images as I
from seriesworks.sources.tables import read_table

CHUNK = 256
LOG_SCHEMA = "epoch int, metric string, step int, value double"


def _flatten(layers) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b.ravel()]) for w, b in layers])


def _unflatten(flat: np.ndarray, widths: list[int]):
    layers, at = [], 0
    for n_in, n_out in zip(widths[:-1], widths[1:]):
        w = flat[at:at + n_in * n_out].reshape(n_out, n_in)
        at += n_in * n_out
        b = flat[at:at + n_out]
        at += n_out
        layers.append((w, b))
    return layers


def weight_rows(layers, chunk: int = CHUNK) -> list[tuple]:
    """``(name, shape, chunk, values)`` rows of a dense network's tensors."""
    rows = []
    for k, (w, b) in enumerate(layers, start=1):
        for name, t in ((f"layer{k}.weight", w), (f"layer{k}.bias", b)):
            flat = t.ravel().tolist()
            for c in range(0, max(len(flat), 1), chunk):
                rows.append((name, list(t.shape), c // chunk, flat[c:c + chunk]))
    return rows


def _shard_trainer(flat: np.ndarray, widths: list[int], lr: float, batch_size: int, log_every: int):
    """Task function: gradient descent over the ordered rows of each shard, one minibatch at a time."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, shard, layers, seen = pd.DataFrame(), None, None, 0

        def steps(upto: int) -> list[tuple]:
            nonlocal rows, layers, seen
            x = np.stack(rows["features"].to_numpy()[:upto]).astype(np.float64)
            first = int(rows["pos"].iloc[0]) // batch_size
            layers, losses = C.sgd_epoch(x, rows["label"].to_numpy(np.int64)[:upto], layers, lr, batch_size, 1)
            rows, seen = rows.iloc[upto:], seen + upto
            return [("loss", first + i, 1, [loss]) for i, loss in losses if (first + i) % log_every == 0]

        def finished() -> list[tuple]:
            out = steps(len(rows)) if len(rows) else []
            w = _flatten(layers)
            return out + [("weights", c // CHUNK, seen, w[c:c + CHUNK].tolist()) for c in range(0, len(w), CHUNK)]

        out: list[tuple] = []
        for batch in batches:
            for number, part in batch.groupby("shard", sort=True):
                if number != shard:
                    if shard is not None:
                        out += finished()
                    rows, shard, layers, seen = part, number, _unflatten(flat.copy(), widths), 0
                else:
                    rows = pd.concat([rows, part])
                if len(rows) >= batch_size:
                    out += steps(len(rows) // batch_size * batch_size)
            yield pd.DataFrame(out, columns=["kind", "idx", "n", "values"])
            out = []
        if shard is not None:
            yield pd.DataFrame(finished(), columns=["kind", "idx", "n", "values"])

    return train


def fit_classifier(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    widths: list[int],
    epochs: int = 5,
    lr: float = 1e-3,
    batch_size: int = 64,
    log_every: int = 100,
    shards: int = 1,
    seed: int = 0,
):
    """Fit on ``train`` (``image_id``, ``features``, ``label``); return (layers, log DataFrame)."""
    ranked = B.rank_by_ranges(train.select("image_id", "features", "label"), "image_id")
    shard_rows = -(-train.count() // (batch_size * shards)) * batch_size
    ranked = ranked.withColumn("shard", F.floor(F.col("pos") / max(shard_rows, 1)).cast("long"))
    ranked = cut_lineage(ranked).repartition(shards, "shard").sortWithinPartitions("shard", "pos")
    layers = C.init_layers(widths, seed)
    logs = []
    for epoch in range(1, epochs + 1):
        step = _shard_trainer(_flatten(layers), widths, lr, batch_size, log_every)
        result = cut_lineage(ranked.mapInPandas(step, "kind string, idx long, n long, values array<double>"))
        value = F.get("values", F.lit(0))
        logs.append(result.where("kind = 'loss'").select(F.lit(epoch).alias("epoch"), F.lit("train_loss").alias("metric"), F.col("idx").cast("int").alias("step"), value.alias("value")))
        # One entry per shard and chunk; their number does not grow with the table.
        entries = result.where("kind = 'weights'").groupBy("idx").agg(F.sort_array(F.collect_list(F.struct("n", "values"))).alias("of"), F.sum("n").alias("n"))
        weighted = F.transform("of", lambda e: F.transform(e["values"], lambda v: v * e["n"] / F.col("n")))
        added = F.reduce(weighted, F.transform(weighted[0], lambda v: F.lit(0.0)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
        parts = entries.select("idx", added.alias("values")).orderBy("idx").collect()
        if parts:
            layers = _unflatten(np.concatenate([r["values"] for r in parts]), widths)
        scored = C.score_dense(test.select("image_id", "features", "label"), {"m": layers}, keep=["image_id", "label"])
        stats = scored.agg(
            F.avg(V.cross_entropy(F.col("logits"), F.col("label"))).alias("test_loss"),
            F.avg((F.col("pred_label") == F.col("label")).cast("double")).alias("test_accuracy"),
        ).first()
        rows = [(epoch, name, 0, float("nan") if value is None else float(value)) for name, value in stats.asDict().items()]
        logs.append(spark.createDataFrame(rows, LOG_SCHEMA))
    return layers, functools.reduce(DataFrame.union, logs)


def save_classifier(spark: SparkSession, layers, parameters: dict, path: str) -> None:
    """Write a network's tensors as chunks, and its parameters with the class names."""
    spark.createDataFrame(weight_rows(layers), "name string, shape array<int>, chunk int, values array<double>") \
        .write.parquet(os.path.join(path, "weights"))
    spark.createDataFrame([(json.dumps(parameters),)], "params string").write.text(os.path.join(path, "params"))


def load_classifier(spark: SparkSession, path: str) -> tuple[list, dict]:
    """The layers and parameters written by :func:`save_classifier`."""
    weights = spark.read.parquet(os.path.join(path, "weights")).withColumnRenamed("name", "tensor_name")
    layers = C.load_dense_models(weights.withColumn("model_name", F.lit("saved")))["saved"]
    return layers, json.loads(spark.read.text(os.path.join(path, "params")).first()["value"])


def class_names(classes: DataFrame, labels: list[int]) -> list[str]:
    """Names of the given labels, in their order."""
    names = {r["label"]: r["class_name"] for r in classes.where(F.col("label").isin(labels)).collect()}
    return [names.get(label) for label in labels]


def train_classifier(spark: SparkSession, tables_dir: str, hidden: tuple[int, int] = (512, 512), shards: int = 8) -> DataFrame:
    """Fit a 784-512-512-10 classifier for 5 epochs; write weights and parameters; return the log.

    ``shards`` runs of minibatches are trained side by side and averaged after each
    epoch, whatever the size of the table; with 1, every step follows the one before.
    """
    feats = I.image_features(read_table(spark, tables_dir, "image_samples")).where(F.col("label").isNotNull())
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    widths = [784, *hidden, 10]
    layers, log = fit_classifier(spark, train, test, widths, shards=shards)
    out = fresh_dir(spark, "classifier")
    classes = class_names(read_table(spark, tables_dir, "image_classes"), list(range(10)))
    save_classifier(spark, layers, {"widths": widths, "activation": "relu", "classes": classes}, out)
    log.write.parquet(os.path.join(out, "log"))
    return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(out, "log"))
