"""Dense classifier: gradients, distributed scoring and fitting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesworks.operators import classifier as C
from seriesworks.plans import images, training
from seriesworks.sources.images import image_features
from seriesworks.sources.tables import read_table
from tests.conftest import data_dir


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    layers = C.init_layers([5, 4, 3], seed=2)
    x = rng.normal(size=(6, 5))
    y = np.array([0, 1, 2, 1, 0, 2])
    _, grads = C.loss_and_grads(x, y, layers)
    eps = 1e-6
    for k, (w, b) in enumerate(layers):
        for idx in [(0, 0), (1, 2), (3, 4)] if k == 0 else [(0, 0), (2, 3)]:
            wp = [(ww.copy(), bb.copy()) for ww, bb in layers]
            wm = [(ww.copy(), bb.copy()) for ww, bb in layers]
            wp[k][0][idx] += eps
            wm[k][0][idx] -= eps
            num = (C.loss_and_grads(x, y, wp)[0] - C.loss_and_grads(x, y, wm)[0]) / (2 * eps)
            assert num == pytest.approx(grads[k][0][idx], rel=1e-5, abs=1e-8)
        bp = [(ww.copy(), bb.copy()) for ww, bb in layers]
        bm = [(ww.copy(), bb.copy()) for ww, bb in layers]
        bp[k][1][0] += eps
        bm[k][1][0] -= eps
        num = (C.loss_and_grads(x, y, bp)[0] - C.loss_and_grads(x, y, bm)[0]) / (2 * eps)
        assert num == pytest.approx(grads[k][1][0], rel=1e-5, abs=1e-8)


def _toy(spark, n=300, dim=6, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim))
    y = (x[:, 0] + x[:, 1] > 0).astype(int)
    rows = [(i, x[i].tolist(), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "image_id long, features array<double>, label int"), x, y


def test_distributed_scoring_equals_local(spark):
    df, x, _ = _toy(spark)
    layers = C.init_layers([6, 8, 2], seed=5)
    got = {r.image_id: r.logits for r in C.score_dense(df.repartition(7), {"m": layers}, keep=["image_id"]).collect()}
    want = C.forward(x, layers)
    for i, logits in got.items():
        assert np.allclose(logits, want[i], rtol=1e-12, atol=1e-12)


def test_one_shard_equals_sequential_training_and_loss_falls(spark):
    df, x, y = _toy(spark)
    train, test = df.where(F.col("image_id") < 200), df.where(F.col("image_id") >= 200)
    layers, log = training.fit_classifier(spark, train, test, [6, 8, 2], epochs=3, lr=0.2, batch_size=16,
                                          log_every=5)
    seq = C.init_layers([6, 8, 2], 0)
    for _ in range(3):
        seq, _ = C.sgd_epoch(x[:200], y[:200], seq, 0.2, 16, 5)
    for (w, b), (sw, sb) in zip(layers, seq):
        assert np.allclose(w, sw, rtol=1e-9, atol=1e-12) and np.allclose(b, sb, rtol=1e-9, atol=1e-12)
    losses = {(r.epoch, r.metric, r.step): r.value for r in log.collect()}
    assert losses[(3, "test_loss", 0)] < losses[(1, "test_loss", 0)]
    assert {k[2] for k in losses if k[1] == "train_loss"} == {0, 5, 10}


def test_several_shards_average_their_weights(spark):
    df, x, y = _toy(spark)
    train, test = df.where(F.col("image_id") < 200), df.where(F.col("image_id") >= 200)
    layers, _ = training.fit_classifier(spark, train, test, [6, 8, 2], epochs=1, lr=0.2, batch_size=16, shards=3)
    start, parts = C.init_layers([6, 8, 2], 0), [(0, 80), (80, 160), (160, 200)]
    runs = [C.sgd_epoch(x[a:b], y[a:b], [(w.copy(), c.copy()) for w, c in start], 0.2, 16, 5)[0] for a, b in parts]
    for k, (w, b) in enumerate(layers):
        for got, i in ((w, 0), (b, 1)):
            want = sum(run[k][i] * (hi - lo) for run, (lo, hi) in zip(runs, parts)) / 200
            assert np.allclose(got, want, rtol=1e-9, atol=1e-12)


def test_many_saved_models_are_scored_in_groups(spark):
    rng = np.random.default_rng(5)
    rows_in = [(i, rng.random(6).tolist()) for i in range(50)]
    models = {f"m{k:02}": [(rng.normal(size=(4, 6)), rng.normal(size=4)), (rng.normal(size=(3, 4)), rng.normal(size=3))] for k in range(11)}
    rows = [(name, *row) for name, layers in models.items() for row in training.weight_rows(layers, chunk=5)]
    weights = spark.createDataFrame(rows, "model_name string, tensor_name string, shape array<int>, chunk int, values array<double>")
    scored = C.score_saved(spark.createDataFrame(rows_in, "image_id bigint, features array<double>"), weights, "image_id", models_at_once=3, rows_at_once=4).collect()
    expected = {(name, i): C.forward(np.array([x]), layers)[0] for name, layers in models.items() for i, x in rows_in}
    assert len(scored) == len(expected)
    assert all(r.logits == pytest.approx(expected[r.model_name, r.image_id]) and r.pred_label == np.argmax(r.logits) for r in scored)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_images_get_the_class_of_the_nearest_mean(spark, tables):
    tables_dir = data_dir(tables)
    names = {r.label: r.class_name for r in read_table(spark, tables_dir, "image_classes").collect()}
    feats = image_features(read_table(spark, tables_dir, "image_samples")).collect()
    fitted = [r for r in feats if r.split == "train" and r.label in names]
    means = {k: np.mean([r.features for r in fitted if r.label == k], axis=0) for k in {r.label for r in fitted}}
    nearest = lambda x: min(sorted(means), key=lambda k: ((np.array(x) - means[k]) ** 2).sum())
    expected = {r.image_id: (r.split, r.label, nearest(r.features)) for r in feats if r not in fitted}
    rows = images.label_images(spark, tables_dir).collect()
    assert len(rows) == len(expected) and all(names[r.pred_label] == r.pred_class for r in rows)
    assert {r.image_id: (r.split, r.label, r.pred_label) for r in rows} == expected
