"""Small worked cases for scaling, encoding, evaluation, windows, batching, blending, vectors and times."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from seriesworks.functions import times as TM
from seriesworks.functions import vectors as V
from seriesworks.operators import batching as B
from seriesworks.operators import encoding as E
from seriesworks.operators import metrics as M
from seriesworks.operators import scaling as S
from seriesworks.operators import sequences as Q
from seriesworks.operators.blending import append_rows, blend_tables
from seriesworks.operators.series import Series


def test_minmax_fit_apply_and_replay(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, None)], "id long, x double")
    bounds = S.fit_minmax(df, ["x"])
    assert [tuple(r) for r in bounds.collect()] == [("x", 10.0, 30.0)]
    got = {r.id: r.x_scaled for r in S.apply_minmax(df, bounds, ["x"]).collect()}
    assert got == {1: 0.0, 2: 0.5, 3: 1.0, 4: None}
    new = spark.createDataFrame([(5, 40.0)], "id long, x double")
    assert S.apply_minmax(new, bounds, ["x"]).first().x_scaled == 1.5


def test_minmax_by_group_constant_group_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0)], "g string, x double")
    got = sorted((r.g, r.s) for r in S.minmax_scale_by_group(df, ["g"], "x", "s").collect())
    assert got == [("a", 0.0), ("a", 1.0), ("b", None), ("b", None)]
    bounds = S.fit_minmax_by_group(df, ["g"], ["x"])
    unseen = spark.createDataFrame([("c", 2.0), ("a", 2.0)], "g string, x double")
    replay = {r.g: r.x_scaled for r in S.apply_minmax_by_group(unseen, bounds, ["g"], ["x"]).collect()}
    assert replay == {"c": None, "a": 0.5}


def test_vocabulary_vectors_and_columns(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "category string")
    voc = {r.cat_name: (r.cat_id, r.onehot) for r in E.fit_vocabulary(df, "category").collect()}
    assert voc == {"a": (0, [0, 0, 0, 1]), "b": (1, [0, 0, 1, 0]), "c": (2, [0, 1, 0, 0]), None: (3, [1, 0, 0, 0])}
    three = spark.createDataFrame([("b",), ("a",), ("c",)], "category string")
    vocab = E.fit_vocabulary(three, "category")
    enc = {r.category: r.category_onehot for r in E.onehot_array(three, "category", vocab).collect()}
    assert enc == {"a": [0, 0, 1], "b": [0, 1, 0], "c": [1, 0, 0]}
    other = spark.createDataFrame([("zzz",), (None,)], "category string")
    zeros = [r.category_onehot for r in E.onehot_array(other, "category", vocab).collect()]
    assert zeros == [[0, 0, 0], [0, 0, 0]]
    with pytest.raises(Exception):
        E.onehot_array(other, "category", vocab, unseen="error").collect()
    cats = [("a", 0), ("b", 1), ("c", 2)]
    row = E.onehot_columns(spark.createDataFrame([("a",)], "category string"), "category", cats).first()
    assert (row.category_0, row.category_1, row.category_2) == (1, 0, 0)
    pos = E.onehot_columns(spark.createDataFrame([("a",)], "category string"), "category", cats,
                           positional=True).first()
    assert (pos.category_0, pos.category_1, pos.category_2) == (0, 0, 1)


def test_tolerance_flags_and_accuracy(spark):
    rows = [(1, "g", 100.0, 110.0), (2, "g", 100.0, 111.0), (3, "g", 0.0, 0.0), (4, "h", -100.0, -100.0),
            (5, "h", 100.0, None)]
    df = spark.createDataFrame(rows, "id long, grp string, truth double, pred double")
    flags = {r.id: r.is_correct for r in M.tolerance_flags(df, "truth", "pred", 0.1).collect()}
    assert flags == {1: True, 2: False, 3: True, 4: False, 5: None}
    acc = M.accuracy_by_sets(M.tolerance_flags(df, "truth", "pred", 0.1), [["grp"], []])
    got = {r.grp: (r.n_rows, r.n_correct, r.accuracy) for r in acc.collect()}
    assert got[None] == (5, 2, 0.4)
    assert got["g"] == (3, 2, pytest.approx(2 / 3)) and got["h"] == (2, 0, 0.0)
    sym = {r.id: r.is_correct for r in M.tolerance_flags(df, "truth", "pred", 0.1, symmetric=True).collect()}
    assert sym[4] is True
    rounded = spark.createDataFrame([(1, 25.0, 28.0), (2, 2.0, 2.1)], "id long, truth double, pred double")
    r = {x.id: (x.range_min_of_truth, x.range_max_of_truth, x.is_correct)
         for x in M.tolerance_flags(rounded, "truth", "pred", 0.1, round_bounds=True).collect()}
    assert r == {1: (23.0, 28.0, True), 2: (2.0, 2.0, False)}


SPEC = Series(("k",), "t")


def _seq(spark, values, extra=None):
    rows = [("s", i, float(v), None if extra is None else float(extra[i])) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, t int, v double, f double")


def test_sliding_windows(spark):
    df = _seq(spark, [1, 2, 3, 4])
    got = sorted(r.values for r in Q.sliding_windows(df, SPEC, "v", 3).collect())
    assert got == [[1.0, 2.0, 3.0], [2.0, 3.0, 4.0]]
    assert Q.sliding_windows(df, SPEC, "v", 5).count() == 0


def test_mask_and_replace(spark):
    df = _seq(spark, [1, 2, 3, 4], extra=[10, 20, 30, 40])
    masked = Q.masked_windows(df, SPEC, ["v"], 3, mask_value=-1.0, mask_count=1)
    got = sorted((r.x, r.hidden) for r in masked.collect())
    assert got == [([[1.0], [2.0], [-1.0]], [[3.0]]), ([[2.0], [3.0], [-1.0]], [[4.0]])]
    replaced = Q.masked_windows(df, SPEC, ["v"], 3, replace_with=["f"], replace_count=1, mask_value=None,
                                mask_count=0)
    assert sorted(r.x for r in replaced.collect()) == [[[1.0], [2.0], [30.0]], [[2.0], [3.0], [40.0]]]
    sup = Q.supervised_windows(df, SPEC, ["v"], "v", in_len=2, out_len=1, supplements=["t"])
    rows = sorted((r.x, r.y, [s.t for s in r.supplements]) for r in sup.collect())
    assert rows == [([[1.0], [2.0]], [3.0], [2]), ([[2.0], [3.0]], [4.0], [3])]


def test_windows_keep_null_features_in_place(spark):
    df = spark.createDataFrame([("s", 0, 1.0), ("s", 1, None), ("s", 2, 3.0)], "k string, t int, v double")
    assert [r.values for r in Q.sliding_windows(df, SPEC, "v", 3).collect()] == [[1.0, None, 3.0]]


def test_minibatches_with_and_without_leftovers(spark):
    for n, keep, drop in [(7, [3, 3, 1], [3, 3]), (6, [3, 3], [3, 3])]:
        df = spark.createDataFrame([(i,) for i in range(n)], "id long")
        ranked = B.seeded_rank(df, "id", seed=1, epoch=2)
        assert sorted(r.pos for r in ranked.collect()) == list(range(n))
        sizes = lambda d: [r["count"] for r in d.groupBy("batch_id").count().orderBy("batch_id").collect()]
        assert sizes(B.minibatches(ranked, 3)) == keep
        assert sizes(B.minibatches(ranked, 3, drop_last=True)) == drop
    again = B.seeded_rank(spark.createDataFrame([(i,) for i in range(7)], "id long").repartition(4), "id", 1, 2)
    assert sorted((r.id, r.pos) for r in again.collect()) == sorted(
        (r.id, r.pos) for r in B.seeded_rank(spark.createDataFrame([(i,) for i in range(7)], "id long"), "id", 1, 2)
        .collect())


def test_rank_by_ranges(spark):
    df = spark.createDataFrame([(i * 7 + 3,) for i in range(50)], "id long").repartition(5)
    got = sorted((r.id, r.pos) for r in B.rank_by_ranges(df, "id", buckets=8).collect())
    assert [p for _, p in got] == list(range(50))


def test_blend_rules(spark):
    schema = "family string, tensor_name string, chunk int, shape array<int>, v array<double>"
    a = spark.createDataFrame([
        ("f", "model.w", 0, [2], [0.0, 4.0]), ("f", "first_stage_model.w", 0, [1], [1.0]),
        ("f", "step", 0, [1], [1.0]), ("f", "model.a", 0, [1], [2.0])], schema)
    b = spark.createDataFrame([
        ("f", "model.w", 0, [2], [4.0, 8.0]), ("f", "first_stage_model.w", 0, [1], [9.0]),
        ("f", "step", 0, [1], [9.0]), ("f", "first_stage_model.b", 0, [1], [3.0]),
        ("f", "extra", 0, [1], [7.0])], schema)
    out = blend_tables(a, b, ["family", "tensor_name"], "chunk", 0.25, "model", "first_stage_model")
    got = {r.tensor_name: (r["values"], r.source) for r in out.collect()}
    assert got == {"model.w": ([1.0, 5.0], "blend"), "first_stage_model.w": ([1.0], "a"), "step": ([1.0], "a"),
                   "model.a": ([2.0], "a"), "first_stage_model.b": ([3.0], "b")}
    bad = spark.createDataFrame([("f", "model.w", 0, [3], [1.0, 2.0, 3.0])], schema)
    with pytest.raises(Exception):
        blend_tables(a, bad, ["family", "tensor_name"], "chunk", 0.5, "model", None).collect()


def test_vectors_and_scores(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "id long, v array<double>")
    assert df.agg(F.sum(V.total(F.col("v")))).first()[0] == 10.0
    pairs = df.alias("a").join(df.alias("b")).select("a.id", "b.id", V.dot(F.col("a.v"), F.col("b.v")).alias("d"))
    assert sorted(tuple(r) for r in pairs.collect()) == [(0, 0, 5.0), (0, 1, 11.0), (1, 0, 11.0), (1, 1, 25.0)]
    s = spark.createDataFrame([([1.0, 3.0, 3.0], 2)], "z array<double>, y int")
    row = s.select(V.argmax(F.col("z")).alias("a"), V.softmax(F.col("z")).alias("p"),
                   V.cross_entropy(F.col("z"), F.col("y")).alias("l")).first()
    assert row.a == 1
    assert sum(row.p) == pytest.approx(1.0) and row.p[1] == row.p[2]
    assert row.l == pytest.approx(math.log(math.exp(1) + 2 * math.exp(3)) - 3)
    stacked = append_rows([df, df])
    assert stacked.count() == 4 and sorted(r.source for r in stacked.collect()) == [0, 0, 1, 1]


def test_batch_mean_loss_overweights_short_batch(spark):
    z = [0.0, 0.0]
    rows = [(1, 0, z, 0), (1, 0, z, 0), (1, 1, z, 0)]
    df = spark.createDataFrame(rows, "run_id long, batch_id long, logits array<double>, label int")
    df = df.withColumn("logits", F.when(F.col("batch_id") == 1, F.array(F.lit(0.0), F.lit(math.log(math.exp(4) - 1))))
                       .otherwise(F.array(F.lit(0.0), F.lit(math.log(math.e - 1)))))
    got = M.classifier_summary(df, ["run_id"], batch="batch_id").first()
    assert got.mean_loss == pytest.approx(2.0) and got.batch_mean_loss == pytest.approx(2.5)


def test_local_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 20, 0),)], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(TM.shift_hours(F.col("ts"), 9).alias("local"), TM.epoch_seconds(F.col("ts")).alias("e")).first()
            assert r.local == dt.datetime(2024, 1, 2, 5, 0) and r.e == 1704139200
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_supplied_and_fitted_bounds(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "id long, x double")
    out, bounds = S.minmax_scale(df, "x", lo=0.0)
    assert [tuple(r) for r in bounds.collect()] == [("x", 0.0, 30.0)]
    assert sorted(r.x_scaled for r in out.collect()) == [pytest.approx(1 / 3), pytest.approx(2 / 3), 1.0]


def test_assemble_features_puts_target_last(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, "x")], "a double, t double, b double, note string")
    row = Q.assemble_features(df, ["t", "a", "b"], target="t").first()
    assert row.features == [1.0, 3.0, 2.0]


def test_offsets_convert_both_ways(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 5, 0),)], "ts timestamp_ntz")
    back = df.select(TM.convert_offset(F.col("ts"), 9, 0).alias("u"), TM.relabel(F.col("ts")).alias("r")).first()
    assert back.u == dt.datetime(2024, 1, 1, 20, 0) and back.r == dt.datetime(2024, 1, 2, 5, 0)
    assert df.select(TM.from_epoch_seconds(F.lit(1704139200)).alias("t")).first().t == dt.datetime(2024, 1, 1, 20, 0)


def test_onehot_replace_and_blank_ids(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a")], "id long, category string")
    vocab = E.vocabulary_from_map(spark, [("b", None), ("a", 7)])
    assert sorted((r.cat_name, r.cat_id) for r in vocab.collect()) == [("a", 0), ("b", 1)]
    out = E.onehot_array(df, "category", vocab, "category_onehot", replace=True)
    assert out.columns == ["id", "category_onehot"]
    cols = E.onehot_columns(df, "category", [("a", 0), ("b", 1)], replace=True)
    assert cols.columns == ["id", "category_0", "category_1"]


def test_vector_to_columns_and_back(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "id long, v array<double>")
    wide = df.select("id", *V.to_columns(F.col("v"), 2, "v"))
    assert wide.columns == ["id", "v_0", "v_1"]
    back = Q.assemble_features(wide, ["v_0", "v_1"], out_col="v")
    assert sorted((r.id, r.v) for r in back.collect()) == [(0, [1.0, 2.0]), (1, [3.0, 4.0])]


def test_vocabulary_of_many_categories(spark):
    names = [f"c{i:05d}" for i in range(12_000)]
    df = spark.createDataFrame([(n,) for n in names[::-1]] + [(None,)], "category string").repartition(7)
    vocabulary = E.fit_vocabulary(df, "category")
    ids = {r.cat_name: r.cat_id for r in vocabulary.select("cat_name", "cat_id").collect()}
    assert ids == {n: i for i, n in enumerate([*names, None])}
    row = E.onehot_array(df.where("category = 'c00007'"), "category", vocabulary).first()
    assert len(row.category_onehot) == 12_001 and row.category_onehot.index(1) == 12_000 - 7 and sum(row.category_onehot) == 1


def test_one_large_tensor_is_paired_in_several_tasks(spark):
    from seriesworks.plans.checkpoints import chunk_dots

    chunks = spark.createDataFrame([(1, "w", i, [float(i), 1.0] if i else [2.0]) for i in range(40)],
                                   "ckpt_id long, tensor_name string, chunk int, v array<double>")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = chunk_dots(chunks, block_chunks=8).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(rows) == 39 * 39 + 1 and len({r.task for r in rows}) > 3
    assert {(r.chunk_a, r.chunk_b): r.dot for r in rows} == {(a, b): a * b + 1.0 for a in range(1, 40) for b in range(1, 40)} | {(0, 0): 4.0}
