"""The corpus pipeline on made-up rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, made_up_texts


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(4)
    prose = {i: " ".join(f"w{draw.randrange(4000)}" for _ in range(60)) for i in range(1, 240)}
    # Bad texts and the credential are made up for the test.
    bad = {i: " ".join("$%#@!"[draw.randrange(5)] * draw.randint(1, 9) for _ in range(60)) for i in range(300, 400)}
    prose |= {240: prose[1], 241: prose[2] + " end"}
    item = " ".join(f"item{i}" for i in range(30))
    texts = prose | bad | {250: prose[3] + " other words here now " + prose[4] + " " + item, 251: prose[5] + " token = abcdefgh12345678 " + prose[6], 252: None, 253: ""}
    table = documents(spark, texts).withColumn("secrets", F.lit("x"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in texts if i % 50], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, docs = {}, table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), table.schema)
        assert docs.columns == table.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not kept["quality"].keys() & bad.keys() and len(kept["quality"].keys() & prose.keys()) > 230
    assert not kept["near_duplicates"].keys() & {240, 241} and {1, 2} <= kept["near_duplicates"].keys()
    assert kept["near_duplicates"].keys() - kept["decontamination"].keys() == {250}
    assert "[secret]" in kept["secrets"][251] and "abcdefgh12345678" not in kept["secrets"][251]

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == kept["secrets"].keys()


def test_repeated_rows_and_null_texts_pass(spark, tmp_path):
    table = documents(spark, made_up_texts(30))
    twice = table.union(table.where("doc_id = 5"))
    for name, stage in corpus_pipeline.STAGES[3:4]:
        assert stage(spark, twice, str(tmp_path)).count() == twice.count()


def test_empty_tables_and_repeated_ids(spark, tmp_path):
    table = documents(spark, made_up_texts(30))
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(30)], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([(1, "an item that no text has")], "item_id bigint, text string")
    for name, rows in (("empty", table.limit(0)), ("repeated", table.union(table.where("doc_id % 4 = 0")))):
        folder = f"{tmp_path}/{name}"
        rows.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        items.write.parquet(f"{folder}/benchmark.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = [r.doc_id for r in stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()]
            assert all(kept.count(i) == (2 if i % 4 == 0 else 1) for i in kept)
        assert (corpus_pipeline.run(spark, folder).count() > 0) == (name == "repeated")
