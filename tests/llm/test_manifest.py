"""The dataset manifest against trees built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from seriesworks.llm.manifest import dataset_manifest, folded, row_digest
from tests.llm.corpus import documents, made_up_texts

COLUMNS = ["doc_id", "text", "value"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree_and_proofs(leaves: list[str]) -> tuple[str, list[list[str]]]:
    level, proofs, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for proof, place in zip(proofs, places):
            if place ^ 1 < len(level):
                proof.append(level[place ^ 1])
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        places = [p >> 1 for p in places]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_manifest_equals_trees_in_memory(spark, levels):
    texts = made_up_texts()
    langs = {i: [None, "", "de", "é", "en"][min(i % 7, 4)] for i in texts} | {3: "lone"}
    rows = dataset_manifest(documents(spark, texts, langs), COLUMNS, "lang", "doc_id", levels, proof_of=F.col("lang")).collect()
    trees = {}
    for lang in sorted(set(langs.values()), key=lambda x: (x is not None, (x or "").encode())):
        trees[lang] = tree_and_proofs([digest(encoded(i), encoded(texts[i]), encoded(None)) for i in texts if langs[i] == lang])
    root, upper = tree_and_proofs([t[0] for t in trees.values()])
    upper = dict(zip(trees, upper))
    expected = {}
    for lang, (subroot, proofs) in trees.items():
        for i, proof in zip([i for i in texts if langs[i] == lang], proofs):
            expected[i] = (lang, subroot, root, "".join(proof + upper[lang]))
    assert {r.doc_id: (r.proof_of, r.subroot, r.root, "".join(r.proof).replace("+", "")) for r in rows} == expected


def test_changed_rows_do_not_lead_to_the_root(spark):
    table = documents(spark)
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    manifest = dataset_manifest(table, ["text"], "source", "doc_id", now=row_digest([changed]))
    rows = manifest.select("doc_id", (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("own"), (folded(F.col("now"), F.col("proof")) == F.col("root")).alias("now")).collect()
    null = {i for i, t in made_up_texts().items() if t is None}
    assert all(r.own for r in rows) and {r.doc_id for r in rows if not r.now} == {i for i in made_up_texts() if i % 5 == 0} - null


def test_odd_tables(spark):
    table = documents(spark, {1: "a", 2: None})
    assert dataset_manifest(table.limit(0), COLUMNS, "lang", "doc_id").count() == 0
    lone = dataset_manifest(table.limit(1), COLUMNS, "lang", "doc_id").first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []
    twice = dataset_manifest(table.union(table), COLUMNS, "lang", "doc_id")
    assert twice.count() == 4 and twice.where(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4
    assert dataset_manifest(table.withColumn("doc_id", F.lit(None).cast("bigint")), COLUMNS, "lang", "doc_id").count() == 2
