"""Near duplicates, repeated passages and embeddings against brute force on made-up rows."""

import hashlib
import math
import re
import time

import numpy as np
import pytest

from seriesworks.llm import components, embedding_duplicates, near_duplicates, repeated_passages
from tests.llm.corpus import documents, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(texts, percent=85):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, smallest_reachable(sets, links)


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts()
    sets, root = expected_components(texts)
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(sets[i]), root[i], root[i] == i) for i in texts}
    assert len(set(root.values())) < len(root) - 5


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = made_up_texts()[65].split(" ")[:80]
    texts = {i: " ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(30)} | {99: " ".join(base)}
    _, root = expected_components(texts)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == root


def test_signatures_estimate_similarity():
    draws = np.random.default_rng(1).integers(0, 1 << 63, 1500, dtype=np.uint64)
    a, b = draws[:1200], draws[300:]
    one = near_duplicates.superminhash(np.concatenate([a, b]), np.repeat([0, 1], 1200), 2, 120)
    assert abs((one[0] == one[1]).mean() - 900 / 1500) < 0.15
    assert (near_duplicates.superminhash(a[::-1].copy(), np.zeros(1200, int), 1, 120)[0] == one[0]).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 90)] + [(200, 100), (100, 300), (7, 7), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 1 for i in range(2, 91)} | {200: 100, 300: 100}


def test_repeated_passages_equal_brute_force(spark):
    texts, seen, expected = made_up_texts(), set(), {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert all(sum(b - a for a, b in r.removed) == r.n_removed for r in rows)
    assert sum(r.n_removed > 0 for r in rows) > 5


def test_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 16)
    draws = np.random.default_rng(2)
    centres = draws.standard_normal((12, 16))
    vectors = {i: (centres[i % 12] + draws.standard_normal(16) * 0.35).tolist() for i in range(150)}
    vectors |= {150: vectors[0], 151: vectors[0], 152: [2 * x for x in vectors[5]]}
    odd = {160: None, 161: [], 162: [0.0] * 16, 163: [math.nan] * 16, 164: [1.0, None] * 8, 165: [math.inf] * 16, 166: vectors[3][:8]}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, embedding array<double>")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    root = smallest_reachable(vectors | odd, links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.embedding_duplicates(table).collect()}
    assert got == {i: (sum(i in pair for pair in links), root[i], root[i] == i) for i in vectors | odd}


@pytest.mark.parametrize("rows", [50_000, 5_000_000])
def test_tables_find_pairs_of_the_least_cosine(rows):
    draws = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    one, other = unit(draws.standard_normal((4000, 64))), draws.standard_normal((4000, 64))
    near = 0.9 * one + math.sqrt(0.19) * unit(other - (other * one).sum(1, keepdims=True) * one)
    bits, tables, most = embedding_duplicates.table_sizes(rows, 0.9, 1e-4)
    a, b = embedding_duplicates.sketches(one), embedding_duplicates.sketches(near)
    met = (embedding_duplicates.bucket_codes(a, bits, tables) == embedding_duplicates.bucket_codes(b, bits, tables)).any(0)
    assert (met & ((a != b).sum(1) <= most)).mean() > 0.999


def test_empty_tables(spark):
    none = documents(spark, {})
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert embedding_duplicates.embedding_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_many_similar_sets_below_the_threshold_take_little_time():
    draws = np.random.default_rng(1)
    common = np.arange(1500)
    sets = [np.sort(np.concatenate([common, draws.integers(2000, 1 << 60, 350)])) for _ in range(2000)]
    began = time.process_time()
    labels = near_duplicates.linked_labels(sets, 85)
    assert len(set(labels.tolist())) == 2000 and time.process_time() - began < 10
