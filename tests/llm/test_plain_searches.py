"""Credentials and benchmark passages against plain searches on made-up texts."""

import random
import re
from collections import Counter

from seriesworks.llm import decontamination, secrets
from tests.llm.corpus import documents, made_up_texts

PLAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]


def test_credentials_equal_a_plain_search(spark):
    # Pieces from which credentials are made up for the test.
    pieces = ["password", "Secret", "api_key", "APIKEY", "token", "AKIA", "ABCDEFGH", "0123456789", "abcdef", "=", " : ", "'", '"', " ", "é", "\n", "漢", "/x-", "😀"]
    draw = random.Random(6)
    texts = {i: "".join(draw.choices(pieces, k=draw.randint(0, 60))) for i in range(1500)} | {2000: None, 2001: ""}
    expected = {}
    for i, text in texts.items():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(PLAIN)
                 for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
        expected[i] = [(kind, start, end) for start, _, kind, end in sorted(spans)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "opaque"] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found == expected and sum(map(len, expected.values())) > 500


def test_benchmark_passages_equal_a_plain_search(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    items = {i: draw.choices(words, k=draw.randint(3, 60)) for i in range(40)}
    texts = {}
    for i in range(120):
        # Passages are copied with none to several words changed.
        passage = list(items[draw.randrange(40)])
        for _ in range(draw.choice([0, 0, 1, 2, 6])):
            passage[draw.randrange(len(passage))] = "other"
        texts[i] = " ".join(draw.choices(words, k=30) + passage + draw.choices(words, k=30))
    texts |= {200 + i: t for i, t in made_up_texts(10).items()}

    def counts(part, size):
        return Counter(tuple(part[i:i + size]) for i in range(len(part) - size + 1))

    expected = set()
    for doc, text in texts.items():
        own = (text or "").lower().split()
        for item, passage in items.items():
            size, target = min(5, len(passage)), counts(passage, min(5, len(passage)))
            for start in range(max(1, len(own) - len(passage) + 1)) if set(own) & set(passage) else ():
                window = counts(own[start:start + len(passage)], size)
                if (window & target).total() >= 0.8 * (window | target).total():
                    expected.add((doc, item))
                    break
    benchmark = spark.createDataFrame([(i, " ".join(p).upper()) for i, p in items.items()], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert found == expected and len(expected) > 50
