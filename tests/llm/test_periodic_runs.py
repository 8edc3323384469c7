"""Periodic runs against a comparison of every word with every later one."""

import random
import re

from seriesworks.llm.periodic_runs import find_periodic_runs, periodic_runs, repeated_stretches
from seriesworks.llm.words import split_words
from tests.llm.corpus import documents, made_up_texts


def plain_runs(words: list[str]) -> list[list[int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted([*run, period] for run, period in found.items())


def made_up_repeats(draw: random.Random) -> list[str]:
    """Words of a few kinds with a stretch that goes round and round."""
    kinds = draw.choice([1, 2, 3, 50])
    words = [str(draw.randrange(kinds)) for _ in range(draw.choice([0, 1, 11, 12, 40, 120]))]
    at = draw.randrange(len(words) + 1)
    loop = words[at:at + draw.randint(1, 20)]
    return words[:at] + (loop * 80)[:draw.randint(0, 80)] + words[at:]


def test_runs_of_many_texts_at_once():
    draw = random.Random(1)
    for _ in range(300):
        texts = [made_up_repeats(draw) for _ in range(draw.randint(1, 5))]
        words = split_words([" ".join(t) for t in texts], lower=False)
        got = periodic_runs(words.hashes, repeated_stretches(words.hashes, words.bounds))
        assert sorted(got.tolist()) == sorted([a + start, a + start + length, period] for a, t in zip(words.bounds.tolist(), texts) for start, length, period in plain_runs(t))


def test_documents(spark):
    draw = random.Random(2)
    texts = made_up_texts() | {100 + i: "\n ".join(made_up_repeats(draw)) for i in range(100)} | {300: "é ü " * 9 + "end"}
    table = documents(spark, texts)
    rows = find_periodic_runs(table).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        assert row.n_words == len(words)
        if len(words) < 3000:
            runs = plain_runs(words)
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.runs == runs and row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert find_periodic_runs(table.limit(0)).count() == 0


def test_long_text_of_one_word(spark):
    row = find_periodic_runs(documents(spark, {1: "word " * 300_000})).first()
    assert (row.runs, row.collapsed) == ([[0, 300_000, 1]], "word")
