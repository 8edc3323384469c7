"""License notices in texts, found even where they were slightly retyped.

A notice that was changed in at most k places still holds one of k + 1 parts of
it unchanged. These parts are looked up as plain strings; only around a hit does
a bounded-error match decide whether, where and with how many edits the notice stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that name a license on their own.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Opening words of common notices, as they read in lower case without punctuation.
NOTICES = NAMES | {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "it under the terms of the gnu general public license as published by": "gpl",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc",
    "creative commons attribution": "cc",
}
CHARACTERS_PER_EDIT = 16
MATCHES = "array<struct<label:string,phrase:string,first_word:bigint,last_word:bigint,edits:int,likeness:double>>"

# Letters A-Z in lower case; every other ASCII character but digits and letters is a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Notice(NamedTuple):
    """A phrase between blanks, the edits it may have, its parts by offset, and its bounded-error pattern."""

    label: str
    phrase: bytes
    edits: int
    parts: list[tuple[int, bytes]]
    pattern: regex.Pattern


def prepare(phrase: str, label: str) -> Notice:
    """A notice ready for the search, with one edit allowed per CHARACTERS_PER_EDIT characters."""
    text, edits = phrase.encode(), len(phrase.encode()) // CHARACTERS_PER_EDIT
    cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
    parts = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
    return Notice(label, text, edits, parts, regex.compile(b"(?b) (?:%b){e<=%d} " % (regex.escape(text, literal_spaces=True), edits)))


def notice_spans(words: bytes, notice: Notice) -> dict[int, tuple[int, int]]:
    """End and edits by start of every place in ``words`` where the notice stands.

    ``words`` has one blank before, between and after its words.
    """
    size, found = len(notice.phrase), {}
    for offset, part in notice.parts:
        hit = words.find(part)
        while hit >= 0:
            start = hit - offset
            if start > 0 and words[start - 1:start + size + 1] == b" %b " % notice.phrase:
                found[start] = (start + size, 0)
            elif notice.edits:
                match = notice.pattern.search(words, max(0, start - 1 - notice.edits), start + size + 1 + notice.edits)
                if match:
                    best = (match.end() - 1, sum(match.fuzzy_counts))
                    found[match.start() + 1] = min(found.get(match.start() + 1, best), best, key=lambda f: f[1])
            hit = words.find(part, hit + 1)
    return found


def find_notices(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """License notices of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``notices`` maps phrases of lower-case words to labels. Words are runs of
    letters, digits and characters beyond ASCII. Returns ``doc_id, n_words`` and
    ``notices``, an array by first word of structs ``label, phrase, first_word,
    last_word, edits, likeness``; words count from 0, and the likeness is the share
    of the phrase that was not edited. Exact places are all reported, overlapping ones
    too. A null or empty text has no words. Rows come back one for one, repeated
    ones too; an empty table gives no rows.
    """
    phrases = NOTICES if notices is None else notices

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prepared = [prepare(*item) for item in phrases.items()]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
                joined = b" %b " % b" ".join(words)
                spans = sorted((start, end, edits, n) for n in prepared for start, (end, edits) in notice_spans(joined, n).items())
                at = number = 0
                found = []
                for start, end, edits, n in spans:
                    number += joined.count(b" ", at, start)
                    at = start
                    found.append({"label": n.label, "phrase": n.phrase.decode(), "first_word": number - 1,
                                  "last_word": number - 1 + joined.count(b" ", start, end), "edits": edits, "likeness": 1 - edits / len(n.phrase)})
                rows.append((len(words), found))
            yield pd.DataFrame(rows, columns=["n_words", "notices"]).assign(doc_id=batch["doc_id"])

    return documents.select("doc_id", "text").mapInPandas(search, f"doc_id bigint, n_words bigint, notices {MATCHES}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of all documents: places of their names, labels with and without edits, and the best likeness."""
    found = find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    named = F.filter("notices", lambda n: n["phrase"].isin(list(NAMES)) & (n["edits"] == 0))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda n: n["label"]))), ",")
    place = lambda f: f(F.transform(named, lambda n: n["first_word"]))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        place(F.array_min).alias("first_word"), place(F.array_max).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["likeness"])), F.lit(0.0)).alias("score"))
