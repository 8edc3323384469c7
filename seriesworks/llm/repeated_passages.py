"""Removal of passages that an earlier document already has.

Every window of 50 consecutive words gets a Rabin-Karp hash. To count them
without shuffling one row per word, each window first names its anchor, the
smallest hash among the 20-word runs inside it. Equal windows have equal
anchors, so only windows whose anchor occurs in several documents are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.tables import stored
from seriesworks.llm.words import in_chunks, split_words, window_hashes

WINDOW_WORDS = 50
RUN_WORDS = 20


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window of a document's word hashes."""
    runs = window_hashes(words, RUN_WORDS)
    width = window - RUN_WORDS + 1
    return np.lib.stride_tricks.sliding_window_view(runs, width).min(1) if len(runs) >= width else runs[:0]


def _documents(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
    """Row number, word hashes and words of each text."""
    texts = batch["text"].tolist()
    for part in in_chunks(texts):
        words = split_words(texts[part], lower=False)
        for row, start, end in zip(range(part.start, part.stop), words.bounds[:-1], words.bounds[1:]):
            data = words.data[words.starts[start]:words.ends[end - 1]] if end > start else b""
            yield row, words.hashes[start:end], data.split()


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed.

    ``documents`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored. A word goes if a window of ``window`` words that covers it also
    starts in a document with a smaller doc_id; windows are judged on the input.
    Returns ``doc_id, n_words, n_removed, kept_sha256``, the digest of the kept
    words joined by one space, and ``removed``: the maximal intervals of removed
    words as ``start, end`` pairs. A null text has no words. An empty table gives
    an empty result.
    """
    documents = documents.select("doc_id", "text")

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(words), _digest(words), np.unique(window_anchors(hashes, window)).view(np.int64)) for _, hashes, words in _documents(batch)]
            yield pd.DataFrame(rows, columns=["n_words", "sha256", "anchors"]).assign(doc_id=batch["doc_id"].to_numpy())

    outlines = stored(documents.mapInPandas(outline, "doc_id bigint, n_words bigint, sha256 string, anchors array<bigint>"))
    firsts = outlines.where(F.col("n_words") >= window).groupBy("sha256").agg(F.min("doc_id").alias("first_id"))
    distinct = outlines.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    anchors = distinct.select("doc_id", F.explode("anchors").alias("hash"))
    shared = anchors.join(_in_several(anchors), "hash").groupBy("doc_id").agg(F.collect_list("hash").alias("anchors"))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, hashes, _ in _documents(batch):
                known = np.isin(window_anchors(hashes, window).view(np.int64), batch["anchors"].iat[row])
                found.append(np.unique(window_hashes(hashes, window)[known]).view(np.int64))
            yield batch[["doc_id", "text"]].assign(windows=found)

    possible = stored(documents.join(shared, "doc_id").mapInPandas(candidates, "doc_id bigint, text string, windows array<bigint>"))
    windows = possible.select("doc_id", F.explode("windows").alias("hash"))
    repeated = windows.join(_in_several(windows), "hash").where("first_id < doc_id").groupBy("doc_id").agg(F.collect_list("hash").alias("windows"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, hashes, words in _documents(batch):
                starts = np.flatnonzero(np.isin(window_hashes(hashes, window).view(np.int64), batch["windows"].iat[row]))
                change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                kept = [w for w, out in zip(words, gone) if not out]
                rows.append((int(gone.sum()), _digest(kept), edges.reshape(-1, 2).tolist()))
            yield pd.DataFrame(rows, columns=["cut", "left_sha256", "intervals"]).assign(doc_id=batch["doc_id"].to_numpy())

    cuts = possible.select("doc_id", "text").join(repeated, "doc_id").mapInPandas(cut, "doc_id bigint, cut bigint, left_sha256 string, intervals array<array<bigint>>").dropDuplicates(["doc_id"])
    copy = F.col("first_id") < F.col("doc_id")
    whole = F.array(F.array(F.lit(0).cast("bigint"), F.col("n_words")))
    none = F.array().cast("array<array<bigint>>")
    return outlines.drop("anchors").join(firsts, "sha256", "left").join(cuts, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(_digest([]))).otherwise(F.coalesce("left_sha256", "sha256")).alias("kept_sha256"),
        F.when(copy, whole).otherwise(F.coalesce("intervals", none)).alias("removed"))


def _in_several(hashes: DataFrame) -> DataFrame:
    """Hashes that occur in more than one document, with the first of these."""
    return hashes.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id").drop("last_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with passages of 50 or more repeated words removed."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
