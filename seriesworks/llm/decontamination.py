"""Benchmark passages inside documents.

Windows as long as a benchmark item are compared with the items by SimHash:
fingerprints are cut into one block more than the radius, so two within the
radius agree on a whole block and meet in that block's index. What meets is
then compared exactly, by weighted overlap of word shingles. Only windows that
share a shingle with the benchmark are fingerprinted; others have overlap zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.words import in_chunks, mix, split_words, window_hashes

SHINGLE_WORDS = 5
ITEM_BLOCK = 20_000
# An overlap of 0.8 flips 10 of 64 bits on average. None of 6,000 such pairs flipped more
# than 20, and of unrelated pairs 3 in 1,000 flip no more.
RADIUS = 20
EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)


def simhash(shingles: np.ndarray) -> np.uint64:
    """Majority of each bit over the shingles, repeated ones counted each time."""
    bits = np.unpackbits(mix(shingles.copy()).view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(shingles)).view(np.uint64)[0]


def fingerprint_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """The value of each of the RADIUS + 1 blocks of each fingerprint."""
    widths = np.diff(EDGES).astype(np.uint64)
    return fingerprints[:, None] >> EDGES[:-1].astype(np.uint64) & (np.uint64(1) << widths) - np.uint64(1)


def weighted_overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of smaller counts over sum of larger counts of all shingles."""
    _, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(part, minlength=at.max() + 1) for part in (at[: len(a)], at[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class BenchmarkIndex:
    """Items of one shingle length: shingles, fingerprints and their block index."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray], size: int):
        self.ids, self.shingles, self.size = ids, shingles, size
        flat, owner = np.concatenate(shingles), np.repeat(np.arange(len(ids)), [len(s) for s in shingles])
        place = np.concatenate([np.arange(len(s)) for s in shingles])
        order = np.argsort(flat, kind="stable")
        self.known, self.owner, self.place = flat[order], owner[order], place[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[flat >> np.uint64(44)] = True
        self.fingerprints = np.array([simhash(s) for s in shingles])
        # For each block and value the items that have it, one bit each.
        values = fingerprint_blocks(self.fingerprints)
        self.blocks = np.stack([np.packbits(values == v, axis=0).T for v in range(1 << int(np.diff(EDGES).max()))], axis=1)

    def near(self, fingerprint: np.ndarray) -> np.ndarray:
        """Items within the radius of a fingerprint: they meet it in a block at least."""
        own = fingerprint_blocks(fingerprint)[0].astype(np.int64)
        met = np.bitwise_or.reduce(self.blocks[np.arange(len(own)), own])
        items = np.flatnonzero(np.unpackbits(met, count=len(self.ids)))
        return items[np.bitwise_count(self.fingerprints[items] ^ fingerprint) <= RADIUS]

    def windows(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """Start and shingle count of windows that a shared shingle lines up with an item."""
        at = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        low, high = (np.searchsorted(self.known, shingles[at], side) for side in ("left", "right"))
        found = set()
        for position, a, b in zip(at[high > low].tolist(), low[high > low], high[high > low]):
            for item, place in zip(self.owner[a:b].tolist(), self.place[a:b].tolist()):
                found.add((max(0, position - place), len(self.shingles[item])))
        return found

    def matches(self, shingles: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """Best overlap and its window start for every item found in a document."""
        best: dict[int, tuple[float, int]] = {}
        for start, count in sorted(self.windows(shingles)):
            own = shingles[start:start + count]
            for item in self.near(np.array([simhash(own)])).tolist():
                if min(len(own), len(self.shingles[item])) < least * max(len(own), len(self.shingles[item])):
                    continue
                overlap = weighted_overlap(own, self.shingles[item])
                if overlap >= least and overlap > best.get(item, (0.0, 0))[0]:
                    best[item] = (overlap, start)
        return best


def benchmark_indexes(items: pd.DataFrame) -> list[BenchmarkIndex]:
    """One index for each shingle length; items without words are left out."""
    words = split_words(items["text"].tolist(), lower=True)
    by_size: dict[int, tuple[list, list]] = {}
    for item, start, end in zip(items["item_id"].tolist(), words.bounds[:-1], words.bounds[1:]):
        if end > start:
            size = int(min(SHINGLE_WORDS, end - start))
            ids, shingles = by_size.setdefault(size, ([], []))
            ids.append(item)
            shingles.append(window_hashes(words.hashes[start:end], size))
    return [BenchmarkIndex(ids, shingles, size) for size, (ids, shingles) in by_size.items()]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """Every benchmark item that a document holds, with where and how closely.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. A window of an item's length matches at
    a weighted overlap of five-word shingles of ``min_overlap`` or more (A-Z in
    lower case; an item of fewer words is one shingle). Returns ``doc_id,
    item_id, start_word, overlap`` for the best window. Null texts and texts
    without words match nothing; without items or documents the result is empty.

    Items are sent to the tasks in blocks of at most ITEM_BLOCK rows, each
    compared with all documents in one scan.
    """
    schema = "doc_id bigint, item_id bigint, start_word bigint, overlap double"
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = -(-items.count() // ITEM_BLOCK)
    found = documents.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()

        def search(batches: Iterator[pd.DataFrame], part: pd.DataFrame = part) -> Iterator[pd.DataFrame]:
            indexes = benchmark_indexes(part)
            for batch in batches:
                texts, ids, rows = batch["text"].tolist(), batch["doc_id"].tolist(), []
                for chunk in in_chunks(texts):
                    words = split_words(texts[chunk], lower=True)
                    for index in indexes:
                        shingles = window_hashes(words.hashes, index.size)
                        for row in np.unique(np.searchsorted(words.bounds, index_hits(index, shingles), "right") - 1):
                            start, end = words.bounds[row], words.bounds[row + 1] - index.size + 1
                            best = index.matches(shingles[start:max(start, end)], min_overlap)
                            rows += [(ids[chunk.start + row], index.ids[i], at, overlap) for i, (overlap, at) in best.items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start_word", "overlap"])

        found = found.union(documents.select("doc_id", "text").mapInPandas(search, schema))
    return found


def index_hits(index: BenchmarkIndex, shingles: np.ndarray) -> np.ndarray:
    """Positions of shingles that the benchmark has too."""
    at = np.flatnonzero(index.maybe[shingles >> np.uint64(44)])
    return at[index.known[np.minimum(np.searchsorted(index.known, shingles[at]), len(index.known) - 1)] == shingles[at]]


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return benchmark_matches(read("documents"), read("benchmark"))
