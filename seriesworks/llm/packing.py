"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized once. Which lengths share a sequence is planned on the
histogram of lengths alone, which never has more entries than a sequence has
tokens; Spark then places every piece by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.llm.tables import stored
from seriesworks.llm.tokens import encoder

END_OF_DOCUMENT = 0
SLICE_ROWS = 1_000_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def length_patterns(counts: np.ndarray, size: int, partners: int = 6) -> list[tuple[int, ...]]:
    """Patterns of one to three present lengths that fill a sequence best.

    For every length, its best-filling partners, and for each pair the best third.
    """
    present = np.flatnonzero(counts)
    fitting = lambda space: present[: np.searchsorted(present, space, "right")]
    patterns = {(size,)} if counts[size] else set()
    for longest in present[::-1]:
        for second in fitting(min(longest, size - longest))[::-1][:partners]:
            third = fitting(min(second, size - longest - second))[-1:]
            patterns.add((int(longest), int(second), *map(int, third)))
    return sorted(patterns, key=lambda p: (size - sum(p), len(p), p))


def pattern_counts(patterns: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 30) -> list[float]:
    """Non-negative least squares: how often to use each pattern to match the histogram.

    Coordinate descent; each step fits one pattern's count exactly to what the
    others leave.
    """
    left = counts.astype(float).tolist()
    uses = [0.0] * len(patterns)
    norms = [sum(m * m for m in Counter(p).values()) for p in patterns]
    for _ in range(sweeps):
        for i, pattern in enumerate(patterns):
            change = max(-uses[i], sum(left[n] for n in pattern) / norms[i])
            if change:
                uses[i] += change
                for n in pattern:
                    left[n] -= change
    return uses


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with whole repeat counts that use up the histogram exactly.

    ``counts[n]`` is the number of pieces of length n, up to ``size``. Fitted
    counts are rounded down; what remains is packed best fit first, longest
    piece first, repeating each pattern as often as the lengths last.
    """
    left = counts.copy()
    plan = []

    def use(pattern: tuple[int, ...], most: int) -> None:
        times = min([most, *(int(left[n]) // m for n, m in Counter(pattern).items())])
        if times > 0:
            for n in pattern:
                left[n] -= times
            plan.append((pattern, times))

    patterns = [p for p in length_patterns(counts, size) if size - sum(p) <= size // 512]
    for pattern, times in zip(patterns, pattern_counts(patterns, counts)):
        use(pattern, int(times))
    while left.any():
        present, taken, space, pattern = np.flatnonzero(left), Counter(), size, []
        at = len(present) - 1
        while at >= 0:
            n = int(present[at])
            if n <= space and taken[n] < left[n]:
                fits = min(space // n, int(left[n]) - taken[n])
                pattern += [n] * fits
                taken[n] += fits
                space -= n * fits
            at = min(at, np.searchsorted(present, space, "right")) - 1
        use(tuple(pattern), int(left.max()))
    return plan


def sequence_slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where ranks of each length go: from ``first`` on, to ``sequence`` on, at ``offset``."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and one end mark. One longer than ``size`` is cut so
    that all pieces but the first are full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer_path), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``size`` tokens as it can.

    ``documents`` needs ``doc_id`` (bigint, not null) and ``text``; other columns
    are ignored. A null or empty text is the end mark alone. Returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents longer than ``size`` are cut. An empty table gives no rows.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer_path, size))
    histogram = pieces.groupBy("length").count().collect()  # at most ``size`` rows
    counts = np.zeros(size + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    slots = sequence_slots(plan_sequences(counts, size))

    # Ranks within a length: slices of the ids, counted, then numbered one by one.
    slices = int(counts.max()) // SLICE_ROWS + 8
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("length", "slice").count().select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    ranked = sliced.withColumn("within", within).join(starts, ["length", "slice"]).withColumn("rank", F.col("ahead") + F.col("within") - 1)

    keys = slots["length"].to_numpy() << 48 | slots["first"].to_numpy()
    first, sequence, offset = (slots[c].to_numpy() for c in ("first", "sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() << 48 | rank, "right") - 1
            yield batch.assign(sequence_id=sequence[at] + rank - first[at], offset=offset[at])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInPandas(place, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
