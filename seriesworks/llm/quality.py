"""Quality scores of documents from labelled examples.

Statistics of the whole text pass through random Fourier features, which
approximate a Gaussian kernel. Each partition sums its part of the normal
equations, so ridge regression sees every labelled row and the driver only sums
of fixed size. Isotonic regression turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.tables import stored
from seriesworks.llm.words import in_chunks, split_words, window_hashes

FEATURES = 192
RIDGE = 1e-3
BINS = 1000
FOLDS = 5

# Classes of bytes: letters (with all bytes of other scripts), capitals, digits, marks of prose, other marks.
LETTER, CAPITAL, DIGIT, PROSE, SYMBOL = 1, 2, 3, 4, 5
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[33:127] = SYMBOL
BYTE_CLASS[list(b".,;:'\"?-()")] = PROSE
BYTE_CLASS[48:58] = DIGIT
BYTE_CLASS[65:91] = CAPITAL
BYTE_CLASS[97:123] = BYTE_CLASS[128:] = LETTER
STATISTICS = ["letters", "capitals", "digits", "prose_marks", "symbols", "blanks", "words", "word_length", "distinct_words", "distinct_shingles", "repeats", "lines"]


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """A row of STATISTICS for each whole text; zeros for a text without words."""
    words = split_words(texts, lower=False)
    raw = np.frombuffer(words.data, np.uint8)
    kinds, lines = BYTE_CLASS[raw], raw == 10
    out = np.zeros((len(texts), len(STATISTICS)))
    shingles = window_hashes(words.hashes, 3)
    for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if start == end:
            continue
        a, b, n = words.starts[start], words.ends[end - 1], end - start
        own = words.hashes[start:end]
        grams = shingles[start:max(end - 2, start)]
        shares = np.bincount(kinds[a:b], minlength=6) / (b - a)
        out[i] = [*shares[1:], shares[0], np.log(n), np.log((b - a) / n), len(np.unique(own)) / n,
                  len(np.unique(grams)) / max(1, len(grams)), np.mean(own[1:] == own[:-1]) if n > 1 else 0, lines[a:b].sum() / n]
    return out


def fourier_features(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    draws = np.random.default_rng(7)
    waves = draws.standard_normal((x.shape[1], FEATURES)) / np.sqrt(x.shape[1] / 2)
    phase = draws.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((x - mean) / scale, -6, 6)
    return np.hstack([np.cos(x @ waves + phase) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing shares that fit the bins best: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for p, n in zip(positives, totals):
        pools.append([p, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + p, pools[-1][1] + n, pools[-1][2] + k]
    return np.repeat([p / n for p, n, _ in pools], [int(k) for *_, k in pools])


def remainder(doc_id: Column, parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Probability that each document is of good quality.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored. Fold 0 of five is held out of
    all learning, fold 4 calibrates, the others fit the weights; every labelled
    row of them counts. Returns ``doc_id, held_out, score, predicted`` (1 from
    ``threshold`` on). Null and empty texts are scored by their statistics, which
    are zero. Without labels nothing speaks against a document: scores are 1.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            rows = [row for part in in_chunks(texts) for row in text_statistics(texts[part])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": rows})

    measured = stored(documents.select("doc_id", "text").mapInPandas(measure, "doc_id bigint, x array<double>"))
    measured = measured.withColumn("fold", F.coalesce(remainder(F.col("doc_id"), FOLDS), F.lit(0)))
    known = measured.where("fold > 0").join(labels.select("doc_id", F.col("quality").cast("double").alias("y")).where("quality IN (0, 1)"), "doc_id")
    known = stored(known.select("x", "y", "fold"))
    columns = range(len(STATISTICS))
    moments = known.select(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in columns], F.count_distinct("y")).first()
    if moments[-1] == 0:
        weights = None
    else:
        mean, scale = np.array(moments[: len(columns)]), np.maximum(moments[len(columns):-1], 1e-6)
        weights = _ridge(known.where(F.col("fold") < FOLDS - 1), mean, scale)

    def raw(x: pd.Series) -> np.ndarray:
        return np.clip(fourier_features(np.stack(x.to_numpy()), mean, scale) @ weights, 0, 1)

    if weights is not None:
        def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"bin": np.rint(raw(batch["x"]) * BINS).astype(int), "y": batch["y"]})

        binned = known.where(F.col("fold") == FOLDS - 1).mapInPandas(bins, "bin int, y double")
        counts = binned.groupBy("bin").agg(F.sum("y").alias("y"), F.count("*").alias("n")).orderBy("bin").toPandas()  # at most BINS + 1 rows
        shares = isotonic(counts["y"].to_numpy(), counts["n"].to_numpy()) if len(counts) else counts["y"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = np.ones(len(batch))
            if weights is not None:
                value = raw(batch["x"])
                if len(counts):
                    value = np.interp(value * BINS, counts["bin"], shares)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["fold"] == 0, "score": value})

    scored = measured.mapInPandas(score, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _ridge(known: DataFrame, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Ridge weights from normal equations that every partition sums on its own."""
    size = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = fourier_features(np.stack(batch["x"].to_numpy()), mean, scale) if len(batch) else np.zeros((0, size))
            total += z.T @ np.column_stack([z, batch["y"]])
        yield pd.DataFrame({"row": range(size), "v": list(total)})

    parts = known.mapInPandas(sums, "row int, v array<double>")
    rows = parts.groupBy("row").agg(F.array(*[F.sum(F.col("v")[i]) for i in range(size + 1)]).alias("v")).orderBy("row").collect()
    if not rows:
        return np.eye(size)[-1]
    system = np.array([r["v"] for r in rows])
    count = max(1.0, system[-1, -2])
    return np.linalg.solve(system[:, :-1] + RIDGE * count * np.eye(size) / FEATURES, system[:, -1])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return score_quality(read("documents"), read("labels"))
