"""Language of whole texts by sparse logistic regression on character n-grams.

Document frequencies are counted over the whole training fold; the weights are
fitted on a bounded sample of it with follow-the-regularised-leader steps, whose
elastic-net penalties keep rare n-grams at zero, and calibrated by temperature.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.quality import remainder
from seriesworks.llm.tables import stored
from seriesworks.llm.words import in_chunks

ORDERS = (1, 2, 3)
BITS = 15
BUCKETS = 1 << BITS
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
SAMPLE_ROWS = 4000  # labelled rows that the weights are fitted on, at most
STEP, L1, L2, EPOCHS = 2.0, 2e-4, 1e-5, 3
TEMPERATURES = np.geomspace(0.05, 20, 60)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, itself if a letter, else 32."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(c).isalpha() for c in range(len(points))], points, np.uint32(32))


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of the lower-cased texts: buckets (a row per order), text bounds, letters or not.

    What is no letter counts as a blank; texts are framed by blanks.
    """
    parts = [f" {(t or '').lower()} ".encode("utf-32-le", "surrogatepass") for t in texts]
    codes = _letters()[np.frombuffer(b"".join(parts) + b" \0\0\0" * 2, np.uint32)]
    bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])])
    n, hashes, rows = len(codes) - 2, np.zeros(len(codes) - 2, np.uint32), []
    for order in ORDERS:
        hashes = (hashes + codes[order - 1:order - 1 + n] + np.uint32(order)) * np.uint32(0x9E3779B1)
        rows.append(hashes >> np.uint32(32 - BITS))
    letters = np.add.reduceat(codes[:n] != 32, bounds[:-1]) > 0
    return np.array(rows), bounds, letters


def text_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and relative frequencies of each text."""
    rows, bounds, _ = ngram_buckets(texts)
    for a, b in zip(bounds[:-1], bounds[1:]):
        counts = np.bincount(rows[:, a:b].ravel(), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield used, counts[used] / (b - a)


class LanguageModel(NamedTuple):
    """Weights (buckets x languages) already multiplied by inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def logits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        rows, bounds, letters = ngram_buckets(texts)
        each = sum(self.weights[r] for r in rows)
        return np.add.reduceat(each, bounds[:-1]) / np.diff(bounds)[:, None], letters


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_language_model(sample: pd.DataFrame, idf: np.ndarray) -> LanguageModel:
    """Fit on ``buckets, shares, lang`` rows; every fifth row only sets the temperature."""
    languages = sorted(sample["lang"].unique())
    target = np.array([languages.index(x) for x in sample["lang"]])
    used = [np.asarray(b, np.int64) for b in sample["buckets"]]
    values = [idf[b] * np.asarray(v) for b, v in zip(used, sample["shares"])]
    z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((1e-3 + np.sqrt(n)) / STEP + L2)

    fitted = [i for i in range(len(sample)) if i % 5 or len(sample) < 10]
    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in order.permutation(fitted):
            rows, x = used[i], values[i]
            w = weights(z[rows], n[rows])
            error = softmax(x @ w)
            error[target[i]] -= 1
            g = np.outer(x, error)
            z[rows] += g - (np.sqrt(n[rows] + g * g) - np.sqrt(n[rows])) / STEP * w
            n[rows] += g * g
    w = weights(z, n)
    held = [i for i in range(len(sample)) if i % 5 == 0]
    logits = np.array([values[i] @ w[used[i]] for i in held])
    loss = [-np.log(softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean() for t in TEMPERATURES]
    return LanguageModel(languages, (w * idf[:, None]).astype(np.float32), float(TEMPERATURES[np.argmin(loss)]))


def identify_languages(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The language of every whole text, learned from those that name theirs.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    Fold 2 of four is held out of all learning. The weights are fitted on at most
    ``sample_rows`` labelled texts, n-gram frequencies on all texts. Returns ``doc_id, held_out,
    lang_pred, score``. A text that is null or has no letter gets ``und`` at score
    0, as does every text if no language is named at all.
    """
    documents = documents.select("doc_id", "text", "lang", F.coalesce(remainder(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"))
    labelled = documents.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in in_chunks(batch["text"].tolist(), 1 << 20):
                rows, bounds, _ = ngram_buckets(batch["text"].tolist()[part])
                texts += len(bounds) - 1
                for a, b in zip(bounds[:-1], bounds[1:]):
                    seen = np.zeros(BUCKETS, bool)
                    seen[rows[:, a:b]] = True
                    total += seen
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": [*used, -1], "texts": [*total[used], texts]})

    counts = labelled.select("text").mapInPandas(frequencies, "bucket int, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    found = dict(zip(counts["bucket"], counts["texts"]))
    frequency = np.array([found.get(b, 0) for b in range(BUCKETS)])
    idf = np.log((1 + found.get(-1, 0)) / (1 + frequency)) + 1

    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return documents.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_rows / len(sizes) / size)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1_000_003)) / 1_000_003

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [f for part in in_chunks(batch["text"].tolist(), 1 << 20) for f in text_features(batch["text"].tolist()[part])]
            yield pd.DataFrame({"buckets": [p[0] for p in pairs], "shares": [p[1] for p in pairs], "lang": batch["lang"]})

    sample = stored(labelled.where(draw < share).select("text", "lang", "doc_id").orderBy("doc_id").mapInPandas(features, "buckets array<int>, shares array<float>, lang string"))
    model = fit_language_model(sample.toPandas(), idf)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            texts, best, score = batch["text"].tolist(), [], []
            for part in in_chunks(texts, 1 << 20):
                logits, letters = model.logits(texts[part])
                chances = softmax(logits / model.temperature)
                best += np.where(letters, chances.argmax(1), len(names) - 1).tolist()
                score += np.where(letters, chances.max(1), 0.0).tolist()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": names[best], "score": score})

    return documents.select("doc_id", "held_out", "text").mapInPandas(predict, "doc_id bigint, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
