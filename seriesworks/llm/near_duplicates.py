"""Near-duplicate documents by the overlap of their word shingles.

Documents with the same shingles form one class and are compared once. Each
class gets a SuperMinHash signature; classes that agree on a band of it form
loose groups, and inside each loose group every link is confirmed on the full
shingle sets. Only group memberships are shuffled, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.components import connected_components
from seriesworks.llm.tables import stored
from seriesworks.llm.words import BASE, in_chunks, mix, range_hashes, split_words, window_hashes

SHINGLE_WORDS = 5
# 24 bands of 5 values miss a pair of similarity 0.85 about once in a million.
BANDS, BAND_VALUES = 24, 5
BLOCK_SHINGLES = 1_000_000
MARK_BITS = 1 << 23
_UNSET = np.uint64((1 << 64) - 1)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = split_words(texts, lower=True)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        own = words.hashes[start:end]
        sets.append(np.unique(window_hashes(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own)
    return sets


def superminhash(elements: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """SuperMinHash signatures (n x size) of the element sets given by ``owner``.

    Every element visits all slots in an order of its own, with value j + random
    in [0, 1) at its j-th visit; a slot keeps its smallest value. Once all slots
    of a set are filled at level j, later visits cannot lower any, so the set
    is finished. The level is held in the top byte of the value.
    """
    signature = np.full(n * size, _UNSET)
    order = None
    for level in range(size):
        draw = mix(elements + np.uint64((level + 1) * BASE & (1 << 64) - 1))
        pick = level + ((draw >> np.uint64(32)) * np.uint64(size - level) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, level]
        value = np.uint64(level << 56) | (mix(draw) >> np.uint64(8))
        np.minimum.at(signature, owner * size + slot, value)
        open_sets = (signature.reshape(n, size) >= np.uint64((level + 1) << 56)).any(1)
        going = open_sets[owner]
        if not going.any():
            break
        elements, owner = elements[going], owner[going]
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), pick[going]] = 0
        else:
            order = order[going]
    return signature.reshape(n, size)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; the band's number is part of it."""
    starts = np.arange(signatures.size // BAND_VALUES) * BAND_VALUES
    hashes = range_hashes(mix(signatures.reshape(-1)), starts, starts + BAND_VALUES).reshape(-1, BANDS)
    return mix(hashes + np.arange(1, BANDS + 1, dtype=np.uint64))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in in_chunks(texts):
            sets = shingle_sets(texts[part])
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            bands = band_hashes(superminhash(np.concatenate(sets), owner, len(sets), BANDS * BAND_VALUES)).view(np.int64)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[part],
                "n_shingles": sizes,
                "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bands": list(bands),
            })


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in in_chunks(texts):
            yield batch[["grp", "left", "right", "doc_id"]][part].assign(shingles=[s.view(np.int64) for s in shingle_sets(texts[part])])


def linked_labels(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set the index of a set it is connected with, equal within a component.

    Two sets are linked if 100 * intersection >= min_percent * union. Linked sets
    share one of their rarest elements: so many of each set that the others alone
    are too few for a link. Only sets that do, and whose sizes allow a link, are
    compared in full, and none once they are connected.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(n), sizes)
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(uses), np.int64)
    rarity[np.argsort(uses, kind="stable")] = np.arange(len(uses))
    element = np.sort(owner << 32 | rarity[element]) & (1 << 32) - 1  # of each set, rarest first

    rare = np.arange(len(element)) - first[owner] <= sizes[owner] - -(-min_percent * sizes[owner] // 100)
    rare_element, rare_owner = element[rare], owner[rare]
    by_element = np.argsort(rare_element, kind="stable")
    holders = rare_owner[by_element]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(rare_element, minlength=len(uses)))])
    labels, marked, near = np.arange(n), np.zeros(len(uses), bool), np.zeros(n, bool)
    for i in range(n):
        own = element[first[i]:first[i + 1]]
        near[:] = False
        own_rare = own[: np.count_nonzero(rare[first[i]:first[i + 1]])]
        for e in own_rare[bounds[own_rare + 1] - bounds[own_rare] > 1]:
            near[holders[bounds[e]:bounds[e + 1]]] = True
        others = np.flatnonzero(near & (labels != labels[i]))
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[(others > i) & (100 * small >= min_percent * large)]
        if not len(others):
            continue
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[element[first[j]:first[j + 1]]]) for j in others])
        marked[own] = False
        linked = others[100 * shared >= min_percent * (sizes[i] + sizes[others] - shared)]
        if len(linked):
            labels[np.isin(labels, labels[linked])] = labels[i]
            if (labels == labels[0]).all():
                break
    return labels


def near_duplicates(documents: DataFrame, min_percent: int = 85) -> DataFrame:
    """Component of near-duplicates of every document.

    ``documents`` needs ``doc_id`` (bigint, unique) and ``text``; other columns
    are ignored. Two documents are linked if their sets of five-word shingles
    (words split at ASCII white space, A-Z lower-cased) overlap by at least
    ``min_percent`` percent of their union. Returns ``doc_id, n_shingles,
    component_id, kept``; the component is named by its smallest doc_id, which
    is the one kept. A text that is null or without words has no shingles and
    is linked with nothing. Rows with a null doc_id are left out. An empty table
    gives an empty result.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = stored(documents.mapInPandas(_sketch, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"))
    classes = sketches.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    rows = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    loose = connected_components(rows.join(shared.select("band", "low"), "band").select("doc_id", "low"))
    links = _confirmed(documents, loose, sketches, min_percent)
    confirmed = connected_components(links).select(F.col("node").alias("first_id"), "component")

    member = sketches.join(classes, "content", "left").join(confirmed, "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return member.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _confirmed(documents: DataFrame, loose: DataFrame, sketches: DataFrame, min_percent: int) -> DataFrame:
    """Links that connect the members of each loose group as the full sets do.

    A group with more than BLOCK_SHINGLES shingles is cut into blocks of about
    that many, and every pair of blocks is compared in a task of its own.
    """
    loose = stored(loose)
    members = loose.select("node", F.col("component").alias("grp")).union(loose.select("component", "component").distinct())
    sizes = members.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = sizes.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "grp").select(F.col("node").alias("doc_id"), "grp", "blocks", block.alias("block"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "grp", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    sets = documents.where(_marked(members)("doc_id")).join(placed, "doc_id").mapInPandas(_with_shingles, "grp bigint, left int, right int, doc_id bigint, shingles array<bigint>")

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        labels = linked_labels(group["shingles"].tolist(), min_percent)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[labels]})[ids != ids[labels]]

    return sets.groupBy("grp", "left", "right").applyInPandas(connect, "a bigint, b bigint")


def _marked(members: DataFrame) -> Callable[[str], Column]:
    """A test of ids that passes all ``node`` ids and few others.

    Keeps most texts out of the shuffle. The bits are of a fixed number, so with
    very many members the test passes more ids, never fewer.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(MARK_BITS)) + 1
    rows = members.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    parts = {r["part"]: np.frombuffer(r["bits"], np.uint8) for r in rows}
    marks = np.concatenate([parts.get(i, np.zeros(4096, np.uint8)) for i in range(1, MARK_BITS // 32768 + 1)])

    @F.pandas_udf("boolean")
    def marked(at: pd.Series) -> pd.Series:
        place = at.to_numpy()
        return pd.Series((marks[place >> 3] >> (place & 7) & 1).astype(bool))

    return lambda doc_id: marked(F.pmod(F.xxhash64(doc_id), F.lit(MARK_BITS)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
