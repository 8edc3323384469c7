"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, components.

The signs of a vector's projections form a short sketch, and every hash table
reads its buckets from some of these signs. The tables hold sketches alone. Whole
vectors follow only for those whose sketch comes close to another in its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.components import connected_components
from seriesworks.llm.tables import stored

SKETCH_BITS = 256
BUCKET_ROWS = 1000
BLOCK_ROWS = 2000
PLACE = "length int, tbl int, code int, low int, high int"


def table_sizes(n: int, min_cosine: float, missed: float) -> tuple[int, int, int]:
    """Signs per bucket, number of tables, and the most signs in which two sketches may differ.

    Buckets hold about BUCKET_ROWS rows. The tables and the limit together miss a
    pair at ``min_cosine`` with probability ``missed`` at most.
    """
    bits = max(4, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS)))
    differ = math.acos(min_cosine) / math.pi
    chance = np.array([math.comb(SKETCH_BITS, d) * differ**d * (1 - differ) ** (SKETCH_BITS - d) for d in range(SKETCH_BITS + 1)])
    most = int(np.flatnonzero(1 - np.cumsum(chance) <= missed / 2)[0])
    apart = 1 - (1 - np.arange(SKETCH_BITS + 1) / SKETCH_BITS) ** bits
    tables = 1
    while chance[:most + 1] @ apart[:most + 1] ** tables > missed / 2:
        tables += 1
    return bits, tables, most


def sketches(vectors: np.ndarray) -> np.ndarray:
    """Signs of the projections of each vector on SKETCH_BITS random directions."""
    length = vectors.shape[1]
    return vectors @ np.random.default_rng(length).standard_normal((length, SKETCH_BITS)) > 0


def bucket_codes(signs: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket of every sketch in each table (tables x n), read from ``bits`` of its signs."""
    draw = np.random.default_rng(0)
    places = [draw.choice(SKETCH_BITS, bits, replace=False) for _ in range(tables)]
    return np.array([signs[:, p] @ (1 << np.arange(bits)) for p in places]).reshape(tables, len(signs))


def first_met(close: np.ndarray, left: np.ndarray, right: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs marked in ``close`` (left x right) that share no bucket of the ``earlier`` tables, each once."""
    i, j = np.nonzero(close)
    i, j = left[i], right[j]
    new = i < j if left is right else np.ones(len(i), bool)
    for codes in earlier:
        new &= codes[i] != codes[j]
    return i[new], j[new]


def _blocks(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two blocks that a group compares; a block with itself is given twice."""
    low, high = group["low"].iat[0], group["high"].iat[0]
    left = np.flatnonzero(group["side"] == low)
    return left, left if low == high else np.flatnonzero(group["side"] == high)


def _signs(group: pd.DataFrame) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), -1), axis=1)


def embedding_duplicates(vectors: DataFrame, min_cosine: float = 0.9, missed: float = 1e-4) -> DataFrame:
    """Links and component of every vector among vectors of cosine ``min_cosine`` or more.

    ``vectors`` needs ``vec_id`` (bigint, unique) and ``embedding`` (array of
    numbers); other columns are ignored. Returns ``vec_id, n_links, component_id,
    kept``. A pair of the least cosine is missed with probability ``missed``; no
    pair below it is linked. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different length.
    Equal vectors are compared once. An empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    bits, tables, most = table_sizes(classes.count(), min_cosine, missed)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["embedding"].str.len()):
                signs = sketches(np.stack(part["embedding"].to_numpy()))
                yield pd.DataFrame({"first_id": part["first_id"].to_numpy(), "length": length, "sketch": [s.tobytes() for s in np.packbits(signs, axis=1)],
                                    "codes": list(bucket_codes(signs, bits, tables).T)})

    coded = stored(classes.select("embedding", "first_id").mapInPandas(hashed, "first_id bigint, length int, sketch binary, codes array<int>"))
    spread = coded.select("first_id", "length", "sketch", F.posexplode("codes").alias("tbl", "code"))
    sizes = spread.groupBy("length", "tbl", "code").agg(F.count("*").alias("rows")).where("rows > 1").select(
        "length", "tbl", "code", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = spread.join(sizes, ["length", "tbl", "code"]).withColumn("side", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")).drop("other", "blocks")
    place = ["length", "tbl", "code", "low", "high"]

    def select_close(group: pd.DataFrame) -> pd.DataFrame:
        left, right = _blocks(group)
        signs = _signs(group)
        sides = signs.astype(np.float32) * 2 - 1
        close = sides[left] @ sides[right].T >= SKETCH_BITS - 2 * most
        i, j = first_met(close, left, right, bucket_codes(signs, bits, group["tbl"].iat[0]))
        return group.iloc[np.union1d(i, j)]

    close = placed.groupBy(place).applyInPandas(select_close, f"first_id bigint, sketch binary, side int, {PLACE}")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        left, right = _blocks(group)
        ids, copies = group["first_id"].to_numpy(), group["copies"].to_numpy()
        vectors = np.stack(group["embedding"].to_numpy())
        norms = np.sqrt((vectors * vectors).sum(1))
        linked = vectors[left] @ vectors[right].T >= min_cosine * np.outer(norms[left], norms[right])
        i, j = first_met(linked, left, right, bucket_codes(_signs(group), bits, group["tbl"].iat[0]))
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        low, before = np.arange(len(ids)), None
        while before is None or (low != before).any():
            before = low.copy()
            np.minimum.at(low, i, before[j])
            np.minimum.at(low, j, before[i])
        some = links > 0
        return pd.DataFrame({"vec_id": ids[some], "links": links[some].astype("int64"), "low_id": ids[low[some]]})

    found = stored(stored(close).join(classes, "first_id").groupBy(place).applyInPandas(link, "vec_id bigint, links bigint, low_id bigint"))
    components = connected_components(found.select("vec_id", "low_id")).withColumnRenamed("node", "first_id")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    known = classes.join(links, "first_id", "left").join(components, "first_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return embedding_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
