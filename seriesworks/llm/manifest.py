"""A Merkle manifest of a dataset: one root digest vouches for every row.

Rows are leaves of one binary tree per group, and the tops of these trees are
the leaves of a last one. Only every few levels of a tree are stored. A row's
proof, the digests beside its way to the root, needs the levels between as well:
they are hashed again, one small subtree at a time, and dropped at once.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesworks.llm.tables import stored

LEVELS = 8
# Stands in a proof's step for the digest that the step is applied to.
OWN = "+"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest), 256))


def subtree(leaves: list[str], height: int) -> list[list[str]]:
    """Digests of each level from ``leaves`` up; a node without a neighbour is hashed alone."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _height(size: int, levels: int) -> int:
    """Levels from a row of ``size`` nodes to the next stored one."""
    return min(levels, (size - 1).bit_length())


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` in the order of their tree, and the tree's ``size``.

    Rows are sorted across partitions once. Counts per partition and tree then
    give every partition its offsets, so that no task sees a whole tree.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    whole = Window.partitionBy("tree")
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return ordered.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The stored levels of every tree: ``nodes``, then each ``levels``-th level up to the tops."""

    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        size = int(group["size"].iloc[0])
        digests = subtree(group["digest"].tolist(), _height(size, levels))[-1]
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "at": int(group["at"].iloc[0]) >> levels, "size": -(-size >> levels), "digest": digests})

    stages = [nodes]
    while (stages[-1].agg(F.max("size")).first()[0] or 1) > 1:
        below = stages[-1].select("tree", "at", "size", "digest")
        stages.append(stored(below.groupBy("tree", F.shiftright("at", levels)).applyInPandas(top, "tree string, at bigint, size bigint, digest string")))
    return stages


def _descend(stages: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """``stages[0]`` with the columns ``subroot, root, proof`` of its rows.

    ``tops`` has these columns for the top of each tree. Every subtree is hashed
    again next to the proof of its top, which its members share from there on.
    """
    above = tops
    for nodes in reversed(stages[:-1]):
        shared = [f for f in above.schema.fields if f.name in ("subroot", "root", "proof")]

        def prove(group: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("at").reset_index(drop=True)
            rows = subtree(group["digest"].tolist(), _height(int(group["size"].iloc[0]), levels))[:-1]
            end, proofs = list(upper["proof"].iloc[0]), []
            for place in range(len(group)):
                steps = []
                for row in rows:
                    beside = place ^ 1
                    step = OWN if beside >= len(row) else OWN + row[beside] if beside > place else row[beside] + OWN
                    steps.append(step)
                    place >>= 1
                proofs.append(steps + end)
            return group.assign(subroot=upper["subroot"].iloc[0], root=upper["root"].iloc[0], proof=proofs)

        schema = T.StructType(nodes.schema.fields + shared)
        above = nodes.groupBy("tree", F.shiftright("at", levels)).cogroup(above.groupBy("tree", "at")).applyInPandas(prove, schema)
    return above


def dataset_manifest(rows: DataFrame, columns: list[str], group: str, order: str, levels: int = LEVELS, **kept: Column) -> DataFrame:
    """Digest and proof of every row under one root.

    A row's leaf is the ``row_digest`` of ``columns``. The rows of each value of
    ``group`` form a tree in the order of the column ``order`` (rows that tie, by their digest); every
    two neighbours are hashed together, up to one ``subroot``. The subroots in the
    order of ``group``, null first, likewise give the ``root``. Returns ``order``'s column,
    ``leaf, subroot, root, proof`` and the columns of ``kept``, computed from the row.
    ``folded(leaf, proof)`` gives the root again if neither was changed. Every
    ``levels``-th level is stored. An empty table gives no rows.
    """
    # A null group comes first and stays apart from an empty one.
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    extra = [c.alias(f"kept_{name}") for name, c in kept.items()]
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"), *extra)
    trees = _climb(_numbered(leaves, ["key", "digest"]), levels)

    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    last = _climb(_numbered(subroots, ["key"]), levels)
    no_steps = F.array().cast("array<string>").alias("proof")
    if len(last) == 1:
        tops = last[0].select("tree", "at", "key", F.col("digest").alias("subroot"), F.col("digest").alias("root"), no_steps)
    else:
        root = last[-1].select("tree", "at", F.col("digest").alias("subroot"), F.col("digest").alias("root"), no_steps)
        tops = _descend(last, root, levels).withColumn("subroot", F.col("digest"))
    tops = tops.select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("at"), "subroot", "root", "proof")
    if len(trees) == 1:
        proven = trees[0].join(tops.drop("at"), "tree")
    else:
        proven = _descend(trees, tops, levels)
    return proven.select(F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"kept_{name}").alias(name) for name in kept])
