"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two bigint columns, the ends of each link in any order; nulls
    and links of a node with itself are ignored. Returns ``node, component``
    for every node that is not the smallest of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Rounds grow
    with the logarithm of the longest chain. Minima are combined before each
    shuffle, and the joins are plain inner joins that Spark splits when one
    node has very many links.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges, before = stored(edges), None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = both.groupBy("node").agg(F.min("other").alias("low"))
        low = low.select("node", F.least("node", "low").alias("low"))
        edges = both.where("other > node").join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()

        low = edges.groupBy("node").agg(F.min("other").alias("low"))
        moved = edges.join(low, "node").select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("other").alias("node"), "low"))).alias("e"))
        edges = stored(moved.select("e.node", F.col("e.low").alias("other")).where("node != other").distinct())

        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("other", "component")
        before = now
