"""One-hot encoding with a fitted, replayable vocabulary.

The vocabulary is the sorted distinct values of a column (NULL last); category
``j`` of ``k`` gets id ``j`` and a vector with its single 1 at position
``k-1-j`` (a reversed positional layout).  The vocabulary is an ordinary table
of any length: vectors are built from its ids where they are needed, and
applying it is a left join on null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.session import cut_lineage


def _vector(k: int, cat_id: Column) -> Column:
    """``k`` zeros with a 1 at position ``k-1-cat_id``."""
    return F.concat(F.array_repeat(F.lit(0), F.lit(k - 1) - cat_id), F.array(F.lit(1)), F.array_repeat(F.lit(0), cat_id))


def fit_vocabulary(df: DataFrame, col: str) -> DataFrame:
    """Vocabulary ``(cat_name, cat_id, onehot)`` of the distinct values of ``col``.

    The values are sorted across tasks and numbered by their partition's start
    and their place in it, so none passes through the driver.  The numbered
    table is kept in the checkpoint folder: replaying it never repeats the fit.
    """
    names = df.select(F.col(col).alias("cat_name")).distinct().orderBy(F.col("cat_name").asc_nulls_last())
    # The id holds the partition above its lowest 33 bits and the row's place below.
    placed = cut_lineage(names.withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.select("cat_name", F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = placed.join(starts, "_part").select("cat_name", (F.col("_start") + F.col("_row")).cast("int").alias("cat_id"))
    vocabulary = cut_lineage(numbered)
    k = vocabulary.count()
    if not k:
        raise ValueError(f"{col} has no values to encode")
    return vocabulary.withColumn("onehot", _vector(k, F.col("cat_id")))


def vocabulary_from_ids(spark, categories: list[tuple[str | None, int]]) -> DataFrame:
    """A supplied vocabulary of ``(name, id)`` pairs, ids 0..k-1, with its vectors."""
    ids = sorted(i for _, i in categories)
    if ids != list(range(len(ids))):
        raise ValueError("category ids must be 0..k-1, each once")
    names = [n for n, _ in categories]
    if len(set(names)) != len(names):
        raise ValueError("category names must be unique")
    k = len(categories)
    df = spark.createDataFrame(categories, "cat_name string, cat_id int")
    return df.select("cat_name", "cat_id", _vector(k, F.col("cat_id")).alias("onehot"))


def vocabulary_from_map(spark, entries: list[tuple[str | None, int | None]]) -> DataFrame:
    """A supplied vocabulary whose ids may be blank.

    When every id is given they are used as given (and must be 0..k-1, each
    once); when any id is blank, all ids are reassigned in ascending name order
    with NULL last, as a fitted vocabulary would number them.
    """
    if any(i is None for _, i in entries):
        names = [n for n, _ in entries]
        ordered = sorted(n for n in names if n is not None) + ([None] if None in names else [])
        entries = [(n, j) for j, n in enumerate(ordered)]
    return vocabulary_from_ids(spark, entries)


def onehot_array(df: DataFrame, col: str, vocabulary: DataFrame, out_col: str | None = None,
                 unseen: str = "zeros", replace: bool = False) -> DataFrame:
    """Add the vocabulary vector of ``col`` as ``out_col`` (default ``{col}_onehot``).

    ``vocabulary`` needs ``cat_name`` and ``cat_id``, ids 0..k-1, each once.
    ``unseen="zeros"`` gives an all-zero vector for a value outside the
    vocabulary; ``unseen="error"`` fails the job.  A NULL value takes the
    vocabulary's NULL entry when it has one.  With ``replace`` the vector takes
    the place of the source column.
    """
    out_col = out_col or f"{col}_onehot"
    k = vocabulary.count()
    voc = vocabulary.select(F.col("cat_name").alias("__cat"), F.col("cat_id").alias("__id"))
    joined = df.join(voc, df[col].eqNullSafe(voc["__cat"]), "left")
    if unseen == "error":
        name = F.coalesce(F.col(col).cast("string"), F.lit("NULL"))
        missing = F.raise_error(F.concat(F.lit("unseen category: "), name)).cast("array<int>")
    else:
        missing = F.array_repeat(F.lit(0), k)
    value = F.when(F.col("__id").isNull(), missing).otherwise(_vector(k, F.col("__id")))
    out = joined.withColumn(out_col, value).drop("__cat", "__id")
    if replace:
        cols = [out_col if c == col else c for c in df.columns]
        out = out.select(*cols) if out_col != col else out
    return out


def onehot_columns(df: DataFrame, col: str, categories: list[tuple[str, int]], prefix: str | None = None,
                   positional: bool = False, replace: bool = False) -> DataFrame:
    """One integer column ``{prefix}_{j}`` per category id ``j``.

    Column ``j`` is 1 for the category whose id is ``j``; with ``positional``
    it is 1 for the category whose id is ``k-1-j``, the reversed positional
    layout of the vocabulary vectors.  NULL and unknown values give all zeros.
    With ``replace`` the source column is dropped.
    """
    prefix = prefix or col
    k = len(categories)
    by_id = {i: name for name, i in categories}
    cols = {}
    for j in range(k):
        name = by_id[k - 1 - j] if positional else by_id[j]
        cols[f"{prefix}_{j}"] = F.col(col).eqNullSafe(F.lit(name)).cast("int")
    out = df.withColumns(cols)
    return out.drop(col) if replace else out
