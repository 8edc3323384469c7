"""Credentials in texts, told apart from copied examples by who uses them.

Spark's own expressions find candidates in every text. A credential belongs to
one owner; a value that many repositories and owners hold is a copied example.
Values are counted by hash over the whole corpus, so none leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.tables import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, group that holds the value, least length of the value
PATTERNS = [
    ("assign", ASSIGN, 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}", 0, 32),
]
BASE_KINDS = ["assign", "access", "hex"]
MASK = "[secret]"
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def pattern_spans(text: Column, rank: int) -> Column:
    """Spans of one pattern in code points, leftmost first and not overlapping.

    The text between matches and the matches alternate, so running lengths give
    the positions.
    """
    kind, pattern, group, least = PATTERNS[rank]
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), F.sha2(piece["value"], 256).alias("value"))
        wanted = F.length(piece["value"]) >= least
        return F.struct(end.alias("at"), F.when(wanted, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add)["spans"]).otherwise(F.array().cast(SPAN))


def find_secrets(documents: DataFrame, repository: str = "source", owner: str = "source", example_owners: int = 3) -> DataFrame:
    """Credential spans of every document with the verdict of their corpus-wide use.

    ``documents`` needs ``doc_id`` (unique) and ``text``, and the columns that name
    a text's repository and owner; a null name counts as a user of its own. By default
    both are the column ``source``, and the two counts are one. Returns
    ``doc_id, secrets``: an array by start of structs ``start, rank, kind, end,
    example``. A value held by ``example_owners`` or more owners, or by that many
    repositories, is an example. Values that only look random (kind ``opaque``)
    are reported only outside other spans and if they are no examples. A null or
    empty text has no spans; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                             F.concat(*[pattern_spans(text, i) for i in range(len(PATTERNS))]).alias("spans"))
    found = stored(found)
    spans = found.where(F.size("spans") > 0)
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    apart = F.filter("spans", lambda s: (s["kind"] != "opaque") | ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    spans = spans.select("doc_id", "repository", "owner", F.explode(apart).alias("span"))

    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    users = spans.groupBy(F.col("span.value").alias("value"), name("repository").alias("repository"), name("owner").alias("owner")).agg(F.lit(1).alias("one"))
    repositories = users.groupBy("value", "repository").agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias("n_repositories"))
    owners = users.groupBy("value", "owner").agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias("n_owners"))
    copied = repositories.join(owners, "value").where(F.greatest("n_repositories", "n_owners") >= example_owners).select("value", F.lit(True).alias("example"))

    judged = spans.select("doc_id", "span", F.col("span.value").alias("value")).join(copied, "value", "left")
    judged = judged.withColumn("example", F.coalesce("example", F.lit(False))).where("span.kind != 'opaque' OR NOT example")
    secret = F.struct("span.start", "span.rank", "span.kind", "span.end", "example")
    secrets = judged.groupBy("doc_id").agg(F.array_sort(F.collect_set(secret)).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return found.select("doc_id").join(secrets, "doc_id", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def mask_secrets(documents: DataFrame, **options) -> DataFrame:
    """The documents with every credential that is no copied example masked.

    Columns and rows stay as they are but for ``text`` and, if present,
    ``n_chars``. See ``find_secrets`` for the options and the odd cases.
    """
    live = F.filter("secrets", lambda s: ~s["example"])
    secrets = find_secrets(documents, **options).select("doc_id", live.alias("live")).where(F.size("live") > 0).dropDuplicates(["doc_id"])
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def mask(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.concat(state["done"], gap, F.when(span["start"] >= state["at"], F.lit(MASK)).otherwise(F.lit("")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("done"))

    masked = F.aggregate("live", begin, mask)
    text = F.concat(masked["done"], F.substring(F.col("text"), masked["at"] + 1, F.length("text")))
    # The row goes along as one value, so that its columns may have any name.
    rows = documents.select("doc_id", "text", F.struct(*documents.columns).alias("row")).join(secrets, "doc_id", "left")
    rows = rows.select("row", F.when(F.col("live").isNotNull(), text).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return rows.select(*[F.coalesce(changed[c], f"row.{c}").alias(c) if c in changed else F.col("row")[c].alias(c) for c in documents.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts, positions and position digest of credentials."""
    secrets = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    examples = F.size(F.filter("secrets", lambda s: s["example"])).alias("n_examples")
    return secrets.select("doc_id", *map(count, BASE_KINDS), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"), examples)
