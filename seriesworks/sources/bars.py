"""Landing of downloaded daily bar files into one clean table keyed by symbol and date.

Raw rows carry the symbol only in the file name, may repeat, may be invalid, and
several downloads of one symbol may overlap.  Landing keeps, per (symbol, date),
the valid row of the newest download.  The winner is chosen with one grouped
``max`` over a struct whose leading fields are the ordering keys, which Spark
combines map-side before the shuffle, so repeated rows cost no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesworks.functions.text import normalize_code
from seriesworks.session import listing_in_few_tasks
from seriesworks.sources.tables import SCHEMAS
from seriesworks.sources.versions import current_rows, replace_symbols

BAR_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "volume", "currency",
    "src_file", "downloaded_at",
]

_RAW = {f.name: f for f in SCHEMAS["quote_bars"].fields}
CLEAN_SCHEMA = T.StructType([_RAW.get(c, T.StructField(c, T.StringType())) for c in BAR_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([_RAW.get(c, T.StructField(c, T.StringType())) for c in ("symbol", "src_file", "line_no", "trade_date", "reason")])

# Pattern that finds the ticker in a landing file name such as bars_ABC_daily_20220301.csv.
SYMBOL_IN_FILE = r"bars_(.*?)_daily_"


def symbol_from_file(src_file: Column) -> Column:
    """Upper-cased ticker taken from the last path segment of a landing file."""
    name = F.substring_index(src_file, "/", -1)
    return F.upper(F.regexp_extract(name, SYMBOL_IN_FILE, 1))


def reject_reason(df_cols=("open", "high", "low", "close")) -> Column:
    """Why a raw bar is invalid, or NULL for a valid bar.

    A bar is valid when its date is known, every price is present, not NaN and
    positive, and low does not exceed high.  NaN is tested first because Spark
    orders NaN above every number.
    """
    prices = [F.col(c) for c in df_cols]

    def any_of(test):
        out = test(prices[0])
        for p in prices[1:]:
            out = out | test(p)
        return out

    reason = F.when(F.col("trade_date").isNull(), F.lit("null trade_date"))
    reason = reason.when(any_of(lambda p: p.isNull()), F.lit("null price"))
    reason = reason.when(any_of(F.isnan), F.lit("nan price"))
    reason = reason.when(any_of(lambda p: p <= F.lit(0.0)), F.lit("non-positive price"))
    reason = reason.when(F.col("low") > F.col("high"), F.lit("low above high"))
    return reason


def tag_raw_bars(raw: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``reason`` (NULL when valid) to raw bar rows.

    Rows read from files may bring a ``line_error``, which goes before other reasons.
    """
    reason = F.coalesce("line_error", reject_reason()) if "line_error" in raw.columns else reject_reason()
    return raw.withColumns({"symbol": symbol_from_file(F.col("src_file")), "reason": reason})


def clean_bars(raw: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): the valid row of the latest download.

    Ties on ``downloaded_at`` go to the greater ``src_file``, then the greater
    ``line_no``.  Identical repeats of a row tie completely and collapse.
    """
    tagged = tag_raw_bars(raw).where(F.col("reason").isNull())
    best = tagged.groupBy("symbol", "trade_date").agg(
        F.max(
            F.struct(
                "downloaded_at", "src_file", "line_no", "open", "high", "low", "close",
                "volume", "currency",
            )
        ).alias("w")
    )
    return best.select(
        "symbol", "trade_date",
        F.col("w.open").alias("open"), F.col("w.high").alias("high"),
        F.col("w.low").alias("low"), F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"),
        normalize_code(F.col("w.currency")).alias("currency"),
        F.col("w.src_file").alias("src_file"),
        F.col("w.downloaded_at").alias("downloaded_at"),
    )


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Invalid raw rows, once per (src_file, line_no), with the rejection reason."""
    bad = tag_raw_bars(raw).where(F.col("reason").isNotNull())
    # Rows sharing (src_file, line_no) are whole copies, so a distinct over the
    # output columns keeps one of each and runs as a hash aggregate.
    return bad.select("symbol", "src_file", "line_no", "trade_date", "reason").distinct()


def read_raw_bars(spark: SparkSession, path: str, symbols: list[str] | None = None) -> DataFrame:
    """Read raw bar files with their declared schema, optionally for some symbols only."""
    return only_symbols(spark.read.schema(SCHEMAS["quote_bars"]).parquet(path), symbols)


def only_symbols(raw: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Raw rows of the named symbols in any letter case; all rows for None, none for an empty list."""
    if symbols is None:
        return raw
    return raw.where(symbol_from_file(F.col("src_file")).isin([s.upper() for s in symbols]))


def write_by_symbol(df: DataFrame, path: str, fmt: str = "parquet", order_by: str = "trade_date",
                    clustered: bool = False, **options) -> None:
    """Write one folder per symbol, replacing only the symbols present in ``df``.

    ``clustered=True`` states that ``df`` is already partitioned by symbol (as
    the output of a per-symbol window or scan is): rows are only sorted within
    their partitions, no shuffle is added, and each symbol gets one file in
    ``order_by`` order.  Otherwise rows are range-partitioned by
    (symbol, ``order_by``), which spreads a large symbol over several tasks and
    numbers its part files in ``order_by`` order.
    """
    # A fixed number: many small symbols would else be merged into one task, which then writes every folder.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if clustered:
        staged = df.sortWithinPartitions("symbol", order_by)
    else:
        staged = df.repartitionByRange(tasks, "symbol", order_by).sortWithinPartitions("symbol", order_by)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy("symbol")
        .format(fmt)
        .save(path)
    )


def read_by_symbol(spark: SparkSession, path: str) -> DataFrame:
    """The clean bars that :func:`write_by_symbol` keeps under ``path``."""
    with listing_in_few_tasks(spark):
        return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*BAR_COLUMNS)


def land_bars(spark: SparkSession, raw_path: str, root: str, symbols: list[str] | None = None) -> None:
    """Land raw bar files: clean and quarantined rows by symbol, in versions under ``root``.

    Only the symbols present in this input are replaced. ``symbols`` restricts the
    run to some tickers. Read the result with :func:`landed_bars` and :func:`landed_quarantine`.
    """
    land_rows(read_raw_bars(spark, raw_path, symbols), root)


def land_rows(raw: DataFrame, root: str) -> None:
    """Replace what ``root`` holds of the symbols of ``raw`` by their clean and invalid rows."""
    symbols = raw.select(symbol_from_file(F.col("src_file")).alias("symbol"))
    replace_symbols(root, symbols, {"clean": clean_bars(raw), "quarantine": quarantined_bars(raw)})


def landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """The clean bars that were landed under ``root``."""
    return current_rows(spark, root, "clean", CLEAN_SCHEMA).select(*BAR_COLUMNS)


def landed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The invalid rows that were landed under ``root``, with their reasons."""
    return current_rows(spark, root, "quarantine", QUARANTINE_SCHEMA)


def missing_bar_ranges(raw: DataFrame, symbols: DataFrame) -> DataFrame:
    """Unbroken runs of trading days on which a listed symbol has no valid bar.

    An exchange trades on the days on which any of its symbols has a valid bar.
    A run goes on while the exchange's next trading day is missing too, so
    weekends and holidays do not split it.
    """
    valid = tag_raw_bars(raw).where(F.col("reason").isNull()).select("symbol", "trade_date").distinct()
    listed = symbols.select("symbol", "exchange", "listed_on", "delisted_on")
    days = valid.join(listed, "symbol").select("exchange", "trade_date").distinct()
    # One exchange's calendar is a few thousand days at most.
    days = days.withColumn("day_no", F.row_number().over(Window.partitionBy("exchange").orderBy("trade_date")))
    due = listed.join(days, "exchange").where(
        (F.col("trade_date") >= F.col("listed_on"))
        & (F.col("delisted_on").isNull() | (F.col("trade_date") <= F.col("delisted_on"))))
    missing = due.join(valid, ["symbol", "trade_date"], "left_anti")
    run = F.col("day_no") - F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date"))
    return missing.withColumn("run", run).groupBy("symbol", "exchange", "run").agg(
        F.min("trade_date").alias("from_date"), F.max("trade_date").alias("to_date"), F.count("*").alias("n_days"),
    ).drop("run")


def restated_bars(raw: DataFrame) -> DataFrame:
    """Valid rows whose prices differ from those of the download before, per symbol and day.

    Indicators and forecasts made between the two downloads rest on the old prices.
    ``max_change`` is the greatest relative change of the four prices.
    """
    prices = ["open", "high", "low", "close"]
    valid = tag_raw_bars(raw).where(F.col("reason").isNull())
    valid = valid.select("symbol", "trade_date", "src_file", "line_no", "downloaded_at", *prices).distinct()
    in_turn = Window.partitionBy("symbol", "trade_date").orderBy("downloaded_at", "src_file", "line_no")
    pairs = valid.withColumns({f"old_{p}": F.lag(p).over(in_turn) for p in prices})
    changes = [F.abs(F.col(p) / F.col(f"old_{p}") - 1) for p in prices]
    changed = F.exists(F.array(*[F.col(p) != F.col(f"old_{p}") for p in prices]), lambda c: c)
    return pairs.where(changed).select(
        "symbol", "trade_date", "src_file", "line_no", "downloaded_at", "old_close", F.col("close").alias("new_close"), F.greatest(*changes).alias("max_change"))


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per-symbol landing report.

    ``n_raw = n_repeats + n_invalid + n_superseded + n_clean`` holds: every
    distinct valid row either wins its (symbol, date) or is superseded, and
    every (symbol, date) with a valid row has exactly one winner.
    """
    tagged = tag_raw_bars(raw).withColumn("valid", F.col("reason").isNull())
    # Copies of a (src_file, line_no) agree on every column, so grouping by the
    # columns needed gives one group per distinct row, as a hash aggregate.
    per_row = tagged.groupBy("src_file", "line_no", "symbol", "valid", "trade_date").agg(
        F.count(F.lit(1)).alias("copies"),
    )
    valid_date = F.when(F.col("valid"), F.col("trade_date"))
    agg = per_row.groupBy("symbol").agg(
        F.count_distinct("src_file").alias("n_files"),
        F.sum("copies").alias("n_raw"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.count_distinct(valid_date).alias("n_clean"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    )
    return agg.select(
        "symbol", "n_files",
        F.col("n_raw").cast("bigint").alias("n_raw"),
        F.col("n_repeats").cast("bigint").alias("n_repeats"),
        F.col("n_invalid").cast("bigint").alias("n_invalid"),
        (F.col("n_valid") - F.col("n_clean")).cast("bigint").alias("n_superseded"),
        F.col("n_clean").cast("bigint").alias("n_clean"),
        "first_date", "last_date",
    )


def select_history(clean: DataFrame, symbols: DataFrame, exchange: str, start: str, end: str) -> DataFrame:
    """Clean bars of one exchange's listed symbols between two dates, both included.

    The date range is a filter on a grouping key of the landing aggregate, so
    Catalyst pushes it below the winner selection and into the Parquet scan
    without changing which download wins.
    """
    listed = symbols.where(F.col("exchange") == F.lit(exchange)).select("symbol").distinct()
    rows = clean.where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.join(listed, "symbol", "left_semi")
