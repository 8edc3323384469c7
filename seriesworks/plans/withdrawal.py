"""Taking faulty downloads back out of the landed bars and everything computed from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.operators.indicators import indicator_table
from seriesworks.plans.bars import INDICATOR_SCHEMA
from seriesworks.session import cut_lineage, fresh_dir
from seriesworks.sources import bars as src
from seriesworks.sources.tables import read_table
from seriesworks.sources.versions import current_rows, replace_symbols


def publish_bars(raw: DataFrame, symbols: DataFrame, root: str) -> None:
    """Replace clean bars, invalid rows and indicators of ``symbols`` by those of ``raw``, in one step."""
    clean = cut_lineage(src.clean_bars(raw))
    tables = {"clean": clean, "quarantine": src.quarantined_bars(raw), "indicators": indicator_table(clean)}
    replace_symbols(root, symbols, tables, clustered=("indicators",))


def withdraw(raw: DataFrame, faulty: Column, root: str) -> None:
    """Publish the symbols that have ``faulty`` rows anew, without these rows.

    The bars that a faulty row had replaced come back, and a symbol with nothing
    left disappears. Withdrawing the same rows again changes nothing.
    """
    symbol = src.symbol_from_file(F.col("src_file"))
    symbols = cut_lineage(raw.where(faulty).select(symbol.alias("symbol")).distinct())
    left = raw.where(~F.coalesce(faulty, F.lit(False))).withColumn("symbol", symbol).join(symbols, "symbol", "left_semi")
    publish_bars(left.select(raw.columns), symbols, root)


def published_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The current indicator table under ``root``."""
    return current_rows(spark, root, "indicators", INDICATOR_SCHEMA)


def withdraw_downloads(spark: SparkSession, tables_dir: str, day: str = "2022-03-03") -> DataFrame:
    """Publish all bars with their indicators, then withdraw what was downloaded on ``day``."""
    raw, out = read_table(spark, tables_dir, "quote_bars"), fresh_dir(spark, "published-bars")
    publish_bars(raw, raw.select(src.symbol_from_file(F.col("src_file")).alias("symbol")), out)
    withdraw(raw, F.col("downloaded_at").cast("date") == F.lit(day).cast("date"), out)
    return published_indicators(spark, out)
