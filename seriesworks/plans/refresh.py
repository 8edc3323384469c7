"""Incremental indicator job: land new downloads and rewrite only affected symbols.

State lives in one folder:

* ``ledger``  - the landing files already landed (``src_file``, ``downloaded_at``);
* ``clean``   - the clean bar table, one folder per symbol;
* the indicator CSV output, one folder per symbol.

A run finds raw rows of files not in the ledger, recomputes the clean rows of
the symbols they touch over all of those symbols' raw rows (a newer download
may or may not win), compares them with the stored clean rows, and rewrites
the indicator and clean folders, in this order, only of symbols whose clean rows
changed.  The ledger is appended last.  A run that dies after any of these
writes is simply repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.operators import indicators as ind
from seriesworks.plans.bars import read_indicator_csv
from seriesworks.session import cut_lineage, fresh_dir, path_exists, shared_dir
from seriesworks.sources import bars as src
from seriesworks.sources.tables import table_path

LEDGER_SCHEMA = "src_file string, downloaded_at timestamp_ntz"


def refresh_run(spark: SparkSession, raw: DataFrame, state_dir: str, out_path: str,
                max_rows_per_task: int | None = None) -> int:
    """One incremental run over the raw bar rows visible now; returns how many symbols changed.

    ``max_rows_per_task`` computes indicators of very long series in segments.
    """
    ledger_path = os.path.join(state_dir, "ledger")
    clean_path = os.path.join(state_dir, "clean")
    if path_exists(spark, ledger_path):
        # A file downloaded again under its old name is new.
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        new_raw = raw.join(ledger, ["src_file", "downloaded_at"], "left_anti")
    else:
        new_raw = raw
    new_files = new_raw.select("src_file", "downloaded_at").distinct()
    touched = new_raw.select(src.symbol_from_file(F.col("src_file")).alias("symbol")).distinct()
    tagged_raw = raw.withColumn("_symbol", src.symbol_from_file(F.col("src_file")))
    affected_raw = tagged_raw.join(touched, tagged_raw["_symbol"] == touched["symbol"], "left_semi").drop("_symbol")
    fresh = cut_lineage(src.clean_bars(affected_raw))
    if path_exists(spark, clean_path):
        stored = src.read_by_symbol(spark, clean_path)
        stored = stored.join(touched, "symbol", "left_semi")
        diff = fresh.exceptAll(stored).unionByName(stored.exceptAll(fresh))
        changed = diff.select("symbol").distinct()
    else:
        changed = fresh.select("symbol").distinct()
    # Materialise the new rows of changed symbols before their folders are replaced.
    rows = cut_lineage(fresh.join(changed, "symbol", "left_semi"))
    n_changed = rows.select("symbol").distinct().count()
    if n_changed:
        # Clean rows decide what counts as changed, so they are written after the
        # indicators: a run that stops in between finds the same symbols again.
        table = ind.indicator_table(rows, max_rows=max_rows_per_task)
        src.write_by_symbol(table, out_path, fmt="csv", clustered=not max_rows_per_task, header=True,
                            encoding="UTF-8")
        src.write_by_symbol(rows, clean_path)
    new_files.write.mode("append").parquet(ledger_path)
    return n_changed


def refresh_indicators_job(spark: SparkSession, raw_path: str, state_dir: str, out_path: str,
                           before: str | None = None, max_rows_per_task: int | None = None) -> int:
    """Run the incremental job over raw bar files, optionally only downloads before a time."""
    raw = src.read_raw_bars(spark, raw_path)
    if before:
        raw = raw.where(F.col("downloaded_at") < F.lit(before).cast("timestamp_ntz"))
    return refresh_run(spark, raw, state_dir, out_path, max_rows_per_task)


def refresh_indicators(spark: SparkSession, tables_dir: str, first_cutoff: str = "2022-03-04 00:00:00") -> DataFrame:
    """Build the indicator table from downloads before a cutoff, then refresh it with the rest."""
    shared_dir(spark)
    base = fresh_dir(spark, "refresh")
    state, out = f"{base}/state", f"{base}/indicators"
    raw_path = table_path(tables_dir, "quote_bars")
    refresh_indicators_job(spark, raw_path, state, out, before=first_cutoff)
    refresh_indicators_job(spark, raw_path, state, out)
    return read_indicator_csv(spark, out)
