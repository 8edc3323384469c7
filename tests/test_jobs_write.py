"""Jobs that write: partial runs replace only their symbols; merged checkpoints are never overwritten."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from seriesworks.plans import bars, checkpoints
from seriesworks.session import fresh_dir
from seriesworks.sources import bars as src
from seriesworks.sources.tables import read_table, table_path
from tests.conftest import data_dir


def _folders(path):
    return sorted(d for d in os.listdir(path) if d.startswith("symbol="))


def test_landing_one_symbol_keeps_the_others(spark):
    tables = data_dir("sf0.01")
    raw = table_path(tables, "quote_bars")
    out = fresh_dir(spark, "landing-test")
    src.land_bars(spark, raw, out)
    (first,) = os.listdir(f"{out}/clean")
    before = _folders(f"{out}/clean/{first}")
    one = before[0].split("=", 1)[1]
    stamp = {d: sorted(os.listdir(f"{out}/clean/{first}/{d}")) for d in before}
    src.land_bars(spark, raw, out, symbols=[one.lower()])
    assert {d: sorted(os.listdir(f"{out}/clean/{first}/{d}")) for d in _folders(f"{out}/clean/{first}")} == stamp
    (second,) = set(os.listdir(f"{out}/clean")) - {first}
    assert _folders(f"{out}/clean/{second}") == [before[0]]
    landed = src.landed_bars(spark, out)
    exp = bars.clean(spark, tables)
    assert landed.exceptAll(exp).count() == 0 and exp.exceptAll(landed).count() == 0
    q, exp = src.landed_quarantine(spark, out), bars.bar_quarantine(spark, tables)
    assert q.exceptAll(exp).count() == 0 and exp.exceptAll(q).count() == 0
    assert q.groupBy("src_file", "line_no").count().where("count > 1").count() == 0


def test_indicator_csv_for_one_symbol(spark):
    tables = data_dir("sf0.01")
    raw = table_path(tables, "quote_bars")
    out = fresh_dir(spark, "indicator-test")
    bars.write_indicator_table(spark, raw, out)
    folders = _folders(out)
    one = folders[-1].split("=", 1)[1]
    kept = {d: sorted(os.listdir(f"{out}/{d}")) for d in folders[:-1]}
    bars.write_indicator_table(spark, raw, out, symbols=[one])
    assert {d: sorted(os.listdir(f"{out}/{d}")) for d in folders[:-1]} == kept
    csv = [f for f in os.listdir(f"{out}/{folders[-1]}") if f.endswith(".csv")]
    assert len(csv) == 1
    with open(f"{out}/{folders[-1]}/{csv[0]}", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("trade_date,open,high,low,close,volume,bb_2_upper")
    dates = [line.split(",", 1)[0] for line in lines[1:]]
    assert dates == sorted(dates)
    got = bars.read_indicator_csv(spark, out)
    exp = bars.indicator_frame(spark, tables)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_merge_refuses_to_overwrite_and_merges_a_named_pair(spark):
    tables = data_dir("sf0.01")
    source = table_path(tables, "checkpoint_tensors")
    out = fresh_dir(spark, "merge-test")
    checkpoints.merge_checkpoints_job(spark, source, out)
    with pytest.raises(Exception):
        checkpoints.merge_checkpoints_job(spark, source, out)
    names = [r.ckpt_name for r in read_table(spark, tables, "checkpoint_tensors").select("ckpt_name").distinct().collect()]
    fam = sorted(n for n in names if n.startswith("base-"))[0].split("-", 1)[1]
    pair = fresh_dir(spark, "merge-pair")
    checkpoints.merge_checkpoint_pair(spark, source, f"base-{fam}", f"tuned-b-{fam}", pair)
    got = spark.read.parquet(pair).drop("family")
    exp = spark.read.parquet(out).where(F.col("family") == fam).drop("family")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
