"""A bar stream that fails while it replaces folders loses no earlier rows."""

import datetime as dt
import os
import shutil

import pytest

from seriesworks.plans.bars import CLEAN_SCHEMA
from seriesworks.sources import bars as src
from seriesworks.sources.tables import SCHEMAS
from seriesworks.streaming import jobs


def _download(spark, folder, symbol, first_day, downloaded):
    # Made-up bars for the test.
    name = f"landing/x/bars_{symbol}_daily_202203{downloaded:02d}.csv"
    rows = [(name, i + 1, dt.date(2022, 1, first_day + i), 1.0, 2.0, 0.5, 1.5 + i, 10, "usd", dt.datetime(2022, 3, downloaded)) for i in range(5)]
    spark.createDataFrame(rows, SCHEMAS["quote_bars"]).coalesce(1).write.mode("append").parquet(folder)


def test_failed_batch_is_completed_on_restart(spark, tmp_path, monkeypatch):
    source, clean = str(tmp_path / "source"), str(tmp_path / "clean")
    start = lambda: jobs.land_bars_stream(spark, source, clean, str(tmp_path / "quarantine"), str(tmp_path / "progress"))
    _download(spark, source, "AAA", 1, 1)
    _download(spark, source, "BBB", 1, 1)
    start().awaitTermination()

    def fail_half_way(df, path, **options):
        shutil.rmtree(os.path.join(path, "symbol=AAA"))
        raise OSError("stopped while replacing folders")

    _download(spark, source, "AAA", 4, 2)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped while replacing"):
        patched.setattr(src, "write_by_symbol", fail_half_way)
        start().awaitTermination()
    assert not os.path.exists(os.path.join(clean, "symbol=AAA"))

    start().awaitTermination()
    got = spark.read.schema(CLEAN_SCHEMA).parquet(clean).select(*src.BAR_COLUMNS)
    expected = src.clean_bars(spark.read.parquet(source))
    assert got.count() == expected.count() == 13
    assert got.exceptAll(expected).count() == 0


def test_tasks_of_a_batch_do_not_grow_with_symbols(spark, tmp_path):
    source, clean = str(tmp_path / "source"), str(tmp_path / "clean")
    limit = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    symbols = max(limit, 32) + 8

    def land(day):
        # Made-up bars for the test; the second download restates the first day and adds one.
        rows = [(f"landing/x/bars_S{n}_daily_2022030{day}.csv", i, dt.date(2022, 1, day + i), 1.0, 2.0, 0.5, 1.0 + day, 10, "usd",
                 dt.datetime(2022, 3, day)) for n in range(symbols) for i in range(2)]
        spark.createDataFrame(rows, SCHEMAS["quote_bars"]).coalesce(1).write.mode("append").parquet(source)
        query = jobs.land_bars_stream(spark, source, clean, str(tmp_path / "quarantine"), str(tmp_path / "progress"))
        query.awaitTermination()
        return str(query.runId)

    land(1)
    status, run = spark.sparkContext.statusTracker(), land(2)
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(run) for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= limit
    got = src.read_by_symbol(spark, clean)
    assert got.count() == 3 * symbols
    assert got.exceptAll(src.clean_bars(spark.read.parquet(source))).count() == 0


def test_seen_ids_are_kept_on_disk_across_restarts(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    when = dt.datetime(2022, 3, 1)

    def run(ids):
        # Made-up forecasts for the test.
        rows = [(i, 1, "m", "S", "close", dt.date(2022, 3, 2), 1, 10.0, 10.0 + 5 * (i % 2), when, when) for i in ids]
        spark.createDataFrame(rows, SCHEMAS["forecasts"]).coalesce(1).write.mode("append").parquet(source)
        jobs.forecast_accuracy_stream(spark, source, out, progress, state_partitions=2).awaitTermination()
        row = spark.read.parquet(out).where("model_name = 'm'").first()
        return row.n_rows, row.n_correct

    assert run([1, 2, 2, 3]) == (3, 1)
    assert run([2, 3, 4]) == (4, 2)
    stored = [name for _, _, files in os.walk(f"{progress}/state") for name in files]
    assert any(name.endswith(".zip") for name in stored)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") != jobs.STATE_STORE
