"""The incremental indicator job ends at the full indicator table and rewrites only changed symbols."""

import glob
import os

from seriesworks.plans import bars, refresh
from seriesworks.session import fresh_dir
from seriesworks.sources.tables import table_path
from tests.conftest import data_dir


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "symbol=*", "*.csv"))}


def test_refresh_equals_full_build(spark):
    tables = data_dir("sf0.01")
    got = refresh.refresh_indicators(spark, tables)
    exp = bars.indicator_frame(spark, tables)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_second_run_without_news_changes_nothing(spark):
    tables = data_dir("sf0.01")
    base = fresh_dir(spark, "refresh-test")
    raw = table_path(tables, "quote_bars")
    assert refresh.refresh_indicators_job(spark, raw, f"{base}/state", f"{base}/out") > 0
    before = _files(f"{base}/out")
    assert refresh.refresh_indicators_job(spark, raw, f"{base}/state", f"{base}/out") == 0
    assert _files(f"{base}/out") == before


def test_untouched_symbols_are_not_rewritten(spark):
    from pyspark.sql import functions as F

    from seriesworks.sources import bars as src
    from seriesworks.sources.tables import read_table

    tables = data_dir("sf0.01")
    base = fresh_dir(spark, "refresh-test")
    raw = table_path(tables, "quote_bars")
    cutoff = "2022-03-02 00:00:00"
    refresh.refresh_indicators_job(spark, raw, f"{base}/state", f"{base}/out", before=cutoff)
    before = _files(f"{base}/out")
    refresh.refresh_indicators_job(spark, raw, f"{base}/state", f"{base}/out")
    after = _files(f"{base}/out")
    late = read_table(spark, tables, "quote_bars").where(F.col("downloaded_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    touched = {r.s for r in late.select(src.symbol_from_file(F.col("src_file")).alias("s")).distinct().collect()}
    untouched = [p for p in before if os.path.basename(os.path.dirname(p)).split("=", 1)[1] not in touched]
    assert untouched, "the test needs symbols without new downloads"
    for p in untouched:
        assert p in after and after[p] == before[p]


def test_interrupted_run_is_completed_by_the_next(spark, monkeypatch):
    from pyspark.sql import functions as F

    from seriesworks.sources import bars as src
    from seriesworks.sources.tables import read_table

    tables = data_dir("sf0.001")
    raw = src.read_raw_bars(spark, table_path(tables, "quote_bars"))
    middle = raw.selectExpr("CAST(percentile(unix_micros(CAST(downloaded_at AS timestamp)), 0.5) AS bigint) AS m").first().m
    early = raw.where(F.unix_micros(F.col("downloaded_at").cast("timestamp")) < middle)
    want = bars.indicator_frame(spark, tables)
    write = src.write_by_symbol
    for writes in (0, 1, 2):
        base, left = fresh_dir(spark, "refresh-test"), [writes]
        refresh.refresh_run(spark, early, f"{base}/state", f"{base}/out")

        def stop(*args, left=left, **options):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            write(*args, **options)

        monkeypatch.setattr(src, "write_by_symbol", stop)
        if writes < 2:
            try:
                refresh.refresh_run(spark, raw, f"{base}/state", f"{base}/out")
                raise AssertionError("the run was to stop")
            except RuntimeError:
                pass
        monkeypatch.setattr(src, "write_by_symbol", write)
        refresh.refresh_run(spark, raw, f"{base}/state", f"{base}/out")
        got = bars.read_indicator_csv(spark, f"{base}/out")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert read_table(spark, tables, "quote_bars").count() > early.count() > 0
