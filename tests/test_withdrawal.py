"""Withdrawn downloads leave no trace in bars, quarantine and indicators."""

import pytest
from pyspark.sql import functions as F

from seriesworks.operators.indicators import indicator_table
from seriesworks.plans import withdrawal
from seriesworks.session import fresh_dir
from seriesworks.sources import bars as src
from seriesworks.sources.tables import read_table
from tests.conftest import data_dir


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_result_is_as_if_the_rows_had_never_come(spark, tables):
    raw = read_table(spark, data_dir(tables), "quote_bars")
    left = raw.where("date(downloaded_at) <> DATE'2022-03-03'")
    assert left.count() < raw.count()
    assert same(withdrawal.withdraw_downloads(spark, data_dir(tables)), indicator_table(src.clean_bars(left)))


def test_a_symbol_without_other_rows_disappears(spark):
    raw = read_table(spark, data_dir("sf0.001"), "quote_bars")
    out = fresh_dir(spark, "published")
    symbol = src.symbol_from_file(F.col("src_file"))
    withdrawal.publish_bars(raw, raw.select(symbol.alias("symbol")), out)
    one = src.landed_bars(spark, out).agg(F.min("symbol")).first()[0]
    for _ in range(2):
        withdrawal.withdraw(raw, symbol == one, out)
        assert same(src.landed_bars(spark, out), src.clean_bars(raw).where(F.col("symbol") != one))
        assert same(src.landed_quarantine(spark, out), src.quarantined_bars(raw).where(F.col("symbol") != one))
        assert withdrawal.published_indicators(spark, out).where(F.col("symbol") == one).isEmpty()


def test_indicators_are_computed_once(spark, monkeypatch):
    raw = read_table(spark, data_dir("sf0.001"), "quote_bars")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def table(clean):
        rows = indicator_table(clean)
        return rows.mapInArrow(counted, rows.schema)

    monkeypatch.setattr(withdrawal, "indicator_table", table)
    withdrawal.publish_bars(raw, raw.select(src.symbol_from_file(F.col("src_file")).alias("symbol")), fresh_dir(spark, "published"))
    assert seen.value == src.clean_bars(raw).count()
