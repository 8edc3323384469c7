"""Worked cases: flat prices, vectors as columns, local times."""

import datetime

import pytest

from seriesworks.operators import indicators
from seriesworks.plans import bars, forecasts, scores
from seriesworks.sources.tables import SCHEMAS
from tests.conftest import data_dir


@pytest.mark.parametrize("price", [0.1, 0.7, 12.34])
def test_flat_prices_have_flat_bands(spark, price):
    day = datetime.date(2020, 1, 1)
    rows = [("S", day + datetime.timedelta(i), price) for i in range(40)]
    bands = indicators.bollinger_bands(spark.createDataFrame(rows, "symbol string, trade_date date, close double")).collect()
    full = [r for r in bands if r.bb_2_mid is not None]
    assert len(full) == 21 and all(r.bb_2_upper == r.bb_2_mid == r.bb_2_lower == price for r in full)


def test_vector_columns_pack_back_into_the_vector(spark):
    rows = scores.vector_columns(spark, data_dir("sf0.001")).collect()
    stored = {r.score_id: r.logits for r in spark.read.parquet(f"{data_dir('sf0.001')}/model_scores.parquet").collect()}
    assert len(rows) == len(stored)
    for r in rows:
        assert r.logits == stored[r.score_id] and [r[f"logit_{j}"] for j in range(10)] == (r.logits or [None] * 10)


def test_local_times(spark):
    texts = [(1, "2024-01-02", "1704121200"), (2, "no day", "x"), (3, "2024-01-02", None), (4, "2024-01-02", "1704121200000")]
    rows = {r.forecast_id: r for r in forecasts.read_local_times(spark.createDataFrame(texts, "forecast_id bigint, day_text string, epoch_text string")).collect()}
    one = rows[1]
    assert one.issued_utc == datetime.datetime(2024, 1, 1, 15) and one.issued_local == datetime.datetime(2024, 1, 2)
    assert one.day_start_utc == datetime.datetime(2024, 1, 1, 15) and one.lead_seconds == 0
    assert rows[2].day_start_utc is None and rows[2].issued_utc is None and rows[3].lead_seconds is None
    assert rows[4].issued_utc is None and rows[4].day_start_utc == one.day_start_utc


@pytest.fixture(scope="module")
def odd_bars(spark, tmp_path_factory):
    """Made-up bars: repeats, an older download, missing volumes and prices, a file without a ticker, a short series."""
    day, rows = datetime.date(2020, 1, 1), []
    for name, length in (("bars_AA_daily_1.csv", 60), ("bars_AA_daily_2.csv", 20), ("other.csv", 50), ("bars_BB_daily_1.csv", 9)):
        for i in range(length):
            close = 20.0 + i * 7 % 11 + len(name) % 3
            volume, low = None if i % 4 == 0 else 100 * i, None if i == 30 else close - 1.5
            landed = datetime.datetime(2021, 1, int(name[-5]) if name[-5].isdigit() else 1)
            rows += [(name, i, day + datetime.timedelta(i), close, close + i % 3, low, close, volume, "USD", landed)] * (1 + (i % 9 == 0))
    tables = str(tmp_path_factory.mktemp("odd-bars"))
    spark.createDataFrame(rows, SCHEMAS["quote_bars"]).write.parquet(f"{tables}/quote_bars.parquet")
    return tables


def test_range_average_of_odd_bars(spark, odd_bars):
    found = {(r.symbol, r.trade_date): r.atr_ema for r in bars.atr_ema(spark, odd_bars).collect()}
    wanted = indicators.scan(bars.clean(spark, odd_bars), [indicators.ATR_EMA]).collect()
    assert found == {(r.symbol, r.trade_date): r.atr_ema for r in wanted} and len(found) == len(wanted) == 59 + 49 + 9
    assert sum(v is not None for v in found.values()) == 59 - 14 + 49 - 14


def test_crossovers_of_odd_bars(spark, odd_bars):
    found = bars.macd_crossovers(spark, odd_bars).select("symbol", "trade_date", "direction").collect()
    wanted, before = set(), {}
    for r in bars.macd(spark, odd_bars).orderBy("symbol", "trade_date").collect():
        last, before[r.symbol] = before.get(r.symbol), r.macd_hist
        if None not in (last, r.macd_hist) and (last <= 0 < r.macd_hist or last >= 0 > r.macd_hist):
            wanted.add((r.symbol, r.trade_date, "up" if r.macd_hist > 0 else "down"))
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 0
    assert {symbol for symbol, _, _ in wanted} == {"AA", ""}
