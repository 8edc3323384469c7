"""Bar jobs against their reference SQL on the small tables and on the odd tables."""

import os

import pytest

from seriesworks.plans import bars
from seriesworks.plans import bars_sql as Q
from tests.compare import compare, duck
from tests.conftest import data_dir

CASES = [
    ("land_bar_files", bars.land_bar_files, Q.LAND_BAR_FILES_SQL, ["symbol", "trade_date"]),
    ("bar_quarantine", bars.bar_quarantine, Q.BAR_QUARANTINE_SQL, ["src_file", "line_no"]),
    ("restated_bars", bars.restated_bars, Q.RESTATED_BARS_SQL, ["src_file", "line_no"]),
    ("bar_quality_report", bars.bar_quality_report, Q.BAR_QUALITY_REPORT_SQL, ["symbol"]),
    ("select_history", bars.select_history, Q.SELECT_HISTORY_SQL, ["symbol", "trade_date"]),
    ("bollinger_bands", bars.bollinger_bands, Q.BOLLINGER_BANDS_SQL, ["symbol", "trade_date"]),
    ("bollinger_breakouts", bars.bollinger_breakouts, Q.BOLLINGER_BREAKOUTS_SQL, ["symbol", "trade_date"]),
    ("true_range", bars.true_range, Q.TRUE_RANGE_SQL, ["symbol", "trade_date"]),
    ("sma", bars.sma, Q.SMA_SQL, ["symbol", "trade_date"]),
    ("rolling_high_low", bars.rolling_high_low, Q.ROLLING_HIGH_LOW_SQL, ["symbol", "trade_date"]),
    ("vortex", bars.vortex, Q.VORTEX_SQL, ["symbol", "trade_date"]),
    ("awesome_oscillator", bars.awesome_oscillator, Q.AWESOME_OSCILLATOR_SQL, ["symbol", "trade_date"]),
    ("choppiness", bars.choppiness, Q.CHOPPINESS_SQL, ["symbol", "trade_date"]),
    ("sliding_windows", bars.sliding_windows, Q.SLIDING_WINDOWS_SQL, ["symbol", "start_date"]),
    ("stock_training_windows", bars.stock_training_windows, Q.STOCK_TRAINING_WINDOWS_SQL,
     ["symbol", "target_date"]),
    ("ema", bars.ema, Q.EMA_SQL, ["symbol", "trade_date"]),
    ("atr_wilder", bars.atr_wilder, Q.ATR_WILDER_SQL, ["symbol", "trade_date"]),
    ("atr_ema", bars.atr_ema, Q.ATR_EMA_SQL, ["symbol", "trade_date"]),
    ("rsi", bars.rsi, Q.RSI_SQL, ["symbol", "trade_date"]),
    ("rsi_extremes", bars.rsi_extremes, Q.RSI_EXTREMES_SQL, ["symbol", "trade_date"]),
    ("macd", bars.macd, Q.MACD_SQL, ["symbol", "trade_date"]),
    ("macd_crossovers", bars.macd_crossovers, Q.MACD_CROSSOVERS_SQL, ["symbol", "trade_date"]),
    ("force_index", bars.force_index, Q.FORCE_INDEX_SQL, ["symbol", "trade_date"]),
    ("atr_ema_filled", bars.atr_ema_filled, Q.ATR_EMA_FILLED_SQL, ["symbol", "trade_date"]),
    ("atr_wilder_zero", bars.atr_wilder_zero, Q.ATR_WILDER_ZERO_SQL, ["symbol", "trade_date"]),
    ("atr_variants", bars.atr_variants, Q.ATR_VARIANTS_SQL, ["symbol", "trade_date"]),
    ("indicator_table", bars.indicator_table, Q.INDICATOR_TABLE_SQL, ["symbol", "trade_date"]),
    ("indicator_table_symbol", bars.indicator_table_symbol, Q.INDICATOR_TABLE_SYMBOL_SQL, ["symbol", "trade_date"]),
    ("indicator_table_segmented", bars.indicator_table_segmented, Q.INDICATOR_TABLE_SQL, ["symbol", "trade_date"]),
    ("missing_bar_ranges", bars.missing_bar_ranges, Q.MISSING_BAR_RANGES_SQL, ["symbol", "from_date"]),
    ("signal_outcomes", bars.signal_outcomes, Q.SIGNAL_OUTCOMES_SQL, ["signal"]),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, where, name, job, sql, keys):
    tables = data_dir(where) if where != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    problems = compare(job(spark, tables), duck(tables), sql, keys)
    assert not problems, "\n".join(problems)
