"""Worked cases of the reports, on few rows whose results can be counted by hand."""

import datetime

import pytest

from seriesworks.plans import bars, forecasts, scores
from seriesworks.sources.tables import SCHEMAS

DAY = datetime.date(2024, 1, 1)
NOON = datetime.datetime(2024, 3, 1, 12)


def write(spark, folder, table, rows):
    """Write ``rows``, dicts of the columns that matter, as one table; other columns are null."""
    schema = SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(f"{folder}/{table}.parquet")


def bar(file, line, day, close, downloaded=NOON, low=None):
    return {"src_file": file, "line_no": line, "trade_date": day and DAY + datetime.timedelta(day), "open": close, "high": close,
            "low": close if low is None else low, "close": close, "volume": 10, "currency": "USD", "downloaded_at": downloaded}


def test_bar_quality_report(spark, tmp_path):
    old, new = "in/bars_abc_daily_20240101.csv", "in/bars_ABC_daily_20240201.csv"
    later = NOON + datetime.timedelta(days=1)
    write(spark, tmp_path, "quote_bars", [
        bar(old, 1, 1, 5.0), bar(old, 1, 1, 5.0), bar(old, 2, 2, 6.0), bar(old, 3, 3, -1.0), bar(old, 4, 4, 5.0, low=9.0),
        bar(new, 1, 2, 7.0, later), bar("in/bars_BAD_daily_20240101.csv", 1, None, 5.0)])
    rows = {r[0]: tuple(r)[1:] for r in bars.bar_quality_report(spark, str(tmp_path)).collect()}
    day = lambda n: DAY + datetime.timedelta(n)
    assert rows == {"ABC": (2, 6, 1, 2, 1, 2, day(1), day(2)), "BAD": (1, 1, 0, 1, 0, 0, None, None)}


def test_signal_outcomes_of_rising_prices(spark, tmp_path):
    closes = [100.0 + i for i in range(60)]
    write(spark, tmp_path, "quote_bars", [bar("bars_UP_daily_1.csv", i, i + 1, c) for i, c in enumerate(closes)])
    rows = {r.signal: r for r in bars.signal_outcomes(spark, str(tmp_path)).collect()}
    assert rows.keys() == {"above", "below", "up", "down", "overbought", "oversold", "any"}
    returns = [b / a - 1 for a, b in zip(closes, closes[5:])]
    every, hot = rows["any"], rows["overbought"]
    assert (every.n_signals, every.n_known, every.share_up) == (60, 55, 1.0)
    assert every.mean_return == pytest.approx(sum(returns) / 55)
    # Prices that only rise are overbought from the first index value to the end.
    assert 0 < hot.n_known == hot.n_signals - 5
    assert hot.mean_return == pytest.approx(sum(returns[-hot.n_known:]) / hot.n_known)
    for signal in ("below", "oversold"):
        assert tuple(rows[signal])[1:] == (0, 0, None, None)


def test_worst_forecast_symbols(spark, tmp_path):
    def forecast(i, symbol, truth, pred):
        return {"forecast_id": i, "run_id": 1, "model_name": "m", "symbol": symbol, "target_name": "close", "target_date": DAY,
                "horizon": 1, "truth": truth, "pred": pred, "issued_at": NOON, "written_at": NOON}

    rows = [forecast(1, "A", 100.0, 105.0), forecast(2, "A", 100.0, 150.0), forecast(3, "B", 100.0, None), forecast(4, "C", 100.0, 100.0),
            forecast(5, "D", 100.0, 50.0), forecast(6, "D", None, 50.0), forecast(3, "B", 100.0, None)]
    write(spark, tmp_path, "forecasts", rows)
    found = forecasts.worst_forecast_symbols(spark, str(tmp_path)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, "D", 2, 0, 0.0), (2, "B", 1, 0, 0.0), (3, "A", 2, 1, 0.5), (4, "C", 1, 1, 1.0)]


def test_confusion_matrix_and_accuracy_per_class(spark, tmp_path):
    logits = {0: [3.0, 1.0, 0.0], 1: [0.0, 2.0, 2.0], 2: [0.0, 1.0, 5.0]}
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 0), (None, 0), (1, None)]
    write(spark, tmp_path, "model_scores", [
        {"score_id": i, "run_id": 7, "image_id": i, "batch_id": 0, "logits": logits.get(guess), "label": label} for i, (label, guess) in enumerate(pairs)])
    write(spark, tmp_path, "image_classes", [{"label": i, "class_name": f"class {i}"} for i in range(2)])
    matrix = {tuple(r) for r in scores.confusion_matrix(spark, str(tmp_path)).collect()}
    assert matrix == {(7, 0, 0, 2), (7, 0, 1, 1), (7, 1, 1, 1), (7, 2, 0, 1)}
    accuracy = {r.label: tuple(r)[2:] for r in scores.per_class_accuracy(spark, str(tmp_path)).collect()}
    assert accuracy == {0: ("class 0", 3, 2, 2 / 3), 1: ("class 1", 1, 1, 1.0), 2: (None, 1, 0, 0.0)}
