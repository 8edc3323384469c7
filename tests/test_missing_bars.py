"""Missing trading days of listed symbols, on a small made-up exchange."""

import datetime as dt

from seriesworks.sources.bars import missing_bar_ranges


def test_runs_skip_closed_days_and_respect_listing(spark):
    def day(d):
        return dt.date(2022, 1, d)

    traded = {"FULL": [3, 4, 5, 6, 7, 10, 11], "GAPS": [3, 7, 11], "LATE": [10]}
    bars = [(f"landing/x/bars_{s.lower()}_daily_20220201.csv", i, day(d), 1.0, 1.0, 1.0, 1.0)
            for s, days in traded.items() for i, d in enumerate(days)]
    raw = spark.createDataFrame(bars, "src_file string, line_no int, trade_date date, open double, high double, low double, close double")
    symbols = spark.createDataFrame(
        [("FULL", "x", day(1), None), ("GAPS", "x", day(1), None), ("LATE", "x", day(7), day(10)), ("NONE", "x", day(6), None)],
        "symbol string, exchange string, listed_on date, delisted_on date")
    got = sorted((r.symbol, r.from_date.day, r.to_date.day, r.n_days) for r in missing_bar_ranges(raw, symbols).collect())
    assert got == [("GAPS", 4, 6, 3), ("GAPS", 10, 10, 1), ("LATE", 7, 7, 1), ("NONE", 6, 11, 4)]
