"""Jobs over downloaded daily bars: landing, quality report, history and indicators.

Each public function takes a Spark session and the folder that holds the input
tables, and returns a DataFrame.  Jobs that must write (landing, the indicator
table) write into a fresh folder under the session's shared folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesworks.operators import indicators as ind
from seriesworks.operators.scaling import apply_minmax_by_group, fit_minmax_by_group, minmax_scale_by_group
from seriesworks.operators.sequences import sliding_windows as _sliding, supervised_windows
from seriesworks.operators.series import BARS
from seriesworks.session import fresh_dir, listing_in_few_tasks
from seriesworks.sources import bars as src
from seriesworks.sources.tables import read_table, table_path

INDICATOR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
    T.StructField("volume", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ind.INDICATOR_COLUMNS[7:]],
])

CLEAN_SCHEMA = src.CLEAN_SCHEMA


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars of every symbol, computed from the raw bar table."""
    return src.clean_bars(read_table(spark, tables_dir, "quote_bars"))


# ---------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------

def land_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all raw bar files, write clean and quarantined rows, return the clean table."""
    out = fresh_dir(spark, "landed-bars")
    src.land_bars(spark, table_path(tables_dir, "quote_bars"), out)
    return src.landed_bars(spark, out)


def bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw bar rows, once per (src_file, line_no), with the first rule they break."""
    return src.quarantined_bars(read_table(spark, tables_dir, "quote_bars"))


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.bar_quality_report(read_table(spark, tables_dir, "quote_bars"))


def missing_bar_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of trading days on which a listed symbol has no clean bar, to be downloaded again."""
    return src.missing_bar_ranges(read_table(spark, tables_dir, "quote_bars"), read_table(spark, tables_dir, "symbols"))


def restated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose prices a newer download changed."""
    return src.restated_bars(read_table(spark, tables_dir, "quote_bars"))


def select_history(spark: SparkSession, tables_dir: str, exchange: str = "ALPHA",
                   start: str = "2019-01-01", end: str = "2020-12-31") -> DataFrame:
    """Clean bars of one exchange's symbols over a date range."""
    symbols = read_table(spark, tables_dir, "symbols")
    listed = symbols.where(F.col("exchange") == exchange).select("symbol")
    raw = read_table(spark, tables_dir, "quote_bars").withColumn("_symbol", src.symbol_from_file(F.col("src_file")))
    raw = raw.join(listed, F.col("_symbol") == F.col("symbol"), "left_semi").drop("_symbol")
    return src.select_history(src.clean_bars(raw), symbols, exchange, start, end)


# ---------------------------------------------------------------------------
# Indicator table
# ---------------------------------------------------------------------------

def write_indicator_table(spark: SparkSession, raw_path: str, out_path: str,
                          symbols: list[str] | None = None, max_rows_per_task: int | None = None) -> None:
    """Compute indicators from raw bar files and write UTF-8 CSV, one folder per symbol.

    Rows are in trade_date order within each symbol's file.  Only the symbols
    present in this run are replaced.  ``max_rows_per_task`` cuts very long
    series into segments for the recurrences (see ``operators.segmented``).
    """
    bars = src.clean_bars(src.read_raw_bars(spark, raw_path, symbols))
    table = ind.indicator_table(bars, max_rows=max_rows_per_task)
    # Unsegmented, the table comes out of the per-symbol scan already partitioned by symbol.
    src.write_by_symbol(table, out_path, fmt="csv", clustered=not max_rows_per_task, header=True,
                        encoding="UTF-8")


def read_indicator_csv(spark: SparkSession, path: str) -> DataFrame:
    with listing_in_few_tasks(spark):
        return (
            spark.read.schema(INDICATOR_SCHEMA).option("header", True).csv(path)
            .select(*ind.INDICATOR_COLUMNS)
        )


def indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of every clean bar, written as CSV per symbol and read back."""
    out = fresh_dir(spark, "indicators")
    write_indicator_table(spark, table_path(tables_dir, "quote_bars"), out)
    return read_indicator_csv(spark, out)


def indicator_table_symbol(spark: SparkSession, tables_dir: str, symbol: str = "ZX500") -> DataFrame:
    """The indicator job for one symbol, in any letter case: only its folder is written."""
    out = fresh_dir(spark, "indicators")
    write_indicator_table(spark, table_path(tables_dir, "quote_bars"), out, symbols=[symbol])
    return read_indicator_csv(spark, out)


def indicator_table_segmented(spark: SparkSession, tables_dir: str, max_rows: int = 250) -> DataFrame:
    """The indicator table with every series worked on in segments of at most ``max_rows`` rows."""
    return ind.indicator_table(clean(spark, tables_dir), max_rows=max_rows)


def indicator_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator table as a lazy DataFrame, without writing it."""
    return ind.indicator_table(clean(spark, tables_dir))


# ---------------------------------------------------------------------------
# Single indicators
# ---------------------------------------------------------------------------

def _bars(spark, tables_dir):
    return clean(spark, tables_dir).select("symbol", "trade_date", "open", "high", "low", "close", "volume")


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ind.bollinger_bands(_bars(spark, tables_dir))
    return df.select("symbol", "trade_date", "close", "bb_2_upper", "bb_2_mid", "bb_2_lower")


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ind.scan(_bars(spark, tables_dir), [ind.MACD])
    return df.select("symbol", "trade_date", "close", "macd", "macd_signal", "macd_hist")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.scan(_bars(spark, tables_dir), [ind.RSI]).select("symbol", "trade_date", "close", "rsi")


def vortex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.vortex(_bars(spark, tables_dir)).select("symbol", "trade_date", "vortex_pos", "vortex_neg")


def awesome_oscillator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.awesome_oscillator(_bars(spark, tables_dir)).select("symbol", "trade_date", "awesome")


def force_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.scan(_bars(spark, tables_dir), [ind.FORCE]).select("symbol", "trade_date", "force")


def choppiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.choppiness(_bars(spark, tables_dir)).select("symbol", "trade_date", "choppiness")


def true_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.with_true_range(_bars(spark, tables_dir)).select("symbol", "trade_date", "true_range")


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.sma(_bars(spark, tables_dir), n=14).select("symbol", "trade_date", "sma_14", "sma_14_partial")


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.scan(_bars(spark, tables_dir), [ind.EMA_14]).select("symbol", "trade_date", "ema_14")


def atr_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A scan passes every column on, so those that it does not read would be shuffled too.
    series = _bars(spark, tables_dir).select("symbol", "trade_date", *ind.ATR_EMA.inputs)
    return ind.scan(series, [ind.ATR_EMA]).select("symbol", "trade_date", "atr_ema")


def atr_ema_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ind.scan(_bars(spark, tables_dir), [ind.ATR_EMA_FILLED])
    return df.select("symbol", "trade_date", "atr_ema_filled")


def atr_wilder_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ind.scan(_bars(spark, tables_dir), [ind.ATR_WILDER_ZERO])
    return df.select("symbol", "trade_date", "atr_wilder_zero")


def atr_wilder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.scan(_bars(spark, tables_dir), [ind.ATR_WILDER]).select("symbol", "trade_date", "atr_wilder")


def rolling_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ind.rolling_high_low(_bars(spark, tables_dir), n=14)
    return df.select("symbol", "trade_date", "high_14", "low_14", "high_14_partial", "low_14_partial")


def atr_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True range and three average true range definitions side by side."""
    framed = ind.with_true_range(_bars(spark, tables_dir))
    df = ind.scan(framed, [ind.ATR_EMA, ind.ATR_WILDER_ZERO, ind.ATR_WILDER])
    return df.select("symbol", "trade_date", "true_range", "atr_ema", "atr_wilder_zero", "atr_wilder")


# ---------------------------------------------------------------------------
# Signals
# ---------------------------------------------------------------------------

def breakout_side() -> Column:
    """Side on which a close lies strictly outside its Bollinger band, or NULL."""
    return (F.when(F.col("close") > F.col("bb_2_upper"), F.lit("above"))
            .when(F.col("close") < F.col("bb_2_lower"), F.lit("below")))


def crossover_direction() -> Column:
    """Direction in which the MACD line crosses its signal line, or NULL."""
    previous, hist = F.col("previous_hist"), F.col("macd_hist")
    return (F.when((previous <= 0) & (hist > 0), F.lit("up"))
            .when((previous >= 0) & (hist < 0), F.lit("down")))


def rsi_zone(high: float = 70.0, low: float = 30.0) -> Column:
    """Overbought or oversold zone of an RSI strictly beyond its limits, or NULL."""
    return (F.when(F.col("rsi") > high, F.lit("overbought"))
            .when(F.col("rsi") < low, F.lit("oversold")))


def bollinger_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that closed strictly outside the 20-day two-deviation band."""
    df = bollinger_bands(spark, tables_dir).withColumn("side", breakout_side()).where("side IS NOT NULL")
    return df.select("symbol", "trade_date", "close", "bb_2_upper", "bb_2_lower", "side")


def macd_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the MACD histogram changes sign, with the direction."""
    series = _bars(spark, tables_dir).select("symbol", "trade_date", *ind.MACD.inputs)
    df = ind.scan(series, [ind.MACD, ind.PREVIOUS_HIST])
    df = df.withColumn("direction", crossover_direction()).where("direction IS NOT NULL")
    return df.select("symbol", "trade_date", "macd", "macd_signal", "direction")


def rsi_extremes(spark: SparkSession, tables_dir: str, high: float = 70.0, low: float = 30.0) -> DataFrame:
    """Days with RSI strictly above ``high`` (overbought) or below ``low`` (oversold)."""
    df = rsi(spark, tables_dir).withColumn("zone", rsi_zone(high, low)).where("zone IS NOT NULL")
    return df.select("symbol", "trade_date", "rsi", "zone")


SIGNALS = ["above", "below", "up", "down", "overbought", "oversold", "any"]


def signal_outcomes(spark: SparkSession, tables_dir: str, ahead: int = 5) -> DataFrame:
    """Return over the ``ahead`` bars that follow each kind of signal, beside that of any bar.

    One row per signal, also for a signal that never occurs. All signals come
    from one pass over each series; a bar with several counts under each.
    """
    bars = ind.bollinger_bands(_bars(spark, tables_dir))
    bars = bars.withColumn("outcome", F.lead("close", ahead).over(BARS.window()) / F.col("close") - 1)
    scanned = ind.scan(bars, [ind.MACD, ind.PREVIOUS_HIST, ind.RSI])
    kinds = F.array_compact(F.array(breakout_side(), crossover_direction(), rsi_zone(), F.lit("any")))
    found = scanned.select(F.explode(kinds).alias("signal"), "outcome").groupBy("signal").agg(
        F.count("*").alias("n_signals"),
        F.count("outcome").alias("n_known"),
        F.avg("outcome").alias("mean_return"),
        F.avg((F.col("outcome") > 0).cast("double")).alias("share_up"),
    )
    every = spark.createDataFrame([(s,) for s in SIGNALS], "signal string")
    return every.join(found, "signal", "left").fillna(0, ["n_signals", "n_known"])


# ---------------------------------------------------------------------------
# Windows for models
# ---------------------------------------------------------------------------

def sliding_windows(spark: SparkSession, tables_dir: str, width: int = 20,
                    max_rows_per_task: int | None = None) -> DataFrame:
    """Every run of ``width`` consecutive clean closes per symbol."""
    df = _sliding(_bars(spark, tables_dir), BARS, "close", width, out_col="closes", max_rows=max_rows_per_task)
    return df.select("symbol", F.col("start_trade_date").alias("start_date"),
                     F.col("end_trade_date").alias("end_date"), "closes")


def stock_training_windows(spark: SparkSession, tables_dir: str, in_len: int = 6, out_len: int = 1,
                           max_rows_per_task: int | None = None) -> DataFrame:
    """Six-in one-out windows of per-symbol scaled volume and close, close last."""
    bars = _bars(spark, tables_dir)
    if max_rows_per_task:
        # Long series: per-symbol bounds by a partial aggregate and a join, not a whole-series window.
        bounds = fit_minmax_by_group(bars, ["symbol"], ["volume", "close"])
        scaled = apply_minmax_by_group(bars, bounds, ["symbol"], ["volume", "close"])
    else:
        scaled = minmax_scale_by_group(bars, ["symbol"], "volume", "volume_scaled")
        scaled = minmax_scale_by_group(scaled, ["symbol"], "close", "close_scaled")
    win = supervised_windows(scaled, BARS, ["volume_scaled", "close_scaled"], "close_scaled", in_len, out_len,
                             max_rows=max_rows_per_task)
    return win.select("symbol", F.col("end_trade_date").alias("target_date"), "x", "y")

