"""Reference SQL (DuckDB dialect) for the bar jobs, over tables registered as views.

Each constant states what one job returns, independently of the Spark plan, and
is used by the tests to check the job on small tables.
"""

# Clean bars: valid rows only, the latest download winning per (symbol, trade_date).
CLEAN_BARS_SQL = r"""
WITH tagged AS (
  SELECT *,
    upper(regexp_extract(string_split(src_file, '/')[-1], 'bars_(.*?)_daily_', 1)) AS symbol,
    (trade_date IS NOT NULL
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
      AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= high) AS is_valid
  FROM quote_bars
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY downloaded_at DESC, src_file DESC, line_no DESC) AS rn
  FROM tagged WHERE is_valid
)
SELECT symbol, trade_date, open, high, low, close, volume,
  upper(regexp_replace(currency, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS currency,
  src_file, downloaded_at
FROM ranked WHERE rn = 1
"""

LAND_BAR_FILES_SQL = CLEAN_BARS_SQL

# Invalid rows once per (src_file, line_no), with the first validity rule they break.
BAR_QUARANTINE_SQL = r"""
SELECT DISTINCT ON (src_file, line_no)
  upper(regexp_extract(string_split(src_file, '/')[-1], 'bars_(.*?)_daily_', 1)) AS symbol,
  src_file, line_no, trade_date,
  CASE WHEN trade_date IS NULL THEN 'null trade_date'
       WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null price'
       WHEN isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'nan price'
       WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non-positive price'
       WHEN low > high THEN 'low above high' END AS reason
FROM quote_bars
WHERE NOT (trade_date IS NOT NULL
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= high)
"""

# Valid rows whose prices differ from those of the row before, in the order of downloads.
RESTATED_BARS_SQL = r"""
WITH valid AS (
  SELECT DISTINCT upper(regexp_extract(string_split(src_file, '/')[-1], 'bars_(.*?)_daily_', 1)) AS symbol,
    trade_date, src_file, line_no, downloaded_at, open, high, low, close
  FROM quote_bars
  WHERE trade_date IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= high
), pairs AS (
  SELECT *, lag(open) OVER w AS o, lag(high) OVER w AS h, lag(low) OVER w AS l, lag(close) OVER w AS c
  FROM valid WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY downloaded_at, src_file, line_no)
)
SELECT symbol, trade_date, src_file, line_no, downloaded_at, c AS old_close, close AS new_close,
  greatest(abs(open / o - 1), abs(high / h - 1), abs(low / l - 1), abs(close / c - 1)) AS max_change
FROM pairs WHERE open <> o OR high <> h OR low <> l OR close <> c
"""

BAR_QUALITY_REPORT_SQL = r"""
WITH tagged AS (
  SELECT *,
    upper(regexp_extract(string_split(src_file, '/')[-1], 'bars_(.*?)_daily_', 1)) AS symbol,
    (trade_date IS NOT NULL
      AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
      AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= high) AS is_valid
  FROM quote_bars
), per_row AS (
  SELECT src_file, line_no, any_value(symbol) AS symbol, any_value(is_valid) AS is_valid,
         any_value(trade_date) AS trade_date, any_value(downloaded_at) AS downloaded_at,
         count(*) AS copies
  FROM tagged GROUP BY src_file, line_no
), ranked AS (
  SELECT *, CASE WHEN is_valid THEN row_number() OVER (PARTITION BY symbol, trade_date, is_valid
                  ORDER BY downloaded_at DESC, src_file DESC, line_no DESC) END AS rn
  FROM per_row
)
SELECT symbol,
  CAST(count(DISTINCT src_file) AS BIGINT) AS n_files,
  CAST(sum(copies) AS BIGINT) AS n_raw,
  CAST(sum(copies - 1) AS BIGINT) AS n_repeats,
  CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS n_invalid,
  CAST(count(*) FILTER (WHERE is_valid AND rn > 1) AS BIGINT) AS n_superseded,
  CAST(count(*) FILTER (WHERE is_valid AND rn = 1) AS BIGINT) AS n_clean,
  min(trade_date) FILTER (WHERE is_valid) AS first_date,
  max(trade_date) FILTER (WHERE is_valid) AS last_date
FROM ranked GROUP BY symbol
"""

SELECT_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT c.* FROM clean c
WHERE c.trade_date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
  AND c.symbol IN (SELECT symbol FROM symbols WHERE exchange = 'ALPHA')
"""

_W = "PARTITION BY symbol ORDER BY trade_date"


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


# Clean bars with position i and the previous row's high, low and close.
_POSITIONED = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
p AS (
  SELECT symbol, trade_date, open, high, low, close, volume,
    row_number() OVER ({_W}) - 1 AS i,
    lag(high) OVER ({_W}) AS ph, lag(low) OVER ({_W}) AS pl, lag(close) OVER ({_W}) AS pc
  FROM clean
), t AS (
  SELECT *, CASE WHEN i >= 1 THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
    (high + low) / 2 AS mid
  FROM p
)"""

BOLLINGER_BANDS_SQL = f"""{_POSITIONED},
b AS (
  SELECT *, avg(close) OVER {_frame(20)} AS m, stddev_pop(close) OVER {_frame(20)} AS s FROM t
)
SELECT symbol, trade_date, close,
  CASE WHEN i >= 19 THEN m + 2 * s END AS bb_2_upper,
  CASE WHEN i >= 19 THEN m END AS bb_2_mid,
  CASE WHEN i >= 19 THEN m - 2 * s END AS bb_2_lower
FROM b
"""

BOLLINGER_BREAKOUTS_SQL = f"""
WITH bands AS ({BOLLINGER_BANDS_SQL})
SELECT symbol, trade_date, close, bb_2_upper, bb_2_lower,
  CASE WHEN close > bb_2_upper THEN 'above' ELSE 'below' END AS side
FROM bands WHERE close > bb_2_upper OR close < bb_2_lower
"""

TRUE_RANGE_SQL = f"""{_POSITIONED}
SELECT symbol, trade_date, tr AS true_range FROM t
"""

SMA_SQL = f"""{_POSITIONED}
SELECT symbol, trade_date,
  CASE WHEN i >= 13 THEN avg(close) OVER {_frame(14)} END AS sma_14,
  avg(close) OVER {_frame(14)} AS sma_14_partial
FROM t
"""

ROLLING_HIGH_LOW_SQL = f"""{_POSITIONED}
SELECT symbol, trade_date,
  CASE WHEN i >= 13 THEN max(high) OVER {_frame(14)} END AS high_14,
  CASE WHEN i >= 13 THEN min(low) OVER {_frame(14)} END AS low_14,
  max(high) OVER {_frame(14)} AS high_14_partial,
  min(low) OVER {_frame(14)} AS low_14_partial
FROM t
"""

VORTEX_SQL = f"""{_POSITIONED},
v AS (
  SELECT *, sum(abs(high - pl)) OVER {_frame(14)} AS vp, sum(abs(low - ph)) OVER {_frame(14)} AS vn,
    sum(tr) OVER {_frame(14)} AS st
  FROM t
)
SELECT symbol, trade_date,
  CASE WHEN i >= 14 AND st <> 0 THEN vp / st END AS vortex_pos,
  CASE WHEN i >= 14 AND st <> 0 THEN vn / st END AS vortex_neg
FROM v
"""

AWESOME_OSCILLATOR_SQL = f"""{_POSITIONED}
SELECT symbol, trade_date,
  CASE WHEN i >= 33 THEN avg(mid) OVER {_frame(5)} - avg(mid) OVER {_frame(34)} END AS awesome
FROM t
"""

CHOPPINESS_SQL = f"""{_POSITIONED},
c AS (
  SELECT *, sum(tr) OVER {_frame(14)} AS st, max(high) OVER {_frame(14)} AS hh, min(low) OVER {_frame(14)} AS ll
  FROM t
)
SELECT symbol, trade_date,
  CASE WHEN i >= 14 AND hh <> ll THEN 100 * log10(st / (hh - ll)) / log10(14) END AS choppiness
FROM c
"""

SLIDING_WINDOWS_SQL = f"""{_POSITIONED},
w AS (
  SELECT symbol, trade_date, i,
    first_value(trade_date) OVER {_frame(20)} AS start_date,
    list(close) OVER {_frame(20)} AS closes
  FROM t
)
SELECT symbol, start_date, trade_date AS end_date, closes FROM w WHERE i >= 19
"""

STOCK_TRAINING_WINDOWS_SQL = f"""{_POSITIONED},
s AS (
  SELECT *,
    CASE WHEN max(volume) OVER (PARTITION BY symbol) <> min(volume) OVER (PARTITION BY symbol)
      THEN (volume - min(volume) OVER (PARTITION BY symbol))
           / (max(volume) OVER (PARTITION BY symbol) - min(volume) OVER (PARTITION BY symbol)) END AS vs,
    CASE WHEN max(close) OVER (PARTITION BY symbol) <> min(close) OVER (PARTITION BY symbol)
      THEN (close - min(close) OVER (PARTITION BY symbol))
           / (max(close) OVER (PARTITION BY symbol) - min(close) OVER (PARTITION BY symbol)) END AS cs
  FROM t
), w AS (
  SELECT symbol, trade_date, i,
    list([CAST(vs AS DOUBLE), cs]) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS x,
    [cs] AS y
  FROM s
)
SELECT symbol, trade_date AS target_date, x, y FROM w WHERE i >= 6
"""

# Recursive indicators: one recursive step per row of each series.
EMA_SQL = f"""{_POSITIONED},
r AS MATERIALIZED (
  WITH RECURSIVE e(symbol, i, v) AS (
    SELECT symbol, i, close FROM t WHERE i = 0
    UNION ALL
    SELECT t.symbol, t.i, e.v + (CAST(2 AS DOUBLE) / 15) * (t.close - e.v)
    FROM e JOIN t ON t.symbol = e.symbol AND t.i = e.i + 1
  ) SELECT * FROM e
)
SELECT t.symbol, t.trade_date, r.v AS ema_14 FROM t JOIN r ON r.symbol = t.symbol AND r.i = t.i
"""

ATR_WILDER_SQL = f"""{_POSITIONED},
seed AS (
  SELECT symbol, avg(tr) AS v FROM t WHERE i BETWEEN 1 AND 14 GROUP BY symbol
  HAVING count(*) = 14
),
r AS MATERIALIZED (
  WITH RECURSIVE a(symbol, i, v) AS (
    SELECT symbol, 14, v FROM seed
    UNION ALL
    SELECT t.symbol, t.i, a.v + (t.tr - a.v) / 14
    FROM a JOIN t ON t.symbol = a.symbol AND t.i = a.i + 1
  ) SELECT * FROM a
)
SELECT t.symbol, t.trade_date, r.v AS atr_wilder FROM t LEFT JOIN r ON r.symbol = t.symbol AND r.i = t.i
"""

ATR_EMA_SQL = f"""{_POSITIONED},
r AS MATERIALIZED (
  WITH RECURSIVE a(symbol, i, v) AS (
    SELECT symbol, i, tr FROM t WHERE i = 14
    UNION ALL
    SELECT t.symbol, t.i, a.v + (CAST(2 AS DOUBLE) / 15) * (t.tr - a.v)
    FROM a JOIN t ON t.symbol = a.symbol AND t.i = a.i + 1
  ) SELECT * FROM a
)
SELECT t.symbol, t.trade_date, r.v AS atr_ema FROM t LEFT JOIN r ON r.symbol = t.symbol AND r.i = t.i
"""

RSI_SQL = f"""{_POSITIONED},
d AS (
  SELECT *, CASE WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
            CASE WHEN close - pc < 0 THEN pc - close ELSE 0.0 END AS loss
  FROM t
),
seed AS (
  SELECT symbol, avg(gain) AS g, avg(loss) AS l FROM d WHERE i BETWEEN 1 AND 14 GROUP BY symbol
  HAVING count(*) = 14
),
r AS MATERIALIZED (
  WITH RECURSIVE s(symbol, i, g, l) AS (
    SELECT symbol, 14, g, l FROM seed
    UNION ALL
    SELECT d.symbol, d.i, s.g + (d.gain - s.g) / 14, s.l + (d.loss - s.l) / 14
    FROM s JOIN d ON d.symbol = s.symbol AND d.i = s.i + 1
  ) SELECT * FROM s
)
SELECT d.symbol, d.trade_date, d.close,
  CASE WHEN r.g IS NULL THEN NULL WHEN r.g + r.l = 0 THEN 0.0 ELSE 100 * r.g / (r.g + r.l) END AS rsi
FROM d LEFT JOIN r ON r.symbol = d.symbol AND r.i = d.i
"""

RSI_EXTREMES_SQL = f"""
WITH x AS ({RSI_SQL})
SELECT symbol, trade_date, rsi, CASE WHEN rsi > 70 THEN 'overbought' ELSE 'oversold' END AS zone
FROM x WHERE rsi > 70 OR rsi < 30
"""

MACD_SQL = f"""{_POSITIONED},
seed AS (
  SELECT symbol, avg(close) FILTER (WHERE i <= 25) AS es, avg(close) FILTER (WHERE i BETWEEN 14 AND 25) AS ef
  FROM t GROUP BY symbol HAVING count(*) >= 34
),
r AS MATERIALIZED (
  WITH RECURSIVE e(symbol, i, ef, es) AS (
    SELECT symbol, 25, ef, es FROM seed
    UNION ALL
    SELECT t.symbol, t.i, e.ef + (CAST(2 AS DOUBLE) / 13) * (t.close - e.ef),
           e.es + (CAST(2 AS DOUBLE) / 27) * (t.close - e.es)
    FROM e JOIN t ON t.symbol = e.symbol AND t.i = e.i + 1
  ) SELECT symbol, i, ef - es AS m FROM e
),
sig_seed AS (SELECT symbol, avg(m) AS s FROM r WHERE i BETWEEN 25 AND 33 GROUP BY symbol HAVING count(*) = 9),
sg AS MATERIALIZED (
  WITH RECURSIVE q(symbol, i, s) AS (
    SELECT symbol, 33, s FROM sig_seed
    UNION ALL
    SELECT r.symbol, r.i, q.s + (CAST(2 AS DOUBLE) / 10) * (r.m - q.s)
    FROM q JOIN r ON r.symbol = q.symbol AND r.i = q.i + 1
  ) SELECT * FROM q
)
SELECT t.symbol, t.trade_date, t.close,
  CASE WHEN sg.s IS NOT NULL THEN r.m END AS macd, sg.s AS macd_signal,
  CASE WHEN sg.s IS NOT NULL THEN r.m - sg.s END AS macd_hist
FROM t LEFT JOIN sg ON sg.symbol = t.symbol AND sg.i = t.i LEFT JOIN r ON r.symbol = t.symbol AND r.i = t.i
"""

MACD_CROSSOVERS_SQL = f"""
WITH x AS ({MACD_SQL}),
y AS (SELECT *, lag(macd_hist) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM x)
SELECT symbol, trade_date, macd, macd_signal,
  CASE WHEN prev <= 0 AND macd_hist > 0 THEN 'up' ELSE 'down' END AS direction
FROM y WHERE (prev <= 0 AND macd_hist > 0) OR (prev >= 0 AND macd_hist < 0)
"""

FORCE_INDEX_SQL = f"""{_POSITIONED},
f AS (SELECT *, CASE WHEN i >= 1 THEN (close - pc) * volume END AS p FROM t),
r AS MATERIALIZED (
  WITH RECURSIVE e(symbol, i, v, k) AS (
    SELECT symbol, 0, CAST(NULL AS DOUBLE), 0 FROM f WHERE i = 0
    UNION ALL
    SELECT f.symbol, f.i,
      CASE WHEN f.p IS NULL THEN e.v WHEN e.v IS NULL THEN f.p
           ELSE e.v + (CAST(2 AS DOUBLE) / 14) * (f.p - e.v) END,
      e.k + CASE WHEN f.p IS NULL THEN 0 ELSE 1 END
    FROM e JOIN f ON f.symbol = e.symbol AND f.i = e.i + 1
  ) SELECT * FROM e
)
SELECT f.symbol, f.trade_date, CASE WHEN f.p IS NOT NULL AND r.k >= 13 THEN r.v END AS force
FROM f JOIN r ON r.symbol = f.symbol AND r.i = f.i
"""

ATR_EMA_FILLED_SQL = f"""{_POSITIONED},
x AS (
  SELECT *, CASE WHEN i <= 12 THEN CAST(0 AS DOUBLE) WHEN i = 13 THEN (13 * CAST(0 AS DOUBLE) + tr) / 14
                 ELSE tr END AS xv
  FROM t
),
r AS MATERIALIZED (
  WITH RECURSIVE e(symbol, i, v) AS (
    SELECT symbol, 0, xv FROM x WHERE i = 0
    UNION ALL
    SELECT x.symbol, x.i, e.v + (CAST(2 AS DOUBLE) / 15) * (x.xv - e.v)
    FROM e JOIN x ON x.symbol = e.symbol AND x.i = e.i + 1
  ) SELECT * FROM e
)
SELECT x.symbol, x.trade_date, r.v AS atr_ema_filled FROM x JOIN r ON r.symbol = x.symbol AND r.i = x.i
"""

ATR_WILDER_ZERO_SQL = f"""{_POSITIONED},
z AS (SELECT *, CASE WHEN i = 0 THEN high - low ELSE tr END AS tz FROM t),
seed AS (SELECT symbol, avg(tz) AS v FROM z WHERE i <= 13 GROUP BY symbol HAVING count(*) = 14),
r AS MATERIALIZED (
  WITH RECURSIVE a(symbol, i, v) AS (
    SELECT symbol, 13, v FROM seed
    UNION ALL
    SELECT z.symbol, z.i, a.v + (z.tz - a.v) / 14
    FROM a JOIN z ON z.symbol = a.symbol AND z.i = a.i + 1
  ) SELECT * FROM a
)
SELECT z.symbol, z.trade_date, CASE WHEN z.i < 13 THEN CAST(0 AS DOUBLE) ELSE r.v END AS atr_wilder_zero
FROM z LEFT JOIN r ON r.symbol = z.symbol AND r.i = z.i
"""

ATR_VARIANTS_SQL = f"""
WITH a AS ({TRUE_RANGE_SQL}), b AS ({ATR_EMA_SQL}), c AS ({ATR_WILDER_ZERO_SQL}), d AS ({ATR_WILDER_SQL})
SELECT a.symbol, a.trade_date, a.true_range, b.atr_ema, c.atr_wilder_zero, d.atr_wilder
FROM a JOIN b USING (symbol, trade_date) JOIN c USING (symbol, trade_date) JOIN d USING (symbol, trade_date)
"""

INDICATOR_TABLE_SQL = f"""
WITH base AS ({CLEAN_BARS_SQL}), bb AS ({BOLLINGER_BANDS_SQL}), mc AS ({MACD_SQL}), rs AS ({RSI_SQL}),
vx AS ({VORTEX_SQL}), aw AS ({AWESOME_OSCILLATOR_SQL}), fi AS ({FORCE_INDEX_SQL}), ch AS ({CHOPPINESS_SQL})
SELECT base.symbol, base.trade_date, base.open, base.high, base.low, base.close, base.volume,
  bb.bb_2_upper, bb.bb_2_mid, bb.bb_2_lower, mc.macd, mc.macd_signal, mc.macd_hist, rs.rsi,
  vx.vortex_pos, vx.vortex_neg, aw.awesome, fi.force, ch.choppiness
FROM base JOIN bb USING (symbol, trade_date) JOIN mc USING (symbol, trade_date) JOIN rs USING (symbol, trade_date)
  JOIN vx USING (symbol, trade_date) JOIN aw USING (symbol, trade_date) JOIN fi USING (symbol, trade_date)
  JOIN ch USING (symbol, trade_date)
"""

REFRESH_INDICATORS_SQL = INDICATOR_TABLE_SQL

# Runs of an exchange's trading days on which a listed symbol has no clean bar.
MISSING_BAR_RANGES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
days AS (
  SELECT exchange, trade_date, row_number() OVER (PARTITION BY exchange ORDER BY trade_date) AS n
  FROM (SELECT DISTINCT s.exchange, c.trade_date FROM clean c JOIN symbols s ON s.symbol = c.symbol)
),
missing AS (
  SELECT s.symbol, s.exchange, d.trade_date,
    d.n - row_number() OVER (PARTITION BY s.symbol ORDER BY d.trade_date) AS run
  FROM symbols s JOIN days d ON d.exchange = s.exchange
    AND d.trade_date BETWEEN s.listed_on AND coalesce(s.delisted_on, DATE '9999-12-31')
  WHERE (s.symbol, d.trade_date) NOT IN (SELECT (symbol, trade_date) FROM clean)
)
SELECT symbol, exchange, min(trade_date) AS from_date, max(trade_date) AS to_date, count(*) AS n_days
FROM missing GROUP BY symbol, exchange, run
"""

INDICATOR_TABLE_SYMBOL_SQL = f"""
SELECT * FROM ({INDICATOR_TABLE_SQL}) WHERE symbol = 'ZX500'
"""

# Return over the five bars after each signal, and after any bar.
SIGNAL_OUTCOMES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
outcomes AS (SELECT symbol, trade_date, lead(close, 5) OVER ({_W}) / close - 1 AS outcome FROM clean),
found AS (
  SELECT symbol, trade_date, side AS signal FROM ({BOLLINGER_BREAKOUTS_SQL})
  UNION ALL SELECT symbol, trade_date, direction FROM ({MACD_CROSSOVERS_SQL})
  UNION ALL SELECT symbol, trade_date, zone FROM ({RSI_EXTREMES_SQL})
  UNION ALL SELECT symbol, trade_date, 'any' FROM clean
),
names AS (SELECT unnest(['above', 'below', 'up', 'down', 'overbought', 'oversold', 'any']) AS signal)
SELECT n.signal, count(f.symbol) AS n_signals, count(o.outcome) AS n_known, avg(o.outcome) AS mean_return,
  avg(CASE WHEN o.outcome > 0 THEN 1.0 WHEN o.outcome <= 0 THEN 0.0 END) AS share_up
FROM names n LEFT JOIN found f ON f.signal = n.signal
LEFT JOIN outcomes o ON o.symbol = f.symbol AND o.trade_date = f.trade_date
GROUP BY n.signal
"""
