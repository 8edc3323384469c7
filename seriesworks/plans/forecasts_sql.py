"""Reference SQL (DuckDB dialect) for the forecast evaluation jobs."""

# One row per forecast_id with the ten-percent band and its flag.
FLAGGED_FORECASTS_SQL = """
WITH f AS (SELECT DISTINCT ON (forecast_id) * FROM forecasts)
SELECT *, truth - truth * 0.1::DOUBLE AS range_min_of_truth, truth + truth * 0.1::DOUBLE AS range_max_of_truth,
  pred >= truth - truth * 0.1::DOUBLE AND pred <= truth + truth * 0.1::DOUBLE AS is_correct
FROM f
"""

FORECAST_ACCURACY_REPORT_SQL = f"""
WITH x AS ({FLAGGED_FORECASTS_SQL})
SELECT model_name, target_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE is_correct)::BIGINT AS n_correct,
  (count(*) FILTER (WHERE is_correct))::DOUBLE / count(*) AS accuracy
FROM x GROUP BY GROUPING SETS ((model_name, target_name), ())
"""

ACCURACY_BY_HORIZON_SQL = f"""
WITH x AS ({FLAGGED_FORECASTS_SQL})
SELECT model_name, horizon, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE is_correct)::BIGINT AS n_correct,
  (count(*) FILTER (WHERE is_correct))::DOUBLE / count(*) AS accuracy
FROM x GROUP BY GROUPING SETS ((model_name, horizon), (model_name), ())
"""

ROUNDED_BAND_ACCURACY_SQL = """
WITH f AS (SELECT DISTINCT ON (forecast_id) * FROM forecasts),
b AS (SELECT *, round(truth - truth * 0.1::DOUBLE) AS lo, round(truth + truth * 0.1::DOUBLE) AS hi FROM f),
x AS (SELECT *, pred >= lo AND pred <= hi AS is_correct FROM b)
SELECT model_name, target_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE is_correct)::BIGINT AS n_correct,
  (count(*) FILTER (WHERE is_correct))::DOUBLE / count(*) AS accuracy
FROM x GROUP BY GROUPING SETS ((model_name, target_name), ())
"""

SYMMETRIC_BAND_ACCURACY_SQL = """
WITH f AS (SELECT DISTINCT ON (forecast_id) * FROM forecasts),
x AS (SELECT *, pred >= truth - abs(truth) * 0.1::DOUBLE AND pred <= truth + abs(truth) * 0.1::DOUBLE
  AS is_correct FROM f)
SELECT model_name, target_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE is_correct)::BIGINT AS n_correct,
  (count(*) FILTER (WHERE is_correct))::DOUBLE / count(*) AS accuracy
FROM x GROUP BY GROUPING SETS ((model_name, target_name), ())
"""

WORST_FORECAST_SYMBOLS_SQL = f"""
WITH x AS ({FLAGGED_FORECASTS_SQL}),
s AS (
  SELECT symbol, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE is_correct)::BIGINT AS n_correct,
    (count(*) FILTER (WHERE is_correct))::DOUBLE / count(*) AS accuracy
  FROM x GROUP BY symbol
)
SELECT row_number() OVER (ORDER BY accuracy, n_rows DESC, symbol)::INT AS rank, symbol, n_rows, n_correct, accuracy
FROM s ORDER BY rank LIMIT 10
"""

MEAN_SQUARED_ERROR_SQL = """
WITH f AS (SELECT DISTINCT ON (forecast_id) * FROM forecasts)
SELECT run_id, any_value(model_name) AS model_name, any_value(target_name) AS target_name,
  count(*) FILTER (WHERE truth IS NOT NULL AND pred IS NOT NULL)::BIGINT AS n_used,
  avg((pred - truth) * (pred - truth)) AS mse
FROM f GROUP BY run_id
"""

TO_LOCAL_TIME_SQL = """
WITH f AS (SELECT DISTINCT ON (forecast_id) * FROM forecasts)
SELECT forecast_id, issued_at, issued_at + INTERVAL 9 HOUR AS issued_local,
  CAST(issued_at + INTERVAL 9 HOUR AS DATE) AS issued_local_date,
  CAST(floor(epoch_us(issued_at) / 1000000) AS BIGINT) AS issued_epoch
FROM f
"""

FORECAST_ERROR_BY_HORIZON_SQL = """
WITH f AS (SELECT DISTINCT ON (forecast_id) * FROM forecasts)
SELECT model_name, horizon,
  count(*) FILTER (WHERE truth IS NOT NULL AND pred IS NOT NULL)::BIGINT AS n_used,
  avg(pred - truth) AS mean_error, avg(abs(pred - truth)) AS mae, sqrt(avg((pred - truth) * (pred - truth))) AS rmse
FROM f GROUP BY model_name, horizon
"""
