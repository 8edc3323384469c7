"""Reference SQL (DuckDB dialect) for the weather feature jobs."""

_NORM = r"nullif(lower(regexp_replace(weather, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '')"

# Observations: one row per (station_id, obs_date), latest recorded_at, weather normalised.
LATEST_OBSERVATIONS_SQL = f"""
SELECT station_id, obs_date, day, {_NORM} AS weather, humidity, max_temp, min_temp
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date
                                   ORDER BY recorded_at DESC, obs_id DESC) AS rn FROM weather_obs)
WHERE rn = 1
"""

LATEST_FORECASTS_SQL = f"""
SELECT station_id, obs_date, day, {_NORM} AS weather, humidity, max_temp, min_temp
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date
                                   ORDER BY issued_at DESC, fcst_id DESC) AS rn FROM weather_fcst)
WHERE rn = 1
"""

_STATE = f"""
obs AS ({LATEST_OBSERVATIONS_SQL}),
bounds AS (
  SELECT min(humidity) AS h_lo, max(humidity) AS h_hi, min(max_temp) AS x_lo, max(max_temp) AS x_hi,
         min(min_temp) AS n_lo, max(min_temp) AS n_hi FROM obs
),
cats AS (SELECT DISTINCT weather AS cat_name FROM obs),
vocab AS (
  SELECT cat_name, (row_number() OVER (ORDER BY cat_name ASC NULLS LAST) - 1)::INT AS cat_id,
         (SELECT count(*) FROM cats) AS k
  FROM cats
),
vec AS (
  SELECT cat_name, cat_id, list_transform(range(k), lambda p: CASE WHEN p = k - 1 - cat_id THEN 1 ELSE 0 END)::INT[]
    AS onehot, k FROM vocab
)"""


def _features(source: str) -> str:
    return f"""
WITH {_STATE.strip()},
src AS ({source})
SELECT s.station_id, s.obs_date, s.day, s.weather,
  CASE WHEN b.h_hi <> b.h_lo THEN (s.humidity - b.h_lo) / (b.h_hi - b.h_lo) END AS humidity_scaled,
  CASE WHEN b.x_hi <> b.x_lo THEN (s.max_temp - b.x_lo) / (b.x_hi - b.x_lo) END AS max_temp_scaled,
  CASE WHEN b.n_hi <> b.n_lo THEN (s.min_temp - b.n_lo) / (b.n_hi - b.n_lo) END AS min_temp_scaled,
  coalesce(v.onehot, list_transform(range((SELECT count(*) FROM vocab)), lambda p: 0)::INT[]) AS weather_onehot
FROM src s CROSS JOIN bounds b LEFT JOIN vec v ON s.weather IS NOT DISTINCT FROM v.cat_name
"""


PREPARE_WEATHER_FEATURES_SQL = _features(LATEST_OBSERVATIONS_SQL)
FITTED_STATE_ROUNDTRIP_SQL = PREPARE_WEATHER_FEATURES_SQL
REPLAY_WEATHER_FEATURES_SQL = _features(LATEST_FORECASTS_SQL)

MINMAX_FIT_BY_GROUP_SQL = f"""
WITH obs AS ({LATEST_OBSERVATIONS_SQL})
SELECT station_id, min(max_temp) AS max_temp_min, max(max_temp) AS max_temp_max,
  min(humidity) AS humidity_min, max(humidity) AS humidity_max
FROM obs GROUP BY station_id
"""

MINMAX_SCALE_BY_GROUP_SQL = f"""
WITH obs AS ({LATEST_OBSERVATIONS_SQL}),
b AS (SELECT station_id, min(max_temp) AS lo, max(max_temp) AS hi FROM obs GROUP BY station_id)
SELECT o.station_id, o.obs_date, o.max_temp,
  CASE WHEN b.hi <> b.lo THEN (o.max_temp - b.lo) / (b.hi - b.lo) END AS max_temp_scaled
FROM obs o JOIN b USING (station_id)
"""

REPLAY_STATION_BOUNDS_SQL = f"""
WITH obs AS ({LATEST_OBSERVATIONS_SQL}), fc AS ({LATEST_FORECASTS_SQL}),
b AS (SELECT station_id, min(max_temp) AS lo, max(max_temp) AS hi FROM obs GROUP BY station_id)
SELECT f.station_id, f.obs_date, f.max_temp,
  CASE WHEN b.hi <> b.lo THEN (f.max_temp - b.lo) / (b.hi - b.lo) END AS max_temp_scaled
FROM fc f LEFT JOIN b USING (station_id)
"""

ONEHOT_COLUMNS_SQL = f"""
WITH obs AS ({LATEST_OBSERVATIONS_SQL})
SELECT station_id, obs_date, weather,
  (weather IS NOT DISTINCT FROM 'cloudy')::INT AS weather_0, (weather IS NOT DISTINCT FROM 'fog')::INT AS weather_1,
  (weather IS NOT DISTINCT FROM 'rain')::INT AS weather_2, (weather IS NOT DISTINCT FROM 'snow')::INT AS weather_3,
  (weather IS NOT DISTINCT FROM 'sunny')::INT AS weather_4
FROM obs
"""

ONEHOT_COLUMNS_POSITIONAL_SQL = f"""
WITH obs AS ({LATEST_OBSERVATIONS_SQL})
SELECT station_id, obs_date, weather,
  (weather IS NOT DISTINCT FROM 'sunny')::INT AS weather_0, (weather IS NOT DISTINCT FROM 'snow')::INT AS weather_1,
  (weather IS NOT DISTINCT FROM 'rain')::INT AS weather_2, (weather IS NOT DISTINCT FROM 'fog')::INT AS weather_3,
  (weather IS NOT DISTINCT FROM 'cloudy')::INT AS weather_4
FROM obs
"""

BUILD_TRAINING_WINDOWS_SQL = f"""
WITH o AS ({PREPARE_WEATHER_FEATURES_SQL}),
f AS ({REPLAY_WEATHER_FEATURES_SQL}),
w AS (
  SELECT o.station_id, o.obs_date,
    row_number() OVER (PARTITION BY o.station_id ORDER BY o.obs_date) AS n,
    first_value(o.obs_date) OVER (PARTITION BY o.station_id ORDER BY o.obs_date
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS start_date,
    list([o.humidity_scaled, o.min_temp_scaled, o.max_temp_scaled])
      OVER (PARTITION BY o.station_id ORDER BY o.obs_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS head,
    o.max_temp_scaled AS observed
  FROM o
)
SELECT w.station_id, w.start_date,
  list_concat(w.head, [[f.humidity_scaled, f.min_temp_scaled, -1.0]]) AS x,
  [w.observed] AS hidden, [w.obs_date] AS out_dates
FROM w JOIN f ON f.station_id = w.station_id AND f.obs_date = w.obs_date
WHERE w.n >= 7
"""

# Every forecast row (re-issues included) scaled and encoded with the state fitted on observations.
STREAM_REPLAY_FEATURES_SQL = f"""
WITH {_STATE.strip()},
src AS (SELECT fcst_id, station_id, obs_date, {_NORM} AS weather, humidity, max_temp, min_temp FROM weather_fcst)
SELECT s.fcst_id, s.station_id, s.obs_date,
  CASE WHEN b.h_hi <> b.h_lo THEN (s.humidity - b.h_lo) / (b.h_hi - b.h_lo) END AS humidity_scaled,
  CASE WHEN b.x_hi <> b.x_lo THEN (s.max_temp - b.x_lo) / (b.x_hi - b.x_lo) END AS max_temp_scaled,
  CASE WHEN b.n_hi <> b.n_lo THEN (s.min_temp - b.n_lo) / (b.n_hi - b.n_lo) END AS min_temp_scaled,
  coalesce(v.onehot, list_transform(range((SELECT count(*) FROM vocab)), lambda p: 0)::INT[]) AS weather_onehot
FROM src s CROSS JOIN bounds b LEFT JOIN vec v ON s.weather IS NOT DISTINCT FROM v.cat_name
"""

WEATHER_FORECAST_ERROR_SQL = f"""
WITH o AS ({LATEST_OBSERVATIONS_SQL}), f AS ({LATEST_FORECASTS_SQL}),
b AS (
  SELECT o.station_id, f.max_temp - o.max_temp AS e
  FROM o JOIN f ON f.station_id = o.station_id AND f.obs_date = o.obs_date
  WHERE o.max_temp IS NOT NULL AND f.max_temp IS NOT NULL
)
SELECT station_id, count(*)::BIGINT AS n_days, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM b GROUP BY station_id
"""
