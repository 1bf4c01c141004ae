"""Analytics jobs over the warehouse's hourly history, each with the SQL that states its result
where SQL can (DuckDB dialect, tables as views under their names)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.operators import analytics as A
from wxlake.operators import marts as M
from wxlake.operators.ingest import prepare_current_batch
from wxlake.plans.daily_marts import daily_stats_of
from wxlake.plans.realtime import HOURLY_CURRENT_STREAM_LOAD_SQL
from wxlake.session import checkpoint_root
from wxlake.sources.payloads import parse_current
from wxlake.sources.tables import Warehouse


def unified_hourly_series_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    newly_landed, _ = prepare_current_batch(wh.current_payloads, wh.realtime)
    return A.unified_hourly_series(wh.observations, wh.realtime.unionByName(newly_landed))


def hourly_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_coverage(Warehouse(spark, root).observations)


def daily_temperature_range_job(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_temperature_range(Warehouse(spark, root).observations)


def rolling_7day_temperature_job(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_7day_temperature(Warehouse(spark, root).observations)


def hot_day_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return A.hot_day_streaks(M.mart_from_daily(daily_stats_of(spark, root), "extreme_weather_events", sort=False))


def temperature_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return A.temperature_anomalies(Warehouse(spark, root).observations)


def pearson_correlation_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return A.pearson_correlation_by_city(wh.observations, wh.cities)


def monthly_climate_summary_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return A.monthly_climate_summary(wh.observations, wh.cities)


def weather_condition_share_job(spark: SparkSession, root: str) -> DataFrame:
    return A.weather_condition_share(Warehouse(spark, root).observations)


def diurnal_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return A.diurnal_profile(Warehouse(spark, root).observations)


def hottest_days_topk_job(spark: SparkSession, root: str) -> DataFrame:
    return A.hottest_days_topk(M.mart_from_daily(daily_stats_of(spark, root), "temp_trends_by_city", sort=False))


def approx_monthly_temp_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_monthly_temp_quantiles(Warehouse(spark, root).observations)


def approx_daily_reporting_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_daily_reporting_cities(Warehouse(spark, root).observations)


def interpolate_missing_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return A.interpolate_missing_hours(Warehouse(spark, root).observations)


def stale_city_report_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return A.stale_city_report(wh.cities, wh.observations)


def orphan_observations_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return A.orphan_observations(wh.observations, wh.realtime, wh.cities)


def duplicate_readings_report_job(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_readings_report(Warehouse(spark, root).observations)


def realtime_vs_history_drift_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return A.realtime_vs_history_drift(wh.observations, wh.realtime)


def label_disagreement_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return A.label_disagreement(wh.observations, wh.cities)


def alert_day_counts_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_day_counts_monthly(M.mart_from_daily(daily_stats_of(spark, root), "extreme_weather_events", sort=False))


def regional_grid_daily_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return A.regional_grid_daily(wh.observations, wh.cities)


_TF = "CASE WHEN isnan(temp) THEN NULL ELSE (temp - 273.15) * 9 / 5 + 32 END"
_MEAN = M.exact_mean_sql

HOURLY_COVERAGE_SQL = """
SELECT city_id, CAST(date_time AS DATE) AS day, COUNT(*) AS readings,
       CAST(COUNT(DISTINCT hour(date_time)) AS INT) AS distinct_hours,
       CAST(24 - COUNT(DISTINCT hour(date_time)) AS INT) AS missing_hours,
       COUNT(*) - COUNT(DISTINCT date_time) AS repeated_readings
FROM weather_obs GROUP BY 1, 2
"""

DAILY_TEMPERATURE_RANGE_SQL = f"""
WITH t AS (SELECT city_id, CAST(date_time AS DATE) AS day, {_TF} AS tf FROM weather_obs)
SELECT city_id, day, MIN(tf) AS min_temp_f, MAX(tf) AS max_temp_f, {_MEAN('tf')} AS mean_temp_f,
       MAX(tf) - MIN(tf) AS range_f
FROM t GROUP BY 1, 2
"""

_DAILY_MEANS_BY_ID = f"""
SELECT city_id, day, {_MEAN('tf')} AS daily_mean_f
FROM (SELECT city_id, CAST(date_time AS DATE) AS day, {_TF} AS tf FROM weather_obs) t
WHERE tf IS NOT NULL GROUP BY 1, 2
"""

ROLLING_7DAY_TEMPERATURE_SQL = f"""
WITH d AS ({_DAILY_MEANS_BY_ID})
SELECT a.city_id, a.day, a.daily_mean_f, AVG(b.daily_mean_f) AS rolling_mean_7d,
       CAST(COUNT(*) AS INT) AS days_in_window
FROM d a JOIN d b ON a.city_id = b.city_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2, 3
"""

HOT_DAY_STREAKS_SQL = f"""
WITH m AS ({M.DAILY_MEANS_LABELLED_SQL}),
h AS (SELECT city_name, CAST(day AS DATE) AS d, avg_temp_fahrenheit FROM m WHERE weather_alert = 'Hot Day'),
g AS (SELECT *, d - CAST(ROW_NUMBER() OVER (PARTITION BY city_name ORDER BY d) AS INTEGER) AS grp FROM h)
SELECT city_name, MIN(d) AS start_day, MAX(d) AS end_day, CAST(COUNT(*) AS INT) AS days,
       MAX(avg_temp_fahrenheit) AS max_avg_temp_fahrenheit
FROM g GROUP BY city_name, grp HAVING COUNT(*) >= 3
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH d AS ({_DAILY_MEANS_BY_ID}),
s AS (SELECT city_id, date_trunc('month', day) AS month, AVG(daily_mean_f) AS month_mean,
             STDDEV_POP(daily_mean_f) AS month_stddev, COUNT(*) AS n
      FROM d GROUP BY 1, 2)
SELECT d.city_id, d.day, d.daily_mean_f, s.month_mean, s.month_stddev,
       (d.daily_mean_f - s.month_mean) / s.month_stddev AS z_score
FROM d JOIN s ON d.city_id = s.city_id AND date_trunc('month', d.day) = s.month
WHERE s.n >= 5 AND s.month_stddev > 0 AND abs((d.daily_mean_f - s.month_mean) / s.month_stddev) > 2.5
"""

PEARSON_CORRELATION_BY_CITY_SQL = f"""
WITH t AS (SELECT o.city_id, {_TF} AS tf, CAST(o.humidity AS DOUBLE) AS h, o.wind_speed AS w
           FROM weather_obs o WHERE o.city_id IN (SELECT city_id FROM city_dim)),
p AS (SELECT city_id,
             CASE WHEN tf IS NOT NULL AND h IS NOT NULL THEN tf END AS th, CASE WHEN tf IS NOT NULL AND h IS NOT NULL THEN h END AS hh,
             CASE WHEN tf IS NOT NULL AND w IS NOT NULL THEN tf END AS tw, CASE WHEN tf IS NOT NULL AND w IS NOT NULL THEN w END AS ww
      FROM t)
SELECT city_id,
       COUNT(hh) AS n_temp_humidity,
       CASE WHEN COUNT(hh) >= 2 AND MIN(th) <> MAX(th) AND MIN(hh) <> MAX(hh)
            THEN greatest(-1.0, least(1.0, corr(th, hh))) END AS corr_temp_humidity,
       COUNT(ww) AS n_temp_wind,
       CASE WHEN COUNT(ww) >= 2 AND MIN(tw) <> MAX(tw) AND MIN(ww) <> MAX(ww)
            THEN greatest(-1.0, least(1.0, corr(tw, ww))) END AS corr_temp_wind
FROM p GROUP BY 1
"""

MONTHLY_CLIMATE_SUMMARY_SQL = f"""
WITH t AS (SELECT city_id, CAST(date_trunc('month', date_time) AS DATE) AS month, {_TF} AS tf, humidity, wind_speed
           FROM weather_obs WHERE city_id IN (SELECT city_id FROM city_dim))
SELECT city_id, month, COUNT(*) AS readings, {_MEAN('tf')} AS avg_temp_f, MIN(tf) AS min_temp_f,
       MAX(tf) AS max_temp_f, {_MEAN('humidity')} AS avg_humidity, {_MEAN('wind_speed')} AS avg_wind_speed
FROM t GROUP BY 1, 2
UNION ALL
SELECT NULL, month, COUNT(*), {_MEAN('tf')}, MIN(tf), MAX(tf), {_MEAN('humidity')}, {_MEAN('wind_speed')}
FROM t GROUP BY 2
"""

WEATHER_CONDITION_SHARE_SQL = r"""
WITH t AS (SELECT city_id, lower(regexp_replace(weather_main, '^\s+|\s+$', '', 'g')) AS c FROM weather_obs),
n AS (SELECT city_id, CASE WHEN c IS NULL OR c = '' THEN 'unknown' ELSE c END AS condition, COUNT(*) AS readings
      FROM t GROUP BY 1, 2)
SELECT city_id, condition, readings, readings / SUM(readings) OVER (PARTITION BY city_id) AS share FROM n
"""

DIURNAL_PROFILE_SQL = f"""
WITH t AS (SELECT city_id, CAST(hour(date_time) AS INT) AS hour, {_TF} AS tf FROM weather_obs)
SELECT city_id, hour, COUNT(*) AS readings, {_MEAN('tf')} AS mean_temp_f
FROM t WHERE tf IS NOT NULL GROUP BY 1, 2
"""

HOTTEST_DAYS_TOPK_SQL = f"""
WITH m AS ({M.TEMP_TRENDS_BY_CITY_SQL}),
r AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, city_name, CAST(day AS DATE) AS day, avg_temp_fahrenheit,
             CAST(RANK() OVER (PARTITION BY date_trunc('month', day) ORDER BY avg_temp_fahrenheit DESC) AS INT) AS rank
      FROM m WHERE avg_temp_fahrenheit IS NOT NULL)
SELECT month, rank, city_name, day, avg_temp_fahrenheit FROM r WHERE rank <= 10
"""

INTERPOLATE_MISSING_HOURS_SQL = f"""
WITH a AS (SELECT city_id, date_time, {_MEAN('t')} AS v
           FROM (SELECT city_id, date_time, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t
                 FROM weather_obs WHERE date_trunc('hour', date_time) = date_time) x
           WHERE t IS NOT NULL GROUP BY 1, 2),
p AS (SELECT city_id, date_time AS t1, v AS v1,
             LEAD(date_time) OVER (PARTITION BY city_id, CAST(date_time AS DATE) ORDER BY date_time) AS t2,
             LEAD(v) OVER (PARTITION BY city_id, CAST(date_time AS DATE) ORDER BY date_time) AS v2
      FROM a),
q AS (SELECT *, CAST(epoch(t1) AS BIGINT) AS s1, CAST(epoch(t2) AS BIGINT) AS s2 FROM p WHERE t2 IS NOT NULL),
h AS (SELECT q.*, unnest(generate_series(s1 + 3600, s2 - 3600, 3600)) AS h FROM q WHERE s2 - s1 > 3600)
SELECT city_id, make_timestamp(CAST(h AS BIGINT) * 1000000) AS date_time, v1 + (v2 - v1) * (h - s1) / (s2 - s1) AS temp_k FROM h
"""

STALE_CITY_REPORT_SQL = """
WITH ref AS (SELECT MAX(date_time) AS r FROM weather_obs),
l AS (SELECT city_id, MAX(date_time) AS last_reading FROM weather_obs GROUP BY 1)
SELECT c.city_id, c.name, l.last_reading,
       CAST((epoch_us(ref.r) - epoch_us(l.last_reading)) // 86400000000 AS INT) AS days_silent
FROM city_dim c LEFT JOIN l ON c.city_id = l.city_id CROSS JOIN ref
WHERE l.last_reading IS NULL OR l.last_reading < ref.r - INTERVAL 30 DAY
"""

ORPHAN_OBSERVATIONS_SQL = """
SELECT 'history' AS source, city_id, COUNT(*) AS readings, MIN(date_time) AS first_seen, MAX(date_time) AS last_seen
FROM weather_obs WHERE city_id NOT IN (SELECT city_id FROM city_dim) GROUP BY city_id
UNION ALL
SELECT 'realtime', city_id, COUNT(*), MIN(date_time), MAX(date_time)
FROM realtime_obs WHERE city_id NOT IN (SELECT city_id FROM city_dim) GROUP BY city_id
"""

DUPLICATE_READINGS_REPORT_SQL = """
WITH v AS (SELECT city_id, date_time, COUNT(*) AS n FROM weather_obs
           GROUP BY city_id, date_time, temp, feels_like, pressure, humidity, wind_speed, cloud_coverage, weather_main, weather_det)
SELECT city_id, date_time, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions
FROM v GROUP BY 1, 2 HAVING SUM(n) >= 2
"""

_HOURLY_DISTINCT_TEMPS = """
SELECT city_id, hour, COUNT(*) AS {p}_readings, {mean} AS {p}_mean_f
FROM (SELECT DISTINCT city_id, date_time, date_trunc('hour', date_time) AS hour, tf
      FROM (SELECT city_id, date_time, {tf} AS tf FROM {table} WHERE date_time IS NOT NULL) t
      WHERE tf IS NOT NULL) d
GROUP BY 1, 2
"""

REALTIME_VS_HISTORY_DRIFT_SQL = f"""
WITH h AS ({_HOURLY_DISTINCT_TEMPS.format(p="history", mean=_MEAN("tf"), tf=_TF, table="weather_obs")}),
r AS ({_HOURLY_DISTINCT_TEMPS.format(p="realtime", mean=_MEAN("tf"), tf=_TF, table="realtime_obs")})
SELECT h.city_id, h.hour, h.history_readings, r.realtime_readings, h.history_mean_f, r.realtime_mean_f,
       r.realtime_mean_f - h.history_mean_f AS drift_f
FROM h JOIN r ON h.city_id = r.city_id AND h.hour = r.hour
"""

LABEL_DISAGREEMENT_SQL = f"""
WITH h AS ({M.HOURLY_ALERT_LABELS_SQL}),
c AS (SELECT city_name, CAST(CAST(date_time AS DATE) AS TIMESTAMP) AS day, hourly_alert, COUNT(*) AS n
      FROM h GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city_name, day ORDER BY n DESC,
             CASE hourly_alert WHEN 'Hot Day' THEN 1 WHEN 'Cold Day' THEN 2 WHEN 'Breezy Day' THEN 3 ELSE 4 END) AS rn,
             SUM(n) OVER (PARTITION BY city_name, day) AS rows FROM c),
d AS ({M.DAILY_MEANS_LABELLED_SQL})
SELECT r.city_name, r.day, d.weather_alert AS daily_label, r.hourly_alert AS majority_hourly_label,
       r.n / r.rows AS majority_share
FROM r JOIN d ON r.city_name = d.city_name AND r.day = d.day
WHERE r.rn = 1 AND d.weather_alert <> r.hourly_alert
"""

ALERT_DAY_COUNTS_MONTHLY_SQL = f"""
WITH d AS ({M.DAILY_MEANS_LABELLED_SQL})
SELECT city_name, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE weather_alert = 'Hot Day') AS hot_days,
       COUNT(*) FILTER (WHERE weather_alert = 'Cold Day') AS cold_days,
       COUNT(*) FILTER (WHERE weather_alert = 'Breezy Day') AS breezy_days,
       COUNT(*) FILTER (WHERE weather_alert = 'Normal') AS normal_days
FROM d GROUP BY 1, 2
"""

REGIONAL_GRID_DAILY_SQL = f"""
WITH t AS (SELECT CAST(floor(c.latitude) AS INT) AS cell_lat, CAST(floor(c.longitude) AS INT) AS cell_lon,
                  CAST(o.date_time AS DATE) AS day, o.city_id,
                  CASE WHEN isnan(o.temp) THEN NULL ELSE (o.temp - 273.15) * 9 / 5 + 32 END AS tf
           FROM weather_obs o JOIN city_dim c ON o.city_id = c.city_id)
SELECT cell_lat, cell_lon, day, COUNT(*) AS readings, COUNT(DISTINCT city_id) AS cities_reporting,
       {_MEAN('tf')} AS avg_temp_f
FROM t GROUP BY 1, 2, 3
"""


def realtime_poll_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    checkpoint_root(spark)
    polls = parse_current(wh.current_payloads.dropDuplicates(["poll_id"])).filter("date_time IS NOT NULL")
    return A.realtime_poll_gaps(polls, wh.cities)

UNIFIED_HOURLY_SERIES_SQL = f"""
WITH polled AS ({HOURLY_CURRENT_STREAM_LOAD_SQL}),
r AS (SELECT 'history' AS source, * FROM weather_obs UNION ALL SELECT 'realtime', * FROM realtime_obs
      UNION ALL SELECT 'realtime', * FROM polled p
      WHERE NOT EXISTS (SELECT 1 FROM realtime_obs o WHERE o.city_id = p.city_id AND o.date_time = p.date_time)),
h AS (SELECT city_id, date_trunc('hour', date_time) AS hour, source, CAST((temp - 273.15) * 9 / 5 + 32 AS DECIMAL(18,6)) AS f,
             humidity, pressure, CASE WHEN NOT isnan(wind_speed) THEN CAST(wind_speed AS DECIMAL(18,6)) END AS wind
      FROM r WHERE date_time IS NOT NULL AND NOT isnan(temp))
SELECT city_id, hour, source, COUNT(*) AS readings, CAST(SUM(f) AS DOUBLE) / COUNT(f) AS temp_fahrenheit, AVG(humidity) AS avg_humidity,
       AVG(pressure) AS avg_pressure, CAST(SUM(wind) AS DOUBLE) / COUNT(wind) AS avg_wind_speed
FROM h GROUP BY 1, 2, 3 QUALIFY ROW_NUMBER() OVER (PARTITION BY city_id, hour ORDER BY source) = 1
"""
