"""History jobs: type-2 snapshots of the marts and of the latest realtime readings, their
integrity check, and the daily transform that only snapshots when every check passes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import marts as M
from wxlake.operators import quality as Q
from wxlake.operators import scd2
from wxlake.plans.daily_marts import daily_stats_of
from wxlake.session import checkpoint_root, new_run_dir
from wxlake.sources.tables import Warehouse
from wxlake.storage import VersionedTable
from wxlake.storage.history_table import HistoryTable

#: Run time of the snapshot merged into the stored temperature-trend history.
TREND_SNAPSHOT_RUN_TS = dt.datetime(2025, 9, 2, 6, 0, 0)

#: Snapshot table name per mart model.
SNAPSHOT_OF_MART = {
    "temp_trends_by_city": "snapshot_temp_trends",
    "humidity_vs_temp": "snapshot_humidity_temperature",
    "wind_speed_analysis": "snapshot_wind_speed",
    "cloud_coverage_over_time": "snapshot_cloud_coverage",
    "correlation": "snapshot_correlation_data",
    "extreme_weather_events": "snapshot_extreme_weather_events",
}


def history_table(mart: DataFrame, path: str) -> HistoryTable:
    """The type-2 history of a daily mart, stored under ``path``."""
    return HistoryTable(mart.sparkSession, path, scd2.history_schema(mart.schema))


def snapshot_mart(mart: DataFrame, path: str, run_ts, history: DataFrame | None = None) -> DataFrame:
    """Merge a daily mart into its type-2 history under ``path`` (key ``city_name-day``, ``updated_at = day``)
    and return the new history.

    A first run takes over ``history``, where given, and merges the mart into it.
    """
    table = history_table(mart, path)
    if not table.exists() and history is not None:
        table.write(history)
    if table.exists():
        new = scd2.merge_open_rows(table.open_rows(), table.closed_rows(), mart, scd2.city_day_key, "day", run_ts)
    else:
        new = scd2.first_snapshot(mart, scd2.city_day_key, "day")
    table.write(new)
    return table.read()


def _mart_snapshot_job(model: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        run = new_run_dir(spark, SNAPSHOT_OF_MART[model])
        mart = M.mart_from_daily(daily_stats_of(spark, root), model, sort=False)
        return snapshot_mart(mart, f"{run}/{SNAPSHOT_OF_MART[model]}", TREND_SNAPSHOT_RUN_TS)
    job.__name__ = f"{SNAPSHOT_OF_MART[model]}_job"
    job.__doc__ = f"First run of the type-2 history of ``{model}`` into an empty history table."
    return job


snapshot_humidity_temperature_job = _mart_snapshot_job("humidity_vs_temp")
snapshot_wind_speed_job = _mart_snapshot_job("wind_speed_analysis")
snapshot_cloud_coverage_job = _mart_snapshot_job("cloud_coverage_over_time")
snapshot_correlation_data_job = _mart_snapshot_job("correlation")
snapshot_extreme_weather_events_job = _mart_snapshot_job("extreme_weather_events")


def snapshot_temp_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge today's temperature-trend mart into a copy of the stored history, which is only read."""
    wh = Warehouse(spark, root)
    run = new_run_dir(spark, "snapshot_temp_trends")
    mart = M.mart_from_daily(daily_stats_of(spark, root), "temp_trends_by_city", sort=False)
    return snapshot_mart(mart, f"{run}/snapshot_temp_trends", TREND_SNAPSHOT_RUN_TS, history=wh.trend_history)


def version_revised_means_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace outdated open versions in a copy of the stored history by versions with the current means."""
    wh = Warehouse(spark, root)
    mart = M.mart_from_daily(daily_stats_of(spark, root), "temp_trends_by_city", sort=False)
    table = history_table(mart, f"{new_run_dir(spark, 'version_revised_means')}/snapshot_temp_trends")
    table.write(wh.trend_history)
    table.write(scd2.revise_open_rows(table.open_rows(), mart, TREND_SNAPSHOT_RUN_TS))
    return table.read()


def snapshot_latest_conditions_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "snapshot_latest_conditions")
    table = VersionedTable(spark, f"{run}/snapshot_latest_conditions")
    table.write(scd2.latest_conditions_history(Warehouse(spark, root).realtime))
    return table.read()


def snapshot_revision_report_job(spark: SparkSession, root: str) -> DataFrame:
    mart = M.mart_from_daily(daily_stats_of(spark, root), "temp_trends_by_city", sort=False)
    return scd2.snapshot_revisions(Warehouse(spark, root).trend_history, mart)


def snapshot_integrity_check_job(spark: SparkSession, root: str) -> DataFrame:
    return scd2.snapshot_integrity_problems(Warehouse(spark, root).trend_history)


CHECK_MODEL_ORDER = ("extreme_weather_events", "temp_trends_by_city", "humidity_vs_temp",
                     "wind_speed_analysis", "cloud_coverage_over_time", "correlation")


def run_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """The 24 checks over (stored) marts: ``(model, check, failures, passed)``."""
    nn = Q.check_not_null(marts).select(
        "model", F.concat(F.lit("not_null:"), F.col("column_name")).alias("check"), "failures", "passed")
    extreme = marts["extreme_weather_events"]
    return (nn.unionByName(Q.check_summary("extreme_weather_events", "valid_temp", Q.check_valid_temp(extreme)))
            .unionByName(Q.check_summary("extreme_weather_events", "weather_alert_consistency",
                                         Q.check_alert_consistency(extreme))))


def rebuild_marts(observations: DataFrame, cities: DataFrame, target: str) -> dict[str, DataFrame]:
    """Replace the six marts stored under ``target`` and return them as stored.

    The shared daily aggregate is checkpointed once (to the cluster's checkpoint folder), so
    the six mart writes do not recompute the join and shuffle, and lineage is cut.
    """
    spark = observations.sparkSession
    checkpoint_root(spark)
    daily = M.daily_city_stats(observations, cities).checkpoint()
    stored = {}
    for model in M.MART_NAMES:
        table = VersionedTable(spark, f"{target}/{model}")
        table.write(M.mart_from_daily(daily, model))
        stored[model] = table.read()
    return stored


def daily_mart_build(spark: SparkSession, observations: DataFrame, cities: DataFrame, target: str,
                     run_ts, trend_history: DataFrame | None = None) -> DataFrame:
    """Rebuild the six marts under ``target/marts``, run the 24 checks on what was written, and
    take the six snapshots under ``target/snapshots`` only if every check passes.  The marts
    stay published when a check fails.  Returns the check results (read back from storage).
    """
    stored = rebuild_marts(observations, cities, f"{target}/marts")
    checks_path = f"{target}/checks"
    run_checks(stored).coalesce(1).write.mode("overwrite").parquet(checks_path)
    checks = spark.read.parquet(checks_path)
    all_passed = checks.agg(F.bool_and("passed")).first()[0]
    if all_passed:
        for model, name in SNAPSHOT_OF_MART.items():
            history = trend_history if model == "temp_trends_by_city" else None
            snapshot_mart(stored[model], f"{target}/snapshots/{name}", run_ts, history)
    return checks


def daily_mart_build_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    run = new_run_dir(spark, "daily_mart_build")
    return daily_mart_build(spark, wh.observations, wh.cities, run, TREND_SNAPSHOT_RUN_TS, wh.trend_history)


SNAPSHOT_REVISION_REPORT_SQL = f"""
WITH h AS (SELECT scd_id, city_name, day, CASE WHEN NOT isnan(avg_temp_fahrenheit) THEN avg_temp_fahrenheit END AS stored_mean
           FROM trend_history WHERE valid_to IS NULL),
m AS ({M.TEMP_TRENDS_BY_CITY_SQL})
SELECT scd_id, h.city_name, h.day, stored_mean, avg_temp_fahrenheit AS current_mean, avg_temp_fahrenheit - stored_mean AS difference
FROM h JOIN m ON h.city_name = m.city_name AND h.day = m.day
WHERE abs(avg_temp_fahrenheit - stored_mean) > 0.01 OR (stored_mean IS NULL) <> (avg_temp_fahrenheit IS NULL)
"""


VERSION_REVISED_MEANS_SQL = f"""
WITH r AS ({SNAPSHOT_REVISION_REPORT_SQL}),
run AS (SELECT TIMESTAMP '2025-09-02 06:00:00' AS ts),
h AS (SELECT *, valid_to IS NULL AND scd_id IN (SELECT scd_id FROM r) AS outdated FROM trend_history)
SELECT city_name, day, avg_temp_fahrenheit, scd_id, updated_at, valid_from,
       CASE WHEN outdated THEN (SELECT ts FROM run) ELSE valid_to END AS valid_to
FROM h
UNION ALL
SELECT DISTINCT r.city_name, r.day, current_mean,
       md5(r.city_name || '-' || strftime(r.day, '%Y-%m-%d %H:%M:%S') || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')), ts, ts, CAST(NULL AS TIMESTAMP)
FROM r CROSS JOIN run
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.city_name = r.city_name AND h.day = r.day AND h.valid_to IS NULL AND NOT h.outdated)
"""


def _snapshot_sql(mart_sql: str) -> str:
    return f"""
SELECT m.*, md5(m.city_name || '-' || strftime(m.day, '%Y-%m-%d %H:%M:%S') || '|' || strftime(m.day, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       m.day AS updated_at, m.day AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM ({mart_sql}) m
"""


SNAPSHOT_HUMIDITY_TEMPERATURE_SQL = _snapshot_sql(M.HUMIDITY_VS_TEMP_SQL)
SNAPSHOT_WIND_SPEED_SQL = _snapshot_sql(M.WIND_SPEED_ANALYSIS_SQL)
SNAPSHOT_CLOUD_COVERAGE_SQL = _snapshot_sql(M.CLOUD_COVERAGE_OVER_TIME_SQL)
SNAPSHOT_CORRELATION_DATA_SQL = _snapshot_sql(M.CORRELATION_MEANS_SQL)
SNAPSHOT_EXTREME_WEATHER_EVENTS_SQL = _snapshot_sql(M.EXTREME_WEATHER_EVENTS_SQL)

SNAPSHOT_TEMP_TRENDS_SQL = f"""
WITH src AS (SELECT *, city_name || '-' || strftime(day, '%Y-%m-%d %H:%M:%S') AS k FROM ({M.TEMP_TRENDS_BY_CITY_SQL}) m),
h AS (SELECT *, city_name || '-' || strftime(day, '%Y-%m-%d %H:%M:%S') AS k FROM trend_history),
closed AS (SELECT * FROM h WHERE valid_to IS NOT NULL),
open AS (SELECT * FROM h WHERE valid_to IS NULL),
run AS (SELECT TIMESTAMP '2025-09-02 06:00:00' AS ts)
SELECT city_name, day, avg_temp_fahrenheit, scd_id, updated_at, valid_from, valid_to FROM closed
UNION ALL
SELECT o.city_name, o.day, o.avg_temp_fahrenheit, o.scd_id, o.updated_at, o.valid_from,
       CASE WHEN o.k IN (SELECT k FROM src) THEN NULL ELSE (SELECT ts FROM run) END
FROM open o
UNION ALL
SELECT s.city_name, s.day, s.avg_temp_fahrenheit,
       md5(s.k || '|' || strftime(CASE WHEN s.k IN (SELECT k FROM closed) THEN (SELECT ts FROM run) ELSE s.day END, '%Y-%m-%d %H:%M:%S')),
       s.day, CASE WHEN s.k IN (SELECT k FROM closed) THEN (SELECT ts FROM run) ELSE s.day END, CAST(NULL AS TIMESTAMP)
FROM src s WHERE s.k NOT IN (SELECT k FROM open)
"""

SNAPSHOT_LATEST_CONDITIONS_SQL = """
WITH r AS (SELECT *, CAST(date_time AS DATE) AS d FROM realtime_obs WHERE date_time IS NOT NULL),
b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city_id, d ORDER BY date_time DESC, temp DESC NULLS LAST,
             humidity DESC NULLS LAST, wind_speed DESC NULLS LAST, feels_like DESC NULLS LAST, pressure DESC NULLS LAST,
             cloud_coverage DESC NULLS LAST, weather_main DESC NULLS LAST, weather_det DESC NULLS LAST) AS rn FROM r)
SELECT city_id, temp, feels_like, pressure, humidity, wind_speed, cloud_coverage, weather_main, weather_det,
       md5(CAST(city_id AS VARCHAR) || '|' || strftime(date_time, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       date_time AS updated_at, date_time AS valid_from,
       LEAD(date_time) OVER (PARTITION BY city_id ORDER BY date_time) AS valid_to
FROM b WHERE rn = 1
"""

SNAPSHOT_INTEGRITY_CHECK_SQL = """
WITH h AS (SELECT *, city_name || '-' || strftime(day, '%Y-%m-%d %H:%M:%S') AS k, row_number() OVER () AS rid FROM trend_history),
p AS (
  SELECT scd_id, city_name, day, 'several_open' AS problem FROM h
  WHERE valid_to IS NULL AND (SELECT COUNT(*) FROM h h2 WHERE h2.k = h.k AND h2.valid_to IS NULL) >= 2
  UNION ALL
  SELECT scd_id, city_name, day, 'inverted' FROM h WHERE valid_to < valid_from
  UNION ALL
  SELECT scd_id, city_name, day, 'overlap' FROM h
  WHERE (valid_to IS NULL OR valid_to > valid_from) AND EXISTS (
      SELECT 1 FROM h h2 WHERE h2.k = h.k AND h2.rid <> h.rid AND (h2.valid_to IS NULL OR h2.valid_to > h2.valid_from)
        AND h2.valid_from < COALESCE(h.valid_to, TIMESTAMP '9999-12-31') AND h.valid_from < COALESCE(h2.valid_to, TIMESTAMP '9999-12-31'))
  UNION ALL
  SELECT scd_id, city_name, day, 'bad_scd_id' FROM h
  WHERE scd_id IS DISTINCT FROM md5(k || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')))
SELECT * FROM p
"""
