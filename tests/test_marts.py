"""The enriched view and the six daily marts against DuckDB SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_root
from wxlake.operators import marts as M
from wxlake.plans import analytics, daily_marts
from wxlake.schemas import CITY_DIM, OBSERVATIONS
from wxlake.sources.tables import Warehouse

CASES = [
    (daily_marts.enrich_history_job, M.ENRICHED_HISTORY_SQL),
    (daily_marts.hourly_alert_labels_job, M.HOURLY_ALERT_LABELS_SQL),
    (daily_marts.temp_trends_by_city_job, M.TEMP_TRENDS_BY_CITY_SQL),
    (daily_marts.humidity_vs_temp_job, M.HUMIDITY_VS_TEMP_SQL),
    (daily_marts.wind_speed_analysis_job, M.WIND_SPEED_ANALYSIS_SQL),
    (daily_marts.cloud_coverage_over_time_job, M.CLOUD_COVERAGE_OVER_TIME_SQL),
    (daily_marts.correlation_means_job, M.CORRELATION_MEANS_SQL),
    (daily_marts.extreme_weather_events_job, M.EXTREME_WEATHER_EVENTS_SQL),
    (daily_marts.combined_daily_marts_job, M.COMBINED_DAILY_MARTS_SQL),
    (daily_marts.daily_feels_like_gap_job, M.DAILY_FEELS_LIKE_GAP_SQL),
    (daily_marts.realtime_daily_means_job, M.REALTIME_DAILY_MEANS_SQL),
    (daily_marts.weekly_temperature_summary_job, M.WEEKLY_TEMPERATURE_SUMMARY_SQL),
    (daily_marts.monthly_degree_days_job, M.MONTHLY_DEGREE_DAYS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    root = data_root(sf)
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("model", M.MART_NAMES)
def test_stored_marts_come_back_in_order(spark, scratch, model):
    """Also when a mart is spread over several files."""
    wh = Warehouse(spark, data_root("sf0.001"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = daily_marts.rebuild_mart(spark, wh.observations, wh.cities, model, f"{scratch}/mart").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list(Path(scratch).glob("mart/*/*.parquet"))) == 8
    keys = [tuple(v.encode() if isinstance(v, str) else v for v in (r[c] for c in M.mart_spec(model)[2])) for r in rows]
    assert len(keys) > 100 and keys == sorted(keys)


def _obs(city_id, ts, temp=None, humidity=None, wind=None, cloud=None, pressure=None):
    return (city_id, ts, temp, temp, pressure, humidity, wind, cloud, "Clear", "clear sky")


def _f_to_k(f):
    return (f - 32) * 5 / 9 + 273.15


def test_edge_cases(spark):
    day = dt.datetime(2024, 4, 5, 0, 0)
    cities = spark.createDataFrame([(1, "Alpha", 1.0, 2.0), (2, "Alpha", 3.0, 4.0), (3, "Beta", 0.0, 0.0)], CITY_DIM)
    rows = [
        # Alpha (two ids, one name): 60 F with humidity, 80 F without -> A1 70, A2 60.
        _obs(1, day.replace(hour=1), temp=_f_to_k(60.0), humidity=50, wind=None),
        _obs(2, day.replace(hour=2), temp=_f_to_k(80.0), humidity=None, wind=None),
        # Beta: 50 F and 90 F with wind 1 -> Normal although neither hour is.
        _obs(3, day.replace(hour=3), temp=_f_to_k(50.0), wind=1.0, cloud=10),
        _obs(3, day.replace(hour=4), temp=_f_to_k(90.0), wind=1.0, cloud=20),
        # Unknown and NULL ids are dropped by the join.
        _obs(99, day, temp=300.0),
        _obs(None, day, temp=300.0),
        # NaN kelvin counts as NULL.
        _obs(3, day.replace(day=6), temp=float("nan"), wind=5.0),
    ]
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    daily = M.daily_city_stats(obs, cities)
    t = {(r.city_name, r.day.day): r.avg_temp_fahrenheit for r in M.temp_trends_by_city(daily).collect()}
    assert t[("Alpha", 5)] == pytest.approx(70.0)
    assert t[("Beta", 6)] is None
    h = {(r.city_name, r.day.day): r for r in M.humidity_vs_temp(daily).collect()}
    assert h[("Alpha", 5)].avg_temp_fahrenheit == pytest.approx(60.0)
    assert ("Beta", 6) not in h
    w = {(r.city_name, r.day.day) for r in M.wind_speed_analysis(daily).collect()}
    assert ("Alpha", 5) not in w and ("Beta", 5) in w
    e = {(r.city_name, r.day.day): r for r in M.extreme_weather_events(daily).collect()}
    assert e[("Beta", 5)].weather_alert == "Normal"
    assert e[("Alpha", 5)].avg_wind_speed is None
    assert e[("Beta", 6)].weather_alert == "Breezy Day"
    assert sum(1 for _ in e) == 3


def test_marts_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.001")
    base = daily_marts.extreme_weather_events_job(spark, root).collect()
    wh_obs = spark.read.parquet(f"{root}/weather_obs.parquet").repartition(13, F.rand(7))
    cities = spark.read.parquet(f"{root}/city_dim.parquet")
    other = M.extreme_weather_events(M.daily_city_stats(wh_obs, cities)).collect()
    assert [tuple(r) for r in base] == [tuple(r) for r in other]


@pytest.mark.parametrize("job", [
    daily_marts.check_valid_temp_job, daily_marts.combined_daily_marts_job, analytics.label_disagreement_job,
    analytics.monthly_climate_summary_job, analytics.pearson_correlation_by_city_job,
    analytics.regional_grid_daily_job,
])
def test_readings_are_aggregated_before_they_are_shuffled_by_city(spark, job):
    """A hot city's readings would all go to one task otherwise, once cities are too many to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    shuffles = 0
    for at, line in enumerate(plan):
        if "Exchange hashpartitioning(" in line:
            end = next((i for i in range(at + 1, len(plan)) if depth[i] <= depth[at]), len(plan))
            below = "\n".join(plan[at + 1:end])
            if "temp#" in below:
                shuffles += 1
                assert "Aggregate" in below
    assert shuffles
