"""Analytics jobs against DuckDB SQL, and the approximate ones against exact answers."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_root, duck_for
from wxlake.operators import analytics as A
from wxlake.plans import analytics as J

CASES = [
    (J.hourly_coverage_job, J.HOURLY_COVERAGE_SQL, 9),
    (J.daily_temperature_range_job, J.DAILY_TEMPERATURE_RANGE_SQL, 9),
    (J.rolling_7day_temperature_job, J.ROLLING_7DAY_TEMPERATURE_SQL, 9),
    (J.hot_day_streaks_job, J.HOT_DAY_STREAKS_SQL, 9),
    (J.temperature_anomalies_job, J.TEMPERATURE_ANOMALIES_SQL, 7),
    (J.pearson_correlation_by_city_job, J.PEARSON_CORRELATION_BY_CITY_SQL, 7),
    (J.monthly_climate_summary_job, J.MONTHLY_CLIMATE_SUMMARY_SQL, 9),
    (J.weather_condition_share_job, J.WEATHER_CONDITION_SHARE_SQL, 9),
    (J.diurnal_profile_job, J.DIURNAL_PROFILE_SQL, 9),
    (J.hottest_days_topk_job, J.HOTTEST_DAYS_TOPK_SQL, 9),
    (J.interpolate_missing_hours_job, J.INTERPOLATE_MISSING_HOURS_SQL, 7),
    (J.stale_city_report_job, J.STALE_CITY_REPORT_SQL, 9),
    (J.orphan_observations_job, J.ORPHAN_OBSERVATIONS_SQL, 9),
    (J.duplicate_readings_report_job, J.DUPLICATE_READINGS_REPORT_SQL, 9),
    (J.label_disagreement_job, J.LABEL_DISAGREEMENT_SQL, 9),
    (J.realtime_vs_history_drift_job, J.REALTIME_VS_HISTORY_DRIFT_SQL, 9),
    (J.alert_day_counts_monthly_job, J.ALERT_DAY_COUNTS_MONTHLY_SQL, 9),
    (J.regional_grid_daily_job, J.REGIONAL_GRID_DAILY_SQL, 9),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql, digits):
    root = data_root(sf)
    assert_matches_sql(job(spark, root), root, sql, digits)


def test_top_k_with_ties_is_exact_across_partitions(spark):
    # Ties on the boundary and one hot group spread over many partitions.
    rows = [("m1", float(v)) for v in [9, 9, 9, 8, 7, 7, 7, 7, 1, 0]] + [("m2", 5.0)] * 3 + [("m3", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5, F.rand(3))
    got = sorted((r.g, r.v, r.rank) for r in A.top_k_with_ties(df, "g", "v", 4).collect())
    assert got == sorted([("m1", 9.0, 1)] * 3 + [("m1", 8.0, 4)] + [("m2", 5.0, 1)] * 3 + [("m3", 1.0, 1)])


def test_approx_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    got = {(r.city_id, r.month): r for r in J.approx_monthly_temp_quantiles_job(spark, root).collect()}
    con = duck_for(root)
    vals = con.execute("""
        SELECT city_id, CAST(date_trunc('month', date_time) AS DATE) AS month,
               list(tf ORDER BY tf) FROM (SELECT city_id, date_time,
               CASE WHEN isnan(temp) THEN NULL ELSE (temp - 273.15) * 9 / 5 + 32 END AS tf FROM weather_obs)
        WHERE tf IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(vals) == len(got)
    for city_id, month, values in vals:
        r = got[(city_id, month)]
        n = len(values)
        assert r.readings == n
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, "a quantile must be one of the group's values"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_cities_within_5_percent(spark):
    root = data_root("sf0.01")
    got = {r.day: r for r in J.approx_daily_reporting_cities_job(spark, root).collect()}
    exact = duck_for(root).execute(
        "SELECT CAST(date_time AS DATE), COUNT(*), COUNT(DISTINCT city_id) FROM weather_obs GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for day, n, d in exact:
        assert got[day].readings == n
        assert abs(got[day].cities_approx - d) <= 0.05 * d


@pytest.mark.parametrize("job", [J.hourly_coverage_job, J.interpolate_missing_hours_job])
def test_a_day_of_readings_is_held_as_one_group(spark, capsys, job):
    """A group for each reading time would let a task's memory grow with the readings."""
    job(spark, data_root("sf0.001")).explain()
    keys = re.findall(r"HashAggregate\(keys=\[([^]]*)\]", capsys.readouterr().out)
    assert keys and not any("date_time" in k for k in keys)


def test_drift_collapses_only_hours_that_both_sources_hold(spark, capsys):
    J.realtime_vs_history_drift_job(spark, data_root("sf0.001")).explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_coverage_counts_reading_times_at_any_second(spark):
    """Made-up readings: copies, two in one hour, the same minute of other hours, and fractions of a second."""
    times = ["00:00:00", "00:00:00", "00:30:00", "07:30:00", "07:30:00.000001", "23:59:59.999999"]
    rows = spark.createDataFrame([(1, f"2025-03-01 {t}") for t in times], "city_id long, at string")
    found = A.hourly_coverage(rows.select("city_id", F.col("at").cast("timestamp_ntz").alias("date_time"))).collect()
    assert [tuple(r)[2:] for r in found] == [(6, 3, 21, 1)]
