"""Data-quality checks: they agree with SQL and fail on rows built to violate them."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_matches_sql, data_root
from wxlake.functions.alerts import DAILY_LABEL_RULES, LITERAL_CONSISTENCY_RULES
from wxlake.operators import marts as M
from wxlake.operators import quality as Q
from wxlake.plans import daily_marts

MART_SCHEMA = "city_name string, day timestamp_ntz, avg_temp_fahrenheit double, avg_wind_speed double, weather_alert string"


def test_not_null_single_pass_equals_per_mart(spark):
    root = data_root("odd")
    fast = sorted(tuple(r) for r in daily_marts.check_not_null_job(spark, root).collect())
    slow = sorted(tuple(r) for r in Q.check_not_null(M.build_marts(daily_marts.daily_stats_of(spark, root))).collect())
    assert fast == slow
    assert len(fast) == 22
    assert any(not r[3] for r in fast), "the odd warehouse holds NULL means"


def test_not_null_matches_sql(spark):
    root = data_root("sf0.001")
    assert_matches_sql(daily_marts.check_not_null_job(spark, root), root, M.CHECK_NOT_NULL_SQL)


def test_valid_temp_and_consistency_match_sql(spark):
    root = data_root("odd")
    assert_matches_sql(daily_marts.check_valid_temp_job(spark, root), root, M.VALID_TEMP_VIOLATIONS_SQL)
    assert_matches_sql(daily_marts.check_alert_consistency_job(spark, root), root,
                       M.ALERT_CONSISTENCY_VIOLATIONS_SQL)


def test_valid_temp_bounds(spark):
    d = dt.datetime(2024, 1, 1)
    rows = [("a", d, -100.0, 1.0, "Cold Day"), ("b", d, 150.0, 1.0, "Hot Day"),
            ("c", d, -100.01, 1.0, "Cold Day"), ("e", d, 150.01, 1.0, "Hot Day"), ("f", d, None, 1.0, "Normal")]
    mart = spark.createDataFrame(rows, MART_SCHEMA)
    assert sorted(r.city_name for r in Q.check_valid_temp(mart).collect()) == ["c", "e", "f"]


def test_consistency_rule_sets(spark):
    d = dt.datetime(2024, 1, 1)
    # Tampered mart rows: a label the mart never emits, and a label contradicting its mean.
    rows = [("heat", d, 100.0, 1.0, "Extreme Heat"), ("hot", d, 70.0, 1.0, "Hot Day"),
            ("nullmean", d, None, None, "Extreme Cold")]
    mart = spark.createDataFrame(rows, MART_SCHEMA)
    literal = [r.city_name for r in Q.check_alert_consistency(mart, LITERAL_CONSISTENCY_RULES).collect()]
    daily = [r.city_name for r in Q.check_alert_consistency(mart, DAILY_LABEL_RULES).collect()]
    assert literal == ["heat"]
    assert daily == ["hot"]
