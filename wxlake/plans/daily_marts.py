"""Jobs of the daily transform: enriched views, the six marts and their checks.

Each mart job rebuilds its mart in full from the warehouse's ``weather_obs`` and ``city_dim``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.functions.alerts import LITERAL_CONSISTENCY_RULES
from wxlake.operators import marts as M
from wxlake.operators import quality as Q
from wxlake.operators.enrich import enrich_history, enrich_realtime, hourly_alert_labels, publish_view
from wxlake.session import new_run_dir
from wxlake.sources.tables import Warehouse
from wxlake.storage import VersionedTable


def enriched_history_of(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return enrich_history(wh.observations, wh.cities)


def daily_stats_of(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return M.daily_city_stats(wh.observations, wh.cities)


def enrich_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The enriched history, published as the session view ``history_weather_join``."""
    return publish_view(enriched_history_of(spark, root), "history_weather_join")


def enrich_realtime_job(spark: SparkSession, root: str) -> DataFrame:
    """The enriched realtime table, published as the session view ``realtime_weather_join``."""
    wh = Warehouse(spark, root)
    return publish_view(enrich_realtime(wh.realtime, wh.cities), "realtime_weather_join")


def hourly_alert_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_alert_labels(enriched_history_of(spark, root))


def rebuild_mart(spark: SparkSession, observations: DataFrame, cities: DataFrame, model: str, target: str) -> DataFrame:
    """Replace the mart stored under ``target`` in full and return what was stored, in the mart's order.

    Files are read in any order, so the stored rows are sorted when read.
    """
    table = VersionedTable(spark, target)
    table.write(M.mart_from_daily(M.daily_city_stats(observations, cities), model, sort=False))
    order = M.mart_spec(model)[2]
    return table.read().orderBy(*order) if order else table.read()


def _rebuild(spark: SparkSession, root: str, model: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return rebuild_mart(spark, wh.observations, wh.cities, model, f"{new_run_dir(spark, 'marts')}/{model}")


def temp_trends_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return _rebuild(spark, root, "temp_trends_by_city")


def humidity_vs_temp_job(spark: SparkSession, root: str) -> DataFrame:
    return _rebuild(spark, root, "humidity_vs_temp")


def wind_speed_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return _rebuild(spark, root, "wind_speed_analysis")


def cloud_coverage_over_time_job(spark: SparkSession, root: str) -> DataFrame:
    return _rebuild(spark, root, "cloud_coverage_over_time")


def correlation_means_job(spark: SparkSession, root: str) -> DataFrame:
    return _rebuild(spark, root, "correlation")


def extreme_weather_events_job(spark: SparkSession, root: str) -> DataFrame:
    return _rebuild(spark, root, "extreme_weather_events")


def daily_pressure_change_job(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_pressure_change(M.correlation_means(daily_stats_of(spark, root)))


def combined_daily_marts_job(spark: SparkSession, root: str) -> DataFrame:
    return M.combined_from_daily(daily_stats_of(spark, root))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """The 22 not-null checks, counted in one pass over the shared daily aggregate."""
    return M.not_null_counts_from_daily(daily_stats_of(spark, root), Q.NOT_NULL_COLUMNS)


def check_valid_temp_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_valid_temp(M.extreme_weather_events(daily_stats_of(spark, root)))


def check_alert_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_alert_consistency(M.extreme_weather_events(daily_stats_of(spark, root)), LITERAL_CONSISTENCY_RULES)


def daily_feels_like_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_feels_like_gap(daily_stats_of(spark, root))


def realtime_daily_means_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return M.realtime_daily_means(M.daily_city_stats(wh.realtime, wh.cities))


def weekly_temperature_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return M.weekly_temperature_summary(daily_stats_of(spark, root))


def monthly_degree_days_job(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_degree_days(daily_stats_of(spark, root))
