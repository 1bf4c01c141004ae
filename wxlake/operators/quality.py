"""Data-quality checks over the marts.

A check returns its violating rows (or counts of them) and passes when there are none.  Each
check is a filter or a single aggregate over a mart, so it costs one pass over mart-sized data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.alerts import LITERAL_CONSISTENCY_RULES, ConsistencyRule

#: Columns declared not-null, per mart, in declaration order (22 checks).
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "extreme_weather_events": ("city_name", "day", "avg_temp_fahrenheit", "avg_wind_speed"),
    "temp_trends_by_city": ("city_name", "day", "avg_temp_fahrenheit"),
    "humidity_vs_temp": ("avg_temp_fahrenheit", "avg_humidity", "city_name", "day"),
    "wind_speed_analysis": ("avg_wind_speed", "city_name", "day"),
    "cloud_coverage_over_time": ("city_name", "day", "avg_cloud_coverage"),
    "correlation": ("city_name", "avg_temp", "avg_humidity", "avg_pressure", "avg_wind_speed"),
}

VALID_TEMP_MIN_F = -100.0
VALID_TEMP_MAX_F = 150.0


def not_null_counts(mart: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``(model, column_name, failures, passed)`` from a single aggregate."""
    counts = mart.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures")) for c in columns
    ])).alias("r"))
    return stacked.select(
        F.lit(model).alias("model"), F.col("r.column_name"), F.col("r.failures"),
        (F.col("r.failures") == 0).alias("passed"),
    )


def check_not_null(marts: Mapping[str, DataFrame],
                   declared: Mapping[str, Sequence[str]] = NOT_NULL_COLUMNS) -> DataFrame:
    """NULL counts of every declared mart column.

    When the marts share one daily aggregate (``build_marts``), Spark reuses its shuffle across
    the union, so all checks cost one pass over the facts.
    """
    parts = [not_null_counts(marts[model], model, cols) for model, cols in declared.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_valid_temp(extreme: DataFrame, low: float = VALID_TEMP_MIN_F, high: float = VALID_TEMP_MAX_F) -> DataFrame:
    """Mart rows whose mean temperature is NULL or outside ``[low, high]`` (bounds pass)."""
    t = F.col("avg_temp_fahrenheit")
    return (extreme.filter(t.isNull() | (t < low) | (t > high))
            .select("city_name", "day", "avg_temp_fahrenheit"))


def check_alert_consistency(extreme: DataFrame,
                            rules: Iterable[ConsistencyRule] = LITERAL_CONSISTENCY_RULES) -> DataFrame:
    """Mart rows whose label contradicts its values under ``rules``; a NULL mean never violates."""
    cond = None
    for rule in rules:
        v = F.coalesce(rule.violation(), F.lit(False))
        cond = v if cond is None else (cond | v)
    if cond is None:
        cond = F.lit(False)
    return (extreme.filter(cond)
            .select("city_name", "day", "weather_alert", "avg_temp_fahrenheit", "avg_wind_speed"))


def check_summary(model: str, check: str, violations: DataFrame) -> DataFrame:
    """``(model, check, failures, passed)`` for a check given as its violating rows."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(check).alias("check"),
        F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"))
