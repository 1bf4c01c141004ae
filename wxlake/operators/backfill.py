"""Catch-up planning and load readiness.

Both work on the ``(city_id, day)`` pairs that have readings: from the ledger of city-days
(:mod:`wxlake.storage.ledger`) where one is kept, else counted from the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions import day_epoch_bounds, utc_date


def _check_range(first: dt.date, last: dt.date) -> None:
    if first > last:
        raise ValueError(f"first day {first} is after last day {last}")


def loaded_city_days(facts: DataFrame) -> DataFrame:
    """Distinct ``(city_id, day)`` with at least one fact."""
    return facts.select("city_id", utc_date("date_time").alias("day")).distinct()


def day_range(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    _check_range(first, last)
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def history_backfill_plan(cities: DataFrame, loaded: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every city-day of ``[first, last]`` without loaded history, with its request bounds.

    Each city row generates its days (a generator, not a join), and loaded pairs are removed
    by an anti join on ``(city_id, day)``.
    """
    _check_range(first, last)
    wanted = cities.select("city_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    missing = wanted.join(loaded, ["city_id", "day"], "left_anti")
    start, end = day_epoch_bounds("day")
    return missing.select("city_id", "day", start.alias("start_epoch"), end.alias("end_epoch"))


def load_readiness(spark: SparkSession, cities: DataFrame, loaded: DataFrame, first: dt.date,
                   last: dt.date) -> DataFrame:
    """Per day of the range: distinct expected cities loaded, the expected count, and whether
    the day is complete.  Expected cities are dimension ids with any fact at all."""
    loaded = loaded.join(cities.select("city_id"), "city_id", "left_semi")
    expected = loaded.select("city_id").distinct().agg(F.count(F.lit(1))).scalar()
    per_day = loaded.groupBy("day").agg(F.count(F.lit(1)).alias("cities_loaded"))
    days = day_range(spark, first, last)
    out = days.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("cities_loaded"), F.lit(0)).cast("long").alias("cities_loaded"),
        expected.cast("long").alias("cities_expected"))
    return out.withColumn("ready", F.col("cities_loaded") == F.col("cities_expected"))
