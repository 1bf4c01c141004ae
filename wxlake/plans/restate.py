"""Bringing corrected history in: stored city-days replaced by the service's latest answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions import exact_mean, kelvin_to_fahrenheit
from wxlake.functions.time import from_epoch_seconds, utc_date
from wxlake.plans.history import rebuild_marts
from wxlake.schemas import OBSERVATION_COLUMNS
from wxlake.session import checkpoint_root, new_run_dir
from wxlake.sources.payloads import flatten_history, history_records, split_history_responses
from wxlake.sources.tables import Warehouse
from wxlake.storage.restated import RestatedFacts

CITY_DAY = ["city_id", "day"]


def latest_answers(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected records)``: for every city-day, the records of its latest answer, with their ``day``.

    A response answers for the UTC day that it was asked for, by its valid records of that day.  The latest
    one with such a record counts, ties to the larger request id.  Only response ids are
    compared, so no city-day's records meet in one row.
    """
    valid, rejected = flatten_history(history_records(usable), ("request_id", "start_epoch"))
    valid = valid.withColumn("day", utc_date(from_epoch_seconds("start_epoch"))).filter(utc_date("date_time") == F.col("day"))
    answers = valid.select("request_id", *CITY_DAY).distinct().join(usable.select("request_id", "fetched_at"), "request_id")
    latest = answers.groupBy(*CITY_DAY).agg(F.max(F.struct("fetched_at", "request_id"))["request_id"].alias("request_id"))
    return valid.join(latest.select("request_id"), "request_id", "left_semi").select("day", *OBSERVATION_COLUMNS), rejected


def _summary(facts: DataFrame, answered: DataFrame, when: str) -> DataFrame:
    """Readings and mean temperature of the ``answered`` city-days."""
    f = kelvin_to_fahrenheit("temp")
    return (facts.withColumn("day", utc_date("date_time")).groupBy(*CITY_DAY)
            .agg(F.count(F.lit(1)).alias(f"rows_{when}"), exact_mean(f).alias(f"mean_{when}_f")).join(answered, CITY_DAY, "left_semi"))


def restate_history_days(spark: SparkSession, payloads: DataFrame, facts: RestatedFacts, cities: DataFrame, work: str) -> DataFrame:
    """Replace the facts of every city-day in ``payloads`` by its latest answer, rebuild the marts under ``work``,
    and return readings and means per restated city-day before and after.

    City-days without an answer keep their facts.  Rejected responses and records are written with their
    reasons.  All days change together; only days with an answer are read and rewritten.
    Running it again changes no fact.
    """
    checkpoint_root(spark)
    usable, rejected_responses = split_history_responses(payloads, materialize=True)
    records, rejected_records = latest_answers(usable)
    rejected_responses.write.mode("overwrite").parquet(f"{work}/rejected_responses")
    rejected_records.write.mode("overwrite").parquet(f"{work}/rejected_records")

    records = records.checkpoint()
    answered = records.select(*CITY_DAY).distinct().checkpoint()
    days = [r["day"] for r in answered.select("day").distinct().collect()]  # bounded by the calendar
    stored = facts.read(days)
    before = _summary(stored, answered, "before").checkpoint()
    if days:
        kept = stored.withColumn("day", utc_date("date_time")).join(answered, CITY_DAY, "left_anti")
        facts.replace(kept.select(*OBSERVATION_COLUMNS).unionByName(records.select(*OBSERVATION_COLUMNS)), days)
    rebuild_marts(facts.read(), cities, f"{work}/marts")
    return (_summary(facts.read(days), answered, "after").join(before, CITY_DAY, "left").fillna(0, "rows_before")
            .select(*CITY_DAY, "rows_before", "rows_after", "mean_before_f", "mean_after_f"))


def restate_history_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Restate the landed city-days over the stored facts, which stay unchanged themselves."""
    wh, run = Warehouse(spark, root), new_run_dir(spark, "restate_history_days")
    return restate_history_days(spark, wh.history_payloads, RestatedFacts(wh.observations, f"{run}/weather_obs_restated"), wh.cities, run)
