"""Catching the hourly history up, from the missing city-days to the rebuilt marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.time import from_epoch_seconds
from wxlake.operators.backfill import day_range, history_backfill_plan
from wxlake.plans.history import rebuild_marts
from wxlake.plans.loading import daily_history_load
from wxlake.schemas import OBSERVATION_COLUMNS
from wxlake.session import path_exists
from wxlake.sources.fetch import history_requests
from wxlake.sources.payloads import response_category, with_history_body
from wxlake.storage.ledger import loaded_in_ledger, update_ledger
from wxlake.streaming.fetching import SLICE, fetch_all

#: Columns of a request that its landed answer must keep.
REQUEST_COLUMNS = ["request_id", "city_id", "day", "start_epoch", "end_epoch"]


def history_catch_up(spark: SparkSession, cities: DataFrame, facts: DataFrame, ask: Callable[[DataFrame], DataFrame],
                     base_url: str, work: str, first: dt.date, last: dt.date, slice_size: int = SLICE) -> DataFrame:
    """Request every city-day of ``[first, last]`` without history, land and load the answers, rebuild the marts,
    and return per day what was asked, answered and loaded and what is still missing.

    ``ask`` sends the requests, usually with :func:`wxlake.sources.fetch.fetch`, keeping
    ``REQUEST_COLUMNS``.  A request without a status stays unanswered.  Everything is written under ``work``,
    where a later call finds the landed answers and the ledger of loaded city-days again.
    """
    ledger = f"{work}/ledger"
    if not path_exists(spark, ledger):
        update_ledger(facts, facts, None, ledger)
    # Spark takes the plan's city-days to be as few as the cities and would broadcast them.
    plan = history_backfill_plan(cities, loaded_in_ledger(spark, ledger), first, last).hint("merge")
    requests = history_requests(plan, cities, base_url)
    landed = fetch_all(requests, ask, f"{work}/history_fetch", slice_size=slice_size)
    answers = landed.filter("status IS NOT NULL")
    appended = daily_history_load(spark, answers, facts, f"{work}/weather_obs_appended", work, keep=("start_epoch",), ledger=ledger)
    updated = facts.select(*OBSERVATION_COLUMNS).unionByName(appended.select(*OBSERVATION_COLUMNS))
    rebuild_marts(updated, cities, f"{work}/marts")

    is_usable = response_category(F.col("valid_json"), F.col("j.list")) == "ok"
    asked = with_history_body(landed).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.count("status").alias("answered"),
        F.count_if(F.col("status").isNotNull() & is_usable).alias("usable"))
    loaded = appended.groupBy(from_epoch_seconds("start_epoch").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("readings_loaded"))
    missing = history_backfill_plan(cities, loaded_in_ledger(spark, ledger), first, last).groupBy("day").agg(F.count(F.lit(1)).alias("still_missing"))
    report = day_range(spark, first, last)
    for part in (asked, loaded, missing):
        report = report.join(part, "day", "left")
    return report.na.fill(0)
