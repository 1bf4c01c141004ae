"""Turning landed history responses into fact rows.

The fact table is large and the batch small, so existing readings are found by a semi join
that streams the facts against the batch's keys (broadcast when their count is proven small):
the facts are scanned once and never shuffled.  When the fact table is stored partitioned by
day, the day column in the key also lets Spark prune partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.schemas import OBSERVATION_COLUMNS
from wxlake.sources.payloads import flatten_history, history_records, parse_current, split_history_responses


@dataclass
class HistoryBatch:
    """The outcome of preparing one history load."""

    rows: DataFrame              # observations to append
    rejected_responses: DataFrame
    rejected_records: DataFrame


def existing_keys(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct ``(city_id, date_time)`` of ``batch`` that already occur in ``facts``."""
    keys = batch.select("city_id", "date_time").distinct()
    return facts.select("city_id", "date_time").join(keys, ["city_id", "date_time"], "left_semi").distinct()


def skip_existing(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose ``(city_id, date_time)`` is not yet in ``facts`` (the batch's own
    repeats are kept)."""
    return batch.join(existing_keys(facts, batch), ["city_id", "date_time"], "left_anti")


def prepare_history_batch(payloads: DataFrame, facts: DataFrame, keep: tuple[str, ...] = ()) -> HistoryBatch:
    """Each request once; unusable responses and records rejected with a reason; readings
    already loaded skipped.  ``keep`` names columns of the request to keep on its rows.

    The de-duplicated, parsed and classified responses are checkpointed
    once (to the cluster's checkpoint folder), so the appended rows, both reject tables and the
    writer's range sampling all read them instead of shuffling and parsing every body again.
    """
    usable, rejected_responses = split_history_responses(payloads, materialize=True)
    rows, rejected_records = flatten_history(history_records(usable), keep)
    return HistoryBatch(skip_existing(rows, facts), rejected_responses, rejected_records)


def prepare_current_batch(payloads: DataFrame, realtime: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readings, rejected polls)`` of landed current conditions: each poll once, without the readings whose
    city and time ``realtime`` already has."""
    polls = parse_current(payloads.dropDuplicates(["poll_id"]))
    held = realtime.select("city_id", "date_time").distinct()
    rows = polls.filter("date_time IS NOT NULL").join(held, ["city_id", "date_time"], "left_anti").select(*OBSERVATION_COLUMNS)
    return rows, polls.filter("date_time IS NULL").select("poll_id", "city_id", "landed_at")


def split_empty_responses(payloads: DataFrame, on_empty: str = "reject") -> tuple[DataFrame, DataFrame]:
    """``(usable, rejected)`` responses.  ``on_empty="stop"`` instead keeps, per requested day,
    only cities whose id is below the smallest id with an unusable response that day."""
    usable, rejected = split_history_responses(payloads)
    if on_empty == "reject":
        return usable, rejected
    if on_empty != "stop":
        raise ValueError("on_empty must be 'reject' or 'stop'")
    first_bad = rejected.groupBy("start_epoch").agg(F.min("city_id").alias("_stop"))
    kept = usable.join(first_bad, "start_epoch", "left").filter(
        F.col("_stop").isNull() | (F.col("city_id") < F.col("_stop"))).drop("_stop")
    return kept, rejected
