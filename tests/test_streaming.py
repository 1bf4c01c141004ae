"""Streaming jobs: batch equality with SQL, and stop/restart without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tests.conftest import assert_matches_sql, assert_same_rows, data_root, rows_of_spark
from wxlake.plans import realtime as RT
from wxlake.sources.tables import Warehouse

SQL_CASES = [
    (RT.hourly_current_stream_load_job, RT.HOURLY_CURRENT_STREAM_LOAD_SQL),
    (RT.realtime_enriched_stream_job, RT.REALTIME_ENRICHED_STREAM_SQL),
    (RT.streaming_hourly_city_means_job, RT.STREAMING_HOURLY_CITY_MEANS_SQL),
    (RT.streaming_alert_feed_job, RT.STREAMING_ALERT_FEED_SQL),
    (RT.streaming_latest_conditions_job, RT.STREAMING_LATEST_CONDITIONS_SQL),
    (RT.adhoc_city_sample_job, RT.ADHOC_CITY_SAMPLE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_duckdb(spark, sf, job, sql):
    root = data_root(sf)
    assert_matches_sql(job(spark, root), root, sql)


def test_streams_a_table_stored_as_a_folder(spark, scratch):
    root = data_root("odd")
    for name in ("current_payloads", "city_dim", "weather_obs"):
        Warehouse(spark, root).table(name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (RT.hourly_current_stream_load_job, RT.realtime_enriched_stream_job,
                RT.streaming_alert_feed_job, RT.streaming_hourly_city_means_job, RT.streaming_departure_from_normal_job, RT.streaming_latest_conditions_job):
        assert_same_rows(rows_of_spark(job(spark, scratch)), rows_of_spark(job(spark, root)))


def _land(spark, payloads, landing, part, predicate):
    payloads.filter(predicate).write.mode("overwrite").parquet(os.path.join(landing, f"part={part}"))
