"""Catching up, moving facts to new city ids, joining both feeds, filling gaps, and refreshing stored tables in part."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from tests.conftest import assert_matches_sql, assert_same_rows, data_root, rows_of_spark
from wxlake.operators import marts as M
from wxlake.plans import analytics, catch_up, history, realtime, rekey
from wxlake.plans.catch_up import history_catch_up
from wxlake.plans.loading import refresh_extreme_mart
from wxlake.schemas import OBSERVATIONS
from wxlake.sources.tables import Warehouse, table_path
from wxlake.storage import read_appended, store_by_day

DAY = dt.datetime(2025, 3, 1)
CITY = "city_id long, name string, latitude double, longitude double"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (rekey.rekey_facts_job, rekey.REKEYED_FACTS_SQL),
    (analytics.unified_hourly_series_job, analytics.UNIFIED_HOURLY_SERIES_SQL),
    (history.snapshot_revision_report_job, history.SNAPSHOT_REVISION_REPORT_SQL),
])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, data_root(sf)), data_root(sf), sql, 7)


def reading(city: int, day: int, temp: float, hour: int = 0) -> tuple:
    return (city, DAY + dt.timedelta(days=day, hours=hour), temp, temp, 1000, 50, 1.0, 10, "Clear", "clear sky")


def test_facts_follow_their_city(spark, scratch):
    old = spark.createDataFrame([(1, "A", 1.0, 2.0), (2, "B", 1.0, 2.0), (3, "C", 5.0, 5.0), (4, "D", 7.0, 7.0), (5, "D", 7.0, 7.0001)], CITY)
    new = spark.createDataFrame([(1, "B", 1.0001, 1.9999), (2, "A", 1.0, 2.0), (3, "C", 5.0002, 5.0), (4, "D", 7.0, 7.0)], CITY)
    facts = spark.createDataFrame([reading(c, 0, 280.0 + c) for c in (1, 1, 2, 3, 4, 5, 9)], OBSERVATIONS)
    rows = rekey.rekey_facts(spark, facts, old, new, f"{scratch}/in_force", f"{scratch}/tables")
    assert sorted((r.city_id, r.temp) for r in rows.collect()) == [(1, 282.0), (2, 281.0), (2, 281.0)]
    kept_apart = spark.read.parquet(f"{scratch}/tables/quarantined_obs").collect()
    assert sorted((r.city_id, r.reason) for r in kept_apart) == [(3, "city_dropped"), (4, "city_ambiguous"), (5, "city_ambiguous"), (9, "unknown_city")]
    assert rekey.tables_in_force(spark, f"{scratch}/in_force")[1].count() == 4


class OneCityService:
    """A made-up weather service that answers for city 1, has nothing for city 2 and is silent on others."""

    def __call__(self, request: dict) -> tuple:
        if request["city_id"] > 2:
            raise ConnectionError("no answer")
        record = ('{"dt":%d,"main":{"temp":280.5,"feels_like":279.0,"pressure":1000,"humidity":50},"wind":{"speed":1.5},'
                  '"clouds":{"all":10},"weather":[{"main":"Clear","description":"clear sky"}]}' % request["start_epoch"])
        return 200, '{"cnt":1,"list":[%s]}' % (record if request["city_id"] == 1 else "")


def test_refresh_leaves_files_of_untouched_days(spark, scratch):
    cities = spark.createDataFrame([(1, "A", 1.0, 2.0), (2, "B", 1.0, 3.0)], CITY)
    facts = spark.createDataFrame([reading(c, d, 280.0) for c in (1, 2) for d in (0, 1)], OBSERVATIONS)
    batch = spark.createDataFrame([reading(1, 1, 290.0, 5), reading(2, 2, 270.0), reading(9, 0, 250.0)], OBSERVATIONS)

    def mart(rows):
        return M.mart_from_daily(M.daily_city_stats(rows, cities), "extreme_weather_events", sort=False)

    def files(day: int) -> list[str]:
        return sorted(str(p) for p in Path(f"{scratch}/mart/obs_date=2025-03-0{day}").glob("*.parquet"))

    store_by_day(mart(facts), f"{scratch}/mart", ["city_name"])
    first, second = files(1), files(2)
    refresh_extreme_mart(spark, f"{scratch}/mart", facts, batch, cities)
    assert first and files(1) == first and files(2) != second
    assert_same_rows(rows_of_spark(read_appended(spark, f"{scratch}/mart", mart(facts).schema)), rows_of_spark(mart(facts.unionByName(batch))))


@pytest.mark.parametrize("name", ["enriched", "hourly_means", "alerts", "latest_conditions"])
def test_streams_resume_where_they_stopped(spark, scratch, name):
    root = data_root("odd")
    polls = Warehouse(spark, root).current_payloads
    cut = "landed_at < TIMESTAMP_NTZ '2025-07-15 00:00:00'"
    dims = (table_path(root, "city_dim"),) if name in ("enriched", "alerts") else ()
    stream = getattr(realtime, f"stream_{name}")
    for part, rows in enumerate([polls.filter(cut), polls.filter(f"NOT ({cut})"), polls.filter(cut)]):  # the last part lands again
        rows.write.parquet(f"{scratch}/landing/part={part}")
        if part != 1:
            resumed = rows_of_spark(stream(spark, f"{scratch}/landing", *dims, f"{scratch}/work"))
    polls.write.parquet(f"{scratch}/all/part=0")
    assert_same_rows(resumed, rows_of_spark(stream(spark, f"{scratch}/all", *dims, f"{scratch}/work_at_once")))


def _broadcasts_generated_rows(df) -> bool:
    """Whether the plan broadcasts rows that a generator made, whose number Spark underestimates."""
    inside = None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if inside is not None and depth <= inside:
            inside = None
        if inside is None and "BroadcastExchange" in line:
            inside = depth
        if inside is not None and "Generate explode" in line:
            return True
    return False


def test_catch_up_does_not_broadcast_all_city_days(spark, scratch, monkeypatch):
    class Planned(Exception):
        pass

    def stop(requests, *args, **kwargs):
        assert not _broadcasts_generated_rows(requests)
        raise Planned

    monkeypatch.setattr(catch_up, "fetch_all", stop)
    wh = Warehouse(spark, data_root("sf0.001"))
    with pytest.raises(Planned):
        catch_up.history_catch_up(spark, wh.cities, wh.observations, None, "https://weather.invalid", scratch,
                                  dt.date(2025, 7, 1), dt.date(2025, 7, 3))
