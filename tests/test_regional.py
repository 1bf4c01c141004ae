"""Heat events, restated days, the accuracy of estimates, departures from normal, and dense towns."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_matches_sql, assert_same_rows, data_root, duck_for, rows_of_spark
from tests.test_geography import _brute_components
from wxlake.operators import geo
from wxlake.operators.heat_events import regional_heat_events
from wxlake.plans import realtime, restate
from wxlake.schemas import OBSERVATIONS
from wxlake.sources.tables import Warehouse
from wxlake.storage.restated import RestatedFacts

DAY = dt.date(2025, 3, 1)
CITY = "city_id long, name string, latitude double, longitude double"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (realtime.streaming_departure_from_normal_job, realtime.STREAMING_DEPARTURE_FROM_NORMAL_SQL),
])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, data_root(sf)), data_root(sf), sql, 7)


def test_heat_events_match_a_flood_fill(spark):
    rng = random.Random(5)
    # Made-up cell-days around the equator and the date line, some without a mean.
    places = {(rng.randint(-3, 4), rng.choice([-180, -179, -178, 0, 1, 2, 178, 179]), rng.randint(0, 6)) for _ in range(220)}
    means = {p: rng.choice([None, 85.0, 85.5, 90.0 + p[2], 99.25]) for p in sorted(places)}
    hot = {p: m for p, m in means.items() if m is not None and m > 85}
    expected, left = [], set(hot)
    while left:
        event, todo = [], [left.pop()]
        while todo:
            event.append(at := todo.pop())
            near = {p for p in left if all(abs(a - b) <= 1 for a, b in zip(p, at))}
            left -= near
            todo += near
        day, lat, lon = min((d, y, x) for y, x, d in event)
        expected.append((DAY + dt.timedelta(days=day), lat, lon, DAY + dt.timedelta(days=max(p[2] for p in event)), len(event),
                         len({p[:2] for p in event}), max(hot[p] for p in event)))
    rows = [(y, x, DAY + dt.timedelta(days=d), m) for (y, x, d), m in means.items()]
    cells = spark.createDataFrame(rows, "cell_lat int, cell_lon int, day date, avg_temp_f double")
    assert_same_rows(rows_of_spark(regional_heat_events(cells)), expected)
    assert regional_heat_events(cells.limit(0)).collect() == []


def body(*readings: tuple[int, float | None]) -> str:
    """A made-up answer with readings of (hour since the first day, kelvin)."""
    start = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    return '{"list":[%s]}' % ",".join(
        '{"dt":%d,"main":{"temp":%s,"feels_like":279.0,"pressure":1000,"humidity":50},"wind":{"speed":1.5},"clouds":{"all":10},'
        '"weather":[{"main":"Clear","description":"clear sky"}]}' % (start + 3600 * h, "null" if k is None else k) for h, k in readings)


def test_restated_days_take_the_latest_answer(spark, scratch):
    start, noon = 1740787200, dt.datetime(2025, 3, 4, 12)
    answers = [(1, 1, start, noon, body((0, 273.15), (1, 273.15), (24, 400.0))),
               (2, 1, start, noon, body((0, 283.15), (0, 283.15), (1, 293.15))),       # same time, larger id
               (2, 1, start, noon, body((0, 283.15), (0, 283.15), (1, 293.15))),       # landed twice
               (3, 1, start, noon + dt.timedelta(days=1), body((0, None), (25, 300.0))),  # no valid record of its day
               (4, 2, start, noon, '{"list":[]}'), (5, 8, start + 86400, noon, body((30, 273.15)))]
    payloads = spark.createDataFrame([(i, c, s, s + 86399, t, 200, b) for i, c, s, t, b in answers],
                                     "request_id long, city_id long, start_epoch long, end_epoch long, fetched_at timestamp_ntz, status int, body string")

    def reading(city: int, day: int, temp: float) -> tuple:
        return (city, dt.datetime(2025, 3, day, 5), temp, temp, 1000, 50, 1.0, 10, "Clear", "clear sky")

    stored = spark.createDataFrame([reading(1, 1, 300.15), reading(1, 2, 270.0), reading(2, 1, 271.0), reading(2, 1, 271.0), reading(2, 3, 272.0)], OBSERVATIONS)
    cities = spark.createDataFrame([(1, "A", 1.0, 2.0), (2, "B", 1.0, 3.0)], CITY)
    facts = RestatedFacts(stored, f"{scratch}/facts")
    report = rows_of_spark(restate.restate_history_days(spark, payloads, facts, cities, f"{scratch}/work"))
    day = dt.date(2025, 3, 2)
    assert_same_rows(report, [(1, DAY, 1, 3, 80.6, 56.0), (8, day, 0, 1, None, 32.0)])
    after = rows_of_spark(facts.read().select("city_id", "date_time", "temp"))
    first = dt.datetime(2025, 3, 1)
    assert_same_rows(after, [(1, first, 283.15), (1, first, 283.15), (1, first + dt.timedelta(hours=1), 293.15), (1, dt.datetime(2025, 3, 2, 5), 270.0),
                             *[(2, dt.datetime(2025, 3, 1, 5), 271.0)] * 2, (2, dt.datetime(2025, 3, 3, 5), 272.0), (8, dt.datetime(2025, 3, 2, 6), 273.15)])
    again = rows_of_spark(restate.restate_history_days(spark, payloads, facts, cities, f"{scratch}/again"))
    assert_same_rows(again, [(1, DAY, 3, 3, 56.0, 56.0), (8, day, 1, 1, 32.0, 32.0)])
    assert_same_rows(rows_of_spark(facts.read().select("city_id", "date_time", "temp")), after)
    assert {r.reason for r in spark.read.parquet(f"{scratch}/work/rejected_responses").collect()} == {"empty"}
    assert {r.reason for r in spark.read.parquet(f"{scratch}/work/rejected_records").collect()} == {"missing_temp"}


def test_departures_come_once_across_restarts(spark, scratch):
    wh = Warehouse(spark, data_root("odd"))
    cut = "landed_at < TIMESTAMP_NTZ '2025-07-15 00:00:00'"
    for part, rows in enumerate([wh.current_payloads.filter(cut), wh.current_payloads]):
        rows.write.parquet(f"{scratch}/landing/part={part}")
        got = rows_of_spark(realtime.stream_departures(spark, f"{scratch}/landing", wh.observations, f"{scratch}/work"))
    assert_same_rows(got, duck_for(data_root("odd")).execute(realtime.STREAMING_DEPARTURE_FROM_NORMAL_SQL).fetchall(), 7)


def test_dense_towns_are_not_paired_throughout(spark):
    rng = random.Random(9)
    # Made-up places: two towns of 600 within 300 m each, 1.9 km and 2.5 km from others, and open country.
    rows = [(10.0 + dy + rng.random() * 0.003, 20.0 + rng.random() * 0.003) for dy in (0.0, 0.0195) for _ in range(600)]
    rows += [(10.0 - 0.0225, 20.0), (10.0 + 0.0225 + 0.0171, 20.0), *((rng.uniform(5, 15), rng.uniform(15, 25)) for _ in range(100))]
    cities = spark.createDataFrame([(i, "x", y, x) for i, (y, x) in enumerate(rows, 1)], CITY)
    got = {r.city_id: (r.component_id, r.component_size) for r in geo.proximity_components(cities).collect()}
    assert got == _brute_components([(i, y, x) for i, (y, x) in enumerate(rows, 1)], 2.0)
    links = geo.proximity_links(cities.select(cities.city_id.alias("node"), "latitude", "longitude"), 2.0)
    assert links.count() < 3 * len(rows)
    fullest = cities.groupBy(geo.cube_of("latitude", "longitude", geo.grid_size(cities.selectExpr("latitude AS site_lat", "longitude AS site_lon")))).count()
    assert fullest.agg({"count": "max"}).first()[0] <= 64
