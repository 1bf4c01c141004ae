"""Hand-written cases at the edges: the globe's seams, large totals, silent days, gaps, repeated loads."""

import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from wxlake.functions import exact_mean
from wxlake.operators import analytics as A
from wxlake.operators import marts as M
from wxlake.operators.geo import nearest_cities, proximity_components
from wxlake.plans.daily_marts import rebuild_mart
from wxlake.plans.loading import daily_history_load
from wxlake.schemas import OBSERVATIONS
from wxlake.sources.city_list import parse_city_lines

DAY = dt.datetime(2025, 3, 1)


def km(a, b):
    la, lo, lb, mo = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_geography_across_poles_and_longitude_180(spark):
    rng = random.Random(6)
    places = [(10.0, 179.9995), (10.0, -179.9995), (10.0, 175.0), (89.95, 0.0), (89.95, 14.9), (-89.999, 10.0), (-89.999, -170.0)]
    places += [(45 + rng.random() / 50, 7 + rng.random() / 50) for _ in range(40)]
    cities = spark.createDataFrame([(i, f"c{i}", *p) for i, p in enumerate(places)], "city_id long, name string, latitude double, longitude double")
    near = {}
    for r in nearest_cities(cities, 3).collect():
        near.setdefault(r.city_id, {})[r["rank"]] = r.neighbour_id
    for i, p in enumerate(places):
        want = sorted((km(p, q), j) for j, q in enumerate(places) if j != i)[:3]
        assert [near[i][k] for k in (1, 2, 3)] == [j for _, j in want]
    label = list(range(len(places)))
    for _ in places:
        for i, j in itertools.combinations(range(len(places)), 2):
            if km(places[i], places[j]) <= 2:
                label[i] = label[j] = min(label[i], label[j])
    assert {r.city_id: r.component_id for r in proximity_components(cities).collect()} == dict(enumerate(label))


def test_mean_of_a_total_beyond_one_long(spark):
    big = spark.range(40).select(F.lit(9.0e11 + 0.25).alias("v"))
    assert big.agg(exact_mean("v")).first()[0] == 9.0e11 + 0.25
    assert spark.range(4).select((F.col("id") - 2.5).alias("v")).agg(exact_mean("v")).first()[0] == -1.0


def test_silent_days_count_fractions_of_a_second(spark):
    cities = spark.createDataFrame([(1, "a"), (2, "b")], "city_id long, name string")
    end = DAY + dt.timedelta(days=59, microseconds=100_000)
    readings = spark.createDataFrame([(1, DAY + dt.timedelta(microseconds=900_000)), (2, end)], "city_id long, date_time timestamp_ntz")
    assert [(r.city_id, r.days_silent) for r in A.stale_city_report(cities, readings).collect()] == [(1, 58)]


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([(2, "A,1.5,2.5\r"), (3, "B,1.5,2.5\r\r")], "line_no long, line string")
    assert {r.name: r.reason for r in parse_city_lines(lines).collect()} == {"A": None, "B": "bad_longitude"}


def test_pressure_change_skips_days_without_pressure(spark):
    rows = [("A", DAY, 1000.0), ("A", DAY + dt.timedelta(days=1), None), ("A", DAY + dt.timedelta(days=4), 990.5)]
    got = M.daily_pressure_change(spark.createDataFrame(rows, "city_name string, day timestamp_ntz, avg_pressure double")).collect()
    assert sorted(map(tuple, got)) == [("A", DAY, 1000.0, None, None), ("A", DAY + dt.timedelta(days=4), 990.5, DAY, -9.5)]


def test_poll_gaps(spark):
    def at(hour: int, minute: int = 5) -> dt.datetime:
        return DAY + dt.timedelta(hours=hour, minutes=minute)

    polls = spark.createDataFrame([(1, at(0)), (1, at(0, 50)), (1, at(3)), (1, at(6)), (2, at(6)), (9, at(20))], "city_id long, date_time timestamp_ntz")
    cities = spark.createDataFrame([(1,), (2,), (3,)], "city_id long")
    got = {r.city_id: tuple(r)[1:] for r in A.realtime_poll_gaps(polls, cities).collect()}
    assert got == {1: (4, 2, at(1, 0)), 2: (6, 6, at(0, 0)), 3: (7, 7, at(0, 0))}
    assert A.realtime_poll_gaps(polls.limit(0), cities).collect() == []


def observation(city: int, temp: float) -> tuple:
    return (city, DAY, temp, temp, 1000, 50, 1.0, 10, "Clear", "clear sky")


def test_a_mart_is_replaced_whole(spark, scratch):
    cities = spark.createDataFrame([(1, "A", 1.0, 2.0), (2, "B", 1.0, 3.0)], "city_id long, name string, latitude double, longitude double")
    for city, name in ((1, "A"), (2, "B")):
        facts = spark.createDataFrame([observation(city, 280.0)], OBSERVATIONS)
        assert [r.city_name for r in rebuild_mart(spark, facts, cities, "temp_trends_by_city", f"{scratch}/mart").collect()] == [name]


class Canned:
    """A made-up weather service."""

    def __init__(self, body: str):
        self.body = body

    def __call__(self, request: dict) -> tuple:
        return 200, self.body
