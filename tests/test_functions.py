"""Column functions and small helpers, with the edge values they must handle."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wxlake.functions import classify_alert, day_epoch_bounds, epoch_to_timestamp, kelvin_to_fahrenheit, snapshot_key
from wxlake.functions.time import epoch_micros, epoch_seconds, is_on_the_hour
from wxlake.operators.enrich import filter_complete_pairs, filter_wind_present
from wxlake.schemas import CURRENT_BODY, OBSERVATIONS
from wxlake.sources.payloads import extract_json_fields, first_condition
from wxlake.storage import append_observations, read_appended


def test_kelvin_and_labels(spark):
    df = spark.createDataFrame([(273.15,), (288.15,), (None,), (float("nan"),)], "k double")
    assert [r[0] for r in df.select(kelvin_to_fahrenheit("k")).collect()] == [32.0, 59.0, None, None]
    cases = spark.createDataFrame([(85.0, 4.0), (59.0, 4.0), (None, None), (85.01, 9.0), (58.99, 9.0),
                                   (70.0, 4.01), (None, 5.0)], "t double, w double")
    assert [r[0] for r in cases.select(classify_alert("t", "w")).collect()] == [
        "Normal", "Normal", "Normal", "Hot Day", "Cold Day", "Breezy Day", "Breezy Day"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_helpers_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1728066046, dt.date(2024, 4, 5))], "e long, d date")
        r = df.select(epoch_to_timestamp("e").alias("t"), *day_epoch_bounds("d")).first()
        assert r[0] == dt.datetime(2024, 10, 4, 18, 20, 46)
        assert (r[1], r[2]) == (1712275200, 1712361599)
        # A wall-clock time inside a daylight-saving gap of some zones.
        gap = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 0, 500000),)], "t timestamp_ntz")
        g = gap.select(epoch_seconds("t"), epoch_micros("t"), is_on_the_hour("t")).first()
        assert (g[0], g[1], g[2]) == (1741487400, 1741487400500000, False)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_snapshot_key_is_null_safe(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 2)), (None, dt.datetime(2024, 1, 2))], "n string, d timestamp_ntz")
    assert [r[0] for r in df.select(snapshot_key("n", "d")).collect()] == ["a-2024-01-02 00:00:00", None]


def test_json_fields_and_first_condition(spark):
    bodies = spark.createDataFrame([('{"weather":[{"main":"Rain","description":"light rain"},{"main":"Clear"}]}',),
                                    ('{"weather":[]}',), ("{}",)], "body string")
    j = extract_json_fields(F.col("body"), CURRENT_BODY)
    strict = bodies.select(*first_condition(j["weather"])).collect()
    lenient = bodies.select(*first_condition(j["weather"], lenient=True)).collect()
    assert [tuple(r) for r in strict] == [("Rain", "light rain"), (None, None), (None, None)]
    assert [tuple(r) for r in lenient] == [("Rain", "light rain"), ("", ""), ("", "")]


def test_filters(spark):
    rows = spark.createDataFrame([(1.0, 5, None), (None, 5, 2.0), (1.0, None, 1.0)],
                                 "temp_fahrenheit double, humidity int, wind_speed double")
    assert filter_complete_pairs(rows).count() == 1
    assert filter_wind_present(rows).count() == 2


def test_append_observations_is_all_or_nothing(spark, scratch):
    t = dt.datetime(2025, 7, 1, 10)
    good = spark.createDataFrame([(1, t, 290.0, 289.0, 1000, 50, 1.0, 5, "Clear", "clear sky")], OBSERVATIONS)
    # Made-up batch holding one row without a reading time.
    bad = good.unionByName(spark.createDataFrame([(2, None, 290.0, 289.0, 1000, 50, 1.0, 5, "", "")], OBSERVATIONS))
    target = os.path.join(scratch, "realtime")
    append_observations(good, target)
    with pytest.raises(Exception):
        append_observations(bad, target)
    assert read_appended(spark, target, OBSERVATIONS).count() == 1
    append_observations(good, target)
    assert read_appended(spark, target, OBSERVATIONS).count() == 2


def test_exact_sum_equals_decimal_sum(spark):
    import random
    from decimal import Decimal

    from wxlake.functions import exact_mean, exact_sum
    rng = random.Random(7)
    # Values at rounding edges (half-millionths, negatives), Fahrenheit conversions, NULLs.
    vals = [0.0000005, -0.0000005, 1.2345675, -1.2345675, 1e-7, 123.4567895, None, 999999.999999]
    vals += [(rng.uniform(250, 320) - 273.15) * 9 / 5 + 32 for _ in range(2000)]
    df = spark.createDataFrame([(i % 5, v) for i, v in enumerate(vals)], "g int, v double")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    want = {r.g: (r.s, r.n) for r in df.groupBy("g").agg(
        F.sum(F.col("v").cast("decimal(18,6)")).alias("s"), F.count("v").alias("n")).collect()}
    assert set(got) == set(want)
    for g, (s, m) in got.items():
        assert s == want[g][0]
        assert m == float(want[g][0]) / want[g][1]
    empty = spark.createDataFrame([(None,)], "v double").agg(exact_sum("v"), exact_mean("v")).first()
    assert tuple(empty) == (None, None)
    assert Decimal("0.000001") == df.filter("g = 0 AND v = 0.0000005").agg(exact_sum("v")).first()[0]
