"""Type-2 history: every merge case over several runs, the snapshot jobs against SQL, the
replayed latest-conditions history, the integrity check and the gated daily build."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_root
from wxlake.operators import scd2
from wxlake.plans import history as H
from wxlake.plans import loading as L
from wxlake.schemas import OBSERVATIONS
from wxlake.sources.tables import Warehouse
from wxlake.storage import VersionedTable

SQL_CASES = [
    (H.snapshot_humidity_temperature_job, H.SNAPSHOT_HUMIDITY_TEMPERATURE_SQL),
    (H.snapshot_wind_speed_job, H.SNAPSHOT_WIND_SPEED_SQL),
    (H.snapshot_cloud_coverage_job, H.SNAPSHOT_CLOUD_COVERAGE_SQL),
    (H.snapshot_correlation_data_job, H.SNAPSHOT_CORRELATION_DATA_SQL),
    (H.snapshot_extreme_weather_events_job, H.SNAPSHOT_EXTREME_WEATHER_EVENTS_SQL),
    (H.snapshot_temp_trends_job, H.SNAPSHOT_TEMP_TRENDS_SQL),
    (H.snapshot_latest_conditions_job, H.SNAPSHOT_LATEST_CONDITIONS_SQL),
    (H.snapshot_integrity_check_job, H.SNAPSHOT_INTEGRITY_CHECK_SQL),
    (H.version_revised_means_job, H.VERSION_REVISED_MEANS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_duckdb(spark, sf, job, sql):
    root = data_root(sf)
    assert_matches_sql(job(spark, root), root, sql)


SRC = "city_name string, day timestamp_ntz, v double, upd timestamp_ntz"


def _t(d, h=0):
    return dt.datetime(2024, 1, d, h)


def _merge(spark, history, rows, run_ts):
    src = spark.createDataFrame(rows, SRC)
    return scd2.scd2_merge(history, src, scd2.city_day_key, "upd", run_ts).checkpoint()


def test_scd2_cases_over_runs(spark):
    empty = scd2.empty_history(spark, spark.createDataFrame([], SRC).schema)
    h1 = _merge(spark, empty, [("a", _t(1), 1.0, _t(1)), ("b", _t(1), 2.0, _t(1))], _t(2))
    assert h1.filter("valid_to IS NULL").count() == 2
    # Same updated_at with a different value: nothing changes.  Later updated_at: new version.
    h2 = _merge(spark, h1, [("a", _t(1), 9.0, _t(1)), ("b", _t(1), 3.0, _t(5))], _t(6))
    a = h2.filter("city_name = 'a'").collect()
    assert len(a) == 1 and a[0].v == 1.0 and a[0].valid_to is None
    b = sorted(h2.filter("city_name = 'b'").collect(), key=lambda r: r.valid_from)
    assert [(r.v, r.valid_from, r.valid_to) for r in b] == [(2.0, _t(1), _t(5)), (3.0, _t(5), None)]
    # Key removed: closed at run_ts.  Then restored: new open row valid from that run.
    h3 = _merge(spark, h2, [("b", _t(1), 3.0, _t(5))], _t(7))
    assert h3.filter("city_name = 'a'").collect()[0].valid_to == _t(7)
    h4 = _merge(spark, h3, [("a", _t(1), 4.0, _t(1)), ("b", _t(1), 3.0, _t(5))], _t(8))
    a4 = sorted(h4.filter("city_name = 'a'").collect(), key=lambda r: r.valid_from)
    assert [(r.v, r.valid_from, r.valid_to) for r in a4] == [(1.0, _t(1), _t(7)), (4.0, _t(8), None)]
    # Repeating a run changes nothing; ids stay unique; at most one open row per key.
    h5 = _merge(spark, h4, [("a", _t(1), 4.0, _t(1)), ("b", _t(1), 3.0, _t(5))], _t(9))
    assert sorted(map(tuple, h5.collect())) == sorted(map(tuple, h4.collect()))
    assert h5.select("scd_id").distinct().count() == h5.count()
    assert h5.filter("valid_to IS NULL").groupBy("city_name", "day").count().filter("count > 1").count() == 0
    assert scd2.snapshot_integrity_problems(h5.drop("upd").withColumnRenamed("v", "avg_temp_fahrenheit")).count() == 0


def test_runs_leave_files_of_closed_rows_alone(spark, scratch):
    """Each run equals a merge into the whole history, though it stores only what it changed."""
    def mart(*rows):
        return spark.createDataFrame([(n, _t(d), v) for n, d, v in rows], "city_name string, day timestamp_ntz, avg_temp_fahrenheit double")

    def closed_files():
        return {p: p.stat().st_mtime_ns for p in Path(scratch).glob("*/state=closed/*.parquet")}

    runs = [mart(("a", 1, 1.0), ("b", 1, 2.0)), mart(("b", 1, 2.0), ("c", 1, 3.0)), mart(("a", 1, 5.0), ("c", 1, 3.0)), mart(("a", 1, 5.0)), mart()]
    whole = scd2.empty_history(spark, runs[0].schema)
    kept = {}
    for n, source in enumerate(runs):
        whole = scd2.scd2_merge(whole, source, scd2.city_day_key, "day", _t(10 + n)).checkpoint()
        stored = H.snapshot_mart(source, scratch, _t(10 + n))
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, whole.select(*stored.columns).collect()))
        assert all(closed_files()[p] == at for p, at in kept.items())
        kept = closed_files()
    assert H.history_table(runs[0], scratch).closed_rows().count() == 4


def test_revised_means_get_one_new_version(spark):
    day = _t(1)
    schema = scd2.history_schema(spark.createDataFrame([], "city_name string, day timestamp_ntz, avg_temp_fahrenheit double").schema)
    rows = [("a", day, 1.0, "a1", day, day, None), ("a", day, 2.0, "a2", day, day, None), ("b", day, 1.0, "b1", day, day, None),
            ("b", day, 5.0, "b2", day, day, None), ("c", day, None, "c1", day, day, None), ("gone", day, 1.0, "g1", day, day, None)]
    mart = spark.createDataFrame([("a", day, 5.0), ("b", day, 5.0), ("c", day, 5.0), ("new", day, 5.0)],
                                 "city_name string, day timestamp_ntz, avg_temp_fahrenheit double")
    revised = scd2.revise_open_rows(spark.createDataFrame(rows, schema), mart, _t(9))
    got = sorted((r.city_name, r.avg_temp_fahrenheit or 0.0, r.valid_from.day, r.valid_to and r.valid_to.day) for r in revised.collect())
    assert got == sorted([("a", 1.0, 1, 9), ("a", 2.0, 1, 9), ("a", 5.0, 9, None), ("b", 1.0, 1, 9), ("b", 5.0, 1, None),
                          ("c", 0.0, 1, 9), ("c", 5.0, 9, None), ("gone", 1.0, 1, None)], key=lambda r: r[:3])
    left = revised.filter("valid_to IS NULL")
    assert sorted(map(tuple, scd2.revise_open_rows(left, mart, _t(10)).collect())) == sorted(map(tuple, left.collect()))


def test_scd2_rejects_repeated_source_keys(spark):
    empty = scd2.empty_history(spark, spark.createDataFrame([], SRC).schema)
    with pytest.raises(Exception):
        _merge(spark, empty, [("a", _t(1), 1.0, _t(1)), ("a", _t(1), 2.0, _t(1))], _t(2)).collect()


def test_latest_conditions_equals_daily_replay(spark):
    # Made-up readings over four days: two cities, a tie on time broken by temperature, a day
    # without readings for one city, and a late row with an earlier time.
    rows = [(1, _t(1, 5), 280.0), (1, _t(1, 7), 281.0), (1, _t(1, 7), 282.0), (2, _t(1, 3), 290.0),
            (2, _t(2, 9), 291.0), (1, _t(3, 1), 283.0), (1, _t(2, 23), 279.0), (2, _t(4, 4), None)]
    realtime = spark.createDataFrame(
        [(c, t, v, v, 1000, 50, 1.0, 10, "Clear", "clear sky") for c, t, v in rows], OBSERVATIONS)
    hist = scd2.empty_history(spark, realtime.select(*scd2.LATEST_COLUMNS, "date_time").schema)
    for d in range(1, 5):
        end = _t(d + 1)
        src = scd2.latest_as_of(realtime, end).select(*scd2.LATEST_COLUMNS, "date_time")
        hist = scd2.scd2_merge(hist, src, scd2.city_id_key, "date_time", end, invalidate_deletes=False).checkpoint()
    replay = sorted((tuple(r) for r in hist.drop("date_time").collect()), key=repr)
    closed_form = sorted((tuple(r) for r in scd2.latest_conditions_history(realtime).collect()), key=repr)
    assert replay == closed_form
    assert len(closed_form) == 6


def test_integrity_check_finds_planted_problems(spark):
    # Made-up history rows with planted faults.
    d = _t(1)
    key = "x-2024-01-01 00:00:00"
    import hashlib
    good = hashlib.md5(f"{key}|2024-01-01 00:00:00".encode()).hexdigest()
    rows = [("x", d, 1.0, good, d, d, None), ("x", d, 2.0, "bad", d, _t(2), None),
            ("y", d, 1.0, "inv", d, _t(5), _t(3))]
    hist = spark.createDataFrame(rows, "city_name string, day timestamp_ntz, avg_temp_fahrenheit double, scd_id string, "
                                       "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted((r.scd_id, r.problem) for r in scd2.snapshot_integrity_problems(hist).collect())
    assert got == sorted([(good, "several_open"), ("bad", "several_open"), (good, "overlap"), ("bad", "overlap"),
                          ("bad", "bad_scd_id"), ("inv", "inverted"), ("inv", "bad_scd_id")])


def test_daily_build_blocks_snapshots_on_failed_check(spark, scratch):
    wh = Warehouse(spark, data_root("sf0.001"))
    checks = H.daily_mart_build(spark, wh.observations, wh.cities, f"{scratch}/fail", H.TREND_SNAPSHOT_RUN_TS)
    rows = checks.collect()
    assert len(rows) == 24 and not all(r.passed for r in rows)
    assert VersionedTable(spark, f"{scratch}/fail/marts/extreme_weather_events").exists()
    assert not VersionedTable(spark, f"{scratch}/fail/snapshots/snapshot_wind_speed").exists()
    # Readings without NULL measures pass every check, so all six snapshots are taken.
    clean = wh.observations.dropna(subset=["temp", "humidity", "pressure", "wind_speed", "cloud_coverage"]) \
        .filter(~F.isnan("temp"))
    checks = H.daily_mart_build(spark, clean, wh.cities, f"{scratch}/pass", H.TREND_SNAPSHOT_RUN_TS)
    assert all(r.passed for r in checks.collect())
    for name in H.SNAPSHOT_OF_MART.values():
        assert VersionedTable(spark, f"{scratch}/pass/snapshots/{name}").exists()


def test_incremental_refresh_equals_full_rebuild(spark):
    root = data_root("odd")
    refreshed = sorted(tuple(r) for r in L.daily_mart_incremental_refresh_job(spark, root).collect())
    wh = Warehouse(spark, root)
    appended = L.daily_history_load_job(spark, root)
    from wxlake.operators import marts as M
    full = M.mart_from_daily(M.daily_city_stats(wh.observations.unionByName(appended), wh.cities),
                             "extreme_weather_events")
    assert refreshed == sorted(tuple(r) for r in full.collect())
