"""Loading jobs: the city list, the history load (checked against a plain-Python reading of
the bodies), audits and planning."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, assert_same_rows, data_root, duck_for, rows_of_spark
from wxlake.functions.time import from_epoch_seconds, utc_date
from wxlake.operators.backfill import history_backfill_plan, load_readiness, loaded_city_days
from wxlake.operators.ingest import split_empty_responses
from wxlake.plans import loading as L
from wxlake.schemas import CITY_FILE, HISTORY_PAYLOADS
from wxlake.sources.tables import Warehouse
from wxlake.storage import VersionedTable
from wxlake.storage.ledger import loaded_in_ledger, read_ledger, update_ledger

SQL_CASES = [
    (L.load_city_dimension_job, L.LOAD_CITY_DIMENSION_SQL),
    (L.city_id_repoint_report_job, L.CITY_ID_REPOINT_REPORT_SQL),
    (L.api_error_summary_job, L.API_ERROR_SUMMARY_SQL),
    (L.late_landing_report_job, L.LATE_LANDING_REPORT_SQL),
    (L.history_backfill_plan_job, L.HISTORY_BACKFILL_PLAN_SQL),
    (L.load_readiness_job, L.LOAD_READINESS_SQL),
    (L.dedupe_fact_table_job, L.DEDUPE_FACT_TABLE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_duckdb(spark, sf, job, sql):
    root = data_root(sf)
    assert_matches_sql(job(spark, root), root, sql)


def test_city_lines_validation(spark, scratch):
    # Made-up city list lines covering each validation rule.
    lines = [(1, "Name,Latitude,Longitude"), (2, "Alpha,10.5,-20.25\r"), (3, ""), (4, "Beta,N/A,1.0"),
             (5, "Gamma,1.0"), (6, "Delta,1.0,2.0,extra"), (7, " Épsilon ,-90,180"), (8, ",1.0,2.0"),
             (9, "Zeta,91.0,0.0"), (10, "Eta,1.,2.0"), (11, "Alpha,10.5,-20.25")]
    df = spark.createDataFrame(lines, CITY_FILE)
    dim = L.load_city_dimension(spark, df, f"{scratch}/dim", f"{scratch}/q")
    got = sorted(tuple(r) for r in dim.collect())
    assert got == [(1, "Alpha", 10.5, -20.25), (2, " Épsilon ", -90.0, 180.0), (3, "Alpha", 10.5, -20.25)]
    reasons = {r.line_no: r.reason for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert reasons == {4: "bad_latitude", 5: "field_count", 6: "field_count", 8: "empty_name",
                       9: "latitude_out_of_range", 10: "bad_latitude"}
    # Replacing the dimension writes a new version; the old one stays readable until then.
    assert VersionedTable(spark, f"{scratch}/dim").versions() == [1]


def _expected_history_rows(root: str) -> list[tuple]:
    con = duck_for(root)
    payloads = con.execute("SELECT DISTINCT ON (request_id) city_id, body FROM history_payloads").fetchall()
    existing = set(con.execute("SELECT city_id, date_time FROM weather_obs").fetchall())
    out = []
    for city_id, body in payloads:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("list"), list) or not doc["list"]:
            continue
        for r in doc["list"]:
            main, wind, clouds = r.get("main") or {}, r.get("wind") or {}, r.get("clouds") or {}
            weather = r.get("weather") or []
            vals = [r.get("dt"), main.get("temp"), main.get("feels_like"), main.get("pressure"),
                    main.get("humidity"), wind.get("speed"), clouds.get("all")]
            if any(v is None for v in vals) or not weather:
                continue
            if any(float(v) != math.floor(float(v)) for v in (vals[0], vals[3], vals[4], vals[6])):
                continue
            w0 = weather[0]
            if w0.get("main") is None or w0.get("description") is None:
                continue
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(vals[0]))
            if (city_id, ts) in existing:
                continue
            out.append((city_id, ts, float(vals[1]), float(vals[2]), int(vals[3]), int(vals[4]),
                        float(vals[5]), int(vals[6]), w0["main"], w0["description"]))
    return out


def _record_reason(r: dict) -> str | None:
    main, wind, clouds = r.get("main") or {}, r.get("wind") or {}, r.get("clouds") or {}
    weather = r.get("weather") or []

    def frac(v):
        return float(v) != math.floor(float(v))
    if r.get("dt") is None or frac(r["dt"]):
        return "missing_dt"
    for value, reason in ((main.get("temp"), "missing_temp"), (main.get("feels_like"), "missing_feels_like"),
                          (main.get("pressure"), "missing_pressure"), (main.get("humidity"), "missing_humidity"),
                          (wind.get("speed"), "missing_wind_speed"), (clouds.get("all"), "missing_cloud_coverage")):
        if value is None:
            return reason
    if not weather:
        return "empty_weather"
    if weather[0].get("main") is None or weather[0].get("description") is None:
        return "missing_condition"
    for value, reason in ((main["pressure"], "fractional_pressure"), (main["humidity"], "fractional_humidity"),
                          (clouds["all"], "fractional_cloud_coverage")):
        if frac(value):
            return reason
    return None


def _expected_reject_summary(root: str) -> list[tuple]:
    con = duck_for(root)
    payloads = con.execute("SELECT DISTINCT ON (request_id) city_id, start_epoch, body FROM history_payloads").fetchall()
    per_key: dict[tuple, list] = {}
    for city_id, start, body in payloads:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)).date()
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if doc is None:
            items = [("response", "no_body")]
        elif not isinstance(doc, dict) or not isinstance(doc.get("list"), list):
            items = [("response", "error")]
        elif not doc["list"]:
            items = [("response", "empty")]
        else:
            items = [("record", reason) for reason in map(_record_reason, doc["list"]) if reason]
        for stage, reason in items:
            per_key.setdefault((day, stage, reason), []).append(city_id)
    return [k + (len(v), len(set(v))) for k, v in per_key.items()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rejected_record_summary_matches_python_reading(spark, sf):
    root = data_root(sf)
    got = rows_of_spark(L.rejected_record_summary_job(spark, root))
    expected = _expected_reject_summary(root)
    assert expected
    assert_same_rows(got, expected)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_history_load_matches_python_reading(spark, sf):
    root = data_root(sf)
    got = rows_of_spark(L.daily_history_load_job(spark, root))
    assert_same_rows(got, _expected_history_rows(root))


def test_split_empty_responses_stop(spark):
    fetched = dt.datetime(2024, 4, 7)
    ok = '{"cnt":1,"list":[{"dt":1}]}'
    payloads = spark.createDataFrame([
        (1, 1, 0, 86399, fetched, 200, ok), (2, 2, 0, 86399, fetched, 200, '{"list":[]}'),
        (3, 3, 0, 86399, fetched, 200, ok)], HISTORY_PAYLOADS)
    usable, _ = split_empty_responses(payloads)
    assert sorted(r.city_id for r in usable.collect()) == [1, 3]
    stopped, _ = split_empty_responses(payloads, on_empty="stop")
    assert [r.city_id for r in stopped.collect()] == [1]


def test_backfill_fills_gaps(spark):
    cities = spark.createDataFrame([(1, "A", 0.0, 0.0), (2, "B", 0.0, 0.0)], "city_id long, name string, latitude double, longitude double")
    facts = spark.createDataFrame([(1, dt.datetime(2024, 9, 2, 5))], "city_id long, date_time timestamp_ntz")
    plan = history_backfill_plan(cities, loaded_city_days(facts), dt.date(2024, 9, 1), dt.date(2024, 9, 3)).collect()
    assert sorted((r.city_id, r.day.day) for r in plan) == [(1, 1), (1, 3), (2, 1), (2, 2), (2, 3)]
    first = [r for r in plan if r.city_id == 1 and r.day.day == 1][0]
    assert (first.start_epoch, first.end_epoch) == (1725148800, 1725235199)
    with pytest.raises(ValueError):
        history_backfill_plan(cities, loaded_city_days(facts), dt.date(2024, 9, 3), dt.date(2024, 9, 1))
    filled = facts.unionByName(spark.createDataFrame(
        [(r.city_id, dt.datetime.combine(r.day, dt.time(0))) for r in plan], "city_id long, date_time timestamp_ntz"))
    assert history_backfill_plan(cities, loaded_city_days(filled), dt.date(2024, 9, 1), dt.date(2024, 9, 3)).count() == 0


def test_ledger_equals_a_full_count_after_every_load(spark, scratch):
    """Several loads, responses that land again and a load that is repeated."""
    wh = Warehouse(spark, data_root("odd"))
    ledger, facts, landed = f"{scratch}/ledger", wh.observations.filter("city_id % 2 = 0"), None
    first, last = dt.date(2024, 9, 1), dt.date(2025, 8, 31)
    update_ledger(facts, facts, None, ledger)
    for part in ("request_id % 3 = 0", "request_id % 3 < 2", "request_id % 3 < 2", "true"):
        payloads = wh.history_payloads.filter(part)
        added = L.daily_history_load(spark, payloads, facts, f"{scratch}/facts", scratch, ledger=ledger)
        facts = facts.unionByName(added)
        landed = payloads if landed is None else landed.unionByName(payloads)
        readings = facts.groupBy("city_id", utc_date("date_time").alias("day")).agg(F.count("*").alias("readings"))
        requests = landed.groupBy("city_id", utc_date(from_epoch_seconds("start_epoch")).alias("day")).agg(
            F.countDistinct("request_id").alias("requests"), F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status"))
        full = readings.join(requests, ["city_id", "day"], "full_outer").fillna(0, ["readings", "requests"])
        assert_same_rows(rows_of_spark(read_ledger(spark, ledger)), rows_of_spark(full))
        held, scanned = loaded_in_ledger(spark, ledger), loaded_city_days(facts)
        assert_same_rows(rows_of_spark(history_backfill_plan(wh.cities, held, first, last)),
                         rows_of_spark(history_backfill_plan(wh.cities, scanned, first, last)))
        assert_same_rows(rows_of_spark(load_readiness(spark, wh.cities, held, first, last)),
                         rows_of_spark(load_readiness(spark, wh.cities, scanned, first, last)))


def test_history_payload_audit_counts(spark):
    root = data_root("odd")
    got = {r.request_id: r for r in L.history_payload_audit_job(spark, root).collect()}
    con = duck_for(root)
    rows = con.execute("SELECT DISTINCT ON (request_id) request_id, start_epoch, end_epoch, body FROM history_payloads").fetchall()
    expected = {}
    for rid, s, e, body in rows:
        try:
            doc = json.loads(body) if body else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("list"), list) or not doc["list"]:
            continue
        lst = doc["list"]
        bad = outside = 0
        for r in lst:
            main, wind, clouds = r.get("main") or {}, r.get("wind") or {}, r.get("clouds") or {}
            vals = [r.get("dt"), main.get("temp"), main.get("feels_like"), main.get("pressure"),
                    main.get("humidity"), wind.get("speed"), clouds.get("all")]
            is_bad = any(v is None for v in vals) or not r.get("weather")
            is_bad = is_bad or any(v is not None and float(v) != math.floor(float(v)) for v in (vals[3], vals[4], vals[6]))
            bad += is_bad
            outside += r.get("dt") is not None and (r["dt"] < s or r["dt"] > e)
        cnt = doc.get("cnt")
        if cnt is None or cnt != len(lst) or bad or outside:
            expected[rid] = (cnt, len(lst), bad, outside)
    assert {k: (v.declared_cnt, v.list_size, v.bad_records, v.outside_bounds) for k, v in got.items()} == expected


def test_city_csv_file_round_trip(spark, scratch):
    import os
    path = os.path.join(scratch, "cities.csv")
    # Made-up city list file with a non-ASCII name, a bad line and no final newline.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Name,Latitude,Longitude\nAlpha,34.05,-118.24\nBad,N/A,1\nCañada,33.9,-117.5")
    from wxlake.sources.city_list import scan_city_csv
    from wxlake.sources.tables import lowercase_columns
    lines = scan_city_csv(spark, path)
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        (1, "Name,Latitude,Longitude"), (2, "Alpha,34.05,-118.24"), (3, "Bad,N/A,1"), (4, "Cañada,33.9,-117.5")]
    dim = L.load_city_dimension(spark, lines, f"{scratch}/dim", f"{scratch}/q")
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "Alpha", 34.05, -118.24), (2, "Cañada", 33.9, -117.5)]
    header = spark.read.csv(path, header=True)
    assert lowercase_columns(header).columns == ["name", "latitude", "longitude"]
