"""Loading jobs: the city dimension, the daily history load and its planning, and fact-table
maintenance.  Jobs that write put their tables in a new folder under the shared checkpoint
root and return what they wrote, read back from storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions import truncate_to_day
from wxlake.operators import audits, backfill
from wxlake.operators import marts as M
from wxlake.operators.ingest import prepare_current_batch, prepare_history_batch
from wxlake.schemas import CITY_DIM, OBSERVATIONS
from wxlake.session import checkpoint_root, new_run_dir
from wxlake.sources.city_list import city_dimension_from_lines, parse_city_lines, quarantined_lines
from wxlake.sources.tables import Warehouse
from wxlake.storage import (
    DAY_PARTITION, VersionedTable, append, append_observations, read_appended, store_by_day, with_day_partition,
)
from wxlake.storage.ledger import read_ledger, update_ledger

#: The catch-up range of the daily history load (inclusive UTC days).
CATCH_UP_FIRST = dt.date(2024, 9, 1)
CATCH_UP_LAST = dt.date(2025, 8, 31)


def load_city_dimension(spark: SparkSession, city_file: DataFrame, dimension_path: str,
                        quarantine_path: str) -> DataFrame:
    """Parse and validate the city list, quarantine bad lines, replace the dimension whole."""
    parsed = parse_city_lines(city_file)
    quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    table = VersionedTable(spark, dimension_path)
    table.write(city_dimension_from_lines(parsed))
    return table.read(CITY_DIM)


def load_city_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "load_city_dimension")
    return load_city_dimension(spark, Warehouse(spark, root).city_file, f"{run}/city_dim", f"{run}/city_quarantine")


def city_id_repoint_report_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    new_dim = city_dimension_from_lines(parse_city_lines(wh.city_file))
    return audits.city_id_repoint_report(wh.cities, new_dim, wh.observations)


def daily_history_load(spark: SparkSession, payloads: DataFrame, facts: DataFrame, target: str,
                       rejects_root: str, keep: tuple[str, ...] = (), ledger: str | None = None) -> DataFrame:
    """Append usable, not-yet-loaded history readings to ``target`` (partitioned by day, one
    job: all or nothing) and write both reject tables.  Returns the appended rows, with the columns
    of their request named in ``keep``.  The ledger of city-days at ``ledger`` is brought up to date."""
    batch = prepare_history_batch(payloads, facts, keep=keep)
    batch.rejected_responses.write.mode("append").parquet(f"{rejects_root}/rejected_responses")
    batch.rejected_records.write.mode("append").parquet(f"{rejects_root}/rejected_records")
    rows = batch.rows.checkpoint()  # the facts may be the target, which the append changes
    append(with_day_partition(rows.select(*OBSERVATIONS.names)), target, sort_within=["city_id", "date_time"])
    if ledger:
        held = facts.select(*(c for c in facts.columns if c in ("city_id", "date_time", DAY_PARTITION)))
        added = with_day_partition(rows).select(*held.columns)
        update_ledger(held.unionByName(added), added, payloads, ledger)
    return rows.select(*OBSERVATIONS.names, *keep)


def hourly_current_batch_load(spark: SparkSession, payloads: DataFrame, realtime: DataFrame, target: str,
                              rejects: str) -> DataFrame:
    """Append one batch of landed current conditions to ``target`` and return the appended rows.

    Each poll counts once.  Polls without a reading time go to ``rejects``; readings whose city and
    time ``realtime`` already has are skipped, so running the load again adds nothing.
    """
    checkpoint_root(spark)
    rows, rejected = prepare_current_batch(payloads, realtime)
    rejected.write.mode("append").parquet(rejects)
    rows = rows.checkpoint()
    append_observations(rows, target)
    return rows


def hourly_current_batch_load_job(spark: SparkSession, root: str) -> DataFrame:
    wh, run = Warehouse(spark, root), new_run_dir(spark, "hourly_current_batch_load")
    return hourly_current_batch_load(spark, wh.current_payloads, wh.realtime, f"{run}/realtime", f"{run}/rejected_polls")


def daily_history_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed responses; the appended rows land in a new fact-table folder."""
    wh = Warehouse(spark, root)
    run = new_run_dir(spark, "daily_history_load")
    return daily_history_load(spark, wh.history_payloads, wh.observations, f"{run}/weather_obs_appended", run)


def history_day_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Start a ledger from the stored facts, load the landed responses, and return the ledger after the load."""
    wh, run = Warehouse(spark, root), new_run_dir(spark, "history_day_ledger")
    ledger = f"{run}/ledger"
    update_ledger(wh.observations, wh.observations, None, ledger)
    daily_history_load(spark, wh.history_payloads, wh.observations, f"{run}/weather_obs_appended", run, ledger=ledger)
    return read_ledger(spark, ledger)


def api_error_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.api_error_summary(Warehouse(spark, root).history_payloads)


def rejected_record_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily reject counts by reason for a load of the landed history responses."""
    return audits.rejected_record_summary(audits.rejected_items(Warehouse(spark, root).history_payloads))


def history_payload_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.history_payload_audit(Warehouse(spark, root).history_payloads)


def late_landing_report_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_landing_report(Warehouse(spark, root).history_payloads)


def history_backfill_plan_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return backfill.history_backfill_plan(wh.cities, backfill.loaded_city_days(wh.observations), CATCH_UP_FIRST, CATCH_UP_LAST)


def load_readiness_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return backfill.load_readiness(spark, wh.cities, backfill.loaded_city_days(wh.observations), CATCH_UP_FIRST, CATCH_UP_LAST)


def dedupe_observations(facts: DataFrame) -> DataFrame:
    """One row per distinct fact row over all ten columns (NULL equals NULL, NaN equals NaN)."""
    return facts.dropDuplicates()


def dedupe_fact_table(spark: SparkSession, facts: DataFrame, table_path: str) -> DataFrame:
    """Write the de-duplicated facts as a new version of the table (partitioned by day); it
    replaces the current one only once completely written.

    The rows are range-partitioned once on ``(day, city_id, date_time)``.  Copies of a row share
    those keys, so they meet in one task and the de-duplication needs no shuffle of its own; the
    same partitioning then clusters the day-partitioned write.  A hot site's readings are spread
    over several ranges by their times.
    """
    keys = [DAY_PARTITION, "city_id", "date_time"]
    clustered = with_day_partition(facts).repartitionByRange(*keys)
    deduped = dedupe_observations(clustered).sortWithinPartitions(*keys)
    table = VersionedTable(spark, table_path)
    table.write(deduped, partition_by=DAY_PARTITION, cluster=False)
    return table.read(OBSERVATIONS)


def dedupe_fact_table_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "dedupe_fact_table")
    return dedupe_fact_table(spark, Warehouse(spark, root).observations, f"{run}/weather_obs")


def refresh_extreme_mart(spark: SparkSession, mart_path: str, facts: DataFrame, batch: DataFrame, cities: DataFrame) -> None:
    """Bring the labelled daily mart up to date after ``batch`` joined ``facts``.

    ``(city_name, day)`` groups that the batch touches are recomputed from all their facts.  Only days with
    such a group are read and rewritten; their other groups stay as stored.
    """
    touched = (batch.select("city_id", truncate_to_day("date_time").alias("day")).distinct()
               .join(cities.select("city_id", F.col("name").alias("city_name")), "city_id")
               .select("city_name", "day").distinct().checkpoint())
    days = touched.select("day").distinct()
    all_facts = facts.unionByName(batch).withColumn("day", truncate_to_day("date_time")).join(days, "day", "left_semi").drop("day")
    recomputed = (M.mart_from_daily(M.daily_city_stats(all_facts, cities), "extreme_weather_events", sort=False)
                  .join(touched, ["city_name", "day"], "left_semi"))
    stored = read_appended(spark, mart_path, recomputed.schema).join(days, "day", "left_semi").select(*recomputed.columns)
    kept = stored.join(touched, ["city_name", "day"], "left_anti").select(*recomputed.columns)
    store_by_day(kept.unionByName(recomputed).checkpoint(), mart_path, ["city_name"])  # the write replaces files that it reads


def daily_mart_incremental_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the mart, load the landed history, then upsert only the touched groups."""
    wh = Warehouse(spark, root)
    run = new_run_dir(spark, "daily_mart_incremental_refresh")
    path = f"{run}/extreme_weather_events"
    mart = M.mart_from_daily(M.daily_city_stats(wh.observations, wh.cities), "extreme_weather_events", sort=False)
    store_by_day(mart, path, ["city_name"])
    appended = daily_history_load(spark, wh.history_payloads, wh.observations, f"{run}/weather_obs_appended", run)
    refresh_extreme_mart(spark, path, wh.observations, appended, wh.cities)
    return read_appended(spark, path, mart.schema)


_CITY_LINES_SQL = r"""
WITH s AS (SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
           FROM city_file WHERE line_no > 1),
f AS (SELECT line_no, text, string_split(text, ',') AS fields FROM s WHERE text <> ''),
v AS (SELECT line_no, fields[1] AS name,
             CASE WHEN regexp_full_match(fields[2], '-?[0-9]+(\.[0-9]+)?') THEN CAST(fields[2] AS DOUBLE) END AS lat,
             CASE WHEN regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?') THEN CAST(fields[3] AS DOUBLE) END AS lon,
             len(fields) AS n
      FROM f),
ok AS (SELECT * FROM v WHERE n = 3 AND name <> '' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
"""

LOAD_CITY_DIMENSION_SQL = _CITY_LINES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) AS BIGINT) AS city_id, name, lat AS latitude, lon AS longitude FROM ok
"""

CITY_ID_REPOINT_REPORT_SQL = _CITY_LINES_SQL + """,
n AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) AS BIGINT) AS city_id, name FROM ok),
c AS (SELECT city_id, COUNT(*) AS fact_rows FROM weather_obs GROUP BY 1)
SELECT COALESCE(d.city_id, n.city_id) AS city_id, d.name AS old_name, n.name AS new_name,
       COALESCE(c.fact_rows, 0) AS fact_rows
FROM city_dim d FULL OUTER JOIN n ON d.city_id = n.city_id
LEFT JOIN c ON c.city_id = COALESCE(d.city_id, n.city_id)
WHERE d.name IS DISTINCT FROM n.name
"""

API_ERROR_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM history_payloads),
c AS (SELECT CAST(fetched_at AS DATE) AS fetch_day, status,
             CASE WHEN body IS NULL OR json_valid(body) IS NOT TRUE THEN 'no_body'
                  WHEN json_type(body, '$.list') IS NULL OR json_type(body, '$.list') = 'NULL' THEN 'error'
                  WHEN json_array_length(body, '$.list') = 0 THEN 'empty'
                  ELSE 'ok' END AS category
      FROM r)
SELECT fetch_day, status, category, COUNT(*) AS responses FROM c GROUP BY 1, 2, 3
"""

LATE_LANDING_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM history_payloads),
l AS (SELECT CAST(make_timestamp(start_epoch * 1000000) AS DATE) AS day,
             CAST(floor((epoch_us(fetched_at) - (start_epoch + 86400) * 1000000) / 3600000000.0) AS BIGINT) AS lag
      FROM r)
SELECT day, COUNT(*) AS responses, MAX(lag) AS max_lag_hours, COUNT(*) FILTER (WHERE lag >= 168) AS late_7d
FROM l GROUP BY 1
"""

HISTORY_BACKFILL_PLAN_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-09-01', DATE '2025-08-31', INTERVAL 1 DAY) t(d)),
loaded AS (SELECT DISTINCT city_id, CAST(date_time AS DATE) AS day FROM weather_obs)
SELECT c.city_id, days.day, CAST(epoch(days.day) AS BIGINT) AS start_epoch, CAST(epoch(days.day) AS BIGINT) + 86399 AS end_epoch
FROM city_dim c CROSS JOIN days
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.city_id = c.city_id AND l.day = days.day)
"""

LOAD_READINESS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-09-01', DATE '2025-08-31', INTERVAL 1 DAY) t(d)),
loaded AS (SELECT DISTINCT o.city_id, CAST(o.date_time AS DATE) AS day FROM weather_obs o JOIN city_dim c ON o.city_id = c.city_id),
e AS (SELECT COUNT(DISTINCT city_id) AS n FROM loaded),
p AS (SELECT day, COUNT(*) AS n FROM loaded GROUP BY 1)
SELECT days.day, COALESCE(p.n, 0) AS cities_loaded, e.n AS cities_expected, COALESCE(p.n, 0) = e.n AS ready
FROM days LEFT JOIN p ON days.day = p.day CROSS JOIN e
"""

DEDUPE_FACT_TABLE_SQL = "SELECT DISTINCT * FROM weather_obs"
