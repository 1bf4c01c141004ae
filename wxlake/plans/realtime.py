"""Realtime jobs: the streamed realtime table, its enriched view, hourly means, the alert feed,
the latest-conditions table, and the ad hoc ten-city sample.

Each streaming job reads the warehouse's landed current-conditions responses as a file stream
(``availableNow``: process what has landed, then stop) with its checkpoint and sinks in a new
folder under the shared checkpoint root, and returns the sink's contents read back.  Run again
with the same folder, a job resumes from its checkpoint without loss or duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.schemas import ADHOC_READINGS, ENRICHED, OBSERVATIONS
from wxlake.session import new_run_dir
from wxlake.sources.payloads import parse_current
from wxlake.sources.tables import Warehouse, table_path
from wxlake.storage import VersionedTable
from wxlake.streaming import realtime as R
from wxlake.functions.time import stamp_ingest_time

#: Load time stamped on the ad hoc sample by its registered job.
ADHOC_AS_OF = dt.datetime(2025, 9, 2, 6, 0, 0)


def _run(stream: DataFrame, handler, work: str) -> None:
    R.run_available(stream, handler, f"{work}/checkpoint").awaitTermination()


def _run_once_per_poll(spark: SparkSession, landing_dir: str, file_glob: str | None, handler, work: str) -> None:
    _run(R.stream_readings(spark, landing_dir, file_glob), R.without_old_copies(handler, f"{work}/polls_taken"), work)


def stream_current_load(spark: SparkSession, landing_dir: str, work: str, file_glob: str | None = None) -> DataFrame:
    """Run the realtime load over everything landed; returns the streamed realtime table."""
    target = f"{work}/realtime_stream"
    _run_once_per_poll(spark, landing_dir, file_glob, R.realtime_load_handler(target, f"{work}/realtime_rejects"), work)
    return R.read_batches(spark, target, OBSERVATIONS)


def stream_enriched(spark: SparkSession, landing_dir: str, cities_path: str, work: str, file_glob: str | None = None) -> DataFrame:
    """Join everything landed to its cities; returns the enriched view, also published in the session."""
    target = f"{work}/realtime_enriched"
    handler = R.enriched_handler(spark, R.dimension_reader(spark, cities_path), target)
    _run_once_per_poll(spark, landing_dir, file_glob, handler, work)
    return R.publish_realtime_view(spark, target, ENRICHED)


def stream_hourly_means(spark: SparkSession, landing_dir: str, work: str, file_glob: str | None = None) -> DataFrame:
    """Add everything landed to the hourly sums; returns the means per city and clock hour."""
    target = f"{work}/hourly_partials"
    _run_once_per_poll(spark, landing_dir, file_glob, R.hourly_partials_handler(target), work)
    return R.combine_hourly_partials(R.read_batches(spark, target, R.HOURLY_PARTIALS))


def stream_alerts(spark: SparkSession, landing_dir: str, cities_path: str, work: str, file_glob: str | None = None) -> DataFrame:
    """Label everything landed; returns the alert feed."""
    target = f"{work}/alerts"
    _run_once_per_poll(spark, landing_dir, file_glob, R.alert_handler(R.dimension_reader(spark, cities_path), target), work)
    return R.read_batches(spark, target, R.ALERT_FEED)


def stream_departures(spark: SparkSession, landing_dir: str, observations: DataFrame, work: str, file_glob: str | None = None) -> DataFrame:
    """Compare everything landed with what is normal for its city, month and hour; returns one row per temperature.

    The normals are taken from the history anew when the stream starts, and stored, so that micro-batches only
    look them up.
    """
    normals, target = VersionedTable(spark, f"{work}/normals"), f"{work}/departures"
    normals.write(R.temperature_normals(observations))
    _run_once_per_poll(spark, landing_dir, file_glob, R.departure_handler(normals.read(R.NORMALS), target), work)
    return R.read_batches(spark, target, R.DEPARTURES)


def stream_latest_conditions(spark: SparkSession, landing_dir: str, work: str, file_glob: str | None = None) -> DataFrame:
    """Upsert everything landed into the latest-conditions table and return it.  A redelivered poll cannot
    change a latest reading, so this stream remembers no poll ids."""
    table = VersionedTable(spark, f"{work}/latest_conditions")
    polls = R.parsed_polls(R.landing_stream(spark, landing_dir, file_glob))
    _run(polls, R.latest_conditions_handler(spark, table), work)
    return table.read()


def landed_responses(root: str) -> str:
    """The warehouse's landed current-conditions responses as a path for a file stream.

    The table may be one file or a folder of files.  A stream takes a single file only through a pattern, so
    this is one that matches just the table.
    """
    return f"{root.rstrip('/')}/{{current_payloads.parquet}}"


def hourly_current_stream_load_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_current_load(spark, landed_responses(root), new_run_dir(spark, "hourly_current_stream_load"))


def realtime_enriched_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_enriched(spark, landed_responses(root), table_path(root, "city_dim"), new_run_dir(spark, "realtime_enriched_stream"))


def streaming_hourly_city_means_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_hourly_means(spark, landed_responses(root), new_run_dir(spark, "streaming_hourly_city_means"))


def streaming_alert_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_alerts(spark, landed_responses(root), table_path(root, "city_dim"), new_run_dir(spark, "streaming_alert_feed"))


def streaming_latest_conditions_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_latest_conditions(spark, landed_responses(root), new_run_dir(spark, "streaming_latest_conditions"))


def streaming_departure_from_normal_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_departures(spark, landed_responses(root), Warehouse(spark, root).observations, new_run_dir(spark, "streaming_departure_from_normal"))


def adhoc_city_sample(cities: DataFrame, payloads: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Current conditions of the ``n`` cities with the smallest ids, from each one's latest
    landed poll (ties to the larger poll id); a city without polls gives NULL readings."""
    chosen = cities.orderBy("city_id").limit(n).select("city_id", "name", "latitude", "longitude")
    # ``chosen`` holds at most ``n`` rows, so broadcasting it is bounded by construction.
    polls = payloads.join(F.broadcast(chosen.select("city_id")), "city_id", "left_semi")
    latest = polls.groupBy("city_id").agg(
        F.max_by(F.struct("poll_id", "landed_at", "city_id", "body"), F.struct("landed_at", "poll_id")).alias("p"))
    parsed = parse_current(latest.select("p.*")).select("city_id", "temp", "humidity", "wind_speed", "weather_det")
    joined = chosen.join(parsed, "city_id", "left")
    return joined.select(
        F.col("name").alias("city"), "latitude", "longitude",
        F.coalesce(F.col("weather_det"), F.lit("")).alias("weather"),
        F.col("temp").alias("temperature"), "humidity", "wind_speed",
        stamp_ingest_time(as_of).alias("timestamp"))


def adhoc_city_sample_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the ten-city sample to the ad hoc readings table (created if absent)."""
    wh = Warehouse(spark, root)
    target = f"{new_run_dir(spark, 'adhoc_city_sample')}/weather_data"
    adhoc_city_sample(wh.cities, wh.current_payloads, ADHOC_AS_OF).write.mode("append").parquet(target)
    return spark.read.schema(ADHOC_READINGS).parquet(target)


_PARSED_POLLS_SQL = """
WITH u AS (SELECT DISTINCT ON (poll_id) * FROM current_payloads),
p AS (SELECT poll_id, city_id, landed_at,
             TRY_CAST(json_extract(body, '$.dt') AS DOUBLE) AS dt,
             TRY_CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temp,
             TRY_CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) AS feels_like,
             TRY_CAST(json_extract(body, '$.main.pressure') AS DOUBLE) AS pressure,
             TRY_CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS humidity,
             TRY_CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
             TRY_CAST(json_extract(body, '$.clouds.all') AS DOUBLE) AS clouds,
             COALESCE(json_extract_string(body, '$.weather[0].main'), '') AS weather_main,
             COALESCE(json_extract_string(body, '$.weather[0].description'), '') AS weather_det
      FROM u),
r AS (SELECT poll_id, city_id, landed_at,
             CASE WHEN dt = floor(dt) THEN make_timestamp(CAST(dt AS BIGINT) * 1000000) END AS date_time,
             temp, feels_like,
             CASE WHEN pressure = floor(pressure) THEN CAST(pressure AS INT) END AS pressure,
             CASE WHEN humidity = floor(humidity) THEN CAST(humidity AS INT) END AS humidity,
             wind_speed,
             CASE WHEN clouds = floor(clouds) THEN CAST(clouds AS INT) END AS cloud_coverage,
             weather_main, weather_det
      FROM p)
"""

HOURLY_CURRENT_STREAM_LOAD_SQL = _PARSED_POLLS_SQL + """
SELECT city_id, date_time, temp, feels_like, pressure, humidity, wind_speed, cloud_coverage, weather_main, weather_det
FROM r WHERE date_time IS NOT NULL
"""

REALTIME_ENRICHED_STREAM_SQL = _PARSED_POLLS_SQL + """
SELECT r.city_id, c.name AS city_name, c.latitude AS city_latitude, c.longitude AS city_longitude, r.date_time,
       (r.temp - 273.15) * 9 / 5 + 32 AS temp_fahrenheit, (r.feels_like - 273.15) * 9 / 5 + 32 AS feels_like_fahrenheit,
       r.pressure, r.humidity, r.wind_speed, r.cloud_coverage, r.weather_main, r.weather_det
FROM r JOIN city_dim c ON r.city_id = c.city_id WHERE r.date_time IS NOT NULL
"""

STREAMING_HOURLY_CITY_MEANS_SQL = _PARSED_POLLS_SQL + """
SELECT city_id, date_trunc('hour', date_time) AS window_start, COUNT(*) AS readings,
       CAST(SUM(CAST((temp - 273.15) * 9 / 5 + 32 AS DECIMAL(18,6))) AS DOUBLE) / COUNT(temp) AS avg_temp_f
FROM r WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

STREAMING_ALERT_FEED_SQL = _PARSED_POLLS_SQL + """,
l AS (SELECT r.poll_id, r.city_id, c.name AS city_name, r.date_time, (r.temp - 273.15) * 9 / 5 + 32 AS temp_fahrenheit,
             r.wind_speed FROM r JOIN city_dim c ON r.city_id = c.city_id WHERE r.date_time IS NOT NULL),
a AS (SELECT *, CASE WHEN temp_fahrenheit > 85 THEN 'Hot Day' WHEN temp_fahrenheit < 59 THEN 'Cold Day'
                     WHEN wind_speed > 4 THEN 'Breezy Day' ELSE 'Normal' END AS alert FROM l)
SELECT * FROM a WHERE alert <> 'Normal'
"""

STREAMING_DEPARTURE_FROM_NORMAL_SQL = _PARSED_POLLS_SQL + """,
n AS (SELECT city_id, month(date_time) AS month, hour(date_time) AS hour, COUNT(*) AS normal_readings,
             CAST(SUM(CAST((temp - 273.15) * 9 / 5 + 32 AS DECIMAL(18,6))) AS DOUBLE) / COUNT(*) AS normal_f
      FROM weather_obs WHERE NOT isnan(temp) GROUP BY 1, 2, 3)
SELECT poll_id, r.city_id, date_time, (temp - 273.15) * 9 / 5 + 32 AS temp_fahrenheit, COALESCE(normal_readings, 0) AS normal_readings, normal_f,
       (temp - 273.15) * 9 / 5 + 32 - normal_f AS departure_f
FROM r LEFT JOIN n ON r.city_id = n.city_id AND month(date_time) = n.month AND hour(date_time) = n.hour
WHERE date_time IS NOT NULL AND NOT isnan(temp)
"""

STREAMING_LATEST_CONDITIONS_SQL = _PARSED_POLLS_SQL + """
SELECT city_id, poll_id, date_time, temp, humidity, wind_speed, weather_main FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY date_time DESC, poll_id DESC) AS rn
  FROM r WHERE date_time IS NOT NULL) x
WHERE rn = 1
"""

ADHOC_CITY_SAMPLE_SQL = """
WITH c AS (SELECT * FROM city_dim ORDER BY city_id LIMIT 10),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY landed_at DESC, poll_id DESC) AS rn
      FROM current_payloads WHERE city_id IN (SELECT city_id FROM c)),
l AS (SELECT * FROM p WHERE rn = 1)
SELECT c.name AS city, c.latitude, c.longitude,
       COALESCE(json_extract_string(l.body, '$.weather[0].description'), '') AS weather,
       TRY_CAST(json_extract(l.body, '$.main.temp') AS DOUBLE) AS temperature,
       CASE WHEN TRY_CAST(json_extract(l.body, '$.main.humidity') AS DOUBLE) = floor(TRY_CAST(json_extract(l.body, '$.main.humidity') AS DOUBLE))
            THEN CAST(TRY_CAST(json_extract(l.body, '$.main.humidity') AS DOUBLE) AS INT) END AS humidity,
       TRY_CAST(json_extract(l.body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       TIMESTAMP '2025-09-02 06:00:00' AS timestamp
FROM c LEFT JOIN l ON c.city_id = l.city_id
"""
