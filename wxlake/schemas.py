"""Declared schemas of the stored tables and of the weather service's JSON responses.

Every input is read with an explicit schema, so a drifting file fails loudly instead of being
silently re-typed.  Times are zone-less UTC wall-clock values (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

CITY_DIM = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

CITY_FILE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

#: The ten columns shared by the hourly history table and the realtime table.
OBSERVATION_FIELDS = [
    T.StructField("city_id", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("cloud_coverage", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_det", T.StringType()),
]
OBSERVATIONS = T.StructType(OBSERVATION_FIELDS)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_FIELDS]

HISTORY_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("start_epoch", T.LongType()),
    T.StructField("end_epoch", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CURRENT_PAYLOADS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TREND_HISTORY = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("avg_temp_fahrenheit", T.DoubleType()),
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

ENRICHED = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("city_latitude", T.DoubleType()),
    T.StructField("city_longitude", T.DoubleType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("temp_fahrenheit", T.DoubleType()),
    T.StructField("feels_like_fahrenheit", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("cloud_coverage", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_det", T.StringType()),
])

ADHOC_READINGS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("weather", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

_CONDITION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

#: One hourly record of a history response.  Integer measures are read as DOUBLE so that a
#: fractional value is seen (and rejected) instead of silently nulling the whole record.
HISTORY_RECORD = T.StructType([
    T.StructField("dt", T.DoubleType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
    ])),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.DoubleType()),
        T.StructField("gust", T.DoubleType()),
    ])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.DoubleType())])),
    T.StructField("weather", T.ArrayType(_CONDITION)),
])

#: A history response body.  ``cod`` is a string in some responses and a number in others;
#: reading it as a string accepts both.
HISTORY_BODY = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("cod", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("calctime", T.DoubleType()),
    T.StructField("cnt", T.DoubleType()),
    T.StructField("list", T.ArrayType(HISTORY_RECORD)),
])

#: A current-conditions response body, read leniently: a mistyped number becomes NULL.
CURRENT_BODY = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
    T.StructField("weather", T.ArrayType(_CONDITION)),
    T.StructField("base", T.StringType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("sea_level", T.DoubleType()),
        T.StructField("grnd_level", T.DoubleType()),
    ])),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.DoubleType()),
    ])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.DoubleType())])),
    T.StructField("dt", T.DoubleType()),
    T.StructField("timezone", T.DoubleType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.StringType()),
])

TABLE_SCHEMAS = {
    "city_dim": CITY_DIM,
    "city_file": CITY_FILE,
    "weather_obs": OBSERVATIONS,
    "realtime_obs": OBSERVATIONS,
    "history_payloads": HISTORY_PAYLOADS,
    "current_payloads": CURRENT_PAYLOADS,
    "trend_history": TREND_HISTORY,
}
