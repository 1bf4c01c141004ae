"""Landed weather-service responses: classification, flattening and rejects.

Bodies are parsed once with a declared schema (``from_json``), and per-record checks use
higher-order array functions, so everything stays in the JVM.  Integer measures are parsed as
doubles so that a fractional value is detected instead of silently nulling the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.functions.time import epoch_to_timestamp
from wxlake.schemas import CURRENT_BODY, HISTORY_BODY


def _integral(c: Column) -> Column:
    """The value as INT when it is a whole number, else NULL."""
    return F.when(c == F.floor(c), c.cast("int"))


def unique_requests(payloads: DataFrame, key: str = "request_id") -> DataFrame:
    """Count each re-landed response once (copies share the key and are identical)."""
    return payloads.dropDuplicates([key])


def with_history_body(payloads: DataFrame) -> DataFrame:
    """Adds ``j`` (parsed body) and ``valid_json``."""
    return (payloads.withColumn("j", F.from_json("body", HISTORY_BODY))
            .withColumn("valid_json", F.expr("try_parse_json(body)").isNotNull()))


def response_category(valid_json: Column, list_col: Column) -> Column:
    """``no_body`` (NULL or not JSON), ``error`` (no or null list), ``empty`` or ``ok``."""
    return (F.when(~F.coalesce(valid_json, F.lit(False)), F.lit("no_body"))
            .when(list_col.isNull(), F.lit("error"))
            .when(F.size(list_col) == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def split_history_responses(payloads: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(usable, rejected)`` responses, each request once; usable bodies hold a non-empty
    ``list``.  Rejects carry ``reason`` = their category.

    With ``materialize`` the classified responses (parsed, without the raw body) are
    checkpointed once, so both outputs share one de-duplication shuffle and one parse."""
    df = with_history_body(unique_requests(payloads))
    df = df.withColumn("category", response_category(F.col("valid_json"), F.col("j.list")))
    if materialize:
        df = df.drop("body", "valid_json").checkpoint()
    usable = df.filter(F.col("category") == "ok").drop("category")
    rejected = (df.filter(F.col("category") != "ok")
                .select("request_id", "city_id", "start_epoch", "end_epoch", "fetched_at", "status",
                        F.col("category").alias("reason")))
    return usable, rejected


def record_problem(r: Column) -> Column:
    """Why a history record cannot be loaded (NULL when it can)."""
    w0 = F.get(r["weather"], 0)
    return (F.when(r["dt"].isNull() | (r["dt"] != F.floor(r["dt"])), F.lit("missing_dt"))
            .when(r["main"]["temp"].isNull(), F.lit("missing_temp"))
            .when(r["main"]["feels_like"].isNull(), F.lit("missing_feels_like"))
            .when(r["main"]["pressure"].isNull(), F.lit("missing_pressure"))
            .when(r["main"]["humidity"].isNull(), F.lit("missing_humidity"))
            .when(r["wind"]["speed"].isNull(), F.lit("missing_wind_speed"))
            .when(r["clouds"]["all"].isNull(), F.lit("missing_cloud_coverage"))
            .when(F.coalesce(F.size(r["weather"]), F.lit(0)) <= 0, F.lit("empty_weather"))
            .when(w0["main"].isNull() | w0["description"].isNull(), F.lit("missing_condition"))
            .when(r["main"]["pressure"] != F.floor(r["main"]["pressure"]), F.lit("fractional_pressure"))
            .when(r["main"]["humidity"] != F.floor(r["main"]["humidity"]), F.lit("fractional_humidity"))
            .when(r["clouds"]["all"] != F.floor(r["clouds"]["all"]), F.lit("fractional_cloud_coverage")))


def history_records(usable: DataFrame) -> DataFrame:
    """One row per ``list`` element: ``request_id, city_id, start_epoch, pos, r`` (the raw
    record)."""
    return usable.select("request_id", "city_id", "start_epoch",
                         F.posexplode(F.col("j.list")).alias("pos", "r"))


def flatten_history(records: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Strict flattening: ``(observations, record rejects)``.

    The city id comes from the landed row (the request), never from the body, as do the columns in ``keep``.
    """
    df = records.withColumn("problem", record_problem(F.col("r")))
    r = F.col("r")
    good = df.filter(F.col("problem").isNull()).select(
        "city_id",
        epoch_to_timestamp(r["dt"]).alias("date_time"),
        r["main"]["temp"].alias("temp"),
        r["main"]["feels_like"].alias("feels_like"),
        r["main"]["pressure"].cast("int").alias("pressure"),
        r["main"]["humidity"].cast("int").alias("humidity"),
        r["wind"]["speed"].alias("wind_speed"),
        r["clouds"]["all"].cast("int").alias("cloud_coverage"),
        F.get(r["weather"], 0)["main"].alias("weather_main"),
        F.get(r["weather"], 0)["description"].alias("weather_det"),
        *keep,
    )
    bad = df.filter(F.col("problem").isNotNull()).select(
        "request_id", "city_id", "pos", F.col("problem").alias("reason"), F.to_json(r).alias("record"),
        "start_epoch")
    return good, bad


def parse_current(payloads: DataFrame) -> DataFrame:
    """Lenient reading of current-conditions bodies, one row per landed poll.

    An absent, null or mistyped number gives NULL; an absent or empty ``weather`` gives ``''``
    for both texts.  Keeps ``poll_id`` and ``landed_at``.
    """
    j = F.from_json("body", CURRENT_BODY)
    df = payloads.withColumn("j", j)
    w0 = F.get(F.col("j.weather"), 0)
    dt = F.col("j.dt")
    return df.select(
        "poll_id", "landed_at", "city_id",
        F.when(dt == F.floor(dt), epoch_to_timestamp(dt)).alias("date_time"),
        F.col("j.main.temp").alias("temp"),
        F.col("j.main.feels_like").alias("feels_like"),
        _integral(F.col("j.main.pressure")).alias("pressure"),
        _integral(F.col("j.main.humidity")).alias("humidity"),
        F.col("j.wind.speed").alias("wind_speed"),
        _integral(F.col("j.clouds.all")).alias("cloud_coverage"),
        F.coalesce(w0["main"], F.lit("")).alias("weather_main"),
        F.coalesce(w0["description"], F.lit("")).alias("weather_det"),
    )


def extract_json_fields(body: Column, schema) -> Column:
    """Parse a JSON body with a declared schema; absent paths read as NULL."""
    return F.from_json(body, schema)


def first_condition(weather: Column, lenient: bool = False) -> tuple[Column, Column]:
    """``main`` and ``description`` of the first ``weather`` element (later ones ignored);
    NULL when there is none, or ``''`` when ``lenient``."""
    w0 = F.get(weather, 0)
    main, det = w0["main"], w0["description"]
    if lenient:
        return F.coalesce(main, F.lit("")), F.coalesce(det, F.lit(""))
    return main, det
