"""Ledger of city-days: how many readings and requests each has.

Planning and readiness only ask which city-days are loaded.  The ledger answers that from one row per
city-day, instead of a scan of all facts.  It is stored by day, and every load counts the days that it
touches anew from the facts.  A load that is repeated after a failure thus leaves the same ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions.time import from_epoch_seconds, utc_date
from wxlake.session import checkpoint_root, path_exists
from wxlake.storage import DAY_PARTITION, read_appended, store_by_day

#: Request ids are kept, so that a response that lands in two loads counts once.
LAST = T.StructType([T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("request_id", T.LongType()),
                     T.StructField("status", T.IntegerType())])
STORED = T.StructType([T.StructField("city_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("readings", T.LongType()),
                       T.StructField("request_ids", T.ArrayType(T.LongType())), T.StructField("last", LAST)])


def update_ledger(facts: DataFrame, added: DataFrame, payloads: DataFrame | None, path: str) -> None:
    """Bring the ledger at ``path`` up to date after ``added`` joined ``facts`` (which hold it) and
    ``payloads`` landed.  With ``added`` the facts themselves, this starts a ledger.

    Only the touched days are read and rewritten; their number is bounded by the calendar.
    """
    spark = facts.sparkSession
    checkpoint_root(spark)
    touched = added.select(utc_date("date_time").alias("day"))
    if payloads is not None:
        requests = payloads.select("city_id", utc_date(from_epoch_seconds("start_epoch")).alias("day"), "request_id", "fetched_at", "status")
        touched = touched.unionByName(requests.select("day"))
    days = [r["day"] for r in touched.distinct().collect()]

    # Facts stored by day are then read from the folders of these days alone.
    fact_day = F.col(DAY_PARTITION) if DAY_PARTITION in facts.columns else utc_date("date_time")
    counts = facts.filter(fact_day.isin(days)).groupBy("city_id", utc_date("date_time").alias("day")).agg(F.count("*").alias("readings"))

    asked = []
    if payloads is not None:
        asked.append(requests.groupBy("city_id", "day").agg(
            F.collect_set("request_id").alias("request_ids"), F.max(F.struct("fetched_at", "request_id", "status")).alias("last")))
    if path_exists(spark, path):
        asked.append(read_appended(spark, path, STORED).filter(F.col("day").isin(days)).select("city_id", "day", "request_ids", "last"))
    rows = counts
    if asked:
        both = asked[0] if len(asked) == 1 else asked[0].unionByName(asked[1])
        merged = both.groupBy("city_id", "day").agg(
            F.array_distinct(F.flatten(F.collect_list("request_ids"))).alias("request_ids"), F.max("last").alias("last"))
        rows = counts.join(merged, ["city_id", "day"], "full_outer")
    else:
        rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in STORED.fields[3:]})
    rows = rows.withColumns({"readings": F.coalesce("readings", F.lit(0)), "request_ids": F.coalesce("request_ids", F.array().cast("array<bigint>"))})
    # The write replaces files that it reads.
    store_by_day(rows.select([F.col(f.name).cast(f.dataType) for f in STORED.fields]).checkpoint(), path, ["city_id"])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """``city_id, day, readings, requests, last_status``, one row per city-day with a reading or request."""
    return read_appended(spark, path, STORED).select(
        "city_id", "day", "readings", F.size("request_ids").cast("long").alias("requests"), F.col("last.status").alias("last_status"))


def loaded_in_ledger(spark: SparkSession, path: str) -> DataFrame:
    """``(city_id, day)`` of every city-day that has readings."""
    return read_ledger(spark, path).filter("readings > 0").select("city_id", "day")
