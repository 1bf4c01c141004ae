"""Type-2 slowly changing history (Kimball) on plain DataFrames.

History rows are the source columns plus ``scd_id``, ``updated_at``, ``valid_from`` and
``valid_to`` (NULL while open).  One merge run:

=================  ==========================  ==============================================
open row for key   source row                  result
=================  ==========================  ==============================================
no                 yes                         insert; ``valid_from = updated_at`` (``run_ts``
                                               when the key already has a closed row)
yes                later ``updated_at``        close the old row at the new ``updated_at``;
                                               insert the new version
yes                same or earlier             nothing, even if the values differ
yes                no                          close at ``run_ts`` (when invalidating deletes)
=================  ==========================  ==============================================

Closed rows never change.  The merge is one full outer join of the open rows to the source on
the key, both sides hash-partitioned by the key once; the flag for keys that already have a
closed row joins on the same key and reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions import nan_to_null, scd_hash, snapshot_key
from wxlake.functions.time import epoch_micros, ntz_literal

SCD_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")

KeyFn = Callable[[], Column]


def city_day_key() -> Column:
    """``city_name || '-' || day`` for the daily marts."""
    return snapshot_key("city_name", "day")


def city_id_key() -> Column:
    """``city_id`` in decimal for per-city histories."""
    return F.col("city_id").cast("string")


def history_schema(source_schema: T.StructType) -> T.StructType:
    return T.StructType(list(source_schema.fields) + [
        T.StructField("scd_id", T.StringType()), T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())])


def empty_history(spark, source_schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], history_schema(source_schema))


def scd2_merge(history: DataFrame, source: DataFrame, key: KeyFn, updated_at: str | Column,
               run_ts, invalidate_deletes: bool = True, validate_keys: bool = True) -> DataFrame:
    """The whole new history after merging ``source`` into ``history`` at ``run_ts``: see :func:`merge_open_rows`."""
    closed, open_ = history.filter("valid_to IS NOT NULL"), history.filter("valid_to IS NULL")
    merged = merge_open_rows(open_, closed, source, key, updated_at, run_ts, invalidate_deletes, validate_keys)
    return closed.select(*source.columns, *SCD_COLUMNS).unionByName(merged)


def merge_open_rows(open_: DataFrame, closed: DataFrame, source: DataFrame, key: KeyFn, updated_at: str | Column,
                    run_ts, invalidate_deletes: bool = True, validate_keys: bool = True) -> DataFrame:
    """The rows open after merging ``source`` into the ``open_`` rows at ``run_ts``, and those that the merge
    closes.  Of the rows ``closed`` before, only the keys are read.

    ``key`` builds the business key from a row's columns (source and history share them);
    ``updated_at`` is the source's version timestamp column or expression.  A NULL or repeated
    source key fails the job (checked inside the plan, on the join's own partitioning).
    """
    value_cols = [c for c in source.columns]
    run = ntz_literal(run_ts)
    upd = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    src = source.withColumn("_key", key()).withColumn("_upd", upd.cast("timestamp_ntz"))
    if validate_keys:
        n = F.count(F.lit(1)).over(Window.partitionBy("_key"))
        src = src.withColumn("_check", F.when(F.col("_key").isNull() | (n > 1),
                                              F.raise_error(F.lit("snapshot source key is NULL or repeated"))))
    had_closed = closed.select(key().alias("_key")).distinct().withColumn("_had_closed", F.lit(True))
    src = src.join(had_closed, "_key", "left")

    o = open_.select(key().alias("_key"), F.struct(*value_cols, *SCD_COLUMNS).alias("o"))
    s = src.select("_key", "_had_closed", "_upd", F.struct(*value_cols).alias("s"),
                   *(["_check"] if validate_keys else []))
    m = o.join(s, "_key", "full_outer")

    has_o, has_s = F.col("o").isNotNull(), F.col("s").isNotNull()
    newer = has_o & has_s & (F.col("_upd") > F.col("o.updated_at"))

    def hist_row(values: str, upd_c: Column, from_c: Column, to_c: Column) -> Column:
        return F.struct(*[F.col(f"{values}.{c}").alias(c) for c in value_cols],
                        scd_hash(F.col("_key"), from_c).alias("scd_id"),
                        upd_c.alias("updated_at"), from_c.alias("valid_from"), to_c.alias("valid_to"))

    keep_open = F.col("o")
    closed_o = hist_row("o", F.col("o.updated_at"), F.col("o.valid_from"),
                        F.when(has_s, F.col("_upd")).otherwise(run))
    closed_o = closed_o.withField("scd_id", F.col("o.scd_id"))
    insert_from = F.when(has_o, F.col("_upd")).when(F.coalesce(F.col("_had_closed"), F.lit(False)), run) \
        .otherwise(F.col("_upd"))
    inserted = hist_row("s", F.col("_upd"), insert_from, F.lit(None).cast("timestamp_ntz"))

    rows = F.when(has_o & ~has_s, F.array(closed_o) if invalidate_deletes else F.array(keep_open)) \
        .when(has_o & newer, F.array(closed_o, inserted)) \
        .when(has_o, F.array(keep_open)) \
        .otherwise(F.array(inserted))
    if validate_keys:
        rows = F.when(F.col("_check").isNull(), rows)
    return m.select(F.explode(rows).alias("r")).select("r.*")


def first_snapshot(source: DataFrame, key: KeyFn, updated_at: str) -> DataFrame:
    """History of a first run into an empty history: every source row open, valid from its
    ``updated_at``.  Same result as :func:`scd2_merge` into an empty history, without a join."""
    upd = F.col(updated_at).cast("timestamp_ntz")
    return source.select(*source.columns, scd_hash(key(), upd).alias("scd_id"),
                         upd.alias("updated_at"), upd.alias("valid_from"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_to"))


LATEST_COLUMNS = ["city_id", "temp", "feels_like", "pressure", "humidity", "wind_speed", "cloud_coverage",
                  "weather_main", "weather_det"]


def latest_reading_order(prefix: str = "") -> Column:
    """Ordering of competing readings: later time, then larger temp, humidity, wind (NULL
    lowest, so last in a descending choice), then the remaining columns for determinism."""
    cols = ["date_time", "temp", "humidity", "wind_speed", "feels_like", "pressure", "cloud_coverage",
            "weather_main", "weather_det"]
    return F.struct(*[F.col(prefix + c).alias(c) for c in cols])


def daily_latest_readings(realtime: DataFrame) -> DataFrame:
    """Per city and UTC day with readings, that day's latest reading (by :func:`latest_reading_order`)."""
    df = realtime.filter(F.col("date_time").isNotNull())
    best = (df.groupBy("city_id", F.col("date_time").cast("date").alias("_d"))
            .agg(F.max_by(F.struct(*[c for c in df.columns]), latest_reading_order()).alias("r")))
    return best.select("r.*")


def latest_conditions_history(realtime: DataFrame) -> DataFrame:
    """Type-2 history of each city's latest reading, snapshotted once per UTC day with the
    reading time as the version timestamp, replayed over the whole record.

    Equivalent to one :func:`scd2_merge` per day in order, where each day's source is the
    latest reading up to that day's end: a city's version changes exactly on days it has a
    reading, so the history is that day's latest reading, valid until the next one.
    """
    daily = daily_latest_readings(realtime)
    w = Window.partitionBy("city_id").orderBy("date_time")
    return daily.select(
        *LATEST_COLUMNS,
        scd_hash(city_id_key(), F.col("date_time")).alias("scd_id"),
        F.col("date_time").alias("updated_at"), F.col("date_time").alias("valid_from"),
        F.lead("date_time").over(w).alias("valid_to"))


def latest_as_of(realtime: DataFrame, day_end) -> DataFrame:
    """Source of one daily run: per city, its latest reading up to ``day_end`` (exclusive)."""
    df = realtime.filter(F.col("date_time").isNotNull() & (F.col("date_time") < ntz_literal(day_end)))
    best = df.groupBy("city_id").agg(F.max_by(F.struct(*df.columns), latest_reading_order()).alias("r"))
    return best.select("r.*")


def snapshot_integrity_problems(history: DataFrame) -> DataFrame:
    """Rows of a city-day history that break its invariants, with the problem found:
    ``several_open``, ``inverted``, ``overlap`` or ``bad_scd_id``.

    Overlaps are found with range windows over each key's rows sorted by ``valid_from``
    (intervals ``[valid_from, valid_to)``, NULL end unbounded), never by pairing rows.
    """
    key = city_day_key()
    far = F.lit(2 ** 62)
    start_us = epoch_micros("valid_from")
    end_us = F.coalesce(epoch_micros("valid_to"), far)
    df = history.withColumn("_key", key).withColumn("_a", start_us).withColumn("_b", end_us)
    by_key = Window.partitionBy("_key")
    nonempty = F.col("_b") > F.col("_a")
    ordered = Window.partitionBy("_key").orderBy("_a")
    prev_end = F.max(F.when(nonempty, F.col("_b"))).over(ordered.rangeBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(nonempty, F.col("_a"))).over(ordered.rangeBetween(1, Window.unboundedFollowing))
    same_start = F.count(F.when(nonempty, F.lit(1))).over(ordered.rangeBetween(0, 0))
    df = df.withColumn("_open_n", F.count(F.when(F.col("valid_to").isNull(), F.lit(1))).over(by_key))
    df = df.withColumn("_overlap", nonempty & (
        F.coalesce(prev_end > F.col("_a"), F.lit(False))
        | F.coalesce(next_start < F.col("_b"), F.lit(False))
        | (same_start > 1)))
    problems = F.array_compact(F.array(
        F.when(F.col("valid_to").isNull() & (F.col("_open_n") >= 2), F.lit("several_open")),
        F.when(F.col("valid_to") < F.col("valid_from"), F.lit("inverted")),
        F.when(F.col("_overlap"), F.lit("overlap")),
        F.when(~F.coalesce(F.col("scd_id") == scd_hash(F.col("_key"), F.col("valid_from")), F.lit(False)),
               F.lit("bad_scd_id"))))
    return df.select("scd_id", "city_name", "day", F.explode(problems).alias("problem"))


def _with_current_means(history: DataFrame, mart: DataFrame, tolerance: float) -> DataFrame:
    """Open versions with the mart's mean, and whether they are ``outdated``: their stored mean differs by
    more than ``tolerance`` degrees, or only one of the two is known."""
    current = mart.select("city_name", "day", nan_to_null("avg_temp_fahrenheit").alias("current_mean"), F.lit(True).alias("in_mart"))
    stored = nan_to_null("avg_temp_fahrenheit")
    differs = (F.abs(F.col("current_mean") - stored) > tolerance) | (stored.isNull() != F.col("current_mean").isNull())
    return history.filter("valid_to IS NULL").join(current, ["city_name", "day"], "left").withColumn(
        "outdated", F.coalesce(F.col("in_mart") & differs, F.lit(False)))


def snapshot_revisions(history: DataFrame, mart: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Open versions whose stored mean no longer agrees with the mart's.  A merge compares days, not means, so it
    never replaces these versions; :func:`revise_open_rows` does."""
    return (_with_current_means(history, mart, tolerance).filter("outdated")
            .withColumn("stored_mean", nan_to_null("avg_temp_fahrenheit"))
            .select("scd_id", "city_name", "day", "stored_mean", "current_mean", (F.col("current_mean") - F.col("stored_mean")).alias("difference")))


def revise_open_rows(open_: DataFrame, mart: DataFrame, run_ts, tolerance: float = 0.01) -> DataFrame:
    """The open rows after a revision at ``run_ts``, and the outdated ones that it closes.

    A city-day whose open versions are all outdated gets one new version with the mart's mean.  A second
    revision with the same mart changes nothing.
    """
    run = ntz_literal(run_ts)
    versions = Window.partitionBy("city_name", "day")
    rows = _with_current_means(open_, mart, tolerance).withColumns({
        "replace": F.bool_and("outdated").over(versions) & (F.row_number().over(versions.orderBy("scd_id")) == 1),
        "valid_to": F.when(F.col("outdated"), run)})
    new = {"avg_temp_fahrenheit": F.col("current_mean"), "scd_id": scd_hash(city_day_key(), run), "updated_at": run, "valid_from": run,
           "valid_to": F.lit(None).cast("timestamp_ntz")}
    kept = F.struct(*open_.columns)
    fresh = F.struct(*(new.get(c, F.col(c)).alias(c) for c in open_.columns))
    return rows.select(F.inline(F.when(F.col("replace"), F.array(kept, fresh)).otherwise(F.array(kept))))
