"""Time-series analytics over the hourly fact table.

Hot keys are expected: one test site reports several times a second and holds about a tenth
of all readings.  Every operator therefore aggregates first (partial, map-side) on keys that
include the time, and only runs windows over already-aggregated daily or hourly rows, whose
partitions are bounded by the calendar (at most a few hundred rows per city and year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions import (classify_alert, exact_mean, exact_sum, kelvin_to_fahrenheit, month_start,
                              truncate_to_day, utc_date, nan_to_null)
from wxlake.functions.alerts import ALERT_LABELS
from wxlake.functions.time import epoch_micros, epoch_seconds, from_epoch_seconds, is_on_the_hour, truncate_to_hour


def _temp_f(df: DataFrame) -> DataFrame:
    return df.withColumn("temp_f", kelvin_to_fahrenheit("temp"))


def hourly_coverage(observations: DataFrame) -> DataFrame:
    """Per ``(city_id, day)``: readings, hours covered, hours missing and repeated readings.

    Stations report at the same minutes of each hour.  Readings are therefore first counted per day
    and time within the hour, with a 24-bit mask of the hours they fall in: each bit is one distinct
    reading time.  This leaves a few rows a day to shuffle, and no distinct count is needed.
    """
    hour_bit = F.expr("shiftleft(1, hour(date_time))")
    per_minute = (observations.withColumns({"day": utc_date("date_time"), "within": F.pmod(epoch_micros("date_time"), F.lit(3_600_000_000))})
                  .groupBy("city_id", "day", "within")
                  .agg(F.count(F.lit(1)).alias("copies"), F.bit_or(hour_bit).alias("hours")))
    per_day = (per_minute.groupBy("city_id", "day")
               .agg(F.sum("copies").alias("readings"),
                    F.sum(F.coalesce(F.bit_count("hours"), F.lit(1))).alias("stamps"),
                    F.bit_or("hours").alias("mask")))
    hours = F.bit_count("mask").cast("int")
    return per_day.select(
        "city_id", "day", F.col("readings").cast("long").alias("readings"),
        hours.alias("distinct_hours"), (F.lit(24) - hours).alias("missing_hours"),
        (F.col("readings") - F.col("stamps")).cast("long").alias("repeated_readings"))


def daily_temperature_range(observations: DataFrame) -> DataFrame:
    """Per ``(city_id, day)``: min, max and mean Fahrenheit temperature and the daily range."""
    df = _temp_f(observations).withColumn("day", utc_date("date_time"))
    out = df.groupBy("city_id", "day").agg(
        F.min("temp_f").alias("min_temp_f"), F.max("temp_f").alias("max_temp_f"),
        exact_mean("temp_f").alias("mean_temp_f"))
    return out.withColumn("range_f", F.col("max_temp_f") - F.col("min_temp_f"))


def daily_means_by_city_id(observations: DataFrame) -> DataFrame:
    """Per ``(city_id, day)``: mean Fahrenheit temperature of usable readings (rows without
    any usable temperature are omitted)."""
    df = _temp_f(observations).filter(F.col("temp_f").isNotNull())
    return (df.withColumn("day", utc_date("date_time"))
            .groupBy("city_id", "day")
            .agg(exact_mean("temp_f").alias("daily_mean_f")))


def rolling_7day_temperature(observations: DataFrame) -> DataFrame:
    """Each city-day's mean and the plain mean of the daily means of the trailing seven
    calendar days (``day - 6`` .. ``day``), days missing from the data simply absent."""
    daily = daily_means_by_city_id(observations).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("city_id").orderBy("dn").rangeBetween(-6, 0)
    return daily.select(
        "city_id", "day", "daily_mean_f",
        F.avg("daily_mean_f").over(w).alias("rolling_mean_7d"),
        F.count("daily_mean_f").over(w).cast("int").alias("days_in_window"))


def hot_day_streaks(extreme: DataFrame, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive calendar days labelled ``Hot Day`` for one city name, of at
    least ``min_days`` days (gaps-and-islands: day number minus row number is constant)."""
    hot = (extreme.filter(F.col("weather_alert") == "Hot Day")
           .select("city_name", F.col("day").cast("date").alias("d"), "avg_temp_fahrenheit"))
    w = Window.partitionBy("city_name").orderBy("d")
    islands = hot.withColumn("grp", F.unix_date("d") - F.row_number().over(w))
    runs = islands.groupBy("city_name", "grp").agg(
        F.min("d").alias("start_day"), F.max("d").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("avg_temp_fahrenheit").alias("max_avg_temp_fahrenheit"))
    return runs.filter(F.col("days") >= min_days).drop("grp")


def temperature_anomalies(observations: DataFrame, z_threshold: float = 2.5, min_days: int = 5) -> DataFrame:
    """City-days whose mean lies more than ``z_threshold`` population standard deviations from
    the city's mean of daily means for the same calendar month."""
    daily = daily_means_by_city_id(observations).withColumn("month", month_start("day"))
    w = Window.partitionBy("city_id", "month")
    scored = daily.select(
        "city_id", "day", "daily_mean_f",
        F.avg("daily_mean_f").over(w).alias("month_mean"),
        F.stddev_pop("daily_mean_f").over(w).alias("month_stddev"),
        F.count("daily_mean_f").over(w).alias("n"))
    scored = scored.filter((F.col("n") >= min_days) & (F.col("month_stddev") > 0))
    scored = scored.withColumn("z_score", (F.col("daily_mean_f") - F.col("month_mean")) / F.col("month_stddev"))
    return scored.filter(F.abs("z_score") > z_threshold).drop("n")


def _corr(x: str, y: str, pair: F.Column):
    xs, ys = F.when(pair, F.col(x)), F.when(pair, F.col(y))
    n = F.count_if(pair)
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    r = F.corr(xs, ys)
    return n, F.when((n >= 2) & ~constant, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_correlation_by_city(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city id in the dimension: Pearson correlation of hourly temperature with humidity
    and with wind speed, over rows carrying both values (NULL under 2 pairs or zero variance)."""
    df = _temp_f(observations).withColumn("humidity_d", F.col("humidity").cast("double"))
    ph = F.col("temp_f").isNotNull() & F.col("humidity_d").isNotNull()
    pw = F.col("temp_f").isNotNull() & F.col("wind_speed").isNotNull()
    n_h, c_h = _corr("temp_f", "humidity_d", ph)
    n_w, c_w = _corr("temp_f", "wind_speed", pw)
    return df.groupBy("city_id").agg(
        n_h.cast("long").alias("n_temp_humidity"), c_h.alias("corr_temp_humidity"),
        n_w.cast("long").alias("n_temp_wind"), c_w.alias("corr_temp_wind")).join(cities.select("city_id"), "city_id", "left_semi")


def monthly_climate_summary(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Monthly climate per city and for all cities together (``city_id`` NULL).

    Readings are reduced to exact sums and counts per city and month before they meet the
    dimension.  Those add up exactly, so the means over all cities weigh every reading alike.
    """
    means = {"temp_f": "avg_temp_f", "humidity": "avg_humidity", "wind_speed": "avg_wind_speed"}
    per_city = _temp_f(observations).groupBy("city_id", month_start("date_time").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp_f").alias("coldest"), F.max("temp_f").alias("hottest"),
        *(F.count(c).alias(f"n_{c}") for c in means), *(exact_sum(c).alias(f"sum_{c}") for c in means))
    known = per_city.join(cities.select("city_id"), "city_id", "left_semi")
    agg = known.groupingSets([["city_id", "month"], ["month"]], "city_id", "month").agg(
        F.sum("readings").alias("readings"), F.min("coldest").alias("min_temp_f"), F.max("hottest").alias("max_temp_f"),
        *(F.when(F.sum(f"n_{c}") > 0, F.sum(f"sum_{c}").cast("double") / F.sum(f"n_{c}")).alias(mean)
          for c, mean in means.items()))
    return agg.select("city_id", "month", "readings", "avg_temp_f", "min_temp_f", "max_temp_f",
                      "avg_humidity", "avg_wind_speed")


def normalized_condition(col: str = "weather_main") -> F.Column:
    """Condition group with surrounding white space removed, lower-cased; NULL or empty is
    ``unknown``."""
    c = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def weather_condition_share(observations: DataFrame) -> DataFrame:
    """Per city: the share of its readings in each normalised condition group."""
    counts = (observations.withColumn("condition", normalized_condition())
              .groupBy("city_id", "condition").agg(F.count(F.lit(1)).alias("readings")))
    w = Window.partitionBy("city_id")
    return counts.select("city_id", "condition", F.col("readings").cast("long").alias("readings"),
                         (F.col("readings") / F.sum("readings").over(w)).alias("share"))


def diurnal_profile(observations: DataFrame) -> DataFrame:
    """Per city and UTC hour of day: count and mean of usable Fahrenheit temperatures."""
    df = _temp_f(observations).filter(F.col("temp_f").isNotNull())
    return (df.groupBy("city_id", F.hour("date_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), exact_mean("temp_f").alias("mean_temp_f"))
            .select("city_id", F.col("hour").cast("int").alias("hour"),
                    F.col("readings").cast("long").alias("readings"), "mean_temp_f"))


def top_k_with_ties(df: DataFrame, group_col: str, value_col: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater value) is at most ``k``.

    Spark keeps each input partition's own best ``k`` and their ties before the shuffle, so no
    task sorts a whole group.
    """
    best_first = Window.partitionBy(group_col).orderBy(F.desc(value_col))
    return df.withColumn("rank", F.rank().over(best_first)).filter(F.col("rank") <= k)


def hottest_days_topk(temp_trends: DataFrame, k: int = 10) -> DataFrame:
    """For each month, the ``k`` hottest city-days by daily mean temperature, ties kept."""
    df = (temp_trends.filter(F.col("avg_temp_fahrenheit").isNotNull())
          .select("city_name", F.col("day").cast("date").alias("day"), "avg_temp_fahrenheit")
          .withColumn("month", month_start("day")))
    top = top_k_with_ties(df, "month", "avg_temp_fahrenheit", k)
    return top.select("month", "rank", "city_name", "day", "avg_temp_fahrenheit")


def approx_monthly_temp_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per city and month (rank error at most
    ``n / accuracy``), with the exact count of usable readings."""
    df = (_temp_f(observations).filter(F.col("temp_f").isNotNull())
          .withColumn("month", month_start("date_time")))
    agg = df.groupBy("city_id", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp_f", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return agg.select("city_id", "month", F.col("readings").cast("long").alias("readings"),
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_daily_reporting_cities(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: the exact reading count and a HyperLogLog++ estimate of distinct cities."""
    return (observations.groupBy(utc_date("date_time").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("readings"),
                 F.approx_count_distinct("city_id", rsd).cast("long").alias("cities_approx")))


def interpolate_missing_hours(observations: DataFrame) -> DataFrame:
    """Linear interpolation of missing on-the-hour temperatures (kelvin) inside a city's day.

    Anchors are on-the-hour stamps with a usable temperature (several readings averaged).  For
    consecutive anchors of one city and date more than an hour apart, each whole hour strictly
    between gets ``v1 + (v2 - v1) * (h - t1) / (t2 - t1)``.
    """
    on_hour = is_on_the_hour("date_time")
    temp = F.when(F.isnan("temp"), F.lit(None).cast("double")).otherwise(F.col("temp"))
    # One row a day with a place for each hour takes far less memory than a row for each hour.
    days = (observations.filter(on_hour).withColumn("t", temp).filter(F.col("t").isNotNull())
            .select("city_id", utc_date("date_time").alias("d"), F.hour("date_time").alias("hour"), "t")
            .groupBy("city_id", "d").agg(*(exact_mean(F.when(F.col("hour") == h, F.col("t"))).alias(f"v{h}") for h in range(24))))
    places = F.array(*(F.struct((F.unix_date("d").cast("long") * 86400 + h * 3600).alias("s"), F.col(f"v{h}").alias("v")) for h in range(24)))
    anchors = days.select("city_id", F.filter(places, lambda a: a["v"].isNotNull()).alias("a")).withColumn("b", F.slice("a", 2, 24))
    gaps = F.filter(F.arrays_zip("a", "b"), lambda p: p["b"]["s"] - p["a"]["s"] > 3600)
    pairs = anchors.select("city_id", F.explode(gaps).alias("p")).select(
        "city_id", F.col("p.a.s").alias("s1"), F.col("p.a.v").alias("v"), F.col("p.b.s").alias("s2"), F.col("p.b.v").alias("v2"))
    hours = pairs.withColumn("h", F.explode(F.sequence(F.col("s1") + 3600, F.col("s2") - 3600, F.lit(3600))))
    value = F.col("v") + (F.col("v2") - F.col("v")) * (F.col("h") - F.col("s1")) / (F.col("s2") - F.col("s1"))
    return hours.select("city_id", from_epoch_seconds("h").alias("date_time"), value.alias("temp_k"))


def stale_city_report(cities: DataFrame, observations: DataFrame, silent_days: int = 30) -> DataFrame:
    """Cities without a reading in the last ``silent_days`` days of the record, or never any.

    The record's end is a scalar subquery (``max(date_time)``), evaluated inside the plan.
    """
    ref = observations.agg(F.max("date_time")).scalar()
    last = observations.groupBy("city_id").agg(F.max("date_time").alias("last_reading"))
    df = cities.select("city_id", "name").join(last, "city_id", "left")
    cutoff = ref - F.make_dt_interval(F.lit(silent_days))
    silent = epoch_micros(ref) - epoch_micros("last_reading")
    return (df.filter(F.col("last_reading").isNull() | (F.col("last_reading") < cutoff)).withColumn("_silent", silent)
            .select("city_id", "name", "last_reading",
                    F.expr("_silent DIV 86400000000").cast("int").alias("days_silent")))


def orphan_observations(observations: DataFrame, realtime: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings whose city id is missing from the dimension, per source table and id."""
    def orphans(df: DataFrame, source: str) -> DataFrame:
        return (df.groupBy("city_id")
                .agg(F.count(F.lit(1)).cast("long").alias("readings"),
                     F.min("date_time").alias("first_seen"), F.max("date_time").alias("last_seen"))
                .join(cities.select("city_id"), "city_id", "left_anti")
                .select(F.lit(source).alias("source"), "city_id", "readings", "first_seen", "last_seen"))

    return orphans(observations, "history").unionByName(orphans(realtime, "realtime"))


def duplicate_readings_report(observations: DataFrame) -> DataFrame:
    """Reading times held by two or more rows of a city, with copies and distinct versions.

    Grouping on all ten columns treats NULL as equal to NULL and NaN to NaN.  The rows are
    hash-partitioned once on ``(city_id, date_time)``, which serves both grouping levels, so the
    facts are shuffled once; a hot site's readings spread over tasks by their times.
    """
    cols = observations.columns
    versions = (observations.repartition("city_id", "date_time")
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))
    per_time = versions.groupBy("city_id", "date_time").agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions"))
    return per_time.filter(F.col("copies") >= 2)


def _hourly_distinct_temps(readings: DataFrame, prefix: str, wanted: DataFrame | None = None) -> DataFrame:
    """Per ``(city_id, hour)``, of those in ``wanted`` if given: distinct temperature readings and their exact mean (Fahrenheit).

    A reading loaded twice counts once: rows first collapse on ``(city_id, date_time, temp_f)``, then roll up to the hour.
    """
    stamped = (readings.filter(F.col("date_time").isNotNull())
               .select("city_id", "date_time", truncate_to_hour("date_time").alias("hour"), kelvin_to_fahrenheit("temp").alias("temp_f"))
               .filter(F.col("temp_f").isNotNull()))
    if wanted is not None:
        stamped = stamped.join(wanted.select("city_id", "hour"), ["city_id", "hour"], "left_semi")
    return (stamped.distinct().groupBy("city_id", "hour")
            .agg(F.count(F.lit(1)).cast("long").alias(f"{prefix}_readings"),
                 exact_mean("temp_f").alias(f"{prefix}_mean_f")))


def realtime_vs_history_drift(observations: DataFrame, realtime: DataFrame) -> DataFrame:
    """Per city id and hour held by both sources: the realtime feed's mean temperature minus the
    history record's, to spot a sensor or feed drifting from the archive.

    The archive is much longer than the feed, so only its readings of hours that the feed has are
    collapsed.  Both sides are rolled up to ``(city_id, hour)`` before their means meet.
    """
    live = _hourly_distinct_temps(realtime, "realtime")
    hist = _hourly_distinct_temps(observations, "history", live)
    return (hist.join(live, ["city_id", "hour"])
            .select("city_id", "hour", "history_readings", "realtime_readings", "history_mean_f",
                    "realtime_mean_f", (F.col("realtime_mean_f") - F.col("history_mean_f")).alias("drift_f")))


def label_disagreement(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """City-days whose label from daily means differs from the label most hours carry (ties
    resolved Hot, Cold, Breezy, Normal).

    One aggregation per city id and day yields both the count of each hourly label and the exact
    sums behind the daily label; only its rows are joined to the names, by which they merge.
    """
    counts = {f"n{i}": F.count_if(F.col("hourly_alert") == lab) for i, lab in enumerate(ALERT_LABELS)} | {
        "rows": F.count(F.lit(1)), "nt": F.count("temp_f"), "st": exact_sum("temp_f"),
        "nw": F.count("wind_speed"), "sw": exact_sum("wind_speed")}
    per_city = (_temp_f(observations).withColumn("day", truncate_to_day("date_time"))
                .withColumn("hourly_alert", classify_alert("temp_f", "wind_speed"))
                .groupBy("city_id", "day").agg(*(c.alias(name) for name, c in counts.items())))
    names = cities.select("city_id", F.col("name").alias("city_name"))
    per_day = per_city.join(names, "city_id").groupBy("city_name", "day").agg(*(F.sum(c).alias(c) for c in counts))
    mean_t = F.when(F.col("nt") > 0, F.col("st").cast("double") / F.col("nt"))
    mean_w = F.when(F.col("nw") > 0, F.col("sw").cast("double") / F.col("nw"))
    top = F.greatest(*[F.col(f"n{i}") for i in range(len(ALERT_LABELS))])
    majority = None
    for i, lab in reversed(list(enumerate(ALERT_LABELS))):
        hit = F.col(f"n{i}") == top
        majority = F.when(hit, F.lit(lab)) if majority is None else F.when(hit, F.lit(lab)).otherwise(majority)
    out = per_day.select("city_name", "day", classify_alert(mean_t, mean_w).alias("daily_label"),
                         majority.alias("majority_hourly_label"), (top / F.col("rows")).alias("majority_share"))
    return out.filter(F.col("daily_label") != F.col("majority_hourly_label"))


def alert_day_counts_monthly(extreme: DataFrame) -> DataFrame:
    """Per city name and month, days per daily label pivoted to one column each."""
    df = extreme.withColumn("month", month_start("day"))
    a = F.col("weather_alert")
    out = df.groupBy("city_name", "month").agg(
        F.count_if(a == "Hot Day").alias("hot_days"), F.count_if(a == "Cold Day").alias("cold_days"),
        F.count_if(a == "Breezy Day").alias("breezy_days"), F.count_if(a == "Normal").alias("normal_days"))
    days = F.col("hot_days") + F.col("cold_days") + F.col("breezy_days") + F.col("normal_days")
    return out.select("city_name", "month", days.cast("long").alias("days"),
                      *[F.col(c).cast("long").alias(c) for c in ("hot_days", "cold_days", "breezy_days", "normal_days")])


def regional_grid_daily(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily mean temperature over one-degree cells pooling all cities in each cell.

    Readings are aggregated per city and day before they meet the dimension, so distinct cities are
    a plain count at the second level and a hot city is already combined map-side.
    """
    dim = cities.select("city_id", F.floor("latitude").cast("int").alias("cell_lat"),
                        F.floor("longitude").cast("int").alias("cell_lon"))
    df = _temp_f(observations).withColumn("day", utc_date("date_time"))
    per_city = df.groupBy("day", "city_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("temp_f").alias("nt"), exact_sum("temp_f").alias("st")).join(dim, "city_id")
    cell = per_city.groupBy("cell_lat", "cell_lon", "day").agg(
        F.sum("n").cast("long").alias("readings"), F.count(F.lit(1)).cast("long").alias("cities_reporting"),
        F.sum("nt").alias("nt"), F.sum("st").alias("st"))
    return cell.select("cell_lat", "cell_lon", "day", "readings", "cities_reporting",
                       F.when(F.col("nt") > 0, F.col("st").cast("double") / F.col("nt")).alias("avg_temp_f"))


def realtime_poll_gaps(polls: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city, the clock hours of the feed without a poll, and the longest run of them.

    ``polls`` holds ``city_id`` and the reading time ``date_time`` of accepted polls.  The feed runs from
    the first to the last hour covered for any city.  A marker before and one after the feed turn
    gaps at its ends, and cities without polls, into ordinary gaps between neighbours.
    """
    ids = cities.select("city_id")
    hour = F.floor(epoch_seconds("date_time") / 3600)
    covered = polls.select("city_id", hour.alias("hour")).distinct().join(ids, "city_id", "left_semi").checkpoint()
    first, last = covered.agg(F.min("hour"), F.max("hour")).first()
    marks = ids.select("city_id", F.explode(F.array((F.lit(first) - 1).cast("long"), (F.lit(last) + 1).cast("long"))).alias("hour"))
    before = F.lag("hour").over(Window.partitionBy("city_id").orderBy("hour"))
    gaps = (covered.unionByName(marks.filter("hour IS NOT NULL")).withColumn("start", before + 1)
            .filter("start IS NOT NULL").withColumn("size", F.col("hour") - F.col("start")))
    longest = F.max(F.struct("size", (-F.col("start")).alias("start")))
    return (gaps.groupBy("city_id").agg(F.sum("size").alias("missing_hours"), longest.alias("longest"))
            .select("city_id", "missing_hours", F.col("longest.size").alias("longest_gap_hours"),
                    F.when(F.col("longest.size") > 0, from_epoch_seconds(-F.col("longest.start") * 3600)).alias("longest_gap_start")))


def unified_hourly_series(history: DataFrame, realtime: DataFrame) -> DataFrame:
    """One row per city and clock hour with a temperature: means of the history readings where there are any,
    else of the realtime ones.  Both sources are summed in one pass, so the rows are shuffled once, already
    reduced."""
    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select("city_id", truncate_to_hour("date_time").alias("hour"), F.lit(source).alias("source"),
                         kelvin_to_fahrenheit("temp").alias("temp"), "humidity", "pressure", nan_to_null("wind_speed").alias("wind_speed"))

    readings = tagged(history, "history").unionByName(tagged(realtime, "realtime")).filter("hour IS NOT NULL AND temp IS NOT NULL")
    names = {"temp": "temp_fahrenheit", "humidity": "avg_humidity", "pressure": "avg_pressure", "wind_speed": "avg_wind_speed"}

    def summary(source: str):
        of_source = F.col("source") == source
        means = (exact_mean(F.when(of_source, F.col(c))).alias(name) for c, name in names.items())
        return F.struct(F.lit(source).alias("source"), F.count_if(of_source).alias("readings"), *means)

    both = readings.groupBy("city_id", "hour").agg(summary("history").alias("h"), summary("realtime").alias("r"))
    return (both.withColumn("s", F.when(F.col("h.readings") > 0, F.col("h")).otherwise(F.col("r")))
            .select("city_id", "hour", "s.source", "s.readings", *(f"s.{name}" for name in names.values())))
