"""The six daily marts, one row per ``(city_name, day)``.

All six group the readings of known cities by the city *name* (ids sharing a name merge) and
the day (midnight of ``date_time``).  They are derived from one shared aggregate,
:func:`daily_city_stats`, which holds exact sums and counts for every measure: one scan and one
shuffle of summed readings feed all six, and Catalyst prunes the sums a mart does not use.
Means are exact decimal sums divided by counts (see ``wxlake.functions.aggregates``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions import classify_alert, exact_sum, kelvin_to_fahrenheit, truncate_to_day
from wxlake.functions.time import month_start

MART_NAMES = (
    "temp_trends_by_city", "humidity_vs_temp", "wind_speed_analysis",
    "cloud_coverage_over_time", "correlation", "extreme_weather_events",
)


def _n(col: str) -> Column:
    return F.count(F.col(col))


def daily_city_stats(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Per ``(city_name, day)``: exact sums and non-NULL counts of every mart measure.

    ``*_pair`` columns cover only readings that carry both temperature and humidity, ``*_felt``
    ones those with both temperatures.  Readings are summed per city id and day before they meet
    the dimension, so the join sees one row per city-day; ids that share a name then merge.
    Readings whose ``city_id`` is NULL or not in the dimension are dropped.
    """
    temp, felt_temp = F.col("temp_fahrenheit"), F.col("feels_like_fahrenheit")
    paired = temp.isNotNull() & F.col("humidity").isNotNull()
    felt = temp.isNotNull() & felt_temp.isNotNull()
    measures = {
        "n_temp": _n("temp_fahrenheit"),
        "sum_temp": exact_sum(temp),
        "n_pair": F.count_if(paired),
        "sum_temp_pair": exact_sum(F.when(paired, temp)),
        "sum_humidity_pair": exact_sum(F.when(paired, F.col("humidity"))),
        "n_humidity": _n("humidity"),
        "sum_humidity": exact_sum("humidity"),
        "n_pressure": _n("pressure"),
        "sum_pressure": exact_sum("pressure"),
        "n_wind": _n("wind_speed"),
        "sum_wind": exact_sum("wind_speed"),
        "n_cloud": _n("cloud_coverage"),
        "sum_cloud": exact_sum("cloud_coverage"),
        "n_rows": F.count(F.lit(1)),
        "n_felt": F.count_if(felt),
        "sum_temp_felt": exact_sum(F.when(felt, temp)),
        "sum_feels_felt": exact_sum(F.when(felt, felt_temp)),
    }
    per_city = (
        observations
        .withColumns({"day": truncate_to_day("date_time"),
                      "temp_fahrenheit": kelvin_to_fahrenheit("temp"),
                      "feels_like_fahrenheit": kelvin_to_fahrenheit("feels_like")})
        .groupBy("city_id", "day")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    names = cities.select("city_id", F.col("name").alias("city_name"))
    return per_city.join(names, "city_id").groupBy("city_name", "day").agg(*(F.sum(c).alias(c) for c in measures))


class _Mean:
    """A mean column of a mart: the exact sum over the count, NULL exactly when the count is 0."""

    def __init__(self, sum_col: str, count_col: str):
        self.sum_col, self.count_col = sum_col, count_col

    def expr(self) -> Column:
        return F.when(F.col(self.count_col) > 0, F.col(self.sum_col).cast("double") / F.col(self.count_col))

    def is_null(self) -> Column:
        return F.col(self.count_col) == 0


def _mean(sum_col: str, count_col: str) -> Column:
    return _Mean(sum_col, count_col).expr()


def _expr(c) -> Column:
    return c.expr() if isinstance(c, _Mean) else c


def _is_null(c) -> Column:
    return c.is_null() if isinstance(c, _Mean) else c.isNull()


def _label(hot_above: float = 85.0, cold_below: float = 59.0, breezy_above: float = 4.0) -> Column:
    return classify_alert(_mean("sum_temp", "n_temp"), _mean("sum_wind", "n_wind"),
                          hot_above, cold_below, breezy_above)


def mart_spec(name: str) -> tuple[Column | None, list[tuple[str, "Column | _Mean"]], tuple[str, ...]]:
    """How a mart derives from the daily aggregate: ``(row filter, output columns, sort keys)``."""
    key = [("city_name", F.col("city_name")), ("day", F.col("day"))]
    if name == "temp_trends_by_city":
        return None, key + [("avg_temp_fahrenheit", _Mean("sum_temp", "n_temp"))], ("city_name", "day")
    if name == "humidity_vs_temp":
        return (F.col("n_pair") > 0,
                key + [("avg_temp_fahrenheit", _Mean("sum_temp_pair", "n_pair")),
                       ("avg_humidity", _Mean("sum_humidity_pair", "n_pair"))],
                ("city_name", "day"))
    if name == "wind_speed_analysis":
        return F.col("n_wind") > 0, key + [("avg_wind_speed", _Mean("sum_wind", "n_wind"))], ("city_name", "day")
    if name == "cloud_coverage_over_time":
        return None, key + [("avg_cloud_coverage", _Mean("sum_cloud", "n_cloud"))], ("day",)
    if name == "correlation":
        return (None,
                key + [("avg_temp", _Mean("sum_temp", "n_temp")),
                       ("avg_humidity", _Mean("sum_humidity", "n_humidity")),
                       ("avg_pressure", _Mean("sum_pressure", "n_pressure")),
                       ("avg_wind_speed", _Mean("sum_wind", "n_wind"))],
                ())
    if name == "extreme_weather_events":
        return (None,
                key + [("avg_temp_fahrenheit", _Mean("sum_temp", "n_temp")),
                       ("avg_wind_speed", _Mean("sum_wind", "n_wind")),
                       ("weather_alert", _label())],
                ("city_name", "day"))
    raise KeyError(name)


def mart_from_daily(daily: DataFrame, name: str, sort: bool = True) -> DataFrame:
    """One mart as a filter and projection of the shared daily aggregate."""
    row_filter, columns, order = mart_spec(name)
    df = daily if row_filter is None else daily.filter(row_filter)
    df = df.select(*[_expr(expr).alias(alias) for alias, expr in columns])
    return df.orderBy(*order) if (sort and order) else df


def temp_trends_by_city(daily: DataFrame) -> DataFrame:
    """Daily mean temperature (F); NULL when the day has no temperature.  Sorted by city, day."""
    return mart_from_daily(daily, "temp_trends_by_city")


def humidity_vs_temp(daily: DataFrame) -> DataFrame:
    """Daily means over readings carrying both temperature and humidity; groups without any
    such reading are absent, so the temperature can differ from ``temp_trends_by_city``."""
    return mart_from_daily(daily, "humidity_vs_temp")


def wind_speed_analysis(daily: DataFrame) -> DataFrame:
    """Daily mean wind speed (m/s, unconverted) over readings with a wind speed."""
    return mart_from_daily(daily, "wind_speed_analysis")


def cloud_coverage_over_time(daily: DataFrame) -> DataFrame:
    """Daily mean cloud cover, ordered by day (order within a day unspecified)."""
    return mart_from_daily(daily, "cloud_coverage_over_time")


def correlation_means(daily: DataFrame) -> DataFrame:
    """Four independent daily means kept for correlation study; no coefficient is computed."""
    return mart_from_daily(daily, "correlation")


def extreme_weather_events(daily: DataFrame, hot_above: float = 85.0, cold_below: float = 59.0,
                           breezy_above: float = 4.0) -> DataFrame:
    """Daily mean temperature and wind, labelled from those means (``Normal`` days kept)."""
    if (hot_above, cold_below, breezy_above) == (85.0, 59.0, 4.0):
        return mart_from_daily(daily, "extreme_weather_events")
    return (daily.select("city_name", "day",
                         _mean("sum_temp", "n_temp").alias("avg_temp_fahrenheit"),
                         _mean("sum_wind", "n_wind").alias("avg_wind_speed"),
                         _label(hot_above, cold_below, breezy_above).alias("weather_alert"))
            .orderBy("city_name", "day"))


def not_null_counts_from_daily(daily: DataFrame, declared: dict[str, tuple[str, ...]]) -> DataFrame:
    """NULL counts of declared mart columns, all marts at once in a single aggregate.

    Equivalent to building each mart and counting its NULLs, but reads the facts once.
    """
    flags, labels = [], []
    for model, cols in declared.items():
        row_filter, columns, _ = mart_spec(model)
        exprs = dict(columns)
        for c in cols:
            is_null = _is_null(exprs[c])
            cond = is_null if row_filter is None else (row_filter & is_null)
            flags.append(cond.alias(f"{model}__{c}"))
            labels.append((model, c))
    counts = daily.select(*flags).agg(*[F.count_if(F.col(f"{m}__{c}")).alias(f"{m}__{c}") for m, c in labels])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                 F.col(f"{m}__{c}").cast("long").alias("failures"))
        for m, c in labels])).alias("r"))
    return stacked.select("r.model", "r.column_name", "r.failures",
                          (F.col("r.failures") == 0).alias("passed"))


def daily_feels_like_gap(daily: DataFrame) -> DataFrame:
    """Per city name and day, over readings carrying both values: mean measured and felt
    temperature (F) and the mean gap felt minus measured, i.e. how much wind and humidity
    made the day feel colder or warmer than the thermometer said."""
    gap = (F.col("sum_feels_felt") - F.col("sum_temp_felt")).cast("double") / F.col("n_felt")
    return (daily.filter(F.col("n_felt") > 0)
            .select("city_name", "day", F.col("n_felt").cast("long").alias("paired_readings"),
                    _mean("sum_temp_felt", "n_felt").alias("avg_temp_fahrenheit"),
                    _mean("sum_feels_felt", "n_felt").alias("avg_feels_like_fahrenheit"),
                    gap.alias("avg_feels_like_gap"))
            .orderBy("city_name", "day"))


def realtime_daily_means(daily: DataFrame) -> DataFrame:
    """Daily roll-up of the enriched realtime view (built with :func:`daily_city_stats` over
    readings with a time): readings and mean temperature, humidity and wind per city name."""
    return (daily.filter(F.col("day").isNotNull())
            .select("city_name", "day", F.col("n_rows").cast("long").alias("readings"),
                    _mean("sum_temp", "n_temp").alias("avg_temp_fahrenheit"),
                    _mean("sum_humidity", "n_humidity").alias("avg_humidity"),
                    _mean("sum_wind", "n_wind").alias("avg_wind_speed"))
            .orderBy("city_name", "day"))


def weekly_temperature_summary(daily: DataFrame) -> DataFrame:
    """Per city name and week (starting Monday): days with a temperature, the reading-weighted
    mean temperature from the exact daily sums, and the coolest and warmest daily means."""
    d = daily.filter(F.col("n_temp") > 0).withColumn("d", F.col("day").cast("date"))
    d = d.withColumn("week_start", F.date_sub("d", (F.dayofweek("d") + 5) % 7)) \
         .withColumn("daily_mean", _mean("sum_temp", "n_temp"))
    w = d.groupBy("city_name", "week_start").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("n_temp").alias("n"), F.sum("sum_temp").alias("s"),
        F.min("daily_mean").alias("min_daily_mean_f"), F.max("daily_mean").alias("max_daily_mean_f"))
    return w.select("city_name", "week_start", "days", F.col("n").cast("long").alias("readings"),
                    (F.col("s").cast("double") / F.col("n")).alias("avg_temp_fahrenheit"),
                    "min_daily_mean_f", "max_daily_mean_f")


def monthly_degree_days(daily: DataFrame, base: float = 65.0) -> DataFrame:
    """Per city name and month, how far daily means (F) lie below ``base`` (heating) and above it (cooling) in sum.
    Only days with a mean count."""
    below = F.lit(base) - _mean("sum_temp", "n_temp")
    return daily.filter(F.col("n_temp") > 0).groupBy("city_name", month_start("day").alias("month")).agg(
        F.count("*").alias("days"), F.sum(F.greatest(below, F.lit(0.0))).alias("heating_degree_days"),
        F.sum(F.greatest(-below, F.lit(0.0))).alias("cooling_degree_days"))


def build_marts(daily: DataFrame) -> dict[str, DataFrame]:
    """All six marts from one shared daily aggregate, keyed by model name."""
    return {
        "temp_trends_by_city": temp_trends_by_city(daily),
        "humidity_vs_temp": humidity_vs_temp(daily),
        "wind_speed_analysis": wind_speed_analysis(daily),
        "cloud_coverage_over_time": cloud_coverage_over_time(daily),
        "correlation": correlation_means(daily),
        "extreme_weather_events": extreme_weather_events(daily),
    }


def combined_from_daily(daily: DataFrame) -> DataFrame:
    """One wide row per ``(city_name, day)`` with the measures of all six marts, straight from the
    shared aggregate, without joins."""
    return daily.select(
        "city_name", "day",
        _mean("sum_temp", "n_temp").alias("avg_temp_fahrenheit"),
        _mean("sum_temp_pair", "n_pair").alias("paired_avg_temp_fahrenheit"),
        _mean("sum_humidity_pair", "n_pair").alias("avg_humidity"),
        _mean("sum_wind", "n_wind").alias("avg_wind_speed"),
        _mean("sum_cloud", "n_cloud").alias("avg_cloud_coverage"),
        _mean("sum_pressure", "n_pressure").alias("avg_pressure"),
        _label().alias("weather_alert"),
    )


# Reference SQL (DuckDB) for the enriched history and the marts, used by the tests.  A mean is
# the exact decimal sum over the count, as in the Spark code.
ENRICHED_HISTORY_SQL = """
SELECT o.city_id, c.name AS city_name, c.latitude AS city_latitude, c.longitude AS city_longitude,
       o.date_time,
       CASE WHEN isnan(o.temp) THEN NULL ELSE (o.temp - 273.15) * 9 / 5 + 32 END AS temp_fahrenheit,
       CASE WHEN isnan(o.feels_like) THEN NULL ELSE (o.feels_like - 273.15) * 9 / 5 + 32 END
           AS feels_like_fahrenheit,
       o.pressure, o.humidity, o.wind_speed, o.cloud_coverage, o.weather_main, o.weather_det
FROM weather_obs o JOIN city_dim c ON o.city_id = c.city_id
"""


def exact_mean_sql(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(18,6))) AS DOUBLE) / COUNT({expr})"


_DAY = "CAST(CAST(date_time AS DATE) AS TIMESTAMP)"

TEMP_TRENDS_BY_CITY_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL})
SELECT city_name, {_DAY} AS day, {exact_mean_sql('temp_fahrenheit')} AS avg_temp_fahrenheit
FROM e GROUP BY 1, 2 ORDER BY 1, 2
"""

HUMIDITY_VS_TEMP_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL})
SELECT city_name, {_DAY} AS day, {exact_mean_sql('temp_fahrenheit')} AS avg_temp_fahrenheit,
       {exact_mean_sql('humidity')} AS avg_humidity
FROM e WHERE temp_fahrenheit IS NOT NULL AND humidity IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

WIND_SPEED_ANALYSIS_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL})
SELECT city_name, {_DAY} AS day, {exact_mean_sql('wind_speed')} AS avg_wind_speed
FROM e WHERE wind_speed IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

CLOUD_COVERAGE_OVER_TIME_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL})
SELECT city_name, {_DAY} AS day, {exact_mean_sql('cloud_coverage')} AS avg_cloud_coverage
FROM e GROUP BY 1, 2 ORDER BY 2
"""

CORRELATION_MEANS_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL})
SELECT city_name, {_DAY} AS day, {exact_mean_sql('temp_fahrenheit')} AS avg_temp,
       {exact_mean_sql('humidity')} AS avg_humidity, {exact_mean_sql('pressure')} AS avg_pressure,
       {exact_mean_sql('wind_speed')} AS avg_wind_speed
FROM e GROUP BY 1, 2
"""

DAILY_MEANS_LABELLED_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL}),
d AS (SELECT city_name, {_DAY} AS day, {exact_mean_sql('temp_fahrenheit')} AS avg_temp_fahrenheit,
             {exact_mean_sql('wind_speed')} AS avg_wind_speed
      FROM e GROUP BY 1, 2)
SELECT city_name, day, avg_temp_fahrenheit, avg_wind_speed,
       CASE WHEN avg_temp_fahrenheit > 85 THEN 'Hot Day'
            WHEN avg_temp_fahrenheit < 59 THEN 'Cold Day'
            WHEN avg_wind_speed > 4 THEN 'Breezy Day'
            ELSE 'Normal' END AS weather_alert
FROM d
"""

EXTREME_WEATHER_EVENTS_SQL = DAILY_MEANS_LABELLED_SQL + " ORDER BY 1, 2"

HOURLY_ALERT_LABELS_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL})
SELECT city_id, city_name, date_time, temp_fahrenheit, wind_speed,
       CASE WHEN temp_fahrenheit > 85 THEN 'Hot Day'
            WHEN temp_fahrenheit < 59 THEN 'Cold Day'
            WHEN wind_speed > 4 THEN 'Breezy Day'
            ELSE 'Normal' END AS hourly_alert
FROM e
"""

COMBINED_DAILY_MARTS_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL}),
p AS (SELECT * FROM e WHERE temp_fahrenheit IS NOT NULL AND humidity IS NOT NULL),
a AS (SELECT city_name, {_DAY} AS day, {exact_mean_sql('temp_fahrenheit')} AS avg_temp_fahrenheit,
             {exact_mean_sql('wind_speed')} AS avg_wind_speed,
             {exact_mean_sql('cloud_coverage')} AS avg_cloud_coverage,
             {exact_mean_sql('pressure')} AS avg_pressure
      FROM e GROUP BY 1, 2),
b AS (SELECT city_name, {_DAY} AS day, {exact_mean_sql('temp_fahrenheit')} AS paired_avg_temp_fahrenheit,
             {exact_mean_sql('humidity')} AS avg_humidity
      FROM p GROUP BY 1, 2)
SELECT a.city_name, a.day, a.avg_temp_fahrenheit, b.paired_avg_temp_fahrenheit, b.avg_humidity,
       a.avg_wind_speed, a.avg_cloud_coverage, a.avg_pressure,
       CASE WHEN a.avg_temp_fahrenheit > 85 THEN 'Hot Day'
            WHEN a.avg_temp_fahrenheit < 59 THEN 'Cold Day'
            WHEN a.avg_wind_speed > 4 THEN 'Breezy Day'
            ELSE 'Normal' END AS weather_alert
FROM a LEFT JOIN b ON a.city_name = b.city_name AND a.day = b.day
"""

_MART_SQL = {
    "temp_trends_by_city": TEMP_TRENDS_BY_CITY_SQL,
    "humidity_vs_temp": HUMIDITY_VS_TEMP_SQL,
    "wind_speed_analysis": WIND_SPEED_ANALYSIS_SQL,
    "cloud_coverage_over_time": CLOUD_COVERAGE_OVER_TIME_SQL,
    "correlation": CORRELATION_MEANS_SQL,
    "extreme_weather_events": EXTREME_WEATHER_EVENTS_SQL,
}

#: The 22 not-null checks: per declared mart column, how many mart rows hold NULL there.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS failures, "
    f"COUNT(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM ({_MART_SQL[model]}) m"
    for model, cols in (
        ("extreme_weather_events", ("city_name", "day", "avg_temp_fahrenheit", "avg_wind_speed")),
        ("temp_trends_by_city", ("city_name", "day", "avg_temp_fahrenheit")),
        ("humidity_vs_temp", ("avg_temp_fahrenheit", "avg_humidity", "city_name", "day")),
        ("wind_speed_analysis", ("avg_wind_speed", "city_name", "day")),
        ("cloud_coverage_over_time", ("city_name", "day", "avg_cloud_coverage")),
        ("correlation", ("city_name", "avg_temp", "avg_humidity", "avg_pressure", "avg_wind_speed")),
    )
    for col in cols
)

VALID_TEMP_VIOLATIONS_SQL = f"""
SELECT city_name, day, avg_temp_fahrenheit FROM ({DAILY_MEANS_LABELLED_SQL}) m
WHERE avg_temp_fahrenheit IS NULL OR avg_temp_fahrenheit < -100 OR avg_temp_fahrenheit > 150
"""

ALERT_CONSISTENCY_VIOLATIONS_SQL = f"""
SELECT city_name, day, weather_alert, avg_temp_fahrenheit, avg_wind_speed FROM ({DAILY_MEANS_LABELLED_SQL}) m
WHERE (weather_alert = 'Extreme Heat' AND avg_temp_fahrenheit <= 100)
   OR (weather_alert = 'Extreme Cold' AND avg_temp_fahrenheit >= 32)
   OR (weather_alert = 'High Winds' AND avg_wind_speed <= 20)
"""

DAILY_FEELS_LIKE_GAP_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL}),
p AS (SELECT * FROM e WHERE temp_fahrenheit IS NOT NULL AND feels_like_fahrenheit IS NOT NULL)
SELECT city_name, {_DAY} AS day, COUNT(*) AS paired_readings,
       {exact_mean_sql('temp_fahrenheit')} AS avg_temp_fahrenheit,
       {exact_mean_sql('feels_like_fahrenheit')} AS avg_feels_like_fahrenheit,
       CAST(SUM(CAST(feels_like_fahrenheit AS DECIMAL(18,6))) - SUM(CAST(temp_fahrenheit AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(*) AS avg_feels_like_gap
FROM p GROUP BY 1, 2 ORDER BY 1, 2
"""

REALTIME_DAILY_MEANS_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL.replace("weather_obs", "realtime_obs")})
SELECT city_name, {_DAY} AS day, COUNT(*) AS readings, {exact_mean_sql('temp_fahrenheit')} AS avg_temp_fahrenheit,
       {exact_mean_sql('humidity')} AS avg_humidity, {exact_mean_sql('wind_speed')} AS avg_wind_speed
FROM e WHERE date_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

WEEKLY_TEMPERATURE_SUMMARY_SQL = f"""
WITH e AS ({ENRICHED_HISTORY_SQL}),
d AS (SELECT city_name, CAST(date_time AS DATE) AS d, COUNT(temp_fahrenheit) AS n,
             SUM(CAST(temp_fahrenheit AS DECIMAL(18,6))) AS s
      FROM e GROUP BY 1, 2 HAVING COUNT(temp_fahrenheit) > 0)
SELECT city_name, CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(COUNT(*) AS INT) AS days,
       CAST(SUM(n) AS BIGINT) AS readings, CAST(SUM(s) AS DOUBLE) / SUM(n) AS avg_temp_fahrenheit,
       MIN(CAST(s AS DOUBLE) / n) AS min_daily_mean_f, MAX(CAST(s AS DOUBLE) / n) AS max_daily_mean_f
FROM d GROUP BY 1, 2
"""


MONTHLY_DEGREE_DAYS_SQL = f"""
SELECT city_name, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS days,
       SUM(greatest(65 - avg_temp_fahrenheit, 0)) AS heating_degree_days,
       SUM(greatest(avg_temp_fahrenheit - 65, 0)) AS cooling_degree_days
FROM ({TEMP_TRENDS_BY_CITY_SQL}) WHERE avg_temp_fahrenheit IS NOT NULL GROUP BY 1, 2
"""


def daily_pressure_change(correlation: DataFrame) -> DataFrame:
    """Each day's mean pressure and its change from the city's previous day that has one."""
    before = Window.partitionBy("city_name").orderBy("day")
    rows = correlation.filter(F.col("avg_pressure").isNotNull())
    return (rows.withColumn("previous_day", F.lag("day").over(before))
            .withColumn("pressure_change", F.col("avg_pressure") - F.lag("avg_pressure").over(before))
            .select("city_name", "day", "avg_pressure", "previous_day", "pressure_change"))
