"""The enriched views: facts joined to their city, temperatures in Fahrenheit.

Every mart reads the enriched history.  Facts whose ``city_id`` is not in the dimension (or is
NULL) are dropped by the inner join; repeated fact rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions import classify_alert, kelvin_to_fahrenheit

ENRICHED_COLUMNS = [
    "city_id", "city_name", "city_latitude", "city_longitude", "date_time", "temp_fahrenheit",
    "feels_like_fahrenheit", "pressure", "humidity", "wind_speed", "cloud_coverage",
    "weather_main", "weather_det",
]


def enrich_observations(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner-join observations to the dimension on ``city_id`` and convert kelvin to Fahrenheit.

    Works for both the history and the realtime table, batch or streaming.  Kelvin columns are
    dropped; the other columns pass through untouched.  Spark broadcasts a small dimension; beyond
    its size threshold the rows are shuffled, and the hot cities' partitions split at run time.
    """
    dim = cities.select("city_id", F.col("name").alias("city_name"), F.col("latitude").alias("city_latitude"),
                        F.col("longitude").alias("city_longitude"))
    joined = observations.join(dim, "city_id", "inner")
    return joined.select(
        F.col("city_id"), F.col("city_name"), F.col("city_latitude"), F.col("city_longitude"),
        F.col("date_time"),
        kelvin_to_fahrenheit("temp").alias("temp_fahrenheit"),
        kelvin_to_fahrenheit("feels_like").alias("feels_like_fahrenheit"),
        F.col("pressure"), F.col("humidity"), F.col("wind_speed"), F.col("cloud_coverage"),
        F.col("weather_main"), F.col("weather_det"),
    )


def enrich_history(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """The enriched history view over the hourly fact table."""
    return enrich_observations(observations, cities)


def enrich_realtime(realtime: DataFrame, cities: DataFrame) -> DataFrame:
    """The enriched realtime view: every poll, not only the latest; empty rows kept."""
    return enrich_observations(realtime, cities)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view (evaluated on read, no stored copy) and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def hourly_alert_labels(enriched: DataFrame) -> DataFrame:
    """Each enriched reading labelled by its own temperature and wind."""
    return enriched.select(
        "city_id", "city_name", "date_time", "temp_fahrenheit", "wind_speed",
        classify_alert("temp_fahrenheit", "wind_speed").alias("hourly_alert"),
    )


def filter_complete_pairs(enriched: DataFrame) -> DataFrame:
    """Readings carrying both a temperature and a humidity."""
    return enriched.filter(F.col("temp_fahrenheit").isNotNull() & F.col("humidity").isNotNull())


def filter_wind_present(enriched: DataFrame) -> DataFrame:
    """Readings carrying a wind speed."""
    return enriched.filter(F.col("wind_speed").isNotNull())
