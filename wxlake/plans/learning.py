"""Learning jobs: city climate clusters and the next-day temperature forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wxlake.operators import learning as ML
from wxlake.session import checkpoint_root, new_run_dir
from wxlake.sources.tables import Warehouse

#: Last day the forecaster may train on, and the forecast period.
FORECAST_CUTOFF = dt.date(2025, 6, 30)
FORECAST_FIRST = dt.date(2025, 7, 1)
FORECAST_LAST = dt.date(2025, 8, 31)


def city_climate_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    wh = Warehouse(spark, root)
    return ML.city_climate_clusters(ML.city_climate_features(wh.observations, wh.cities))


def next_day_temp_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    run = new_run_dir(spark, "next_day_temp_forecast")
    return ML.next_day_forecast(wh.observations, wh.cities, FORECAST_CUTOFF, FORECAST_FIRST, FORECAST_LAST,
                                f"{run}/model")
