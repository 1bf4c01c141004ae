"""Learning jobs checked by their laws: cluster fixed point, and forecast accuracy against
the previous-day baseline on held-out days."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, duck_for
from wxlake.operators import learning as ML
from wxlake.plans import learning as LJ
from wxlake.sources.tables import Warehouse


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clusters_are_a_lloyd_fixed_point(spark, sf):
    root = data_root(sf)
    wh = Warehouse(spark, root)
    feats = {r.city_id: r for r in ML.city_climate_features(wh.observations, wh.cities).collect()}
    got = {r.city_id: r for r in LJ.city_climate_clusters_job(spark, root).collect()}
    assert set(got) == set(feats)
    expected_ids = {r[0] for r in duck_for(root).execute("""
        SELECT o.city_id FROM weather_obs o JOIN city_dim c ON o.city_id = c.city_id
        WHERE o.temp IS NOT NULL AND NOT isnan(o.temp) AND o.humidity IS NOT NULL AND o.wind_speed IS NOT NULL
          AND o.cloud_coverage IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 24""").fetchall()}
    assert set(got) == expected_ids
    clusters = {c for c in (r.cluster for r in got.values())}
    assert clusters == set(range(5))
    centroids = {}
    for j in range(5):
        members = [feats[c] for c, r in got.items() if r.cluster == j]
        centroids[j] = [sum(m[f"z{i}"] for m in members) / len(members) for i in range(4)]
    for cid, r in got.items():
        d = {j: math.dist([feats[cid][f"z{i}"] for i in range(4)], c) for j, c in centroids.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
        assert r.distance == pytest.approx(d[r.cluster], abs=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_previous_day(spark, sf):
    root = data_root(sf)
    rows = LJ.next_day_temp_forecast_job(spark, root)
    wh = Warehouse(spark, root)
    daily = ML.daily_means_by_city_id(wh.observations.join(wh.cities.select("city_id"), "city_id", "left_semi"))
    prev = daily.select("city_id", F.date_add("day", 1).alias("day"), F.col("daily_mean_f").alias("prev"))
    scored = rows.join(prev, ["city_id", "day"])
    assert scored.count() == rows.count() > 0
    mae = scored.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("prev") - F.col("actual")))).first()
    assert mae[0] <= mae[1]
    days = rows.agg(F.min("day"), F.max("day")).first()
    assert str(days[0]) >= "2025-07-01" and str(days[1]) <= "2025-08-31"


def test_forecast_without_days_to_validate_on_is_the_previous_day(spark):
    """Made-up means of a single city, all within the time kept for validation."""
    first = dt.date(2025, 3, 1)
    rows = [(1, first + dt.timedelta(days=i), 60.0 + (i * 7) % 5) for i in range(40)]
    frame = ML.forecast_frame(spark.createDataFrame(rows, "city_id long, day date, daily_mean_f double"))
    forecaster = ML.fit_next_day_forecast(frame, first + dt.timedelta(days=39))
    assert (forecaster.method, forecaster.model) == ("persistence", None)
