"""Learning over daily and per-city aggregates with Spark ML.

* :func:`city_climate_clusters` groups cities into climate types with k-means on
  standardised per-city means, then runs Lloyd steps until assignments are stable, so every
  city's own cluster centroid (the mean of its members) is its nearest centroid.
* :func:`fit_next_day_forecast` learns each city's next-day mean temperature from earlier
  daily means and the calendar, using only days up to a training cut-off.

Centroids (``k`` rows) are the only values brought to the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions import kelvin_to_fahrenheit
from wxlake.operators.analytics import daily_means_by_city_id

CLIMATE_FEATURES = ("temp_f", "humidity", "wind_speed", "cloud_coverage")


def city_climate_features(observations: DataFrame, cities: DataFrame, min_rows: int = 24) -> DataFrame:
    """Per dimension city with at least ``min_rows`` complete readings: ``n_rows`` and the
    standardised means ``z0..z3`` of temperature (F), humidity, wind and cloud cover."""
    df = observations.withColumn("temp_f", kelvin_to_fahrenheit("temp"))
    complete = df.filter(F.col("temp_f").isNotNull() & F.col("humidity").isNotNull()
                         & F.col("wind_speed").isNotNull() & F.col("cloud_coverage").isNotNull())
    per_city = complete.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(CLIMATE_FEATURES)])
    per_city = (per_city.filter(F.col("n_rows") >= min_rows)
                .join(cities.select("city_id"), "city_id", "left_semi").checkpoint())
    stats = per_city.agg(*[F.avg(f"m{i}").alias(f"mu{i}") for i in range(4)],
                         *[F.stddev_pop(f"m{i}").alias(f"sd{i}") for i in range(4)]).first()
    cols = []
    for i in range(4):
        sd = stats[f"sd{i}"] or 0.0
        z = (F.col(f"m{i}") - F.lit(stats[f"mu{i}"])) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(z.alias(f"z{i}"))
    return per_city.select("city_id", "n_rows", *cols)


def _sq_dist(center: list[float]) -> Column:
    return sum((F.col(f"z{i}") - F.lit(c)) ** 2 for i, c in enumerate(center))


def _nearest(centers: list[list[float]]) -> Column:
    dists = [_sq_dist(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for j, d in reversed(list(enumerate(dists))):
        expr = F.when(d == best, F.lit(j)) if expr is None else F.when(d == best, F.lit(j)).otherwise(expr)
    return expr


def city_climate_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """``(city_id, n_rows, cluster, distance)``: k-means clusters with the Lloyd fixed point
    (assignment to the nearest member-mean centroid) reached exactly.

    After Spark ML's k-means, Lloyd steps run until no city changes cluster.  Centroids are averaged as
    decimals, so they do not depend on the order of rows.  Every change
    lowers the within-cluster sum of squares and ties go to the lower cluster index, so the
    steps cannot cycle and end at a fixed point.
    """
    features = features.checkpoint()
    n = features.count()
    if n < k:
        raise ValueError(f"need at least {k} cities to form {k} clusters, got {n}")
    vec = VectorAssembler(inputCols=[f"z{i}" for i in range(4)], outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = features.withColumn("cluster", _nearest(centers)).checkpoint()
    while True:
        rows = assigned.groupBy("cluster").agg(*[F.avg(F.col(f"z{i}").cast("decimal(28,14)")).alias(f"c{i}") for i in range(4)]).collect()
        by_id = {r["cluster"]: [float(r[f"c{i}"]) for i in range(4)] for r in rows}
        missing = [j for j in range(k) if j not in by_id]
        if missing:
            # Emptied clusters restart at the cities farthest from their own centroids.
            far = assigned.withColumn("_d", _sq_dist_by(by_id)).orderBy(F.desc("_d"), "city_id").limit(len(missing)).collect()
            by_id.update({j: [row[f"z{i}"] for i in range(4)] for j, row in zip(missing, far)})
        centers = [by_id[j] for j in range(k)]
        nxt = assigned.withColumn("_new", _nearest(centers))
        changed = nxt.filter(F.col("_new") != F.col("cluster")).limit(1).count()
        assigned = nxt.withColumn("cluster", F.col("_new")).drop("_new").checkpoint()
        if changed == 0:
            break
    dist = F.sqrt(F.greatest(F.lit(0.0), F.element_at(F.array(*[_sq_dist(c) for c in centers]), F.col("cluster") + 1)))
    return assigned.select("city_id", F.col("n_rows").cast("long").alias("n_rows"),
                           F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


def _sq_dist_by(by_id: dict[int, list[float]]) -> Column:
    expr = F.lit(0.0)
    for j, c in by_id.items():
        expr = F.when(F.col("cluster") == j, _sq_dist(c)).otherwise(expr)
    return expr


# ---- next-day forecast -----------------------------------------------------------------

#: The model predicts the change from the previous day's mean from how far that day lies from
#: the means of the previous 3 and 7 calendar days (mean reversion).  Without an intercept
#: nothing pulls forecasts toward the training season's level, so the model carries over to
#: months the training period does not contain.
FORECAST_FEATURES = ["gap3", "gap7"]


#: Fewest rows that a regression is fitted to, and the iterations within which it must converge.
LEAST_ROWS, MOST_ITERATIONS = 20, 200


def forecast_frame(daily: DataFrame) -> DataFrame:
    """Daily means with features built only from earlier days: the previous day's mean
    (``lag1``), the means of the previous 3 and 7 calendar days, their gaps to ``lag1``, and
    the target ``change`` = the day's mean minus ``lag1``."""
    d = daily.withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("city_id").orderBy("dn")
    return (d.withColumn("lag1", F.avg("daily_mean_f").over(w.rangeBetween(-1, -1)))
            .withColumn("mean3", F.avg("daily_mean_f").over(w.rangeBetween(-3, -1)))
            .withColumn("mean7", F.avg("daily_mean_f").over(w.rangeBetween(-7, -1)))
            .withColumn("gap3", F.col("mean3") - F.col("lag1"))
            .withColumn("gap7", F.col("mean7") - F.col("lag1"))
            .withColumn("change", F.col("daily_mean_f") - F.col("lag1")))


@dataclass
class NextDayForecast:
    """A trained next-day forecaster and the last day its training data may include."""

    model: PipelineModel | None
    cutoff: dt.date
    method: str  # "regression" or "persistence"

    def predict(self, frame: DataFrame) -> DataFrame:
        if self.method == "persistence":
            return frame.withColumn("predicted", F.col("lag1"))
        out = self.model.transform(frame)
        return out.withColumn("predicted", F.col("lag1") + F.col("prediction")).drop("features", "prediction")

    def save(self, path: str, spark) -> None:
        if self.model is not None:
            self.model.write().overwrite().save(f"{path}/model")
        meta = {"cutoff": self.cutoff.isoformat(), "method": self.method, "features": FORECAST_FEATURES}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @staticmethod
    def load(path: str, spark) -> "NextDayForecast":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        model = PipelineModel.load(f"{path}/model") if meta["method"] == "regression" else None
        return NextDayForecast(model, dt.date.fromisoformat(meta["cutoff"]), meta["method"])


def _mae(df: DataFrame, pred: str) -> float:
    v = df.agg(F.avg(F.abs(F.col(pred) - F.col("daily_mean_f")))).first()[0]
    return float("inf") if v is None else float(v)


def fit_next_day_forecast(frame: DataFrame, cutoff: dt.date, validation_days: int = 61) -> NextDayForecast:
    """Train on rows up to ``cutoff`` only.  The regression is kept only when, fitted on the days
    before a validation window at the end of the training period, it beats persistence on
    that window; it is then refitted on all training days.  With too few rows to tell, or a fit that
    does not converge, the forecast is persistence."""
    train = frame.filter((F.col("day") <= F.lit(cutoff)) & F.col("lag1").isNotNull()).cache()
    split = cutoff - dt.timedelta(days=validation_days)

    def fit(df: DataFrame) -> PipelineModel | None:
        assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
        lr = LinearRegression(featuresCol="features", labelCol="change", loss="huber", maxIter=MOST_ITERATIONS, regParam=0.0,
                              fitIntercept=False)
        fitted = Pipeline(stages=[assembler, lr]).fit(df)
        return fitted if fitted.stages[-1].summary.totalIterations < MOST_ITERATIONS else None

    early, late = train.filter(F.col("day") <= F.lit(split)), train.filter(F.col("day") > F.lit(split))
    model = None
    if early.limit(LEAST_ROWS).count() == LEAST_ROWS and not late.isEmpty() and (trial := fit(early)) is not None:
        tried = trial.transform(late).withColumn("trial", F.col("lag1") + F.col("prediction"))
        if _mae(tried, "trial") <= _mae(late, "lag1"):
            model = fit(train)
    method = "persistence" if model is None else "regression"
    return NextDayForecast(model, cutoff, method)


def next_day_forecast(observations: DataFrame, cities: DataFrame, cutoff: dt.date, first: dt.date, last: dt.date,
                      model_path: str | None = None) -> DataFrame:
    """Predict each city's daily mean for days in ``[first, last]`` whose previous day has a
    mean: ``(city_id, day, predicted, actual)``.  The fitted model is saved to ``model_path``."""
    daily = daily_means_by_city_id(observations).join(cities.select("city_id"), "city_id", "left_semi")
    frame = forecast_frame(daily).checkpoint()
    forecaster = fit_next_day_forecast(frame, cutoff)
    if model_path:
        forecaster.save(model_path, observations.sparkSession)
    target = frame.filter((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)) & F.col("lag1").isNotNull())
    return forecaster.predict(target).select("city_id", "day", F.col("predicted").cast("double").alias("predicted"),
                                             F.col("daily_mean_f").alias("actual"))
