"""Heat waves across the region: hot grid cells that touch in space and time, joined into events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.alerts import HOT_ABOVE_F
from wxlake.operators.geo import min_label_components

#: A cell-day's number is its day, latitude and longitude side by side.  Numbers thus sort in that order, and
#: neighbours differ by fixed steps.  Longitudes leave most of their places unused, so no step wraps round.
_LAT, _DAY = 1 << 10, 1 << 18


def regional_heat_events(cell_days: DataFrame, hot_above: float = HOT_ABOVE_F) -> DataFrame:
    """One row per event among ``cell_days`` (``cell_lat, cell_lon, day, avg_temp_f``).

    Hot cell-days are linked when day, latitude and longitude each differ by at most 1; an event is
    a group connected through such links.  Its smallest number is that of the cell where it began.
    Cell-days without a mean are not hot.
    """
    number = (F.unix_date("day").cast("long") * _DAY + (F.col("cell_lat") + 90) * _LAT + F.col("cell_lon") + 180)
    hot = cell_days.filter(F.col("avg_temp_f") > hot_above).withColumn("node", number).checkpoint()
    steps = [d * _DAY + y * _LAT + x for d in (-1, 0, 1) for y in (-1, 0, 1) for x in (-1, 0, 1)]
    ahead = F.array(*(F.col("node") + F.lit(step) for step in steps if step > 0))
    links = hot.select(F.col("node").alias("a"), F.explode(ahead).alias("b")).join(hot.select(F.col("node").alias("b")), "b", "left_semi")
    events = hot.join(min_label_components(hot.select("node"), links), "node")
    cells = events.groupBy("label", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("days"), F.max("day").alias("last"), F.max("avg_temp_f").alias("peak"))
    start = F.col("label")
    return cells.groupBy("label").agg(F.max("last").alias("end_day"), F.sum("days").alias("cell_days"), F.count(F.lit(1)).alias("cells"),
                                      F.max("peak").alias("peak_temp_f")).select(
        F.date_from_unix_date(F.floor(start / _DAY).cast("int")).alias("start_day"),
        (F.floor(F.pmod(start, F.lit(_DAY)) / _LAT) - 90).cast("int").alias("start_cell_lat"),
        (F.pmod(start, F.lit(_LAT)) - 180).cast("int").alias("start_cell_lon"),
        "end_day", "cell_days", "cells", "peak_temp_f")
