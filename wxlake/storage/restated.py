"""Facts with some days replaced since they were stored.

The facts themselves stay as they are.  Replaced days are written to new folders, and a small table names the
folder in force for each such day.  A restatement takes effect when the next version of that table is
committed, so all its days change together or not at all, and other days are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.time import utc_date
from wxlake.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from wxlake.session import path_exists
from wxlake.storage import DAY_PARTITION, VersionedTable, append, with_day_partition

IN_FORCE = "day date, folder string"


class RestatedFacts:
    """``base`` (observations) with the replacements stored under ``path``.  Assumes a single writer."""

    def __init__(self, base: DataFrame, path: str):
        self.spark: SparkSession = base.sparkSession
        self.base, self.path = base, path
        self.index = VersionedTable(self.spark, f"{path}/in_force")

    def _folders(self) -> dict[dt.date, str]:
        """The folder in force per replaced day; their number is bounded by the calendar."""
        return {r["day"]: r["folder"] for r in self.index.read(IN_FORCE).collect()} if self.index.exists() else {}

    def read(self, days: list[dt.date] | None = None) -> DataFrame:
        """The facts in force, of all days or of ``days`` alone."""
        folders = self._folders()
        base = self.base.select(*OBSERVATION_COLUMNS)
        wanted = None if days is None else set(days)
        if wanted is not None:
            base = base.filter(utc_date("date_time").isin(sorted(wanted - folders.keys())))
        elif folders:
            base = base.filter(~F.coalesce(utc_date("date_time").isin(sorted(folders)), F.lit(False)))
        parts = [f"{folder}/{DAY_PARTITION}={day}" for day, folder in sorted(folders.items()) if wanted is None or day in wanted]
        parts = [p for p in parts if path_exists(self.spark, p)]  # a day may have lost all its rows
        return base.unionByName(self.spark.read.schema(OBSERVATIONS).parquet(*parts)) if parts else base

    def replace(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Put ``rows``, which may come from :meth:`read`, in place of all facts of ``days``."""
        folder = f"{self.path}/days/{uuid.uuid4().hex}"
        append(with_day_partition(rows.select(*OBSERVATION_COLUMNS)), folder, sort_within=["city_id", "date_time"])
        in_force = self._folders() | dict.fromkeys(days, folder)
        self.index.write(self.spark.createDataFrame(sorted(in_force.items()), IN_FORCE).coalesce(1))
