"""Storage of type-2 histories: a run rewrites the open rows and adds the rows it closed.

Closed rows never change, and soon make up most of a history.  Each version of the table holds all
rows that are open after a run, and only those closed rows that the run closed.  The history is
the open rows of the latest version and the closed rows of every version, so keep all versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.session import path_exists
from wxlake.storage import VersionedTable

STATE = "state"


class HistoryTable(VersionedTable):
    """A history with the columns ``schema``, among them ``valid_to``, which is NULL in open rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        super().__init__(spark, path)
        self.schema = schema

    def _rows(self, state: str, versions: list[int]) -> DataFrame:
        folders = [f"{self.path}/v{n:06d}/{STATE}={state}" for n in versions]
        folders = [f for f in folders if path_exists(self.spark, f)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def open_rows(self) -> DataFrame:
        return self._rows("open", self.versions()[-1:])

    def closed_rows(self) -> DataFrame:
        return self._rows("closed", self.versions())

    def read(self) -> DataFrame:
        return self.closed_rows().unionByName(self.open_rows())

    def write(self, rows: DataFrame) -> str:
        """Commit a run: ``rows`` are all rows open after it and those that it closed."""
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        return super().write(rows.withColumn(STATE, state), partition_by=STATE, cluster=False)
