"""Access to the warehouse's stored tables.

A warehouse is a folder holding one Parquet dataset per table (``<root>/<name>.parquet``).
Tables are read with their declared schema, so columns are pruned and filters pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table in full (its declared schema when it has one)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Warehouse:
    """The tables of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def cities(self) -> DataFrame:
        return self.table("city_dim")

    @property
    def observations(self) -> DataFrame:
        return self.table("weather_obs")

    @property
    def realtime(self) -> DataFrame:
        return self.table("realtime_obs")

    @property
    def history_payloads(self) -> DataFrame:
        return self.table("history_payloads")

    @property
    def current_payloads(self) -> DataFrame:
        return self.table("current_payloads")

    @property
    def city_file(self) -> DataFrame:
        return self.table("city_file")

    @property
    def trend_history(self) -> DataFrame:
        return self.table("trend_history")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (source lists use mixed-case headers)."""
    return df.toDF(*[c.lower() for c in df.columns])
