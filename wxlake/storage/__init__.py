"""Writers for the warehouse's tables on plain Parquet.

* :func:`append` adds a batch in one Spark job, partitioned by day: a failed task aborts the
  job and leaves the table unchanged.
* :class:`VersionedTable` replaces a table whole: each version is written to a new folder and
  becomes visible only once Spark has committed it (``_SUCCESS``), so a table is never
  overwritten while it is being read, and a reader never sees a half-written version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.session import list_dir, path_exists

DAY_PARTITION = "obs_date"


def with_day_partition(df: DataFrame, ts_col: str = "date_time") -> DataFrame:
    return df.withColumn(DAY_PARTITION, F.col(ts_col).cast("date"))


def clustered_by_day(df: DataFrame, partition_by: str, within: list[str] | None = None) -> DataFrame:
    """Range-partition rows on the day (then ``within``) before a partitioned write: each
    task covers a contiguous run of days, so it writes few files, and a large day is still
    split over several tasks instead of landing in one."""
    keys = [partition_by] + list(within or [])
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def append(df: DataFrame, target: str, partition_by: str | None = DAY_PARTITION,
           sort_within: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``target`` in one job (all or nothing)."""
    if partition_by:
        df = clustered_by_day(df, partition_by, sort_within)
    elif sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


def store_by_day(rows: DataFrame, path: str, within: list[str]) -> None:
    """Write rows in one folder per ``day``, replacing the days they hold and leaving the others alone."""
    (clustered_by_day(with_day_partition(rows, "day"), DAY_PARTITION, within)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_PARTITION).parquet(path))


def read_appended(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """Read a table written by :func:`append` (the partition column dropped).  With a schema,
    a table whose appends were all empty reads as empty."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(DAY_PARTITION, T.DateType())]))
    df = reader.parquet(target)
    return df.drop(DAY_PARTITION) if DAY_PARTITION in df.columns else df


class VersionedTable:
    """A table replaced whole on each write; versions are folders ``v000001``, ``v000002``, ...

    Assumes a single writer per table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.path):
            if name.startswith("v") and name[1:].isdigit() and \
                    path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
        return sorted(out)

    def latest_path(self) -> str | None:
        vs = self.versions()
        return f"{self.path}/v{vs[-1]:06d}" if vs else None

    def exists(self) -> bool:
        return self.latest_path() is not None

    def read(self, schema=None) -> DataFrame:
        latest = self.latest_path()
        if latest is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(latest)
        return df.drop(DAY_PARTITION) if DAY_PARTITION in df.columns else df

    def write(self, df: DataFrame, partition_by: str | None = None, cluster: bool = True) -> str:
        """Write ``df`` as the next version and return its folder.  ``df`` may read the current
        version: the new one goes to a different folder.  ``cluster=False`` keeps the caller's
        own clustering (already range-partitioned on the partition column)."""
        vs = self.versions()
        existing = [n for n in list_dir(self.spark, self.path) if n.startswith("v") and n[1:].isdigit()]
        nxt = max([int(n[1:]) for n in existing] + vs + [0]) + 1
        target = f"{self.path}/v{nxt:06d}"
        if partition_by and cluster:
            df = clustered_by_day(df, partition_by, [c for c in ("city_id", "date_time") if c in df.columns])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(target)
        return target


def append_observations(df: DataFrame, target: str) -> None:
    """Append observation rows to a fact table by day; a row without a reading time fails the
    whole append (nothing is written)."""
    checked = df.withColumn("date_time", F.when(F.col("date_time").isNotNull(), F.col("date_time"))
                            .otherwise(F.raise_error(F.lit("observation without date_time")).cast("timestamp_ntz")))
    append(with_day_partition(checked), target, sort_within=["city_id", "date_time"])
