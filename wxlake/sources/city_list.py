"""The raw city list: parsing, validation and position-based ids.

Ids are positions in the list (1..N over valid lines in file order), so the list must only
ever be appended to; inserting a line re-points every later id.  Numbering is done per
fixed-size block of line numbers: block sizes are counted, turned into offsets over the few
block rows, and each line's id is its block offset plus its rank inside the block, so no task
ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Lines per numbering block.
ID_BLOCK_LINES = 1_000_000

_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_city_lines(city_file: DataFrame, header_lines: int = 1) -> DataFrame:
    """Split each line of ``(line_no, line)`` into fields and give a rejection reason (NULL
    for a valid line).  Empty lines are dropped silently; one trailing CR is removed."""
    line = F.col("line")
    stripped = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    df = (city_file.filter(F.col("line_no") > header_lines)
          .withColumn("text", stripped)
          .filter(F.col("text") != "")
          .withColumn("fields", F.split(F.col("text"), ",", -1)))
    f0, f1, f2 = (F.get(F.col("fields"), i) for i in range(3))
    lat = F.when(f1.rlike(_DECIMAL), f1.cast("double"))
    lon = F.when(f2.rlike(_DECIMAL), f2.cast("double"))
    reason = (F.when(F.size("fields") != 3, F.lit("field_count"))
              .when(f0 == "", F.lit("empty_name"))
              .when(lat.isNull(), F.lit("bad_latitude"))
              .when(lon.isNull(), F.lit("bad_longitude"))
              .when((lat < -90) | (lat > 90), F.lit("latitude_out_of_range"))
              .when((lon < -180) | (lon > 180), F.lit("longitude_out_of_range")))
    return df.select("line_no", F.col("text").alias("line"), f0.alias("name"),
                     lat.alias("latitude"), lon.alias("longitude"), reason.alias("reason"))


def dense_ids_by(df: DataFrame, order_col: str, id_col: str = "city_id",
                 block: int = ID_BLOCK_LINES) -> DataFrame:
    """Add ``id_col`` = 1-based rank of ``order_col`` (unique values) without a global sort."""
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    sizes = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_block",
        (F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    in_block = Window.partitionBy("_block").orderBy(order_col)
    out = (blocked.join(offsets, "_block")
           .withColumn(id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(in_block)).cast("long")))
    return out.drop("_block", "_offset")


def city_dimension_from_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines numbered in file order: ``(city_id, name, latitude, longitude)``."""
    valid = parsed.filter(F.col("reason").isNull())
    return dense_ids_by(valid, "line_no").select("city_id", "name", "latitude", "longitude")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def scan_city_csv(spark, path: str) -> DataFrame:
    """Read one headed ``Name,Latitude,Longitude`` CSV file as ``(line_no, line)`` rows, so the
    same validation applies to files and to stored line tables.

    Line numbers follow file order: ``monotonically_increasing_id`` is increasing along the
    file but not dense (its upper bits are the input partition), so it is renumbered densely
    per input partition by :func:`dense_ids_by`.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"),
                                         F.monotonically_increasing_id().alias("_m"))
    numbered = dense_ids_by(lines, "_m", "line_no", block=1 << 33)
    return numbered.select("line_no", "line")
