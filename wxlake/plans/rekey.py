"""Moving the facts to the ids of a new city list.

Ids are positions in the list, so a new list gives most cities another id.  Facts follow their city:
an old and a new city are the same when their names are identical and their coordinates agree up to
rounding.  Facts whose city has no single counterpart are kept apart under their old id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.plans.loading import LOAD_CITY_DIMENSION_SQL
from wxlake.schemas import CITY_DIM, OBSERVATION_COLUMNS, OBSERVATIONS
from wxlake.session import new_run_dir
from wxlake.sources.city_list import city_dimension_from_lines, parse_city_lines
from wxlake.sources.tables import Warehouse
from wxlake.storage import VersionedTable, append, read_appended, with_day_partition

#: Largest difference, in degrees, between two roundings of one coordinate.
COORDINATE_TOLERANCE = 0.0001


def _spots(cities: DataFrame, side: str) -> DataFrame:
    """Cities of one name at one spot as one row: how many, and the smallest id."""
    return cities.groupBy("name", F.col("latitude").alias(f"{side}_lat"), F.col("longitude").alias(f"{side}_lon")).agg(
        F.count(F.lit(1)).alias(f"{side}_cities"), F.min("city_id").alias(f"{side}_id"))


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / F.lit(2 * COORDINATE_TOLERANCE))


def city_id_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every old ``city_id`` with its ``new_id``, or with the ``reason`` why it has none.

    Names meet only within neighbouring cells of twice the tolerance, so a name that very many cities
    share is never paired with itself throughout.  Differences are compared to the nano-degree, which
    keeps binary fractions from deciding at the limit.
    """
    around = F.array(*(F.lit(d) for d in (-1, 0, 1)))
    left = _spots(old, "old").withColumn("y", _cell(F.col("old_lat"))).withColumn("x", _cell(F.col("old_lon")))
    right = (_spots(new, "new").withColumn("dy", F.explode(around)).withColumn("dx", F.explode(around))
             .withColumn("y", _cell(F.col("new_lat")) + F.col("dy")).withColumn("x", _cell(F.col("new_lon")) + F.col("dx")))

    def near(a: str, b: str) -> Column:
        return F.round(F.abs(F.col(a) - F.col(b)), 9) <= COORDINATE_TOLERANCE

    links = left.join(right, ["name", "y", "x"]).filter(near("old_lat", "new_lat") & near("old_lon", "new_lon"))
    rivals = links.groupBy("new_id").agg(F.sum("old_cities").alias("rivals"))
    matches = (links.join(rivals, "new_id").groupBy("name", "old_lat", "old_lon")
               .agg(F.sum("new_cities").alias("matches"), F.max("rivals").alias("rivals"), F.min("new_id").alias("match_id")))
    found = (old.select("city_id", "name", F.col("latitude").alias("old_lat"), F.col("longitude").alias("old_lon"))
             .join(matches, ["name", "old_lat", "old_lon"], "left"))
    single = (F.col("matches") == 1) & (F.col("rivals") == 1)
    return found.select("city_id", F.when(single, F.col("match_id")).alias("new_id"),
                        F.when(F.col("matches").isNull(), "city_dropped").when(~single, "city_ambiguous").alias("reason"))


def rekey_facts(spark: SparkSession, facts: DataFrame, old: DataFrame, new: DataFrame, target: str, work: str) -> DataFrame:
    """Write the rekeyed facts, the quarantined ones and the new dimension under ``work``, then put all in
    place together: ``target`` names the folder of the tables in force and changes only once all are written.

    The id changes are stored first.  Their size is then known, so Spark itself chooses between sending
    them to every task and a shuffle join.
    """
    city_id_changes(old, new).write.parquet(f"{work}/city_id_changes")
    changes = spark.read.parquet(f"{work}/city_id_changes")
    moved = facts.join(changes, "city_id", "left")
    rekeyed = moved.filter("new_id IS NOT NULL").withColumn("city_id", F.col("new_id")).select(*OBSERVATION_COLUMNS)
    append(with_day_partition(rekeyed), f"{work}/weather_obs", sort_within=["city_id", "date_time"])
    (moved.filter("new_id IS NULL").select(*OBSERVATION_COLUMNS, F.coalesce("reason", F.lit("unknown_city")).alias("reason"))
     .write.parquet(f"{work}/quarantined_obs"))
    new.write.parquet(f"{work}/city_dim")
    VersionedTable(spark, target).write(spark.createDataFrame([(work,)], "tables string"))
    return tables_in_force(spark, target)[0]


def tables_in_force(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The facts and the city dimension that belong together, as last put in place under ``target``."""
    folder = VersionedTable(spark, target).read().first()["tables"]
    return (read_appended(spark, f"{folder}/weather_obs", OBSERVATIONS),
            spark.read.schema(CITY_DIM).parquet(f"{folder}/city_dim"))


def rekey_facts_job(spark: SparkSession, root: str) -> DataFrame:
    wh, run = Warehouse(spark, root), new_run_dir(spark, "rekey_facts")
    new = city_dimension_from_lines(parse_city_lines(wh.city_file))
    return rekey_facts(spark, wh.observations, wh.cities, new, f"{run}/in_force", f"{run}/tables")


REKEYED_FACTS_SQL = f"""
WITH n AS ({LOAD_CITY_DIMENSION_SQL}),
l AS (SELECT o.city_id, n.city_id AS new_id, COUNT(*) OVER (PARTITION BY o.city_id) AS matches, COUNT(*) OVER (PARTITION BY n.city_id) AS rivals
      FROM city_dim o JOIN n ON o.name = n.name AND round(abs(o.latitude - n.latitude), 9) <= 0.0001
                            AND round(abs(o.longitude - n.longitude), 9) <= 0.0001)
SELECT l.new_id AS city_id, w.* EXCLUDE (city_id) FROM weather_obs w JOIN l ON w.city_id = l.city_id WHERE matches = 1 AND rivals = 1
"""
