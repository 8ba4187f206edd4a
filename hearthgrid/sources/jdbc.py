"""Move the tables between a relational database and the lake over JDBC.

Point geometry is split into lon and lat in the database query, so Spark
reads plain doubles; reads are partitioned on the integer key so many tasks
pull disjoint ranges. Nothing here runs without a reachable database and its
JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Queries that expose each table's point column as two doubles.
POINT_QUERIES = {
    "dwellings": "SELECT property_id, city_name, street, house_number, lat, lon, "
    "ST_X(geom) AS geom_lon, ST_Y(geom) AS geom_lat, location_accuracy, num_rooms, "
    "building_year, building_floors, property_type FROM properties",
    "amenities": "SELECT poi_id, poi_type_id, ST_X(geom) AS geom_lon, ST_Y(geom) AS geom_lat FROM poi_current",
    "planned_amenities": "SELECT poi_id, poi_type_id, ST_X(geom) AS geom_lon, ST_Y(geom) AS geom_lat, "
    "planned_year FROM poi_future",
}


def read_jdbc_table(
    spark: SparkSession,
    name: str,
    url: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read one table in ``partitions`` key ranges; point columns come back as ``geom``."""
    query = POINT_QUERIES.get(name, f"SELECT * FROM {name}")
    df = spark.read.jdbc(
        url,
        f"({query}) AS src",
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
    if "geom_lon" in df.columns:
        geom = F.when(
            F.col("geom_lon").isNotNull() | F.col("geom_lat").isNotNull(),
            F.struct(F.col("geom_lon").alias("lon"), F.col("geom_lat").alias("lat")),
        )
        df = df.withColumn("geom", geom).drop("geom_lon", "geom_lat")
    return df


def write_jdbc_table(df: DataFrame, table: str, url: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write a table, flattening a ``geom`` struct to ``geom_lon``/``geom_lat`` columns."""
    out = df
    if "geom" in df.columns:
        out = df.withColumn("geom_lon", F.col("geom.lon")).withColumn("geom_lat", F.col("geom.lat")).drop("geom")
    out.write.jdbc(url, table, mode=mode, properties=properties or {})
