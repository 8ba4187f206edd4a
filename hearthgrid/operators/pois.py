"""Points of interest: the two POI tables, their categories, checks and ids.

Existing amenities ('current') and planned amenities ('planned') number their
poi_ids separately, so a POI is identified by (poi_table, poi_id). Rows
repeating a poi_id within a table are identical copies. The category table
is small and fixed, so it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthgrid.functions.geo import valid_geom

POI_REJECTION_RULES = ["null_type", "unknown_type", "bad_position"]


def both_poi_tables(amenities: DataFrame, planned: DataFrame) -> DataFrame:
    """Both tables as one, de-duplicated within each table.

    Columns: poi_table, poi_id, poi_type_id, geom, planned_year (NULL for current).
    """
    cur = amenities.select(
        F.lit("current").alias("poi_table"),
        "poi_id",
        "poi_type_id",
        "geom",
        F.lit(None).cast(T.IntegerType()).alias("planned_year"),
    )
    plan = planned.select(F.lit("planned").alias("poi_table"), "poi_id", "poi_type_id", "geom", "planned_year")
    return cur.unionByName(plan).distinct()


def typed_pois(pois: DataFrame, poi_kinds: DataFrame) -> DataFrame:
    """POIs whose type exists, with the type's name (a NULL name stays NULL)."""
    kinds = F.broadcast(poi_kinds.select("poi_type_id", "name"))
    return pois.join(kinds, "poi_type_id", "inner").select("poi_table", "poi_id", "poi_type_id", "name", "geom")


def poi_rejections(pois: DataFrame, poi_kinds: DataFrame) -> DataFrame:
    """POIs that cannot be used, each with the first rule it breaks."""
    kinds = F.broadcast(poi_kinds.select("poi_type_id").distinct().withColumn("_known", F.lit(True)))
    reason = (
        F.when(F.col("poi_type_id").isNull(), "null_type")
        .when(F.col("_known").isNull(), "unknown_type")
        .when(~valid_geom(), "bad_position")
    )
    return (
        pois.join(kinds, "poi_type_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("poi_table", "poi_id", "poi_type_id", "reason")
    )


def accepted_pois(pois: DataFrame, poi_kinds: DataFrame) -> DataFrame:
    """Usable POIs: a known type and a valid position, with category, lon and lat."""
    kinds = F.broadcast(poi_kinds.select("poi_type_id", F.col("name").alias("category")))
    return (
        pois.where(F.col("poi_type_id").isNotNull() & valid_geom())
        .join(kinds, "poi_type_id", "inner")
        .select(
            "poi_table",
            "poi_id",
            "poi_type_id",
            "category",
            F.col("geom.lon").alias("lon"),
            F.col("geom.lat").alias("lat"),
            "planned_year",
        )
    )


def poi_key_violations(amenities: DataFrame, planned: DataFrame) -> DataFrame:
    """poi_ids held by more than one row of their own table, or NULL."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy("poi_id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where((F.col("n_rows") > 1) | F.col("poi_id").isNull())
            .select(F.lit(name).alias("poi_table"), "poi_id", "n_rows")
        )

    return one(amenities, "current").unionByName(one(planned, "planned"))


def poi_kind_name_violations(poi_kinds: DataFrame) -> DataFrame:
    """Non-NULL category names carried by more than one type id."""
    return (
        poi_kinds.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_distinct("poi_type_id").alias("n_types"),
            F.sort_array(F.collect_set("poi_type_id")).alias("type_ids"),
        )
        .where(F.col("n_types") > 1)
    )


def poi_type_orphans(pois: DataFrame, poi_kinds: DataFrame) -> DataFrame:
    """POIs whose non-NULL type id is missing from the category table."""
    kinds = F.broadcast(poi_kinds.select("poi_type_id").distinct())
    return (
        pois.where(F.col("poi_type_id").isNotNull())
        .join(kinds, "poi_type_id", "left_anti")
        .select("poi_table", "poi_id", "poi_type_id")
        .distinct()
    )


def assign_poi_ids(pois: DataFrame) -> DataFrame:
    """A new consecutive id for every (poi_table, poi_id), current before planned.

    The keys are range-partitioned and sorted by (table, poi_id); each
    partition numbers its rows locally (``monotonically_increasing_id`` holds
    the partition index in its upper bits and the row's position in the lower
    33), the per-partition counts (one row per partition, a bounded table)
    give each partition its offset by a running sum, and the offsets are
    broadcast back. The sorted keys are checkpointed to the shared folder so
    a recomputation after a lost executor cannot renumber them.
    """
    keys = pois.select(
        F.when(F.col("poi_table") == "current", 0).otherwise(1).alias("_t"), "poi_table", "poi_id"
    ).distinct()
    ordered = (
        keys.orderBy("_t", "poi_id")
        .select("poi_table", "poi_id", F.monotonically_increasing_id().alias("_mid"))
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg((F.max("_pos") + 1).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ordered.join(F.broadcast(offsets), "_part", "inner").select(
        "poi_table", "poi_id", (F.col("_off") + F.col("_pos") + 1).cast("long").alias("new_id")
    )
