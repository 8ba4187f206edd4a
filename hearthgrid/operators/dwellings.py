"""Dwelling positions: reconciliation, faults, city centres and fallbacks.

A dwelling's position is stored twice (``geom`` and ``lat``/``lon``) and
nothing keeps the copies equal. Rows repeating a property_id are identical
copies, so de-duplicating a narrow projection with ``distinct`` keeps one row
per dwelling through a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.geo import normalized_city, own_position_columns, valid_geom, valid_position

# Largest coordinate difference, in degrees, at which two copies still agree.
CONFLICT_TOLERANCE_DEG = 1e-6


def distinct_dwellings(dwellings: DataFrame) -> DataFrame:
    """One row per property_id, all columns as delivered."""
    return dwellings.dropDuplicates(["property_id"])


def dwelling_key_violations(dwellings: DataFrame) -> DataFrame:
    """property_id values held by more than one row, plus NULL if any row lacks one."""
    counts = dwellings.groupBy("property_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | F.col("property_id").isNull())


def _with_own_position(df: DataFrame) -> DataFrame:
    cols = own_position_columns()
    return df.withColumn("own_lon", cols["own_lon"]).withColumn("own_lat", cols["own_lat"]).withColumn(
        "source", cols["source"]
    )


def dwelling_positions(dwellings: DataFrame) -> DataFrame:
    """One row per dwelling: reconciled lon/lat, which copy it came from, and a status.

    status is 'missing' (no copy at all), 'invalid' (no valid copy),
    'conflict' (both valid but more than 1e-6 degrees apart) or 'ok'.
    """
    d = _with_own_position(dwellings.select("property_id", "lat", "lon", "geom").distinct())
    g_ok = valid_geom()
    ll_ok = valid_position(F.col("lon"), F.col("lat"))
    differ = (F.abs(F.col("geom.lat") - F.col("lat")) > CONFLICT_TOLERANCE_DEG) | (
        F.abs(F.col("geom.lon") - F.col("lon")) > CONFLICT_TOLERANCE_DEG
    )
    status = (
        F.when(F.col("geom").isNull() & F.col("lat").isNull() & F.col("lon").isNull(), "missing")
        .when(~g_ok & ~ll_ok, "invalid")
        .when(g_ok & ll_ok & differ, "conflict")
        .otherwise("ok")
    )
    return d.select(
        "property_id",
        F.col("own_lon").alias("lon"),
        F.col("own_lat").alias("lat"),
        "source",
        status.alias("status"),
    )


def position_fault_summary(dwellings: DataFrame) -> DataFrame:
    """Dwellings per position status, and how many of them name a city."""
    with_city = dwellings.select("property_id", "city_name").distinct()
    return (
        dwelling_positions(dwellings)
        .join(with_city, "property_id", "left")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_dwellings"), F.count("city_name").alias("n_with_city"))
    )


def own_positions(dwellings: DataFrame) -> DataFrame:
    """Dwellings with a valid own position: property_id, lon, lat."""
    d = _with_own_position(dwellings.select("property_id", "lat", "lon", "geom").distinct())
    return d.where(F.col("own_lon").isNotNull()).select(
        "property_id", F.col("own_lon").alias("lon"), F.col("own_lat").alias("lat")
    )


def _located(dwellings: DataFrame) -> DataFrame:
    d = dwellings.select(
        "property_id", "lat", "lon", "geom", "location_accuracy", normalized_city().alias("city")
    ).distinct()
    return _with_own_position(d).withColumn(
        "_precise",
        F.col("own_lon").isNotNull()
        & (F.col("location_accuracy").isNull() | (F.col("location_accuracy") == 1)),
    )


def city_centroids(dwellings: DataFrame) -> DataFrame:
    """Mean position of each city's precisely located dwellings (method 1)."""
    return (
        _located(dwellings)
        .where(F.col("_precise") & F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.avg("own_lon").alias("lon"),
            F.avg("own_lat").alias("lat"),
            F.count(F.lit(1)).alias("n_dwellings"),
        )
    )


def resolve_locations(dwellings: DataFrame) -> DataFrame:
    """The position each dwelling is measured from and the method used.

    Method 1: own position with location_accuracy 1 or NULL. Method 2: own
    position with a coarser accuracy, or, without an own position, the centre
    of its city's method-1 dwellings. Only the dwellings lacking a position
    are joined to the city centres, so the large located majority is never
    shuffled by city (the largest city holds a third of all dwellings).
    """
    located = _located(dwellings)
    centres = (
        located.where(F.col("_precise") & F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.avg("own_lon").alias("c_lon"), F.avg("own_lat").alias("c_lat"))
    )
    own = located.where(F.col("own_lon").isNotNull()).select(
        "property_id",
        F.col("own_lon").alias("lon"),
        F.col("own_lat").alias("lat"),
        F.when(F.col("_precise"), F.lit(1)).otherwise(F.lit(2)).cast("smallint").alias("distance_method"),
    )
    fallback = (
        located.where(F.col("own_lon").isNull())
        .join(centres, "city", "left")
        .select(
            "property_id",
            F.col("c_lon").alias("lon"),
            F.col("c_lat").alias("lat"),
            F.when(F.col("c_lon").isNotNull(), F.lit(2)).cast("smallint").alias("distance_method"),
        )
    )
    return own.unionByName(fallback)


def viewport_dwellings(dwellings: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """Dwellings whose own position lies in an inclusive lon/lat box."""
    return own_positions(dwellings).where(
        F.col("lon").between(west, east) & F.col("lat").between(south, north)
    )
