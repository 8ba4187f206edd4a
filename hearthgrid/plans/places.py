"""Jobs over the dwelling export: curation, keys and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.operators import dwellings as ops
from hearthgrid.plans.common import raw, store


def ingest_dwellings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate the dwelling export: one row per property_id, values untouched.

    Also stores the position-fault report. The curated table is
    range-partitioned and sorted by (lat, lon, property_id), so files cover
    compact areas and their statistics serve viewport lookups, and a lookup
    by property_id skips row groups by min/max.
    """
    dw = raw(spark, data_dir, "dwellings")
    base = f"{out_dir.rstrip('/')}/" if out_dir else None
    store(ops.position_fault_summary(dw), "dwelling_position_faults", path=base and base + "position_faults")
    curated = ops.distinct_dwellings(dw)
    return store(
        curated,
        "dwellings",
        key=["property_id"],
        range_by=["lat", "lon"],
        sort_by=["lat", "lon", "property_id"],
        path=base and base + "dwellings",
    )


def dwelling_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dwelling_key_violations(raw(spark, data_dir, "dwellings"))


def dwelling_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dwelling_positions(raw(spark, data_dir, "dwellings"))


def position_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.position_fault_summary(raw(spark, data_dir, "dwellings"))


def city_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.city_centroids(raw(spark, data_dir, "dwellings"))


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.resolve_locations(raw(spark, data_dir, "dwellings"))


def viewport_dwellings(
    spark: SparkSession, data_dir: str, west: float = 23.5, south: float = 42.4, east: float = 24.1, north: float = 42.9
) -> DataFrame:
    return ops.viewport_dwellings(raw(spark, data_dir, "dwellings"), west, south, east, north)
