"""Jobs over the two POI tables and the category table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.operators import pois as ops
from hearthgrid.plans.common import poi_table, raw, store


def ingest_pois(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept usable POIs of both tables with their category; quarantine the rest.

    Each POI table is stored range-partitioned and sorted by position so
    files cover compact areas for lookups by place.
    """
    pois = poi_table(spark, data_dir)
    kinds = raw(spark, data_dir, "poi_kinds")
    base = f"{out_dir.rstrip('/')}/" if out_dir else None
    store(ops.poi_rejections(pois, kinds), "poi_quarantine", path=base and base + "poi_quarantine")
    accepted = ops.accepted_pois(pois, kinds)
    for table in ("current", "planned"):
        store(
            accepted.where(F.col("poi_table") == table),
            f"pois_{table}",
            key=["poi_id"],
            range_by=["lat", "lon"],
            sort_by=["lat", "lon"],
            path=base and base + f"pois_{table}",
        )
    return accepted


def poi_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.poi_rejections(poi_table(spark, data_dir), raw(spark, data_dir, "poi_kinds"))


def typed_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.typed_pois(poi_table(spark, data_dir), raw(spark, data_dir, "poi_kinds"))


def assign_poi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.assign_poi_ids(poi_table(spark, data_dir))


def poi_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.poi_key_violations(raw(spark, data_dir, "amenities"), raw(spark, data_dir, "planned_amenities"))


def poi_kind_name_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.poi_kind_name_violations(raw(spark, data_dir, "poi_kinds"))


def poi_type_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.poi_type_orphans(poi_table(spark, data_dir), raw(spark, data_dir, "poi_kinds"))
