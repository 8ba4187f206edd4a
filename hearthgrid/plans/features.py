"""Jobs that build the spatial features and the property feature snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.operators import features as ops
from hearthgrid.operators.spatial import radius_join as radius_pairs
from hearthgrid.operators.uplift import planned_poi_uplift
from hearthgrid.plans.common import labels, locations, raw, store, usable_pois

SNAPSHOT_KEY = ops.KEY


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations(spark, data_dir).where(F.col("lon").isNotNull()).select("property_id", "lon", "lat")


def radius_join(spark: SparkSession, data_dir: str, radius_m: float = 1000.0) -> DataFrame:
    """Every (dwelling, existing amenity with a category) pair within ``radius_m``."""
    pois = usable_pois(spark, data_dir, "current").where(F.col("category").isNotNull())
    return radius_pairs(_positions(spark, data_dir), pois.select("poi_id", "category", "lon", "lat"), radius_m).select(
        "property_id", "poi_id", "category", "dist_m"
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest existing amenity of every category for every dwelling, at any distance."""
    pos = _checkpoint(_positions(spark, data_dir))
    pois = _checkpoint(usable_pois(spark, data_dir, "current"))
    return ops.nearest_by_category(pos, pois, materialize=_checkpoint).select(
        "property_id", "category", "poi_id", "dist_m"
    )


def eligible_future_pois(
    spark: SparkSession, data_dir: str, snapshot_year: int = 2015, radius_m: float = 10000.0
) -> DataFrame:
    """Planned amenities within ``radius_m`` opening inside each horizon after the snapshot."""
    horizons = ops.HORIZONS
    pois = ops.window_planned_pois(usable_pois(spark, data_dir, "planned"), [snapshot_year], horizons)
    pairs = radius_pairs(
        _positions(spark, data_dir), pois.select("poi_id", "category", "planned_year", "lon", "lat"), radius_m
    )
    return (
        pairs.select("*", F.explode(F.array(*[F.lit(h).cast("smallint") for h in horizons])).alias("horizon_years"))
        .where(F.col("planned_year") <= snapshot_year + F.col("horizon_years"))
        .select("property_id", "horizon_years", "poi_id", "category", "planned_year", "dist_m")
    )


def snapshot_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct dwelling for snapshot years 2010-2015 and horizons 5, 7, 10."""
    return ops.snapshot_spine(raw(spark, data_dir, "dwellings"))


def current_poi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_poi_counts(_positions(spark, data_dir), usable_pois(spark, data_dir, "current"))


def current_poi_min_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = _checkpoint(_positions(spark, data_dir))
    return ops.current_poi_min_dist(pos, _checkpoint(usable_pois(spark, data_dir, "current")), _checkpoint)


def future_poi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.future_poi_counts(_positions(spark, data_dir), usable_pois(spark, data_dir, "planned"))


def future_poi_min_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = _checkpoint(_positions(spark, data_dir))
    pois = _checkpoint(usable_pois(spark, data_dir, "planned"))
    return ops.future_poi_min_dist(pos, pois, materialize=_checkpoint)


def future_access_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.future_access_scores(_positions(spark, data_dir), usable_pois(spark, data_dir, "planned"))


def planned_rail_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised returns by distance to planned rail, beside those of the same city, year and horizon."""
    pos, pois = _checkpoint(_positions(spark, data_dir)), _checkpoint(usable_pois(spark, data_dir, "planned"))
    return planned_poi_uplift(labels(spark, data_dir), raw(spark, data_dir, "dwellings"), pos, pois, materialize=_checkpoint)


def feature_rows(
    spark: SparkSession,
    data_dir: str,
    years=ops.SNAPSHOT_YEARS,
    horizons=ops.HORIZONS,
    updated_at: str = "2026-01-01 00:00:00",
    keys: DataFrame | None = None,
) -> DataFrame:
    """The 51-column feature rows for the given snapshot years (or only for ``keys`` among them), not stored."""
    return ops.feature_snapshot(
        raw(spark, data_dir, "dwellings"),
        locations(spark, data_dir),
        usable_pois(spark, data_dir, "current"),
        usable_pois(spark, data_dir, "planned"),
        updated_at,
        years,
        horizons,
        materialize=_checkpoint,
        keys=keys,
    )


def build_feature_snapshot(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and store the snapshot, partitioned by snapshot_year, key checked."""
    return store(
        feature_rows(spark, data_dir), "feature_snapshot", key=SNAPSHOT_KEY, partition_by=["snapshot_year"], path=out_path
    )


def refresh_snapshot(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every new row plus every old row whose key is not in the new batch."""
    return old.join(new.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti").unionByName(new.select(*old.columns))


def refresh_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new batch (2013-2015) into a stored snapshot (2010-2013), into a new folder.

    The stored snapshot stays readable in its own folder until the merged
    table is completely written elsewhere.
    """
    old = store(
        feature_rows(spark, data_dir, years=range(2010, 2014), updated_at="2026-01-01 00:00:00"),
        "feature_snapshot_old",
        partition_by=["snapshot_year"],
    )
    new = feature_rows(spark, data_dir, years=range(2013, 2016), updated_at="2026-02-01 00:00:00")
    return store(refresh_snapshot(old, new), "feature_snapshot_merged", key=SNAPSHOT_KEY, partition_by=["snapshot_year"])
