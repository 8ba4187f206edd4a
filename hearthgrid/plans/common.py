"""Shared plumbing of the jobs: inputs, storing tables, key checks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.operators import deeds as deed_ops
from hearthgrid.operators import pois as poi_ops
from hearthgrid.operators import prices
from hearthgrid.operators.dwellings import own_positions, resolve_locations
from hearthgrid.session import work_path
from hearthgrid.sources.tables import read_table, write_table

DEEDS_PER_TASK = 250_000


class KeyViolation(ValueError):
    """A stored table holds a repeated or NULL key."""


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, name, data_dir)


def deed_parts(deeds: DataFrame) -> int | None:
    """How many tasks to deal a large deed table to, so that none holds more as the table grows; None for a small one."""
    rows = deeds.count()  # from the files' footers
    if rows <= 4 * DEEDS_PER_TASK:
        return None
    return max(int(deeds.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / DEEDS_PER_TASK))


def current_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    deeds = raw(spark, data_dir, "deeds")
    return deed_ops.current_deeds(deeds, deed_parts(deeds))


def yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    deeds = raw(spark, data_dir, "deeds")
    parts = deed_parts(deeds)
    return prices.yearly_prices(deed_ops.current_deeds(deeds, parts), raw(spark, data_dir, "dwellings"), parts)


def labels(spark: SparkSession, data_dir: str, snapshot_years=None, tolerance_years: int = 0) -> DataFrame:
    return prices.price_labels(yearly(spark, data_dir), prices.HORIZONS, tolerance_years, snapshot_years)


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own positions (geom, else lat/lon) of distinct dwellings."""
    return own_positions(raw(spark, data_dir, "dwellings"))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_locations(raw(spark, data_dir, "dwellings"))


def poi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return poi_ops.both_poi_tables(raw(spark, data_dir, "amenities"), raw(spark, data_dir, "planned_amenities"))


def usable_pois(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    accepted = poi_ops.accepted_pois(poi_table(spark, data_dir), raw(spark, data_dir, "poi_kinds"))
    return accepted.where(F.col("poi_table") == table)


def check_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise KeyViolation when a key is repeated or has a NULL part."""
    bad = (
        df.groupBy(*key)
        .count()
        .where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key], F.col("count") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise KeyViolation(f"key {list(key)} is not unique: {bad[0].asDict()}")


def store(
    df: DataFrame,
    name: str,
    key: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
    range_by: Sequence[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` to a new folder, optionally check its key, and read it back.

    The check runs on the stored files, so it also guards what later jobs read.
    Columns come back in the original order (partition columns would
    otherwise move to the end).
    """
    spark = df.sparkSession
    out = path or work_path(spark, name)
    write_table(df, out, list(partition_by or []) or None, list(sort_by or []) or None, list(range_by or []) or None)
    back = spark.read.schema(df.schema).parquet(out).select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])
    if key:
        check_unique(back, key)
    return back
