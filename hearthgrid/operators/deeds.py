"""The sale feed: current versions, validation, lookups and lateness.

A deed row is one received record. A transaction can arrive several times:
identical repeats, and corrections with a later ``recorded_at``. The current
version of a transaction is its row with the latest ``recorded_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.geo import normalized_city

DEED_COLUMNS = ["transaction_id", "property_id", "sale_date", "sale_price", "recorded_at"]

# Rejection rules in the order they are checked; the first failure is reported.
REJECTION_RULES = [
    "null_property",
    "null_date",
    "null_price",
    "non_positive_price",
    "orphan_property",
]


def current_deeds(deeds: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per transaction_id: its version with the latest ``recorded_at``.

    Rows tied on (transaction_id, recorded_at) are identical, so each column is
    taken with ``max_by(col, recorded_at)``. Every buffer is fixed-width, so
    Spark plans a hash aggregate with map-side combine and no sort.

    With ``parts``, transactions are first dealt to so many tasks. Few of them repeat, so combining
    them where they are read would hold most rows of a file's part in memory and save no shuffling.
    """
    if parts:
        deeds = deeds.repartition(parts, "transaction_id")
    return deeds.groupBy("transaction_id").agg(
        F.max_by("property_id", "recorded_at").alias("property_id"),
        F.max_by("sale_date", "recorded_at").alias("sale_date"),
        F.max_by("sale_price", "recorded_at").alias("sale_price"),
        F.max("recorded_at").alias("recorded_at"),
    )


def usable_sale() -> Column:
    """Row-level checks of a sale: property, date and a positive price present."""
    return (
        F.col("property_id").isNotNull()
        & F.col("sale_date").isNotNull()
        & F.col("sale_price").isNotNull()
        & (F.col("sale_price") > 0)
    )


def dwelling_ids(dwellings: DataFrame) -> DataFrame:
    """Distinct property ids of the dwelling table."""
    return dwellings.select("property_id").where(F.col("property_id").isNotNull()).distinct()


def valid_sales(current: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Current sales that pass every rule, including an existing dwelling.

    The existence check is a left-semi join; adaptive execution splits the
    partition of the hot property when it is skewed.
    """
    return current.where(usable_sale()).join(dwelling_ids(dwellings), "property_id", "left_semi")


def deed_rejections(current: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Current sales that cannot be used, each with the first rule it breaks."""
    known = dwelling_ids(dwellings).withColumn("_known", F.lit(True))
    flagged = current.join(known, "property_id", "left")
    reason = (
        F.when(F.col("property_id").isNull(), "null_property")
        .when(F.col("sale_date").isNull(), "null_date")
        .when(F.col("sale_price").isNull(), "null_price")
        .when(F.col("sale_price") <= 0, "non_positive_price")
        .when(F.col("_known").isNull(), "orphan_property")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("transaction_id", "property_id", "reason")
    )


def deed_key_violations(deeds: DataFrame) -> DataFrame:
    """Transaction ids held by more than one row: repeats versus corrections."""
    return (
        deeds.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("recorded_at").alias("n_versions"),
            F.count_distinct("sale_price").alias("n_prices"),
        )
        .where(F.col("n_rows") > 1)
    )


def deed_orphans(deeds: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Distinct (transaction_id, property_id) pointing to no dwelling; NULL is allowed."""
    return (
        deeds.select("transaction_id", "property_id")
        .where(F.col("property_id").isNotNull())
        .join(dwelling_ids(dwellings), "property_id", "left_anti")
        .distinct()
        .select("transaction_id", "property_id")
    )


def sales_history(
    current: DataFrame,
    property_ids: DataFrame | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Current deed rows of a set of properties within an inclusive date range.

    ``property_ids`` is a DataFrame with a ``property_id`` column (a left-semi
    join, so repeated ids do not repeat sales); ``None`` means every property.
    Prices are not validated; a NULL date never matches a bound.
    """
    out = current
    if start is not None:
        out = out.where(F.col("sale_date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("sale_date") <= F.to_date(F.lit(end)))
    if property_ids is not None:
        out = out.join(property_ids.select("property_id"), "property_id", "left_semi")
    return out.select(*DEED_COLUMNS)


def city_property_ids(dwellings: DataFrame, city: str) -> DataFrame:
    """Property ids of the dwellings of one city, matched on the normalised name."""
    return (
        dwellings.where(normalized_city("city_name") == city.strip().lower())
        .select("property_id")
        .distinct()
    )


def sales_with_dwellings(current: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Each valid current sale with its dwelling's stored attributes."""
    attrs = dwellings.select(
        "property_id", "city_name", "property_type", "num_rooms", "building_year"
    ).dropDuplicates(["property_id"])
    return current.where(usable_sale()).join(attrs, "property_id", "inner").select(
        "transaction_id",
        "property_id",
        "sale_date",
        "sale_price",
        "city_name",
        "property_type",
        "num_rooms",
        "building_year",
    )


def late_deed_report(current: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Per sale year: current deeds, how many arrived over a year late, the largest lag.

    The lag is ``recorded_at`` minus midnight UTC of the sale date.
    """
    day_us = 86_400_000_000
    lag_us = F.unix_micros("recorded_at") - F.unix_date("sale_date").cast("long") * day_us
    return (
        current.where(F.col("sale_date").isNotNull())
        .withColumn("_lag_us", lag_us)
        .groupBy(F.year("sale_date").alias("sale_year"))
        .agg(
            F.count(F.lit(1)).alias("n_deeds"),
            F.count_if(F.col("_lag_us") > late_after_days * day_us).alias("n_late"),
            F.floor(F.max("_lag_us") / day_us).cast("int").alias("max_lag_days"),
        )
    )
