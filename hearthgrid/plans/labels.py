"""Jobs that derive yearly prices, return labels and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.operators import deeds as deed_ops
from hearthgrid.operators import prices, stats
from hearthgrid.operators.deeds import dwelling_ids
from hearthgrid.plans.common import check_unique, deed_parts, labels, raw, store, yearly
from hearthgrid.schemas import PRICE_LABELS
from hearthgrid.session import work_path
from hearthgrid.sources.buckets import BucketedTable

LABEL_KEY = ["property_id", "snapshot_year", "horizon_years"]


def yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's price in each year: its last valid sale of that year."""
    return yearly(spark, data_dir)


def price_as_of(
    spark: SparkSession, data_dir: str, tolerance_years: int = 2, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Price as of each year end, carrying the last sale forward ``tolerance_years``."""
    known, parts = yearly(spark, data_dir), deed_parts(raw(spark, data_dir, "deeds"))
    if parts:
        known = known.repartition(parts, "property_id")
    return prices.price_as_of(known, tolerance_years, first_year, last_year).select(
        "property_id", "year", "price", "source_year"
    )


def build_price_labels(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and store the label table, partitioned by snapshot_year, key checked."""
    return store(labels(spark, data_dir), "price_labels", key=LABEL_KEY, partition_by=["snapshot_year"], path=out_path)


def price_labels_tolerant(spark: SparkSession, data_dir: str, tolerance_years: int = 1) -> DataFrame:
    """Labels that accept a sale from up to ``tolerance_years`` before each year."""
    return labels(spark, data_dir, tolerance_years=tolerance_years)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels per tolerance (0, 1, 2), horizon and snapshot year."""
    return prices.label_coverage(yearly(spark, data_dir))


def filter_labels(
    spark: SparkSession,
    data_dir: str,
    price_min=200000,
    price_max=800000,
    years_min=6,
    years_max=10,
) -> DataFrame:
    """The map's price and years-forward sliders applied to the labels."""
    return prices.filter_labels(labels(spark, data_dir), price_min, price_max, years_min, years_max)


def city_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised growth per city and horizon."""
    return stats.city_growth_summary(labels(spark, data_dir), raw(spark, data_dir, "dwellings"))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of log returns per horizon."""
    return stats.return_quantiles(labels(spark, data_dir))


def evaluate_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors per horizon of the mean-return baseline on a time split."""
    return stats.mean_baseline_errors(labels(spark, data_dir))


def refresh_labels(table: BucketedTable, deeds_all: DataFrame, arrived: DataFrame, dwellings: DataFrame) -> None:
    """Bring stored labels up to date after new deed rows arrive, for the touched properties only.

    A property is touched when an arrived row names it, or when an arrived
    row corrects a transaction that earlier named it. Their labels are
    rebuilt from every version of every transaction that ever named them;
    all other labels stay as stored, most of them in their files.
    """
    arrived_tx = arrived.select("transaction_id").distinct()
    touched = (
        arrived.select("property_id")
        .unionByName(deeds_all.join(arrived_tx, "transaction_id", "left_semi").select("property_id"))
        .where(F.col("property_id").isNotNull())
        .distinct()
    )
    tx_of_touched = deeds_all.join(touched, "property_id", "left_semi").select("transaction_id").distinct()
    rows = deeds_all.join(tx_of_touched, "transaction_id", "left_semi")
    current = deed_ops.current_deeds(rows).join(touched, "property_id", "left_semi")
    table.change(touched, prices.price_labels(prices.yearly_prices(current, dwellings)))


def refresh_labels_late_deeds(
    spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01 00:00:00"
) -> DataFrame:
    """Store labels from deeds recorded before ``cutoff``, then refresh them in place with the rest."""
    deeds = raw(spark, data_dir, "deeds")
    dwellings = raw(spark, data_dir, "dwellings")
    at = F.to_timestamp(F.lit(cutoff))
    early = prices.price_labels(prices.yearly_prices(deed_ops.current_deeds(deeds.where(F.col("recorded_at") < at)), dwellings))
    table = BucketedTable(spark, work_path(spark, "price_labels_by_property"), PRICE_LABELS, "property_id")
    table.change(dwelling_ids(dwellings), early)
    refresh_labels(table, deeds, deeds.where(F.col("recorded_at") >= at), dwellings)
    check_unique(table.rows(), LABEL_KEY)
    return table.rows()
