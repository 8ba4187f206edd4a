"""Jobs over the sale feed: curation, rejections, key checks and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.operators import deeds as ops
from hearthgrid.operators import prices, stats, valuation
from hearthgrid.plans.common import current_deeds, raw, store


def ingest_deeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate the sale feed: latest version per transaction, valid sales only.

    Rejected current rows go to a quarantine table with their reason. The
    curated table is partitioned by sale year and sorted by property_id inside
    each file, so lookups by date prune partitions and lookups by property
    skip row groups.
    """
    cur = current_deeds(spark, data_dir)
    dwellings = raw(spark, data_dir, "dwellings")
    base = f"{out_dir.rstrip('/')}/" if out_dir else None
    store(ops.deed_rejections(cur, dwellings), "deed_quarantine", path=base and base + "deed_quarantine")
    accepted = ops.valid_sales(cur, dwellings).withColumn("sale_year", F.year("sale_date"))
    stored = store(
        accepted.select(*ops.DEED_COLUMNS, "sale_year"),
        "sales",
        key=["transaction_id"],
        partition_by=["sale_year"],
        sort_by=["property_id", "sale_date"],
        path=base and base + "sales",
    )
    return stored.select(*ops.DEED_COLUMNS)


def deed_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales that cannot be used, with the first rule each breaks."""
    return ops.deed_rejections(current_deeds(spark, data_dir), raw(spark, data_dir, "dwellings"))


def deed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids held by several deed rows: repeats and corrections."""
    return ops.deed_key_violations(raw(spark, data_dir, "deeds"))


def deed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deed rows (any version) whose property is missing from the dwellings."""
    return ops.deed_orphans(raw(spark, data_dir, "deeds"), raw(spark, data_dir, "dwellings"))


def sales_history(
    spark: SparkSession,
    data_dir: str,
    city: str = "calder bay",
    start: str = "2012-01-01",
    end: str = "2016-12-31",
) -> DataFrame:
    """Current deeds of one city's dwellings within an inclusive date range."""
    ids = ops.city_property_ids(raw(spark, data_dir, "dwellings"), city)
    return ops.sales_history(current_deeds(spark, data_dir), ids, start, end)


def sales_with_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current sales with their dwelling's attributes."""
    return ops.sales_with_dwellings(current_deeds(spark, data_dir), raw(spark, data_dir, "dwellings"))


def late_deed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late current deeds are recorded, per sale year."""
    return ops.late_deed_report(current_deeds(spark, data_dir))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.valid_sales(current_deeds(spark, data_dir), raw(spark, data_dir, "dwellings"))


def distinct_sold_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales and approximate distinct properties sold, per year."""
    return stats.distinct_sold_properties(valid_sales(spark, data_dir))


def city_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per city and sale year."""
    return stats.city_price_quantiles(valid_sales(spark, data_dir), raw(spark, data_dir, "dwellings"))


def implausible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales priced over ten times above or below the median of their city and year."""
    priced = valuation.with_median_price(valid_sales(spark, data_dir), raw(spark, data_dir, "dwellings"))
    return priced.where(valuation.implausible()).select("transaction_id", "property_id", "sale_price", "median_price")


def plausible_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly prices from the valid sales that aren't implausible."""
    dwellings = raw(spark, data_dir, "dwellings")
    priced = valuation.with_median_price(valid_sales(spark, data_dir), dwellings)
    return prices.yearly_prices(priced.where(~valuation.implausible()), dwellings)


def city_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index per city and year from repeat sales of the same properties."""
    return valuation.city_price_index(plausible_yearly_prices(spark, data_dir), raw(spark, data_dir, "dwellings"))


def current_dwelling_values(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Each sold dwelling's estimated value in ``year``."""
    dwellings = raw(spark, data_dir, "dwellings")
    yearly = store(plausible_yearly_prices(spark, data_dir), "plausible_yearly_prices")
    return valuation.current_values(yearly, dwellings, valuation.city_price_index(yearly, dwellings), year)
