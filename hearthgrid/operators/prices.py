"""From dated sales to yearly prices, prices as of a year, and return labels.

A property's price in year y is its last valid sale dated in y (by sale date,
then highest transaction_id). The price as of y with tolerance t carries the
last such yearly price forward from years y-t..y. A label pairs the price as
of a snapshot year with the price as of snapshot_year + horizon and takes the
natural log of their ratio.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.operators.deeds import dwelling_ids, usable_sale

HORIZONS = (5, 7, 10)

LABEL_COLUMNS = [
    "property_id",
    "snapshot_year",
    "horizon_years",
    "price_at_snapshot",
    "price_after_horizon",
    "log_return",
]


def yearly_prices(current: DataFrame, dwellings: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per property and year with a valid sale: the year's last sale.

    The sales are reduced to (property_id, sale_year) first, with map-side
    partial aggregation, so the hot property's many sales collapse before the
    shuffle; the dwelling existence check then runs on the reduced rows, which
    is equivalent because it depends on the property only.

    With ``parts``, so many tasks share the sales, whatever the session's number of shuffle
    partitions. A hot property is spread by year.
    """
    # Date and transaction id as one number: a fixed-width buffer, so Spark hashes and doesn't sort.
    order = F.expr(
        "cast(unix_date(sale_date) as decimal(10, 0)) * 100000000000000000000BD + cast(transaction_id as decimal(19, 0))"
    )
    sales = current.where(usable_sale()).withColumn("sale_year", F.year("sale_date"))
    if parts:
        sales = sales.repartition(parts, "property_id", "sale_year")
    last = (
        sales.groupBy("property_id", "sale_year")
        .agg(
            F.max_by("sale_price", order).alias("price"),
            F.max("sale_date").alias("sale_date"),
            F.max_by("transaction_id", order).alias("transaction_id"),
        )
    )
    return last.join(dwelling_ids(dwellings), "property_id", "left_semi")


def price_as_of(
    yearly: DataFrame,
    tolerance_years: int,
    first_year: int | None = None,
    last_year=None,
) -> DataFrame:
    """Price of each property as of the end of each year, looking back ``tolerance_years``.

    A yearly price stands for its own year and the next ``tolerance_years``, but only
    until the property's next sale. So every year has one price from the start, and
    only yearly prices are shuffled and sorted, not their copies.
    ``last_year`` may be an int or a scalar Column (for example a subquery).
    Columns: property_id, year, price, source_year.
    """
    following = F.lead("sale_year").over(Window.partitionBy("property_id").orderBy("sale_year"))
    spread = (
        yearly.select("property_id", "sale_year", "price", following.alias("_next"))
        .where(F.col("_next").isNull() | (F.col("_next") > F.col("sale_year")))
        .select(
            "property_id",
            F.explode(
                F.sequence(F.col("sale_year"), F.least(F.col("sale_year") + tolerance_years, F.col("_next") - 1))
            ).alias("year"),
            "price",
            F.col("sale_year").alias("source_year"),
        )
    )
    if first_year is not None:
        spread = spread.where(F.col("year") >= first_year)
    if last_year is not None:
        spread = spread.where(F.col("year") <= last_year)
    return spread


def last_sale_year(yearly: DataFrame):
    """The latest year with any valid sale, as a scalar subquery Column."""
    return yearly.select(F.max("sale_year")).scalar()


def price_labels(
    yearly: DataFrame,
    horizons: Iterable[int] = HORIZONS,
    tolerance_years: int = 0,
    snapshot_years: Iterable[int] | None = None,
) -> DataFrame:
    """Label rows: log return from a snapshot year to ``horizon`` years later.

    A row exists where prices as of y and y+h exist, the sale behind the later
    price is dated after y, and y+h is no later than the latest valid sale
    year. ``snapshot_years`` optionally restricts y, which also prunes the
    later side to the target years.
    """
    horizons = sorted({int(h) for h in horizons})
    if tolerance_years == 0:
        as_of = yearly.select(
            "property_id", F.col("sale_year").alias("year"), "price", F.col("sale_year").alias("source_year")
        )
    else:
        as_of = price_as_of(yearly, tolerance_years, last_year=last_sale_year(yearly))
    snap = as_of
    after = as_of
    if snapshot_years is not None:
        years = sorted({int(y) for y in snapshot_years})
        targets = sorted({y + h for y in years for h in horizons})
        snap = snap.where(F.col("year").isin(years))
        after = after.where(F.col("year").isin(targets))
    snap = snap.select(
        "property_id",
        F.col("year").alias("snapshot_year"),
        F.col("price").alias("price_at_snapshot"),
        F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_years"),
    ).withColumn("target_year", F.col("snapshot_year") + F.col("horizon_years"))
    after = after.select(
        "property_id",
        F.col("year").alias("target_year"),
        F.col("price").alias("price_after_horizon"),
        F.col("source_year").alias("after_source_year"),
    )
    return (
        snap.join(after, ["property_id", "target_year"], "inner")
        .where(F.col("after_source_year") > F.col("snapshot_year"))
        .select(
            "property_id",
            F.col("snapshot_year").cast("int"),
            F.col("horizon_years").cast("smallint"),
            "price_at_snapshot",
            "price_after_horizon",
            F.log(F.col("price_after_horizon") / F.col("price_at_snapshot")).alias("log_return"),
        )
    )


def filter_labels(
    labels: DataFrame,
    price_min=None,
    price_max=None,
    years_min=None,
    years_max=None,
) -> DataFrame:
    """The map's sliders: inclusive bounds on snapshot price and horizon.

    ``None`` leaves a side open; 0 is a real bound; a minimum above its
    maximum keeps nothing. Bounds may be numbers or Columns.
    """
    out = labels
    if price_min is not None:
        out = out.where(F.col("price_at_snapshot") >= price_min)
    if price_max is not None:
        out = out.where(F.col("price_at_snapshot") <= price_max)
    if years_min is not None:
        out = out.where(F.col("horizon_years") >= years_min)
    if years_max is not None:
        out = out.where(F.col("horizon_years") <= years_max)
    return out


def label_coverage(
    yearly: DataFrame, tolerances: Iterable[int] = (0, 1, 2), horizons: Iterable[int] = HORIZONS
) -> DataFrame:
    """Labels per tolerance, horizon and snapshot year, to choose a tolerance."""
    parts = [
        price_labels(yearly, horizons, t).withColumn("tolerance_years", F.lit(int(t)))
        for t in tolerances
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("tolerance_years", "horizon_years", "snapshot_year").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_distinct("property_id").alias("n_properties"),
    )
