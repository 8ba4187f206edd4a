"""Implausible sales, repeat-sales price indices and current dwelling values.

A sale is implausible when its price is more than ``factor`` times above or below
the median of its city and year. The index of a city is fitted to properties sold
at least twice, so a changing mix of homes sold doesn't move it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.geo import normalized_city


def dwelling_cities(dwellings: DataFrame) -> DataFrame:
    """One row per dwelling with its normalised city (NULL stays NULL)."""
    return dwellings.select("property_id", normalized_city().alias("city")).distinct()


def with_median_price(sales: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Valid sales with ``city``, ``sale_year`` and the exact ``median_price`` of both.

    Equal prices are counted before they are ranked, so a group's ranking reads its
    distinct prices in order and holds none of them in memory.
    """
    sales = sales.join(dwelling_cities(dwellings), "property_id").withColumn("sale_year", F.year("sale_date"))
    group = ["city", "sale_year"]
    counts = sales.groupBy(*group, "sale_price").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*group).agg(F.sum("n").alias("total"))
    so_far = Window.partitionBy(*group).orderBy("sale_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _join_group(counts.withColumn("rank", F.sum("n").over(so_far)), totals)
    lower = F.min(F.when(F.col("rank") * 2 >= F.col("total"), F.col("sale_price")))
    upper = F.min(F.when(F.col("rank") * 2 > F.col("total"), F.col("sale_price")))
    return _join_group(sales, ranked.groupBy(*group).agg(((lower + upper) / 2).alias("median_price")))


def _join_group(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on city and sale year, where a NULL city matches a NULL city."""
    right = right.withColumnsRenamed({"city": "_city", "sale_year": "_year"})
    on = F.col("city").eqNullSafe(F.col("_city")) & (F.col("sale_year") == F.col("_year"))
    return left.join(right, on, how).drop("_city", "_year")


def implausible(factor: int = 10) -> Column:
    """Whether a sale lies more than ``factor`` times off its median; exactly at the limit it doesn't."""
    return (F.col("sale_price") * factor < F.col("median_price")) | (F.col("sale_price") > F.col("median_price") * factor)


def repeat_sales(yearly: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Successive priced years of each property, summed per city and pair of years."""
    earlier = Window.partitionBy("property_id").orderBy("sale_year")
    pairs = yearly.select(
        "property_id",
        F.lag("sale_year").over(earlier).alias("from_year"),
        F.col("sale_year").alias("to_year"),
        F.ln(F.col("price") / F.lag("price").over(earlier)).alias("log_return"),
    ).where(F.col("from_year").isNotNull())
    return (
        pairs.join(dwelling_cities(dwellings), "property_id")
        .groupBy("city", "from_year", "to_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("log_return").alias("log_return"))
    )


def fit_index(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares index of one city from its summed pairs, 1 in the earliest year.

    Years that no chain of pairs links to the earliest one are left out.
    """
    years, at = np.unique(pairs[["from_year", "to_year"]].to_numpy(), return_inverse=True)
    a, b = at.reshape(-1, 2).T
    linked = np.arange(len(years)) == 0
    for _ in years:
        both = linked[a] | linked[b]
        linked[a[both]] = linked[b[both]] = True
    n, total = pairs["n"].to_numpy(float), pairs["log_return"].to_numpy()
    system, change = np.zeros((len(years), len(years))), np.zeros(len(years))
    for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
        np.add.at(system, (i, j), sign * n)
    np.add.at(change, b, total)
    np.add.at(change, a, -total)
    level, free = np.zeros(len(years)), np.flatnonzero(linked)[1:]
    level[free] = np.linalg.solve(system[np.ix_(free, free)], change[free])
    fitted = {"city": pairs["city"].iloc[0], "sale_year": years, "price_index": np.exp(level), "n_pairs": np.diag(system).astype(int)}
    return pd.DataFrame(fitted)[linked]


def city_price_index(yearly: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Repeat-sales price index per city and year.

    Spark sums all pairs first; a city's fit then reads one row per pair of years.
    """
    summed = repeat_sales(yearly, dwellings)
    return summed.groupBy("city").applyInPandas(fit_index, "city string, sale_year int, price_index double, n_pairs long")


def current_values(yearly: DataFrame, dwellings: DataFrame, index: DataFrame, year: int = 2025) -> DataFrame:
    """Each dwelling's last price up to ``year``, carried forward with its city's index.

    The estimate is NULL where the index lacks either year.
    """
    last = yearly.where(F.col("sale_year") <= year).groupBy("property_id").agg(
        F.max("sale_year").alias("sale_year"), F.max_by("price", "sale_year").alias("last_price")
    )
    now = F.max(F.when(F.col("sale_year") == year, F.col("price_index"))).over(Window.partitionBy("city"))
    growth = index.select("city", "sale_year", (now / F.col("price_index")).alias("growth"))
    return _join_group(last.join(dwelling_cities(dwellings), "property_id"), growth, "left").select(
        "property_id", F.col("sale_year").alias("last_sale_year"), "last_price", (F.col("last_price") * F.col("growth")).alias("estimated_price")
    )
