"""Whether dwellings near planned rail gained more in price than others of their city.

Each label (a realised return) is compared with its peers: all labels of the same
city, snapshot year and horizon. A distance band that gained more than its peers
did so in the same market and over the same years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.geo import normalized_city
from hearthgrid.operators.spatial import nearest

RAIL = ("train_station", "light_rail")
LIMITS_M = (1000, 3000, 5000, 10000)


def nearest_by_year(positions: DataFrame, planned_pois: DataFrame, categories: Sequence[str], reach_m: float, materialize=lambda df: df) -> DataFrame:
    """Per dwelling, the nearest planned POI within reach of each category and year, as one array of structs.

    The array has at most one entry per category and planned year, however many POIs there are.
    """
    pois = planned_pois.where(F.col("category").isin(*categories) & F.col("planned_year").isNotNull())
    found = nearest(positions, pois, ["category", "planned_year"], materialize=materialize).where(F.col("dist_m") <= reach_m)
    return found.groupBy("property_id").agg(F.collect_list(F.struct("category", "planned_year", "dist_m")).alias("planned"))


def planned_poi_uplift(
    labels: DataFrame, dwellings: DataFrame, positions: DataFrame, planned_pois: DataFrame,
    categories: Sequence[str] = RAIL, limits_m: Sequence[int] = LIMITS_M, materialize=lambda df: df,
) -> DataFrame:
    """Mean return of the labels in each distance band around planned POIs, and of their peers.

    A planned POI counts for a label if it opens after the snapshot year and
    within the horizon. ``within_m`` is the smallest limit not below the distance
    to the nearest one, NULL beyond all limits. Labels of dwellings without a
    position are left out. City names are compared without case and outer white space.

    Labels are summed by city, year, horizon and band first; peers' means come
    from those sums, so no group of peers is ever gathered. ``materialize`` is applied
    to the map cells that hold dwellings and POIs.
    """
    limits = sorted(limits_m)
    cities = dwellings.select("property_id", normalized_city().alias("city")).distinct()
    located = positions.select("property_id").join(cities, "property_id").join(
        nearest_by_year(positions, planned_pois, categories, limits[-1], materialize), "property_id", "left"
    )

    def band(category: str):
        eligible = F.filter(
            "planned",
            lambda p: (p["category"] == category)
            & (p["planned_year"] > F.col("snapshot_year"))
            & (p["planned_year"] <= F.col("snapshot_year") + F.col("horizon_years")),
        )
        distance = F.array_min(F.transform(eligible, lambda p: p["dist_m"]))
        within = F.array_min(F.filter(F.lit(limits), lambda limit: limit >= distance))
        return F.struct(F.lit(category).alias("category"), within.cast("int").alias("within_m"))

    banded = labels.join(located, "property_id").select(
        "city", "snapshot_year", "horizon_years", "log_return", F.explode(F.array(*map(band, categories))).alias("_band")
    )
    market = ["category", "city", "snapshot_year", "horizon_years"]
    sums = banded.select("*", "_band.*").groupBy(*market, "within_m").agg(F.count("*").alias("n"), F.sum("log_return").alias("total"))
    peers = Window.partitionBy(*market)
    compared = sums.withColumn("peer_return", F.sum("total").over(peers) / F.sum("n").over(peers))
    return compared.groupBy("category", "horizon_years", "within_m").agg(
        F.sum("n").alias("n_labels"),
        (F.sum("total") / F.sum("n")).alias("mean_log_return"),
        (F.sum(F.col("n") * F.col("peer_return")) / F.sum("n")).alias("mean_peer_return"),
    )
