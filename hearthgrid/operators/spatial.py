"""Distance joins on the sphere as equi-joins on grid cells.

A bare distance predicate plans as a nested-loop join. Instead both sides get
grid cells sized to the radius, the join is an equi-join on the cell (hash or
sort-merge, chosen by Spark), and the exact haversine distance filters the
candidates.

Grid for radius r (angle a = r / R on the sphere):

* Latitude bands of height a (in degrees). Two points within r differ in
  latitude by at most a, so a point in band b only meets bands b-1..b+1.
* Each band is cut into n equal longitude cells, n = floor(360 cos(phi) / a)
  with phi the band's latitude farthest from the equator (at least 1 cell;
  near the poles a band is a single cell).
* The left side (the many dwellings) sits in exactly one cell, so no pair is
  produced twice. The right side (the fewer POIs) is copied into every cell
  of bands b-1..b+1 within its longitude reach
  dlon = 2 asin(sqrt(hav(a) / (cos(phi_poi) cos(phi_band)))), which follows
  from the haversine formula; when the ratio reaches 1 (near a pole) the POI
  covers the whole band. Cell indices wrap modulo n, so pairs across the
  antimeridian meet.

A POI is copied into about 9 to 12 cells at mid latitudes, independent of the
data size. A hot cell (a dense city centre) is split by adaptive execution's
skew-join handling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hearthgrid.functions.geo import EARTH_RADIUS_M, haversine_m
from hearthgrid.operators.tiles import nearest_rows

# Relative and absolute slack (degrees) added to cell bounds so that rounding
# never drops a pair that lies exactly on a bound.
_REL_SLACK = 1e-9
_ABS_SLACK_DEG = 1e-9


class CellGrid:
    """Cell assignment for one search radius in metres; cells are ``1 / parts`` of it high."""

    def __init__(self, radius_m: float, parts: int = 1):
        self.radius_m, self.parts = float(radius_m), parts
        ang = min(self.radius_m / EARTH_RADIUS_M, math.pi)
        self.hav = math.sin(ang / 2.0) ** 2
        self.dlat = (math.degrees(ang) * (1.0 + _REL_SLACK) + _ABS_SLACK_DEG) / parts

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / self.dlat).cast("long")

    def far_lat(self, band: Column) -> Column:
        """Largest |latitude| inside a band, capped at 90 degrees."""
        lo = band * self.dlat - 90.0
        hi = lo + self.dlat
        return F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))

    def n_cells(self, band: Column) -> Column:
        c = F.cos(F.radians(self.far_lat(band)))
        return F.greatest(F.lit(1), F.floor(360.0 * c / self.dlat)).cast("long")

    @staticmethod
    def lon_index(lon: Column, n: Column) -> Column:
        return F.floor((lon + 180.0) / (360.0 / n)).cast("long")

    def assign_one(self, df: DataFrame, lon: str, lat: str) -> DataFrame:
        """Put each row in its single cell (columns _cb, _cl)."""
        out = df.withColumn("_cb", self.band(F.col(lat)))
        n = self.n_cells(F.col("_cb"))
        return out.withColumn("_cl", F.pmod(self.lon_index(F.col(lon), n), n))

    def assign_reach(self, df: DataFrame, lon: str, lat: str) -> DataFrame:
        """Copy each row into every cell within the radius (columns _cb, _cl)."""
        out = df.withColumn(
            "_cb", F.explode(F.sequence(self.band(F.col(lat)) - self.parts, self.band(F.col(lat)) + self.parts))
        )
        out = out.withColumn("_n", self.n_cells(F.col("_cb")))
        denom = F.cos(F.radians(F.col(lat))) * F.cos(F.radians(self.far_lat(F.col("_cb"))))
        dlon = F.when(
            denom > self.hav,
            F.degrees(2.0 * F.asin(F.sqrt(F.lit(self.hav) / denom))) * (1.0 + _REL_SLACK) + _ABS_SLACK_DEG,
        )
        out = out.withColumn("_dlon", dlon)
        lo = self.lon_index(F.col(lon) - F.col("_dlon"), F.col("_n"))
        hi = self.lon_index(F.col(lon) + F.col("_dlon"), F.col("_n"))
        whole = F.col("_dlon").isNull() | (hi - lo + 1 >= F.col("_n"))
        cells = F.when(whole, F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).otherwise(
            F.transform(F.sequence(lo, hi), lambda i: F.pmod(i, F.col("_n")))
        )
        return out.withColumn("_cl", F.explode(cells)).drop("_n", "_dlon")


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    left_key: str = "property_id",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """All (left, right) pairs within ``radius_m`` metres, with ``dist_m``.

    ``left`` has ``left_key``, lon, lat (and optionally ``extra_keys``);
    ``right`` has lon, lat and any payload columns. ``extra_keys`` are extra
    equi-join columns present on both sides (for example a category when
    only some categories are searched). Output: left columns except lon/lat,
    right payload columns, dist_m. The boundary is inclusive.
    """
    grid = CellGrid(radius_m)
    lcols = [c for c in left.columns if c not in ("lon", "lat")]
    rcols = [c for c in right.columns if c not in ("lon", "lat") and c not in extra_keys]
    lft = grid.assign_one(
        left.withColumnRenamed("lon", "_llon").withColumnRenamed("lat", "_llat"), "_llon", "_llat"
    )
    rgt = grid.assign_reach(
        right.withColumnRenamed("lon", "_rlon").withColumnRenamed("lat", "_rlat"), "_rlon", "_rlat"
    )
    pairs = lft.join(rgt, ["_cb", "_cl", *extra_keys], "inner")
    dist = haversine_m(F.col("_llon"), F.col("_llat"), F.col("_rlon"), F.col("_rlat"))
    return (
        pairs.withColumn("dist_m", dist)
        .where(F.col("dist_m") <= radius_m)
        .select(*lcols, *[c for c in extra_keys if c not in lcols], *rcols, "dist_m")
    )


def by_tile(left: DataFrame, right: DataFrame, keys: Sequence[str], found: Callable, schema: StructType) -> DataFrame:
    """``found(left rows, right rows)`` of every tile, as pandas frames.

    Tiles are dealt to all shuffle partitions: their rows are few bytes but much work,
    so partitions mustn't be merged by size.
    """
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # both sides may come from the same columns
    lft, rgt = (side.repartition(n, *keys).groupBy(*keys) for side in (left, right))
    return lft.cogroup(rgt).applyInPandas(found, schema)


class CellTree:
    """Square cells in degrees, each split into 16 at the next level; level 0 has 128 cells on the whole globe.

    Every cell has a centre and a radius that no point of it exceeds, so distances
    between cells bound those between their points. That holds everywhere,
    so cells needn't meet across the antimeridian or at the poles.
    """

    TOP_DEG = 22.5
    MOST_LEVELS = 10
    CROWD = 8

    def size(self, level: int) -> float:
        return self.TOP_DEG / 4**level

    def cell(self, lon: Column, lat: Column, level: int) -> Column:
        """Row and column of the point's cell as one number."""
        size = self.size(level)
        return F.floor((lat + 90.0) / size) * (1 << 32) + F.floor((lon + 180.0) / size)

    def ancestor(self, cell: Column, levels: int) -> Column:
        """The cell that holds ``cell`` so many levels higher."""
        return F.shiftright(cell, 32 + 2 * levels) * (1 << 32) + F.shiftright(cell.bitwiseAND(F.lit((1 << 32) - 1)), 2 * levels)

    def centre(self, cell: Column, level: int) -> tuple[Column, Column]:
        size = self.size(level)
        lat = F.least((F.shiftright(cell, 32) + 0.5) * size - 90.0, F.lit(90.0))
        return (cell.bitwiseAND(F.lit((1 << 32) - 1)) + 0.5) * size - 180.0, lat

    def radius_m(self, cell: Column, level: int) -> Column:
        """The straight line in degrees from centre to corner, at the cell's widest latitude; at least as long as the arc."""
        half = self.size(level) / 2
        nearest_equator = F.greatest(F.abs(self.centre(cell, level)[1]) - half, F.lit(0.0))
        return math.radians(half) * EARTH_RADIUS_M * F.sqrt(1 + F.pow(F.cos(F.radians(nearest_equator)), 2)) * (1 + 1e-9) + 0.001

    def levels(self, points: DataFrame, groups: Sequence[str], per_cell: int, at_once: int = 500) -> tuple[int, int]:
        """Between which levels to search points, from one count of occupied cells.

        The last one is the first at which a cell holds ``per_cell`` points of a group
        or fewer on average; the first one the last with ``at_once`` cells or fewer.
        No level parts points that share a spot, such as flats of one house. Where more than ``CROWD``
        do on average, cells may hold more of them, or every spot would become a cell of its own.
        """
        numbers = range(self.MOST_LEVELS + 1)
        cells = F.array(*[F.struct(F.lit(k).alias("_level"), self.cell(F.col("lon"), F.col("lat"), k).alias("_cell")) for k in numbers])
        occupied = points.select(*groups, F.inline(cells)).groupBy("_level")  # a row a level keeps the plan small
        found = occupied.agg(F.count("*"), F.approx_count_distinct(F.struct(*groups, "_cell")), F.approx_count_distinct("_cell")).collect()
        counts = {level: of_level for level, *of_level in found}
        if counts:
            n, spots, _ = counts[self.MOST_LEVELS]
            per_cell *= max(1.0, n / spots / self.CROWD)
        last = next((k for k in numbers if k not in counts or counts[k][0] <= per_cell * counts[k][1]), self.MOST_LEVELS)
        first = max((k for k in numbers if k not in counts or counts[k][2] <= at_once), default=0)
        return min(first, last), last


def _can_win(pairs: DataFrame, cell: str, groups: Sequence[str], distance: Column, slack: Column) -> DataFrame:
    """The pairs of each cell and group that may hold the nearest point: their least distance is within the best of the greatest."""
    bounded = pairs.withColumn("_low", distance - slack).withColumn("_high", distance + slack)
    best = F.min("_high").over(Window.partitionBy(cell, *groups))
    return bounded.withColumn("_best", best).where("_low <= _best").drop("_low", "_high", "_best")


def nearest(
    left: DataFrame,
    right: DataFrame,
    groups: Sequence[str],
    left_key: str = "property_id",
    id_col: str = "poi_id",
    per_cell: int = 64,
    per_tile: int = 500,
    materialize=lambda df: df,
    summary: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Nearest right row of each group for every left row, at any distance.

    ``left``: ``left_key``, lon, lat. ``right``: ``id_col``, lon, lat and the
    ``groups`` columns. Ties go to the lowest id; a group without rows has none.

    The search goes down a tree of cells on both sides at once, from the last level
    with few occupied cells in all. At every level, a cell with left rows keeps, for each group, only the cells that can hold the
    nearest row for one of its points; the others' children are never looked at.
    In the end each occupied cell has the right rows that can win, a small multiple of those in
    a cell of its size, and its left rows search only them (see ``tiles.nearest_rows``).
    Cells are small enough when they hold ``per_cell`` right rows of a group and ``per_tile``
    left rows on average. Of right rows of a group at the same position only the lowest id is searched.
    ``materialize`` is applied to these rows and to the occupied cells of both sides.

    With ``summary``, the result is what it makes of each tile instead, in ``schema``: it gets the left rows
    with all their columns, one row of ``groups`` for each group, and the distances of all left rows (down) to all
    groups (across). There may be no group.
    """
    tree = CellTree()
    types = {f.name: f.dataType for f in [*left.schema.fields, *right.schema.fields]}
    right = materialize(right.groupBy(*groups, "lon", "lat").agg(F.min(id_col).alias(id_col)))
    first, depth = tree.levels(right, groups, per_cell)
    depth = max(depth, tree.levels(left, [], per_tile)[1])
    placed = left.select(*(left.columns if summary else [left_key, "lon", "lat"]), tree.cell(F.col("lon"), F.col("lat"), depth).alias("_a"))
    rows = right.select(id_col, *groups, F.col("lon").alias("_rlon"), F.col("lat").alias("_rlat"), tree.cell(F.col("lon"), F.col("lat"), depth).alias("_b"))
    asking, holding = materialize(placed.select("_a").distinct()), materialize(rows.select("_b", *groups).distinct())

    def at(level: int, cells: DataFrame, name: str) -> DataFrame:
        return cells if level == depth else cells.withColumn(name, tree.ancestor(F.col(name), depth - level)).distinct()

    def between(level: int) -> tuple[Column, Column]:
        a, b = F.col("_a"), F.col("_b")
        return haversine_m(*tree.centre(a, level), *tree.centre(b, level)), tree.radius_m(a, level) + tree.radius_m(b, level)

    top = at(first, holding, "_b")
    occupied = [r[0] for r in top.select("_b").distinct().collect()]  # few by the choice of the level
    pairs = at(first, asking, "_a").select("_a", F.explode(F.lit(np.array(occupied, np.int64))).alias("_b")).join(top, "_b")
    for level in range(first + 1, depth + 1):
        pairs = _can_win(pairs, "_a", groups, *between(level - 1)).withColumnsRenamed({"_a": "_pa", "_b": "_pb"})
        finer = at(level, asking, "_a").withColumn("_pa", tree.ancestor(F.col("_a"), 1))
        held = at(level, holding, "_b").withColumn("_pb", tree.ancestor(F.col("_b"), 1))
        pairs = pairs.join(finer, "_pa").join(held, ["_pb", *groups]).select("_a", "_b", *groups)
    found = _can_win(pairs, "_a", groups, *between(depth)).join(rows, ["_b", *groups])
    to_row = haversine_m(*tree.centre(F.col("_a"), depth), F.col("_rlon"), F.col("_rlat"))
    candidates = _can_win(found, "_a", groups, to_row, tree.radius_m(F.col("_a"), depth)).drop("_b")
    schema = schema or StructType([StructField(c, types[c]) for c in (left_key, *groups, id_col)] + [StructField("dist_m", DoubleType())])

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or (others.empty and summary is None):
            return pd.DataFrame(columns=schema.names, dtype=object)
        if others.empty:
            return summary(own, others[list(groups)], np.zeros((len(own), 0)))[schema.names]
        others = others.assign(_g=others.groupby(list(groups), dropna=False).ngroup()).sort_values(["_g", id_col], ignore_index=True)
        starts = np.flatnonzero(others["_g"].diff().to_numpy() != 0)
        at, distance = nearest_rows(*(side[c].to_numpy(float) for side, c in ((own, "lon"), (own, "lat"), (others, "_rlon"), (others, "_rlat"))), starts)
        if summary is not None:
            return summary(own, others[list(groups)].take(starts), distance)[schema.names]
        best = others[[*groups, id_col]].take(at.ravel()).reset_index(drop=True)
        return best.assign(**{left_key: np.repeat(own[left_key].to_numpy(), len(starts)), "dist_m": distance.ravel()})[schema.names]

    return by_tile(placed, candidates, ["_a"], search, schema)
