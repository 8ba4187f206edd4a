"""Heat-map density surfaces and colours as tables of map cells.

Each point spreads ``weight * intensity * exp(-4.5 (d/R)^2) / sqrt(2 pi)`` to
every 4-pixel cell whose centre lies within R pixels of it. A point reaches at
most ``(2 * ceil(R / 4) + 1)^2`` cells (441 at zoom 14), the contributions are
summed per cell with map-side partial aggregation, and no cell list ever
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.heat import (
    INTENSITY_RAMP,
    KERNEL_EXPONENT,
    KERNEL_NORM,
    MERCATOR_MAX_LAT,
    RADIUS_RAMP_PX,
    clamp_zoom,
    color_channel,
    heat_weight,
    mercator_px,
    ramp,
)


def heat_weights(points: DataFrame) -> DataFrame:
    """Each layer point's heat weight: growth clamped to [0, 1], NULL or NaN as 0."""
    return points.select("file_id", "feature_index", heat_weight(F.col("growth")).alias("weight"))


def heat_grid(
    points: DataFrame,
    zoom: float = 10,
    cell_px: int = 4,
    weight_col: str = "weight",
    viewport: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Density per map cell at ``zoom`` (clamped to 8..14), cells with density > 0.

    ``points`` holds lon, lat and ``weight_col``; points without a position or
    beyond the Mercator latitude limit are dropped, and weight-0 points are
    dropped early because they add nothing. A ``viewport`` (west, south, east,
    north in degrees) keeps the cells centred in it, each with its full density:
    points outside count as far as they reach in.
    """
    z = clamp_zoom(zoom)
    intensity = ramp(z, INTENSITY_RAMP)
    radius = ramp(z, RADIUS_RAMP_PX)
    half = cell_px / 2.0
    x, y = mercator_px(F.col("lon"), F.col("lat"), z)
    pts = points.where(
        F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & ~F.isnan("lon")
        & ~F.isnan("lat")
        & (F.abs(F.col("lat")) <= MERCATOR_MAX_LAT)
        & (F.col(weight_col) > 0)
    ).select(x.alias("_x"), y.alias("_y"), F.col(weight_col).alias("_w"))

    def inside(px, py, margin: float = 0.0):
        west, south, east, north = map(F.lit, viewport)
        left, top = mercator_px(west, north, z)
        right, bottom = mercator_px(east, south, z)
        return px.between(left - margin, right + margin) & py.between(top - margin, bottom + margin)

    if viewport:
        pts = pts.where(inside(F.col("_x"), F.col("_y"), radius))

    def cell_range(c: str):
        lo = F.ceil((F.col(c) - radius - half) / cell_px)
        hi = F.floor((F.col(c) + radius - half) / cell_px)
        return F.sequence(lo, hi)

    spread = pts.select(
        "_x", "_y", "_w", F.explode(cell_range("_x")).alias("cell_x")
    ).select("*", F.explode(cell_range("_y")).alias("cell_y"))
    if viewport:
        spread = spread.where(inside(F.col("cell_x") * cell_px + half, F.col("cell_y") * cell_px + half))
    dx = F.col("cell_x") * cell_px + half - F.col("_x")
    dy = F.col("cell_y") * cell_px + half - F.col("_y")
    d2 = dx * dx + dy * dy
    contrib = F.col("_w") * intensity * F.exp(-KERNEL_EXPONENT * d2 / (radius * radius)) * KERNEL_NORM
    return (
        spread.where(d2 <= radius * radius)
        .groupBy("cell_x", "cell_y")
        .agg(F.sum(contrib).alias("density"))
        .where(F.col("density") > 0)
        .select(F.lit(z).alias("zoom"), F.col("cell_x").cast("long"), F.col("cell_y").cast("long"), "density")
    )


def heat_colors(grid: DataFrame) -> DataFrame:
    """Add the green-yellow-red colour of each cell, before the layer opacity."""
    d = F.col("density")
    return grid.select(
        "*",
        color_channel(d, 1).alias("r"),
        color_channel(d, 2).alias("g"),
        color_channel(d, 3).alias("b"),
        color_channel(d, 4).alias("a"),
    )


def heat_tiles(points: DataFrame, zooms=range(8, 15), weight_col: str = "weight") -> DataFrame:
    """Coloured heat grids for several zoom levels in one table, keyed by zoom and cell."""
    parts = [heat_colors(heat_grid(points, z, weight_col=weight_col)) for z in zooms]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
