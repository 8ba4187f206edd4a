"""Web Mercator pixels, heat-map ramps and the colour ramp as Columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the Web Mercator square, in degrees.
MERCATOR_MAX_LAT = 85.051129

# Zoom range of the map layer and the heat-map ramps across it:
# intensity 1 -> 3 and radius 12 -> 40 pixels between zoom 8 and zoom 14.
MIN_ZOOM, MAX_ZOOM = 8.0, 14.0
INTENSITY_RAMP = (1.0, 3.0)
RADIUS_RAMP_PX = (12.0, 40.0)

# Colour stops by density: (density, red, green, blue, alpha); channels in
# 0..255, alpha in 0..1, linear in between and held past the last stop.
COLOR_STOPS = [
    (0.0, 0.0, 0.0, 0.0, 0.0),
    (0.3, 0.0, 200.0, 0.0, 1.0),
    (0.6, 255.0, 215.0, 0.0, 1.0),
    (1.0, 220.0, 0.0, 0.0, 1.0),
]
LAYER_OPACITY = 0.85

# Gaussian kernel: weight * intensity * exp(-4.5 (d/R)^2) / sqrt(2 pi) for d <= R.
KERNEL_EXPONENT = 4.5
KERNEL_NORM = 1.0 / math.sqrt(2.0 * math.pi)


def clamp_zoom(zoom: float) -> float:
    return min(max(float(zoom), MIN_ZOOM), MAX_ZOOM)


def ramp(zoom: float, lo_hi: tuple[float, float]) -> float:
    """Linear ramp across the zoom range, held at its ends."""
    z = clamp_zoom(zoom)
    lo, hi = lo_hi
    return lo + (hi - lo) * (z - MIN_ZOOM) / (MAX_ZOOM - MIN_ZOOM)


def world_width_px(zoom: float) -> float:
    return 512.0 * 2.0**zoom


def mercator_px(lon: Column, lat: Column, zoom: float) -> tuple[Column, Column]:
    """Pixel coordinates of a position in a world ``512 * 2^zoom`` pixels wide."""
    w = world_width_px(zoom)
    x = (lon + 180.0) / 360.0 * w
    y = (1.0 - F.ln(F.tan(math.pi / 4 + lat * math.pi / 360.0)) / math.pi) / 2.0 * w
    return x, y


def tile_xy(lon: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Slippy-map tile indices at an integer zoom."""
    n = float(2**zoom)
    x = F.floor((lon + 180.0) / 360.0 * n).cast("long")
    y = F.floor((1.0 - F.ln(F.tan(math.pi / 4 + lat * math.pi / 360.0)) / math.pi) / 2.0 * n).cast("long")
    return x, y


def heat_weight(growth: Column) -> Column:
    """Growth clamped to [0, 1]; NULL or NaN weighs 0."""
    g = F.coalesce(F.nanvl(growth, F.lit(None).cast("double")), F.lit(0.0))
    return F.least(F.greatest(g, F.lit(0.0)), F.lit(1.0))


def color_channel(density: Column, channel: int) -> Column:
    """One RGBA channel (1 red .. 4 alpha) of the colour ramp at ``density``."""
    expr = F.lit(COLOR_STOPS[-1][channel])
    for (d0, *c0), (d1, *c1) in reversed(list(zip(COLOR_STOPS, COLOR_STOPS[1:]))):
        v0, v1 = c0[channel - 1], c1[channel - 1]
        seg = F.lit(v0) + (density - d0) * ((v1 - v0) / (d1 - d0))
        expr = F.when(density <= d1, seg).otherwise(expr)
    first = COLOR_STOPS[0]
    return F.when(density <= first[0], F.lit(first[channel])).otherwise(expr)
