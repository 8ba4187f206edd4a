"""Position validity, reconciliation and great-circle distance as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8


def valid_position(lon: Column, lat: Column) -> Column:
    """Both coordinates present, not NaN, lat in [-90, 90] and lon in [-180, 180]."""
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def valid_geom(geom: str = "geom") -> Column:
    """A stored point struct that holds a valid position."""
    g = F.col(geom)
    return g.isNotNull() & valid_position(g["lon"], g["lat"])


def own_position_columns(geom: str = "geom", lon: str = "lon", lat: str = "lat") -> dict[str, Column]:
    """The dwelling's own position: ``geom`` if valid, else lat/lon if valid, else NULL.

    Returns Columns for ``own_lon``, ``own_lat`` and ``source`` ('geom', 'latlon' or NULL).
    """
    g_ok = valid_geom(geom)
    ll_ok = valid_position(F.col(lon), F.col(lat))
    return {
        "own_lon": F.when(g_ok, F.col(geom)["lon"]).when(ll_ok, F.col(lon)),
        "own_lat": F.when(g_ok, F.col(geom)["lat"]).when(ll_ok, F.col(lat)),
        "source": F.when(g_ok, F.lit("geom")).when(ll_ok, F.lit("latlon")),
    }


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``.

    Inputs must be valid positions; the argument of asin is capped at 1 so
    rounding never yields NaN for antipodal points.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return 2.0 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def normalized_city(col: str = "city_name") -> Column:
    """City key: surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
