"""Great-circle distance as a column expression, evaluated in the JVM inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_a(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """The haversine term a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2), angles in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    half_dlat = (p2 - p1) / 2
    half_dlon = (F.radians(_col(lon2)) - F.radians(_col(lon1))) / 2
    s_lat = F.sin(half_dlat)
    s_lon = F.sin(half_dlon)
    return s_lat * s_lat + F.cos(p1) * F.cos(p2) * (s_lon * s_lon)


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Distance in kilometres on a sphere of radius 6371 km.

    ``a`` is capped at 1 with ``when`` rather than ``least``: ``least`` skips nulls and would turn
    a missing coordinate into half the Earth's circumference.
    """
    a = haversine_a(lat1, lon1, lat2, lon2)
    capped = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.asin(F.sqrt(capped))


def metres(km: Column) -> Column:
    """Whole metres, rounded half away from zero; sums and comparisons use these exact values."""
    return F.round(km * 1000).cast("bigint")
