"""Great-circle distance and speed between payment points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), the sphere on which distances are measured.
EARTH_RADIUS_KM = 6371.0088
# The sphere of warehouses whose geography type is built on S2 cells.
WAREHOUSE_RADIUS_KM = 6371.01


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat, lon) -> Column:
    """True when both coordinates are present, not NaN, and the latitude is within ±90."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (F.abs(lat) <= 90.0)
    )


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km; NULL when either point is missing or invalid.

    The validity test comes before the clamp of ``h`` to 1: ``least(NULL, 1)``
    is 1, which would turn a missing point into half the globe.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    km = F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    return F.when(valid_point(lat1, lon1) & valid_point(lat2, lon2), km)


def chord_distance_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Central angle by ``atan2``, as geography engines compute it, times the radius of their sphere.

    On the same sphere it equals :func:`distance_km` up to rounding, but it is stable
    for antipodal and for nearly equal points.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    angle = F.lit(2.0) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))
    return F.when(valid_point(lat1, lon1) & valid_point(lat2, lon2), angle * F.lit(radius_km))


def speed_kmh(km, minutes) -> Column:
    """km per hour over a gap in whole minutes; NULL for a zero or missing gap."""
    km, minutes = _col(km), _col(minutes)
    return F.when(minutes > 0, km / (minutes / F.lit(60.0)))


def speed_kmh_seconds(km, seconds) -> Column:
    """km per hour over a gap in seconds, counting a gap below one second as one."""
    km, seconds = _col(km), _col(seconds)
    return F.when(seconds.isNotNull(), km / (F.greatest(seconds, F.lit(1)) / F.lit(3600.0)))


def distance_sql_body() -> str:
    """SQL body of the distance function for ``CREATE TEMPORARY FUNCTION``."""
    r2 = 2.0 * EARTH_RADIUS_KM
    h = (
        "POWER(SIN(RADIANS(lat2 - lat1) / 2), 2) + "
        "COS(RADIANS(lat1)) * COS(RADIANS(lat2)) * POWER(SIN(RADIANS(lon2 - lon1) / 2), 2)"
    )
    ok = " AND ".join(
        [
            "lat1 IS NOT NULL AND lon1 IS NOT NULL AND lat2 IS NOT NULL AND lon2 IS NOT NULL",
            "NOT isnan(lat1) AND NOT isnan(lon1) AND NOT isnan(lat2) AND NOT isnan(lon2)",
            "ABS(lat1) <= 90 AND ABS(lat2) <= 90",
        ]
    )
    return f"CASE WHEN {ok} THEN {r2!r}D * ASIN(SQRT(LEAST({h}, 1.0D))) END"
