"""Great-circle distance and speed as Spark column expressions.

Both stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in km.
EARTH_RADIUS_KM = 6371.0

# Kilometres per degree of latitude on that sphere (2 * pi * R / 360).
KM_PER_DEGREE = 111.19492664455873


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``h`` is capped at 1 so that rounding can never push ``sqrt(1 - h)`` to
    NaN. The cap leaves NaN alone: ``least(1, h)`` would turn a NaN coordinate
    into a half-circumference instead of propagating it. Null in, null out.
    """
    lat1_r = F.radians(_col(lat1))
    lon1_r = F.radians(_col(lon1))
    lat2_r = F.radians(_col(lat2))
    lon2_r = F.radians(_col(lon2))
    dlat = lat2_r - lat1_r
    dlon = lon2_r - lon1_r
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1_r) * F.cos(lat2_r) * F.pow(F.sin(dlon / 2), 2)
    h = F.when((h > 1.0) & ~F.isnan(h), F.lit(1.0)).otherwise(h)
    return F.lit(EARTH_RADIUS_KM) * (F.atan2(F.sqrt(h), F.sqrt(1.0 - h)) * 2.0)


def speed_kmh(distance_km, step_seconds: float = 1.0) -> Column:
    """Speed in km/h for a distance covered in ``step_seconds``."""
    speed = _col(distance_km) * 3600.0
    if step_seconds != 1.0:
        speed = speed / float(step_seconds)
    return speed
