"""Great-circle distance and a pushable bounding box around a point.

Coordinates are degrees: ``vehicle_y`` is the latitude and ``vehicle_x`` the
longitude.  The distance is the haversine form on a sphere of radius 6371 km,
which is well conditioned for the short distances a radius search uses (the
law-of-cosines form loses every digit near the centre and can produce NaN).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat: float, lon: float, lat_col="vehicle_y", lon_col="vehicle_x") -> Column:
    """Kilometres from (lat, lon) to each row's point; null if a coordinate is null.

    The haversine term is clamped to [0, 1] with ``when`` so rounding can never
    produce NaN; ``least``/``greatest`` would skip nulls and invent a distance.
    """
    lat_c = F.col(lat_col) if isinstance(lat_col, str) else lat_col
    lon_c = F.col(lon_col) if isinstance(lon_col, str) else lon_col
    phi0 = math.radians(lat)
    lam0 = math.radians(lon)
    dphi = F.radians(lat_c) - F.lit(phi0)
    dlam = F.radians(lon_c) - F.lit(lam0)
    h = F.pow(F.sin(dphi / 2), 2) + F.lit(math.cos(phi0)) * F.cos(F.radians(lat_c)) * F.pow(
        F.sin(dlam / 2), 2
    )
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def bounding_box(lat: float, lon: float, km: float, lat_col="vehicle_y", lon_col="vehicle_x") -> Column:
    """A box that holds every point closer than ``km`` to (lat, lon).

    Plain comparisons on the raw columns reach the Parquet reader as pushed
    filters, so row groups far from the point are skipped before any
    trigonometry runs.  A small margin keeps rounding from excluding a row the
    exact distance would keep.  The longitude bound is left out near a pole
    and where the box would cross the antimeridian.
    """
    margin = 1e-9
    ang = km / EARTH_RADIUS_KM
    dlat = math.degrees(ang) * (1 + 1e-9) + margin
    cond = F.col(lat_col).between(lat - dlat, lat + dlat)
    phi0 = math.radians(lat)
    if ang < math.pi / 2 and abs(lat) + math.degrees(ang) < 89.0:
        ratio = math.sin(ang) / math.cos(phi0)
        if ratio < 1.0:
            dlon = math.degrees(math.asin(ratio)) * (1 + 1e-9) + margin
            if -180.0 <= lon - dlon and lon + dlon <= 180.0:
                cond = cond & F.col(lon_col).between(lon - dlon, lon + dlon)
    return cond
