"""Radius search over the position trace: which vehicles were near a point.

The search keeps rows in a simulation-time range whose vehicle type contains
a text and that lie strictly within a radius of a point, then reduces them to
one row per vehicle (its earliest sighting) and counts the vehicles.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
are the standard search around the Brandenburg Gate (52.517871 N, 13.380510 E,
200 m, seconds 500 to 1000, trucks).  The ``*_SQL`` constants state each
result in DuckDB SQL over tables registered under their names; tests compare
the Spark plans with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.dedup import count_vehicles, one_row_per_vehicle
from lanewise.operators.filters import (
    in_time_range,
    of_vehicle_type,
    with_distance_km,
    within_radius,
)
from lanewise.schemas import FCD_FIELDS
from lanewise.session import stored
from lanewise.sources.tables import emission_trace, fcd_trace

CENTRE_LAT = 52.517871
CENTRE_LON = 13.380510
RADIUS_KM = 0.2
TIME_START = 500.0
TIME_END = 1000.0
VEHICLE_TYPE = "truck"


def qualifying_positions(
    df: DataFrame,
    lat: float,
    lon: float,
    km: float,
    start: float,
    end: float,
    vehicle_type: str = "",
    keep_distance: bool = False,
) -> DataFrame:
    """Rows in [start, end] whose type contains the text, strictly within ``km``."""
    rows = of_vehicle_type(in_time_range(df, start, end), vehicle_type)
    return within_radius(rows, lat, lon, km, keep_distance=keep_distance)


def vehicles_near(
    spark: SparkSession,
    data_dir: str,
    lat: float = CENTRE_LAT,
    lon: float = CENTRE_LON,
    km: float = RADIUS_KM,
    start: float = TIME_START,
    end: float = TIME_END,
    vehicle_type: str = VEHICLE_TYPE,
    report: Callable[[str], None] | None = print,
) -> DataFrame:
    """One row per vehicle seen within ``km`` of the point during [start, end].

    The row kept is the vehicle's earliest qualifying sighting.  When
    ``report`` is given, the number of vehicles found is reported through it;
    the per-vehicle result is stored first, so counting and returning it
    read the trace once.
    """
    rows = qualifying_positions(fcd_trace(spark, data_dir), lat, lon, km, start, end, vehicle_type)
    found = one_row_per_vehicle(rows)
    if report is not None:
        found = stored(found, "vehicles-near")
        report(f"vehicles found near ({lat}, {lon}) within {km} km: {found.count()}")
    return found


def vehicles_near_count(
    spark: SparkSession,
    data_dir: str,
    lat: float = CENTRE_LAT,
    lon: float = CENTRE_LON,
    km: float = RADIUS_KM,
    start: float = TIME_START,
    end: float = TIME_END,
    vehicle_type: str = VEHICLE_TYPE,
) -> DataFrame:
    """One row ``n``: how many vehicles the radius search finds (the null id counts once)."""
    rows = qualifying_positions(fcd_trace(spark, data_dir), lat, lon, km, start, end, vehicle_type)
    return count_vehicles(rows)


def vehicle_rows_near(
    spark: SparkSession,
    data_dir: str,
    lat: float = CENTRE_LAT,
    lon: float = CENTRE_LON,
    km: float = RADIUS_KM,
    start: float = TIME_START,
    end: float = TIME_END,
    vehicle_type: str = "",
) -> DataFrame:
    """Every qualifying position row, repeats included, with its ``distance_km``."""
    return qualifying_positions(
        fcd_trace(spark, data_dir), lat, lon, km, start, end, vehicle_type, keep_distance=True
    )


def distance_to_point(
    spark: SparkSession, data_dir: str, lat: float = CENTRE_LAT, lon: float = CENTRE_LON
) -> DataFrame:
    """Each position row's id, time, coordinates and distance in km from the point."""
    rows = fcd_trace(spark, data_dir).select("vehicle_id", "timestep_time", "vehicle_x", "vehicle_y")
    return with_distance_km(rows, lat, lon)


def first_sighting_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest position row of every vehicle in the whole trace."""
    return one_row_per_vehicle(fcd_trace(spark, data_dir))


def count_distinct_vehicles(
    spark: SparkSession, data_dir: str, start: float = TIME_START, end: float = TIME_END
) -> DataFrame:
    """One row ``n``: distinct vehicle ids in the emission trace during [start, end]."""
    rows = in_time_range(emission_trace(spark, data_dir).select("timestep_time", "vehicle_id"), start, end)
    return count_vehicles(rows)


# Reference SQL (DuckDB) ----------------------------------------------------


def haversine_sql(lat: float, lon: float) -> str:
    """The great-circle distance in km from (lat, lon) as a DuckDB expression."""
    h = (
        f"(power(sin(radians(vehicle_y - {lat}) / 2), 2) + "
        f"cos(radians({lat})) * cos(radians(vehicle_y)) * "
        f"power(sin(radians(vehicle_x - {lon}) / 2), 2))"
    )
    # CASE, not least(): least() skips nulls and would invent a distance.
    return f"2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END))"


_FCD_COLS = ", ".join(n for n, _ in FCD_FIELDS)
_FCD_TIEBREAK = ", ".join(f"{n} NULLS FIRST" for n, _ in FCD_FIELDS if n not in ("timestep_time", "vehicle_id"))

VEHICLE_ROWS_NEAR_SQL = f"""
SELECT {_FCD_COLS}, {haversine_sql(CENTRE_LAT, CENTRE_LON)} AS distance_km
FROM fcd_trace
WHERE timestep_time BETWEEN {TIME_START} AND {TIME_END}
  AND contains(vehicle_type, '')
  AND {haversine_sql(CENTRE_LAT, CENTRE_LON)} < {RADIUS_KM}
"""

_TRUCKS_NEAR = f"""
SELECT * FROM fcd_trace
WHERE timestep_time BETWEEN {TIME_START} AND {TIME_END}
  AND contains(vehicle_type, '{VEHICLE_TYPE}')
  AND {haversine_sql(CENTRE_LAT, CENTRE_LON)} < {RADIUS_KM}
"""

VEHICLES_NEAR_SQL = f"""
SELECT {_FCD_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY timestep_time NULLS LAST, {_FCD_TIEBREAK}) AS rn
  FROM ({_TRUCKS_NEAR}) q
) WHERE rn = 1
"""

VEHICLES_NEAR_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT vehicle_id)
            + coalesce(max(CASE WHEN vehicle_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS n
FROM ({_TRUCKS_NEAR}) q
"""

DISTANCE_TO_POINT_SQL = f"""
SELECT vehicle_id, timestep_time, vehicle_x, vehicle_y,
       {haversine_sql(CENTRE_LAT, CENTRE_LON)} AS distance_km
FROM fcd_trace
"""

FIRST_SIGHTING_PER_VEHICLE_SQL = f"""
SELECT {_FCD_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY timestep_time NULLS LAST, {_FCD_TIEBREAK}) AS rn
  FROM fcd_trace
) WHERE rn = 1
"""

COUNT_DISTINCT_VEHICLES_SQL = f"""
SELECT CAST(count(DISTINCT vehicle_id)
            + coalesce(max(CASE WHEN vehicle_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS n
FROM emission_trace
WHERE timestep_time BETWEEN {TIME_START} AND {TIME_END}
"""

__all__ = [
    "vehicles_near",
    "vehicles_near_count",
    "vehicle_rows_near",
    "distance_to_point",
    "first_sighting_per_vehicle",
    "count_distinct_vehicles",
    "qualifying_positions",
]
