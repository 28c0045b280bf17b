"""Row filters of the search, report and monitoring jobs.

All are plain ``DataFrame -> DataFrame`` functions that work on batch and
streaming frames alike and keep their predicates simple enough to reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.geo import bounding_box, distance_km


def in_time_range(df: DataFrame, start: float, end: float, column: str = "timestep_time") -> DataFrame:
    """Keep rows with ``start <= time <= end`` (both ends inclusive); null time is dropped."""
    return df.filter(F.col(column).between(float(start), float(end)))


def of_vehicle_type(df: DataFrame, text: str = "") -> DataFrame:
    """Keep rows whose type contains ``text`` as a case-sensitive substring.

    The empty text keeps every row with a non-null type.
    """
    return df.filter(F.col("vehicle_type").contains(text))


def with_distance_km(df: DataFrame, lat: float, lon: float, name: str = "distance_km") -> DataFrame:
    """Add the great-circle distance in km from (lat, lon); null for a null coordinate."""
    return df.withColumn(name, distance_km(lat, lon))


def within_radius(
    df: DataFrame, lat: float, lon: float, km: float, keep_distance: bool = False
) -> DataFrame:
    """Keep rows strictly closer than ``km`` to (lat, lon); null coordinates never qualify.

    A bounding box on the raw coordinates goes first so the scan can skip
    data; the exact distance then decides.
    """
    out = df.filter(bounding_box(lat, lon, km))
    if keep_distance:
        out = out.withColumn("distance_km", distance_km(lat, lon))
        return out.filter(F.col("distance_km") < float(km))
    return out.filter(distance_km(lat, lon) < float(km))


def valid_emissions(df: DataFrame) -> DataFrame:
    """Drop emission records without a lane (an empty lane passes)."""
    return df.filter(F.col("vehicle_lane").isNotNull())


def valid_positions(df: DataFrame) -> DataFrame:
    """Drop position records without a lane or a vehicle id (empty text passes)."""
    return df.filter(F.col("vehicle_lane").isNotNull() & F.col("vehicle_id").isNotNull())


def with_time(df: DataFrame, column: str = "timestep_time") -> DataFrame:
    """Drop rows whose simulation time is null."""
    return df.filter(F.col(column).isNotNull())
