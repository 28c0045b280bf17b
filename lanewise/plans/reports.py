"""Per-lane emission and energy reports over the emission trace.

Each report filters the trace, then computes count, min, max, mean and sample
standard deviation of several measures per lane in one grouped aggregation
(one scan of the trace for all measures), returned as one row per lane and
measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.filters import in_time_range, of_vehicle_type, within_radius
from lanewise.operators.stats import lane_stats
from lanewise.plans.search import CENTRE_LAT, CENTRE_LON, haversine_sql
from lanewise.schemas import ALL_MEASURES, ENERGY_MEASURES, POLLUTION_REPORT_MEASURES
from lanewise.sources.tables import emission_trace

TIME_START = 500.0
TIME_END = 1000.0
NEAR_RADIUS_KM = 1.0
NEAR_START = 0.0
NEAR_END = 3600.0


def _trace(spark: SparkSession, data_dir: str, measures: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    cols = ["vehicle_lane", *extra, *measures]
    return emission_trace(spark, data_dir).select(*dict.fromkeys(cols))


def lane_pollution_report(
    spark: SparkSession, data_dir: str, start: float = TIME_START, end: float = TIME_END
) -> DataFrame:
    """Statistics of the eight pollution and energy measures per lane, within [start, end]."""
    rows = in_time_range(_trace(spark, data_dir, POLLUTION_REPORT_MEASURES, ["timestep_time"]), start, end)
    return lane_stats(rows, POLLUTION_REPORT_MEASURES)


def lane_energy_report(
    spark: SparkSession, data_dir: str, start: float = TIME_START, end: float = TIME_END
) -> DataFrame:
    """Statistics of electricity and fuel use per lane, within [start, end]."""
    rows = in_time_range(_trace(spark, data_dir, ENERGY_MEASURES, ["timestep_time"]), start, end)
    return lane_stats(rows, ENERGY_MEASURES)


def lane_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of all ten numeric measures per lane over the whole trace."""
    return lane_stats(_trace(spark, data_dir, ALL_MEASURES), ALL_MEASURES)


def lane_report_by_type(spark: SparkSession, data_dir: str, vehicle_type: str = "truck") -> DataFrame:
    """The eight-measure report for vehicles whose type contains a text, whole trace."""
    rows = of_vehicle_type(_trace(spark, data_dir, POLLUTION_REPORT_MEASURES, ["vehicle_type"]), vehicle_type)
    return lane_stats(rows, POLLUTION_REPORT_MEASURES)


def pollution_near_point(
    spark: SparkSession,
    data_dir: str,
    lat: float = CENTRE_LAT,
    lon: float = CENTRE_LON,
    km: float = NEAR_RADIUS_KM,
    start: float = NEAR_START,
    end: float = NEAR_END,
) -> DataFrame:
    """The eight-measure report for records within ``km`` of a point during [start, end]."""
    rows = _trace(spark, data_dir, POLLUTION_REPORT_MEASURES, ["timestep_time", "vehicle_x", "vehicle_y"])
    rows = within_radius(in_time_range(rows, start, end), lat, lon, km)
    return lane_stats(rows, POLLUTION_REPORT_MEASURES)


# Reference SQL (DuckDB) ----------------------------------------------------


def lane_stats_sql(source: str, measures: Sequence[str]) -> str:
    """Per-lane statistics of ``measures`` over the rows of ``source`` (a subquery)."""
    parts = [
        f"SELECT vehicle_lane, '{m}' AS measure, CAST(count({m}) AS BIGINT) AS n, "
        f"min({m}) AS min, max({m}) AS max, avg({m}) AS mean, stddev_samp({m}) AS stddev "
        f"FROM ({source}) q GROUP BY vehicle_lane"
        for m in measures
    ]
    return "\nUNION ALL\n".join(parts)


LANE_POLLUTION_REPORT_SQL = lane_stats_sql(
    f"SELECT * FROM emission_trace WHERE timestep_time BETWEEN {TIME_START} AND {TIME_END}",
    POLLUTION_REPORT_MEASURES,
)

LANE_ENERGY_REPORT_SQL = lane_stats_sql(
    f"SELECT * FROM emission_trace WHERE timestep_time BETWEEN {TIME_START} AND {TIME_END}",
    ENERGY_MEASURES,
)

LANE_MEASURE_STATS_SQL = lane_stats_sql("SELECT * FROM emission_trace", ALL_MEASURES)

LANE_REPORT_BY_TYPE_SQL = lane_stats_sql(
    "SELECT * FROM emission_trace WHERE contains(vehicle_type, 'truck')", POLLUTION_REPORT_MEASURES
)

POLLUTION_NEAR_POINT_SQL = lane_stats_sql(
    f"SELECT * FROM emission_trace WHERE timestep_time BETWEEN {NEAR_START} AND {NEAR_END} "
    f"AND {haversine_sql(CENTRE_LAT, CENTRE_LON)} < {NEAR_RADIUS_KM}",
    POLLUTION_REPORT_MEASURES,
)
