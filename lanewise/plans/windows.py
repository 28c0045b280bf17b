"""Lane monitoring over recorded traces, windowed on simulation time.

The recorded traces are replayed in batch with the monitoring aggregates of
the stream jobs: event time is the simulation origin (2024-05-06 06:00:00
UTC) plus ``timestep_time`` seconds, rows without a time are dropped, and
windows are epoch-aligned (the origin is a multiple of every window size
used here).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.clock import simulation_time
from lanewise.operators.feeds import repeat_trace
from lanewise.operators.filters import with_time
from lanewise.operators.windows import (
    EVENT_TIME,
    SLIDING_2M_30S,
    TUMBLING_1H,
    TUMBLING_2M,
    TUMBLING_50S,
    lane_distinct_vehicles,
    lane_energy_sum,
    lane_pollution_avg,
    lane_pollution_sum,
    lane_record_count,
    lane_vehicle_sketches,
    rollup_vehicle_sketches,
)
from lanewise.schemas import REPLAY_PERIOD, SIMULATION_ORIGIN_EPOCH, WINDOW_POLLUTANTS
from lanewise.session import use_utc, work_dir
from lanewise.sources.tables import emission_trace, fcd_trace

_POLLUTANTS = [src for src, _ in WINDOW_POLLUTANTS]


def on_simulation_clock(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` of rows with a time and stamp them with their event time."""
    rows = with_time(df.select("timestep_time", *columns))
    return rows.select(*columns, simulation_time("timestep_time").alias(EVENT_TIME))


def lane_pollution_mean_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution per lane and 50-second window of the emission trace."""
    use_utc(spark)
    rows = on_simulation_clock(emission_trace(spark, data_dir), ["vehicle_lane", *_POLLUTANTS])
    return lane_pollution_avg(rows, TUMBLING_50S)


def lane_pollution_mean_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution per lane over 2-minute windows sliding every 30 seconds."""
    use_utc(spark)
    rows = on_simulation_clock(emission_trace(spark, data_dir), ["vehicle_lane", *_POLLUTANTS])
    return lane_pollution_avg(rows, SLIDING_2M_30S)


def lane_pollution_sum_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed pollution per lane and 2-minute window; records without a lane dropped."""
    use_utc(spark)
    rows = on_simulation_clock(emission_trace(spark, data_dir), ["vehicle_lane", *_POLLUTANTS])
    return lane_pollution_sum(rows, TUMBLING_2M)


def lane_pollution_sum_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed pollution per lane over 2-minute windows sliding every 30 seconds."""
    use_utc(spark)
    rows = on_simulation_clock(emission_trace(spark, data_dir), ["vehicle_lane", *_POLLUTANTS])
    return lane_pollution_sum(rows, SLIDING_2M_30S)


def lane_record_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid position records per lane and 2-minute window."""
    use_utc(spark)
    rows = on_simulation_clock(fcd_trace(spark, data_dir), ["vehicle_lane", "vehicle_id"])
    return lane_record_count(rows, TUMBLING_2M)


def lane_record_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid position records per lane over 2-minute windows sliding every 30 seconds."""
    use_utc(spark)
    rows = on_simulation_clock(fcd_trace(spark, data_dir), ["vehicle_lane", "vehicle_id"])
    return lane_record_count(rows, SLIDING_2M_30S)


def lane_energy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel and electricity used per lane and 2-minute window."""
    use_utc(spark)
    rows = on_simulation_clock(
        emission_trace(spark, data_dir), ["vehicle_lane", "vehicle_fuel", "vehicle_electricity"]
    )
    return lane_energy_sum(rows, TUMBLING_2M)


def lane_distinct_vehicles_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct vehicles per lane and 50-second window of the position trace."""
    use_utc(spark)
    rows = on_simulation_clock(fcd_trace(spark, data_dir), ["vehicle_lane", "vehicle_id"])
    return lane_distinct_vehicles(rows, TUMBLING_50S, method="exact")


def lane_distinct_vehicles_approx(spark: SparkSession, data_dir: str, method: str = "sketch") -> DataFrame:
    """Estimated distinct vehicles per lane and 50-second window (rsd about 0.008)."""
    use_utc(spark)
    rows = on_simulation_clock(fcd_trace(spark, data_dir), ["vehicle_lane", "vehicle_id"])
    return lane_distinct_vehicles(rows, TUMBLING_50S, method=method)


def store_vehicle_sketches(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write per-lane, per-50-second-window distinct-vehicle sketches as a table.

    The sketches are mergeable: any coarser epoch-aligned window is answered
    by merging them, without reading the trace again.  Returns the path.
    """
    use_utc(spark)
    path = path or work_dir(spark, "vehicle-sketches")
    rows = on_simulation_clock(fcd_trace(spark, data_dir), ["vehicle_lane", "vehicle_id"])
    lane_vehicle_sketches(rows, TUMBLING_50S).write.mode("overwrite").parquet(path)
    return path


def lane_distinct_vehicles_hourly(spark: SparkSession, data_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Estimated distinct vehicles per lane and simulated hour, merged from stored sketches."""
    path = sketches_path or store_vehicle_sketches(spark, data_dir)
    return rollup_vehicle_sketches(spark.read.parquet(path), TUMBLING_1H)


def replay_laps_window_means(
    spark: SparkSession, data_dir: str, laps: int = 3, period: float = REPLAY_PERIOD
) -> DataFrame:
    """Mean pollution per lane and 50-second window over a trace replayed ``laps`` times."""
    use_utc(spark)
    trace = emission_trace(spark, data_dir).select("timestep_time", "vehicle_lane", *_POLLUTANTS)
    replayed = repeat_trace(trace, laps, period).drop("lap")
    return lane_pollution_avg(on_simulation_clock(replayed, ["vehicle_lane", *_POLLUTANTS]), TUMBLING_50S)


# Reference SQL (DuckDB) ----------------------------------------------------
# Window ends are computed arithmetically from epoch seconds.


def sql_label(end_epoch: str) -> str:
    return f"strftime(make_timestamp(CAST(({end_epoch}) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S')"


def sql_tumbling(size: int, source: str) -> str:
    e = f"({SIMULATION_ORIGIN_EPOCH} + timestep_time)"
    return (
        f"SELECT *, {sql_label(f'(floor({e} / {size}) + 1) * {size}')} AS Date "
        f"FROM ({source}) s WHERE timestep_time IS NOT NULL"
    )


def sql_sliding(size: int, slide: int, source: str) -> str:
    e = f"({SIMULATION_ORIGIN_EPOCH} + timestep_time)"
    n = size // slide
    return (
        f"SELECT * EXCLUDE (k), {sql_label(f'(floor({e} / {slide}) + 1 + k) * {slide}')} AS Date "
        f"FROM (SELECT *, unnest(range({n})) AS k FROM ({source}) s0) s "
        f"WHERE timestep_time IS NOT NULL"
    )


def sql_means(windowed: str) -> str:
    cols = ", ".join(f"avg({s}) AS {d}" for s, d in WINDOW_POLLUTANTS)
    return f"SELECT Date, vehicle_lane AS LaneId, {cols} FROM ({windowed}) w GROUP BY Date, vehicle_lane"


def sql_sums(windowed: str) -> str:
    cols = ", ".join(f"sum({s}) AS {d}" for s, d in WINDOW_POLLUTANTS)
    return (
        f"SELECT Date, vehicle_lane AS LaneId, {cols} FROM ({windowed}) w "
        f"WHERE vehicle_lane IS NOT NULL GROUP BY Date, vehicle_lane"
    )


def sql_record_counts(windowed: str) -> str:
    return (
        f"SELECT Date, vehicle_lane AS LaneId, CAST(count(*) AS BIGINT) AS VehicleCount FROM ({windowed}) w "
        f"WHERE vehicle_lane IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY Date, vehicle_lane"
    )


LANE_POLLUTION_MEAN_WINDOWS_SQL = sql_means(sql_tumbling(50, "SELECT * FROM emission_trace"))
LANE_POLLUTION_MEAN_SLIDING_SQL = sql_means(sql_sliding(120, 30, "SELECT * FROM emission_trace"))
LANE_POLLUTION_SUM_WINDOWS_SQL = sql_sums(sql_tumbling(120, "SELECT * FROM emission_trace"))
LANE_POLLUTION_SUM_SLIDING_SQL = sql_sums(sql_sliding(120, 30, "SELECT * FROM emission_trace"))
LANE_RECORD_COUNT_WINDOWS_SQL = sql_record_counts(sql_tumbling(120, "SELECT * FROM fcd_trace"))
LANE_RECORD_COUNT_SLIDING_SQL = sql_record_counts(sql_sliding(120, 30, "SELECT * FROM fcd_trace"))

LANE_ENERGY_WINDOWS_SQL = (
    "SELECT Date, vehicle_lane AS LaneId, sum(vehicle_fuel) AS LaneFuel, "
    "sum(vehicle_electricity) AS LaneElectricity, CAST(count(*) AS BIGINT) AS records "
    f"FROM ({sql_tumbling(120, 'SELECT * FROM emission_trace')}) w GROUP BY Date, vehicle_lane"
)

LANE_DISTINCT_VEHICLES_WINDOWS_SQL = (
    "SELECT Date, vehicle_lane AS LaneId, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS VehicleCount "
    f"FROM ({sql_tumbling(50, 'SELECT * FROM fcd_trace')}) w GROUP BY Date, vehicle_lane"
)

REPLAY_LAPS_WINDOW_MEANS_SQL = sql_means(
    sql_tumbling(
        50,
        f"SELECT * EXCLUDE (lap) REPLACE (timestep_time + lap * {REPLAY_PERIOD} AS timestep_time) "
        "FROM (SELECT *, unnest(range(3)) AS lap FROM emission_trace) t",
    )
)

