"""Accounts of the traffic as a whole: trips, travel times, emissions by class and by place.

Each record of the traces stands for one second of one vehicle.  Records that are
equal in all columns count once.  Hours are whole hours of simulation time.  Sums
skip nulls and are null where there is no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import jams
from lanewise.operators.dedup import distinct_rows
from lanewise.operators.visits import lane_visits
from lanewise.plans.windows import lane_pollution_mean_windows, sql_means, sql_tumbling
from lanewise.schemas import DATE_FORMAT, SIMULATION_ORIGIN_EPOCH, WINDOW_POLLUTANTS
from lanewise.session import use_utc
from lanewise.sources.tables import emission_trace, fcd_trace

# Distance in metres, since speed is in metres per second; then pollutants and energy.
TRIP_SUMS = {
    "distance": "vehicle_speed",
    "CO": "vehicle_CO",
    "CO2": "vehicle_CO2",
    "HC": "vehicle_HC",
    "NOx": "vehicle_NOx",
    "PMx": "vehicle_PMx",
    "fuel": "vehicle_fuel",
    "electricity": "vehicle_electricity",
}
POLLUTANTS = ["CO", "CO2", "HC", "NOx", "PMx"]
CELLS_PER_DEGREE = 1000
EXPOSURE = {name.removeprefix("Lane").replace("Noise", "noise"): name for _, name in WINDOW_POLLUTANTS}


def _hour(seconds: str) -> Column:
    return F.floor(F.col(seconds) / 3600).alias("hour")


def lane_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vehicles take to pass each lane, by hour of entry: visits, mean and exact median seconds."""
    seconds = F.col("left") - F.col("entered")
    return lane_visits(fcd_trace(spark, data_dir)).groupBy("vehicle_lane", _hour("entered")).agg(
        F.count(F.lit(1)).alias("visits"), F.avg(seconds).alias("mean_seconds"), F.median(seconds).alias("median_seconds"))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's trip: when and where it began and ended, waiting time, distance, energy and emissions."""
    needed = ["vehicle_id", "timestep_time", "vehicle_lane", "vehicle_waiting", *TRIP_SUMS.values()]
    rows = emission_trace(spark, data_dir).filter("vehicle_id is not null and timestep_time is not null")
    time, lane = F.col("timestep_time"), F.col("vehicle_lane")

    def lane_at(order: Column) -> Column:
        return F.min(F.when(lane != "", F.struct(order.alias("at"), lane.alias("lane"))))["lane"]

    return distinct_rows(rows, needed).groupBy("vehicle_id").agg(
        F.min(time).alias("departure"),
        F.max(time).alias("arrival"),
        (F.max(time) - F.min(time)).alias("duration"),
        lane_at(time).alias("first_lane"),
        lane_at(-time).alias("last_lane"),
        F.count(F.when(F.col("vehicle_waiting") > 0, 1)).alias("waiting"),
        *[F.sum(column).alias(name) for name, column in TRIP_SUMS.items()])


def emission_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles, seconds, distance, emissions and energy by hour and emission class, with subtotals and a total.

    ``level`` is ``hour_class``, ``hour``, ``class`` or ``total``; it tells a subtotal from the
    group of rows without an hour or class.  One pass sums each vehicle's records, and all
    levels come from those sums, so vehicles are counted exactly at each of them.
    """
    rows = distinct_rows(emission_trace(spark, data_dir), ["timestep_time", "vehicle_eclass", "vehicle_id", *TRIP_SUMS.values()])
    sums = [F.sum(column).alias(name) for name, column in TRIP_SUMS.items()]
    each = rows.groupBy(_hour("timestep_time"), "vehicle_eclass", "vehicle_id").agg(F.count(F.lit(1)).alias("seconds"), *sums)

    hour, eclass, vehicle = F.col("hour"), F.col("vehicle_eclass"), F.col("vehicle_id")
    again = [F.sum(name).alias(name) for name in ["seconds", *TRIP_SUMS]]
    levels = each.groupingSets(
        [[hour, eclass, vehicle], [hour, vehicle], [eclass, vehicle], [vehicle]], hour, eclass, vehicle
    ).agg(F.grouping_id().alias("left_out"), *again)
    # Bits of the grouping id, from the left: hour, class and vehicle are not grouped by.
    names = F.element_at(F.create_map(*[F.lit(x) for x in (0, "hour_class", 2, "hour", 4, "class", 6, "total")]), F.col("left_out").cast("int"))
    return levels.groupBy(names.alias("level"), "hour", "vehicle_eclass").agg(F.count("vehicle_id").alias("vehicles"), *again)


def pollution_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions per hour and cell of a thousandth of a degree, whatever the lane, with vehicles, seconds and mean noise."""
    needed = ["timestep_time", "vehicle_x", "vehicle_y", "vehicle_id", "vehicle_noise", *[TRIP_SUMS[p] for p in POLLUTANTS]]
    rows = distinct_rows(emission_trace(spark, data_dir).dropna(subset=needed[:3]), needed)
    cell = [F.floor(F.col(f"vehicle_{axis}") * CELLS_PER_DEGREE).alias(f"cell_{axis}") for axis in "xy"]
    # Each vehicle's seconds in a cell are summed first, so a busy cell is spread over its vehicles.
    each = rows.groupBy(*cell, _hour("timestep_time"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("seconds"), *[F.sum(TRIP_SUMS[p]).alias(p) for p in POLLUTANTS],
        F.sum("vehicle_noise").alias("noise"), F.count("vehicle_noise").alias("heard"))
    return each.groupBy("cell_x", "cell_y", "hour").agg(
        F.count("vehicle_id").alias("vehicles"), *[F.sum(c).alias(c) for c in ["seconds", *POLLUTANTS]],
        F.try_divide(F.sum("noise"), F.sum("heard")).alias("noise"))


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jams in the position trace, followed as they spread over the city and last: when, where, how large, how many vehicles."""
    return jams.traffic_jams(fcd_trace(spark, data_dir))


def pollution_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution that each vehicle drives through: its seconds matched with the lane's mean in that 50-second window.

    A vehicle's seconds on one lane and in one window are counted before they meet the lane's pollution.
    """
    use_utc(spark)
    needed = ["vehicle_id", "timestep_time", "vehicle_lane"]
    rows = distinct_rows(fcd_trace(spark, data_dir).filter("vehicle_id is not null and timestep_time is not null"), needed)
    end = F.timestamp_seconds(SIMULATION_ORIGIN_EPOCH + (F.floor(F.col("timestep_time") / 50) + 1) * 50)
    lane = F.when(F.col("vehicle_lane") != "", F.col("vehicle_lane")).alias("LaneId")
    stays = rows.groupBy("vehicle_id", lane, F.date_format(end, DATE_FORMAT).alias("Date")).agg(F.count(F.lit(1)).alias("seconds"))
    lanes = lane_pollution_mean_windows(spark, data_dir).withColumn("known", F.lit(True))
    seconds = F.col("seconds")

    def mean(column: str) -> Column:
        return F.try_divide(F.sum(seconds * F.col(column)), F.sum(F.when(F.col(column).isNotNull(), seconds)))

    return stays.join(lanes, ["LaneId", "Date"], "left").groupBy("vehicle_id").agg(
        F.sum(seconds).alias("seconds"), F.coalesce(F.sum(F.when(F.col("known"), seconds)), F.lit(0)).alias("covered"),
        *[mean(column).alias(name) for name, column in EXPOSURE.items()])


# Reference SQL (DuckDB) ----------------------------------------------------

_SUMS = ", ".join(f"sum({column}) AS {name}" for name, column in TRIP_SUMS.items())

LANE_TRAVEL_TIMES_SQL = """
WITH r AS (SELECT DISTINCT vehicle_id, timestep_time AS t, vehicle_lane AS lane FROM fcd_trace
           WHERE vehicle_id IS NOT NULL AND timestep_time IS NOT NULL AND vehicle_lane <> ''),
m AS (SELECT *, lag(lane) OVER v AS before FROM r WINDOW v AS (PARTITION BY vehicle_id ORDER BY t, lane)),
s AS (SELECT *, lead(t) OVER v - t AS seconds FROM m WHERE before IS DISTINCT FROM lane
      WINDOW v AS (PARTITION BY vehicle_id ORDER BY t, lane))
SELECT lane AS vehicle_lane, CAST(floor(t / 3600) AS BIGINT) AS hour, count(*) AS visits,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM s WHERE before IS NOT NULL AND seconds IS NOT NULL GROUP BY ALL
"""

VEHICLE_TRIPS_SQL = f"""
SELECT vehicle_id, min(timestep_time) AS departure, max(timestep_time) AS arrival,
       max(timestep_time) - min(timestep_time) AS duration,
       first(vehicle_lane ORDER BY timestep_time, vehicle_lane) FILTER (vehicle_lane <> '') AS first_lane,
       first(vehicle_lane ORDER BY timestep_time DESC, vehicle_lane) FILTER (vehicle_lane <> '') AS last_lane,
       count(*) FILTER (vehicle_waiting > 0) AS waiting, {_SUMS}
FROM (SELECT DISTINCT * FROM emission_trace WHERE vehicle_id IS NOT NULL AND timestep_time IS NOT NULL) r
GROUP BY vehicle_id
"""

EMISSION_INVENTORY_SQL = f"""
WITH r AS (SELECT *, CAST(floor(timestep_time / 3600) AS BIGINT) AS hour FROM (SELECT DISTINCT * FROM emission_trace))
SELECT CASE grouping(hour, vehicle_eclass) WHEN 0 THEN 'hour_class' WHEN 1 THEN 'hour' WHEN 2 THEN 'class' ELSE 'total' END AS level,
       hour, vehicle_eclass, count(DISTINCT vehicle_id) AS vehicles, count(*) AS seconds, {_SUMS}
FROM r GROUP BY GROUPING SETS ((hour, vehicle_eclass), (hour), (vehicle_eclass), ())
"""

POLLUTION_MAP_SQL = f"""
SELECT CAST(floor(vehicle_x * {CELLS_PER_DEGREE}) AS BIGINT) AS cell_x, CAST(floor(vehicle_y * {CELLS_PER_DEGREE}) AS BIGINT) AS cell_y,
       CAST(floor(timestep_time / 3600) AS BIGINT) AS hour, count(DISTINCT vehicle_id) AS vehicles, count(*) AS seconds,
       {", ".join(f"sum({TRIP_SUMS[p]}) AS {p}" for p in POLLUTANTS)}, avg(vehicle_noise) AS noise
FROM (SELECT DISTINCT * FROM emission_trace
      WHERE vehicle_x IS NOT NULL AND vehicle_y IS NOT NULL AND timestep_time IS NOT NULL) r
GROUP BY ALL
"""

POLLUTION_EXPOSURE_SQL = f"""
WITH p AS ({sql_tumbling(50, "SELECT DISTINCT * FROM fcd_trace WHERE vehicle_id IS NOT NULL")}),
l AS ({sql_means(sql_tumbling(50, "SELECT * FROM emission_trace"))})
SELECT p.vehicle_id, count(*) AS seconds, count(l.LaneId) AS covered,
       {", ".join(f"avg(l.{column}) AS {name}" for name, column in EXPOSURE.items())}
FROM p LEFT JOIN l ON p.Date = l.Date AND p.vehicle_lane = l.LaneId AND l.LaneId <> ''
GROUP BY p.vehicle_id
"""
