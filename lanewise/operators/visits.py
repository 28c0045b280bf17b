"""Visits of vehicles to lanes: unbroken runs of a vehicle's records on one lane."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds of a vehicle's records that are put in order together before its runs are joined up.
BLOCK_SECONDS = 600


def _run_starts(rows: DataFrame, *partition) -> DataFrame:
    """Of each partition in order of time and lane, the rows whose lane differs from the one before."""
    order = Window.partitionBy(*partition).orderBy("timestep_time", "vehicle_lane")
    marked = rows.withColumn("before", F.lag("vehicle_lane").over(order))
    return marked.filter(F.col("before").isNull() | (F.col("before") != F.col("vehicle_lane")))


def lane_visits(df: DataFrame) -> DataFrame:
    """Complete visits: ``vehicle_id, vehicle_lane, entered, left`` in simulation seconds.

    A vehicle's records are ordered by time, then lane.  A visit is an unbroken run on one
    lane, as long as possible; it ends where the next one begins.  The first and the last
    visit of a vehicle are partial and left out.  Records without a vehicle, a time or a lane
    don't count, and repeated ones change nothing.

    Records are first reduced to the beginnings of runs within ten minutes, which splits up
    a vehicle with very many of them; only these are then put in one order per vehicle.
    """
    known = F.col("vehicle_id").isNotNull() & F.col("timestep_time").isNotNull() & (F.col("vehicle_lane") != "")
    rows = df.filter(known).select("vehicle_id", "timestep_time", "vehicle_lane").distinct()
    block = F.floor(F.col("timestep_time") / BLOCK_SECONDS)
    starts = _run_starts(rows.withColumn("block", block), "vehicle_id", "block").drop("before")
    order = Window.partitionBy("vehicle_id").orderBy("timestep_time", "vehicle_lane")
    visits = _run_starts(starts, "vehicle_id").withColumn("left", F.lead("timestep_time").over(order))
    complete = F.col("before").isNotNull() & F.col("left").isNotNull()
    return visits.filter(complete).select("vehicle_id", "vehicle_lane", F.col("timestep_time").alias("entered"), "left")
