"""Per-lane window aggregates for batch and streaming frames alike.

A window spec is ``(kind, size, slide)``: ``("tumbling", "50 seconds", None)``
or ``("sliding", "2 minutes", "30 seconds")``.  Windows are half-open,
epoch-aligned buckets of an ``event_time`` timestamp column, which one of the
clock functions (simulation, message or processing time) provides.  Every
aggregate groups by window and lane in one pass; algebraic aggregates (sum,
mean, count) combine map-side, so a busy lane does not overload one task.
Windows without rows give no row.  Each result labels its window with the
text of its exclusive end (``Date``) and the lane (``LaneId``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import window_end_label
from lanewise.operators.filters import valid_emissions, valid_positions
from lanewise.schemas import WINDOW_POLLUTANTS

EVENT_TIME = "event_time"

# HyperLogLog precision whose relative standard deviation is about 0.008.
SKETCH_LG_K = 15
APPROX_RSD = 0.008


def _seconds(duration: str) -> float:
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    num, unit = duration.strip().split()
    return float(num) * units[unit.rstrip("s").lower()]


@dataclass(frozen=True)
class WindowSpec:
    """Shape of the time buckets: tumbling, or sliding with a slide."""

    kind: str
    size: str
    slide: str | None = None

    def __post_init__(self):
        if self.kind not in ("tumbling", "sliding"):
            raise ValueError(f"window kind must be 'tumbling' or 'sliding', not {self.kind!r}")
        if _seconds(self.size) <= 0:
            raise ValueError("window size must be positive")
        if self.kind == "sliding":
            if not self.slide:
                raise ValueError("a sliding window needs a slide")
            if _seconds(self.slide) <= 0 or _seconds(self.slide) > _seconds(self.size):
                raise ValueError("the slide must be positive and no longer than the size")

    def column(self, time_col: str = EVENT_TIME) -> Column:
        if self.kind == "sliding":
            return F.window(time_col, self.size, self.slide)
        return F.window(time_col, self.size)


TUMBLING_50S = WindowSpec("tumbling", "50 seconds")
TUMBLING_2M = WindowSpec("tumbling", "2 minutes")
SLIDING_2M_30S = WindowSpec("sliding", "2 minutes", "30 seconds")
TUMBLING_1H = WindowSpec("tumbling", "1 hour")


def by_lane_window(df: DataFrame, spec: WindowSpec, lane: str = "vehicle_lane"):
    """Group rows by window and lane; the null lane is a group of its own."""
    return df.groupBy(spec.column().alias("window"), F.col(lane).alias("LaneId"))


def _labelled(agg: DataFrame, value_cols) -> DataFrame:
    return agg.select(window_end_label("window").alias("Date"), "LaneId", *value_cols)


def lane_pollution_avg(df: DataFrame, spec: WindowSpec = TUMBLING_50S) -> DataFrame:
    """Mean of the six pollutants per lane and window (nulls skipped)."""
    aggs = [F.avg(src).alias(dst) for src, dst in WINDOW_POLLUTANTS]
    return _labelled(by_lane_window(df, spec).agg(*aggs), [d for _, d in WINDOW_POLLUTANTS])


def lane_pollution_sum(df: DataFrame, spec: WindowSpec = TUMBLING_2M) -> DataFrame:
    """Sum of the six pollutants per lane and window, records without a lane dropped."""
    aggs = [F.sum(src).alias(dst) for src, dst in WINDOW_POLLUTANTS]
    return _labelled(by_lane_window(valid_emissions(df), spec).agg(*aggs), [d for _, d in WINDOW_POLLUTANTS])


def lane_record_count(df: DataFrame, spec: WindowSpec = TUMBLING_2M) -> DataFrame:
    """Number of valid position records per lane and window (not distinct vehicles)."""
    agg = by_lane_window(valid_positions(df), spec).agg(F.count(F.lit(1)).alias("VehicleCount"))
    return _labelled(agg, ["VehicleCount"])


def lane_state(df: DataFrame, spec: WindowSpec = SLIDING_2M_30S, seen: str = "seen") -> DataFrame:
    """Summed pollution beside the number of rows whose ``seen`` is not null, per lane and window."""
    aggs = [F.sum(src).alias(dst) for src, dst in WINDOW_POLLUTANTS]
    agg = by_lane_window(df, spec).agg(*aggs, F.count(seen).alias("VehicleCount"))
    return _labelled(agg, [*[d for _, d in WINDOW_POLLUTANTS], "VehicleCount"])


def lane_energy_sum(df: DataFrame, spec: WindowSpec = TUMBLING_2M) -> DataFrame:
    """Fuel and electricity used per lane and window, with the number of records."""
    agg = by_lane_window(df, spec).agg(
        F.sum("vehicle_fuel").alias("LaneFuel"),
        F.sum("vehicle_electricity").alias("LaneElectricity"),
        F.count(F.lit(1)).alias("records"),
    )
    return _labelled(agg, ["LaneFuel", "LaneElectricity", "records"])


def distinct_vehicles(method: str = "sketch", column: str = "vehicle_id", streaming: bool = False) -> Column:
    """Distinct non-null ids of a group, exactly or estimated (0 when all are null).

    * ``exact``: exact count; in batch Spark de-duplicates (group, id) pairs
      map-side first, so a busy lane is spread over its vehicles.  A stream
      (``streaming``) keeps each group's ids as a set in its state.
    * ``hllpp``: HyperLogLog++ with relative standard deviation 0.008.
    * ``sketch``: a DataSketches HLL sketch of the same precision; its state
      grows with the group's distinct ids instead of starting at full size.
    """
    c = F.col(column)
    if method == "exact":
        return F.size(F.collect_set(c)) if streaming else F.count_distinct(c)
    if method == "hllpp":
        return F.approx_count_distinct(c, APPROX_RSD)
    if method == "sketch":
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))
    raise ValueError(f"unknown distinct-count method {method!r}")


def lane_distinct_vehicles(df: DataFrame, spec: WindowSpec = TUMBLING_50S, method: str = "sketch") -> DataFrame:
    """Distinct vehicles per lane and window, named ``VehicleCount``."""
    agg = by_lane_window(df, spec).agg(distinct_vehicles(method, streaming=df.isStreaming).cast("long").alias("VehicleCount"))
    return _labelled(agg, ["VehicleCount"])


def lane_congestion(df: DataFrame, spec: WindowSpec = TUMBLING_50S) -> DataFrame:
    """Distinct vehicles, distinct vehicles seen standing still, and mean speed, per lane and window.

    A repeated record changes neither count, but counts again in the mean.  In batch,
    each vehicle's records are summed before its lane's, so a busy lane is spread
    over its vehicles; a stream keeps each group's two sets of ids in its state.
    """
    vehicle, speed = F.col("vehicle_id"), F.col("vehicle_speed")
    if df.isStreaming:
        values = [F.size(F.collect_set(vehicle)), F.size(F.collect_set(F.when(speed == 0, vehicle))), F.avg(speed)]
        agg = by_lane_window(df, spec).agg(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    else:
        each = df.groupBy(spec.column().alias("window"), F.col("vehicle_lane").alias("LaneId"), vehicle).agg(
            F.max((speed == 0).cast("int")).alias("stopped"), F.sum(speed).alias("total"), F.count(speed).alias("n"))
        agg = each.groupBy("window", "LaneId").agg(
            F.count(vehicle).alias("v0"),
            F.coalesce(F.sum(F.when(vehicle.isNotNull(), F.col("stopped"))), F.lit(0)).alias("v1"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("v2"))
    return _labelled(agg, [F.col("v0").cast("bigint").alias("VehicleCount"), F.col("v1").cast("bigint").alias("StoppedCount"),
                           F.col("v2").alias("MeanSpeed")])


def lane_vehicle_sketches(df: DataFrame, spec: WindowSpec = TUMBLING_50S) -> DataFrame:
    """A mergeable distinct-vehicle sketch per lane and window, for later roll-ups.

    Columns: ``window_start``, ``window_end`` (timestamps), ``LaneId`` and
    ``sketch`` (binary HLL sketch of the non-null vehicle ids).
    """
    agg = by_lane_window(df, spec).agg(F.hll_sketch_agg("vehicle_id", SKETCH_LG_K).alias("sketch"))
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "LaneId",
        "sketch",
    )


def rollup_vehicle_sketches(sketches: DataFrame, spec: WindowSpec = TUMBLING_1H) -> DataFrame:
    """Distinct vehicles per lane over coarser windows, merged from finer sketches.

    Each fine window must lie inside one coarse window (the coarse size a
    multiple of the fine one, both epoch-aligned); a vehicle seen in several
    fine windows counts once.
    """
    if spec.kind != "tumbling":
        raise ValueError("sketches roll up into tumbling windows only")
    coarse = F.window(F.col("window_start"), spec.size)
    agg = sketches.groupBy(coarse.alias("window"), "LaneId").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("VehicleCount")
    )
    return _labelled(agg, ["VehicleCount"])
