"""The lane monitors as stream queries over the raw feeds.

* Running monitors revise, on every trigger, the per-lane aggregates of
  50-second simulation-time windows and publish the revised rows: mean
  pollution from the emission feed, estimated distinct vehicles from the
  position feed.  Their windows stay open, so their state grows with the
  windows seen; pass ``lateness`` to let state of old windows go once the
  feed has moved past them.
* Closed-window monitors wait until a two-minute message-time window has
  closed (20 seconds of lateness allowed) and publish it once: summed
  pollution, and the number of valid position records.

Decoding, clocks and aggregates are the same functions the batch jobs use,
so a stream over a whole recorded feed equals the batch result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.clock import emit_time_label, message_time, processing_time, simulation_time
from lanewise.functions.json import encode_row
from lanewise.operators.feeds import decode_emissions, decode_positions
from lanewise.operators.filters import valid_emissions, valid_positions
from lanewise.operators.windows import (
    EVENT_TIME,
    SLIDING_2M_30S,
    TUMBLING_2M,
    TUMBLING_50S,
    WindowSpec,
    lane_congestion,
    lane_distinct_vehicles,
    lane_pollution_avg,
    lane_pollution_sum,
    lane_record_count,
    lane_state,
)
from lanewise.schemas import CONGESTION_TOPIC, LANE_STATE_TOPIC, POLLUTION_TOPIC, TRAFFIC_TOPIC, WINDOW_POLLUTANTS
from lanewise.sources.topics import Broker, publish
from lanewise.streaming.runs import KeyedLog, start

LATENESS = "20 seconds"
_POLLUTANTS = [src for src, _ in WINDOW_POLLUTANTS]


def on_clock(df: DataFrame, columns, clock: str = "simulation", lateness: str | None = None) -> DataFrame:
    """``columns`` of decoded records stamped with an event time.

    ``simulation``: origin plus ``timestep_time`` (records without a time are
    dropped); ``message``: the broker timestamp; ``processing``: the
    wall-clock time of the micro-batch.  With ``lateness``, the stream keeps
    a watermark that far behind the latest event time.
    """
    if clock == "simulation":
        rows = df.filter(F.col("timestep_time").isNotNull()).select(
            *columns, simulation_time("timestep_time").alias(EVENT_TIME)
        )
    elif clock == "message":
        rows = df.select(*columns, message_time("timestamp").alias(EVENT_TIME))
    elif clock == "processing":
        rows = df.select(*columns, processing_time().alias(EVENT_TIME))
    else:
        raise ValueError(f"unknown clock {clock!r}")
    return rows.withWatermark(EVENT_TIME, lateness) if lateness else rows


def pollution_means(raw: DataFrame, spec: WindowSpec = TUMBLING_50S, clock: str = "simulation", lateness=None):
    """Mean pollution per lane and window of raw emission-feed records."""
    rows = on_clock(decode_emissions(raw), ["vehicle_lane", *_POLLUTANTS], clock, lateness)
    return lane_pollution_avg(rows, spec)


def traffic_estimates(
    raw: DataFrame, spec: WindowSpec = TUMBLING_50S, clock: str = "simulation", lateness=None, method: str = "sketch"
):
    """Distinct vehicles per lane and window of raw position-feed records, estimated or ``exact``."""
    rows = on_clock(decode_positions(raw), ["vehicle_lane", "vehicle_id"], clock, lateness)
    return lane_distinct_vehicles(rows, spec, method)


def congestion(raw: DataFrame, spec: WindowSpec = TUMBLING_50S, clock: str = "simulation", lateness=None):
    """Vehicles, standing vehicles and mean speed per lane and window of raw position-feed records."""
    rows = on_clock(decode_positions(raw), ["vehicle_lane", "vehicle_id", "vehicle_speed"], clock, lateness)
    return lane_congestion(rows, spec)


def closed_pollution_sums(raw: DataFrame, lateness: str = LATENESS, spec: WindowSpec = TUMBLING_2M):
    """Summed pollution per lane and closed message-time window (no lane: dropped)."""
    rows = on_clock(decode_emissions(raw), ["vehicle_lane", *_POLLUTANTS], "message", lateness)
    return lane_pollution_sum(rows, spec)


def closed_traffic_counts(raw: DataFrame, lateness: str = LATENESS, spec: WindowSpec = TUMBLING_2M):
    """Valid position records per lane and closed message-time window."""
    rows = on_clock(decode_positions(raw), ["vehicle_lane", "vehicle_id"], "message", lateness)
    return lane_record_count(rows, spec)


def closed_lane_states(emissions: DataFrame, positions: DataFrame, lateness: str = LATENESS, spec: WindowSpec = SLIDING_2M_30S):
    """Summed pollution beside the number of position records, per lane and closed message-time window of both raw feeds.

    One aggregate over both feeds keeps one state per window and lane.  A window closes once
    both feeds have moved past it.
    """
    measured = on_clock(valid_emissions(decode_emissions(emissions)), ["vehicle_lane", *_POLLUTANTS], "message", lateness)
    seen = on_clock(valid_positions(decode_positions(positions)), ["vehicle_lane", F.lit(1).alias("seen")], "message", lateness)
    return lane_state(measured.unionByName(seen, allowMissingColumns=True), spec)


def as_messages(df: DataFrame, topic: str, keyed: bool = True) -> DataFrame:
    """Result rows as JSON messages; the key is the window label and lane when ``keyed``."""
    # A null lane has a key of its own, apart from that of an empty name.
    lane = F.coalesce(F.concat(F.lit("v:"), F.col("LaneId")), F.lit("n"))
    key = F.concat_ws("|", F.col("Date"), lane) if keyed else F.lit(None)
    return df.select(F.lit(topic).alias("topic"), key.cast("string").alias("key"), encode_row(df.columns).alias("value"))


def publisher(out: Broker, topic: str, keyed: bool = True, extra: Callable[[DataFrame], DataFrame] | None = None, console: bool = False):
    """A ``foreachBatch`` function publishing each batch's rows to ``topic``, and printing them with ``console``."""

    def _publish(df: DataFrame, batch_id: int) -> None:
        rows = extra(df) if extra else df
        if console:
            rows = rows.persist()  # printed and published from one run of the batch
            rows.show(truncate=False)
        publish(as_messages(rows, topic, keyed), out, batch_id)
        if console:
            rows.unpersist()

    return _publish


def with_fire_label(df: DataFrame) -> DataFrame:
    """Label each closed window by the wall-clock second at which it fired."""
    return df.select(
        emit_time_label().alias("Date"), F.col("Date").alias("WindowEnd"), *[c for c in df.columns if c != "Date"]
    )


def start_publishing(
    results: DataFrame,
    out: Broker,
    topic: str,
    checkpoint: str,
    mode: str = "update",
    trigger: dict | None = None,
    keyed: bool = True,
    extra=None,
    console: bool = False,
) -> StreamingQuery:
    """Publish a monitor's result rows on every trigger (``update``: revised rows only)."""
    writer = results.writeStream.outputMode(mode).foreachBatch(publisher(out, topic, keyed, extra, console))
    return start(writer, checkpoint, trigger)


def start_running_pollution(
    raw, out: Broker, checkpoint: str, trigger=None, lateness=None, console=False, spec: WindowSpec = TUMBLING_50S
):
    """Running mean pollution per lane and window (50 s by default), published to the pollution topic."""
    results = pollution_means(raw, spec, lateness=lateness)
    return start_publishing(results, out, POLLUTION_TOPIC, checkpoint, "update", trigger, console=console)


def start_running_traffic(
    raw, out: Broker, checkpoint: str, trigger=None, lateness=None, console=False, spec: WindowSpec = TUMBLING_50S
):
    """Running distinct-vehicle estimate per lane and window (50 s by default), to the traffic topic."""
    results = traffic_estimates(raw, spec, lateness=lateness)
    return start_publishing(results, out, TRAFFIC_TOPIC, checkpoint, "update", trigger, console=console)


def start_running_congestion(
    raw, out: Broker, checkpoint: str, trigger=None, lateness=None, console=False, spec: WindowSpec = TUMBLING_50S
):
    """Running vehicle count, standing vehicles and mean speed per lane and window, to the congestion topic."""
    results = congestion(raw, spec, lateness=lateness)
    return start_publishing(results, out, CONGESTION_TOPIC, checkpoint, "update", trigger, console=console)


def start_closed_pollution(
    raw, out: Broker, checkpoint: str, trigger=None, label_fired: bool = False, console=False, spec: WindowSpec = TUMBLING_2M
):
    """Summed pollution per lane, published once per closed window (two minutes by default)."""
    extra = with_fire_label if label_fired else None
    results = closed_pollution_sums(raw, spec=spec)
    return start_publishing(results, out, POLLUTION_TOPIC, checkpoint, "append", trigger, extra=extra, console=console)


def start_closed_traffic(raw, out: Broker, checkpoint: str, trigger=None, console=False, spec: WindowSpec = TUMBLING_2M):
    """Valid position records per lane, published once per closed window (two minutes by default)."""
    results = closed_traffic_counts(raw, spec=spec)
    return start_publishing(results, out, TRAFFIC_TOPIC, checkpoint, "append", trigger, console=console)


def start_closed_lane_states(
    emissions, positions, out: Broker, checkpoint: str, trigger=None, console=False, spec: WindowSpec = SLIDING_2M_30S
):
    """Pollution beside vehicle records per lane, published once per closed window (two minutes every 30 seconds by default)."""
    results = closed_lane_states(emissions, positions, spec=spec)
    return start_publishing(results, out, LANE_STATE_TOPIC, checkpoint, "append", trigger, console=console)


def start_counting(raw, valid: Callable[[DataFrame], DataFrame], counted: KeyedLog, checkpoint: str, trigger=None):
    """Count the records that the closed-window monitors take, per window; those they drop as late are missing from it."""
    rows = valid(raw).withWatermark("timestamp", LATENESS).groupBy(F.window("timestamp", TUMBLING_2M.size)).count()
    rows = rows.select(F.col("window.start").alias("start"), "count")
    return start(rows.writeStream.outputMode("update").foreachBatch(counted.sink()), checkpoint, trigger)
