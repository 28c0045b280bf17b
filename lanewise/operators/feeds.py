"""Shaping of feed messages: decoding, validation, encoding and replay.

Raw feeds are broker records (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``); their values are flat JSON objects.  Result feeds
carry per-lane window aggregates; storage wants them renamed, retyped and
keyed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import parse_label
from lanewise.functions.ids import keyed_uuid, random_uuid
from lanewise.functions.json import OBJECT, decode_frame, encode_row, field_type, parsed_frame, typed_field
from lanewise.schemas import (
    EMISSION_FIELDS,
    EMISSION_TOPIC,
    POLLUTION_RESULT_FIELDS,
    POSITION_FEED_FIELDS,
    POSITION_TOPIC,
    REPLAY_PERIOD,
    TRAFFIC_RESULT_FIELDS,
)

BROKER_COLUMNS = ["partition", "offset", "timestamp"]


def value_text(column: str = "value") -> Column:
    """The message value as UTF-8 text."""
    return F.col(column).cast("string")


def decode_emissions(df: DataFrame, keep=BROKER_COLUMNS) -> DataFrame:
    """Typed 20-field emission records from emission-feed messages, one per message."""
    return decode_frame(df, keep, value_text(), EMISSION_FIELDS)


def decode_positions(df: DataFrame, keep=BROKER_COLUMNS) -> DataFrame:
    """Typed position records from position-feed messages, one per message.

    The feed never sends a slope, so ``vehicle_slope`` is always null.
    """
    decoded = decode_frame(df, keep, value_text(), POSITION_FEED_FIELDS)
    return decoded.withColumn("vehicle_slope", F.lit(None).cast("double"))


RESULT_FIELDS = list(dict.fromkeys(POLLUTION_RESULT_FIELDS + TRAFFIC_RESULT_FIELDS))


def decode_results(df: DataFrame, keep=("topic", *BROKER_COLUMNS)) -> DataFrame:
    """Typed pollution and traffic result rows, one per message."""
    return decode_frame(df, keep, value_text(), RESULT_FIELDS)


def feed_rejects(df: DataFrame) -> DataFrame:
    """Raw-feed records that the stream jobs ignore, with the reason.

    ``not_json`` for a null or non-object value; ``no_lane`` for a missing or
    null lane (an empty lane passes); ``no_id`` for a position record whose id
    is missing, null or not a JSON string.  First match wins.
    """
    keep = ["topic", "partition", "offset"]
    parsed = parsed_frame(df.filter(F.col("topic").isin(EMISSION_TOPIC, POSITION_TOPIC)), keep, value_text())
    obj = F.col(OBJECT)
    lane_ok = field_type(obj, "vehicle_lane") == F.lit("STRING")
    id_ok = field_type(obj, "vehicle_id") == F.lit("STRING")
    reason = (
        F.when(obj.isNull(), F.lit("not_json"))
        .when(~F.coalesce(lane_ok, F.lit(False)), F.lit("no_lane"))
        .when((F.col("topic") == POSITION_TOPIC) & ~F.coalesce(id_ok, F.lit(False)), F.lit("no_id"))
    )
    return parsed.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())


def landed_emissions(df: DataFrame) -> DataFrame:
    """Typed emission records with their broker columns and the ``reason`` against storing them, null if there is none."""
    parsed = parsed_frame(df, [*BROKER_COLUMNS, "value"], value_text())
    lane = typed_field(F.col(OBJECT), "vehicle_lane", "string")
    reason = F.when(F.col(OBJECT).isNull(), F.lit("not_json")).when(lane.isNull(), F.lit("no_lane"))
    fields = [typed_field(F.col(OBJECT), n, t).alias(n) for n, t in EMISSION_FIELDS]
    return parsed.select(*BROKER_COLUMNS, "value", reason.alias("reason"), *fields)


def positions_from_emissions(df: DataFrame) -> DataFrame:
    """The nine-field position record of each emission record, values unchanged."""
    return df.select(*[n for n, _ in POSITION_FEED_FIELDS])


def repeat_trace(df: DataFrame, laps: int, period: float = REPLAY_PERIOD) -> DataFrame:
    """Each row once per lap 0..laps-1, its time shifted by ``lap * period`` seconds.

    A null time stays null.  The rows are multiplied in place, without a join.
    """
    if laps < 1:
        raise ValueError("laps must be at least 1")
    cols = df.columns
    lapped = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(laps - 1))).alias("lap"))
    shifted = [
        (F.col("timestep_time") + F.col("lap") * F.lit(float(period))).alias("timestep_time")
        if c == "timestep_time"
        else F.col(c)
        for c in cols
    ]
    return lapped.select(F.col("lap").cast("int").alias("lap"), *shifted)


def feed_messages(df: DataFrame, laps: int = 1, period: float = REPLAY_PERIOD) -> DataFrame:
    """Keyed JSON messages for both raw feeds from an emission trace.

    Every row and lap gives one emission-feed message (the 20 fields) and one
    position-feed message (the nine position fields), time shifted by the
    lap.  Keys are vehicle ids; null fields are left out of the JSON.
    """
    lapped = repeat_trace(df.select(*[n for n, _ in EMISSION_FIELDS]), laps, period)
    emission = F.struct(
        F.lit(EMISSION_TOPIC).alias("topic"), encode_row([n for n, _ in EMISSION_FIELDS]).alias("value")
    )
    position = F.struct(
        F.lit(POSITION_TOPIC).alias("topic"), encode_row([n for n, _ in POSITION_FEED_FIELDS]).alias("value")
    )
    both = lapped.select(F.col("vehicle_id").alias("key"), F.explode(F.array(emission, position)).alias("m"))
    return both.select("m.topic", "key", "m.value")


def to_storage_names(df: DataFrame) -> DataFrame:
    """Result columns renamed to lower case, as the storage tables name them."""
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def to_storage_types(df: DataFrame) -> DataFrame:
    """Text dates to UTC timestamps; vehicle counts to integers."""
    out = df.withColumn("date", parse_label(F.col("date")))
    if "vehiclecount" in df.columns:
        out = out.withColumn("vehiclecount", F.col("vehiclecount").cast("int"))
    return out


def with_row_id(df: DataFrame, table: str, key=("date", "laneid"), random: bool = False) -> DataFrame:
    """Add ``id``: derived from the table name and key columns, or random on request."""
    rid = random_uuid() if random else keyed_uuid(F.lit(table), *[F.col(k) for k in key])
    return df.select(rid.alias("id"), *df.columns)
