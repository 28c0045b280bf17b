"""Encoding a trace as feed messages and decoding them gives the rows back exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanewise.operators.feeds import decode_emissions, decode_positions, feed_messages
from lanewise.schemas import EMISSION_FIELDS, EMISSION_TOPIC, POSITION_FEED_FIELDS, POSITION_TOPIC
from lanewise.sources.tables import emission_trace
from tests.helpers import assert_same_rows


def _as_records(msgs):
    return msgs.select(
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def test_replay_then_decode_round_trip(spark, small_dir):
    trace = emission_trace(spark, small_dir)
    msgs = feed_messages(trace)
    assert msgs.count() == 2 * trace.count()
    names = [n for n, _ in EMISSION_FIELDS]
    em = decode_emissions(_as_records(msgs.filter(F.col("topic") == EMISSION_TOPIC)), keep=[])
    assert_same_rows(em.select(*names).collect(), trace.select(*names).collect(), rel=0)
    pos_names = [n for n, _ in POSITION_FEED_FIELDS]
    po = decode_positions(_as_records(msgs.filter(F.col("topic") == POSITION_TOPIC)), keep=[])
    assert_same_rows(po.select(*pos_names).collect(), trace.select(*pos_names).collect(), rel=0)


def test_keys_are_vehicle_ids(spark, small_dir):
    msgs = feed_messages(emission_trace(spark, small_dir))
    bad = msgs.filter(~F.col("key").eqNullSafe(F.get_json_object("value", "$.vehicle_id")))
    assert bad.count() == 0


def test_laps_shift_time(spark, small_dir):
    trace = emission_trace(spark, small_dir)
    msgs = feed_messages(trace, laps=2, period=100.0)
    assert msgs.count() == 4 * trace.count()
    em = decode_emissions(_as_records(msgs.filter(F.col("topic") == EMISSION_TOPIC)), keep=[])
    shifted = trace.select((F.col("timestep_time") + 100.0).alias("t")).union(trace.select(F.col("timestep_time").alias("t")))
    assert_same_rows(em.select("timestep_time").collect(), shifted.collect(), rel=0)


def test_strict_decoding_of_odd_values(spark):
    # Made-up messages for the test: upper-case key, id as a number, number as text, extra key, not JSON.
    values = [
        '{"vehicle_ID": "a", "vehicle_lane": "l1", "timestep_time": 1.0}',
        '{"vehicle_id": 12, "vehicle_lane": "l1", "timestep_time": "2.0", "extra": 1}',
        '{"vehicle_id": "b", "vehicle_lane": null, "timestep_time": 3}',
        '{"vehicle_id": "c", "vehicle_lane"',
        None,
        '[1, 2]',
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.col("v").cast("binary").alias("value"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    rows = decode_positions(df, keep=[]).select("vehicle_id", "vehicle_lane", "timestep_time").collect()
    assert [tuple(r) for r in rows] == [
        (None, "l1", 1.0),
        (None, "l1", None),
        ("b", None, 3.0),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]
