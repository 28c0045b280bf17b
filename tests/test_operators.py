"""Operators against brute-force Python over small rows with nulls, ties and repeats."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.functions.geo import EARTH_RADIUS_KM, distance_km
from lanewise.operators.dedup import count_vehicles, first_per_key, newest_per_key
from lanewise.operators.filters import within_radius
from lanewise.operators.stats import lane_stats
from lanewise.operators.windows import EVENT_TIME, WindowSpec, lane_record_count
from tests.helpers import assert_same_rows

KEYS = st.sampled_from([None, "", "a", "b"])
TIMES = st.sampled_from([None, 0.0, 1.0, 2.0])
INTS = st.sampled_from([None, 1, 2])
TEXTS = st.sampled_from([None, "p", "q"])
VALUES = st.sampled_from([None, -1.5, 0.0, 0.1, 2.0, 3.25, 100.0])

ROWS = st.lists(st.tuples(KEYS, TIMES, INTS, TEXTS), min_size=1, max_size=30)
SCHEMA = "k string, t double, x int, s string"

FAST = settings(max_examples=20, deadline=None)


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def _by_key(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    return groups


@FAST
@given(ROWS)
def test_first_per_key_keeps_the_smallest_row(spark, rows):
    got = first_per_key(spark.createDataFrame(rows, SCHEMA), "k", ["t"], nulls_last=["t"]).collect()
    want = [
        min(g, key=lambda r: (_nulls_last(r[1]), _nulls_first(r[2]), _nulls_first(r[3])))
        for g in _by_key(rows).values()
    ]
    assert_same_rows(got, want)


@FAST
@given(ROWS)
def test_newest_per_key_keeps_the_largest_row(spark, rows):
    got = newest_per_key(spark.createDataFrame(rows, SCHEMA), ["k"], ["t"]).collect()
    want = [
        max(g, key=lambda r: (_nulls_first(r[1]), _nulls_first(r[2]), _nulls_first(r[3])))
        for g in _by_key(rows).values()
    ]
    assert_same_rows(got, want)


@FAST
@given(ROWS)
def test_count_vehicles_counts_the_null_key_once(spark, rows):
    got = count_vehicles(spark.createDataFrame(rows, SCHEMA), "k").first()["n"]
    assert got == len({r[0] for r in rows})


@FAST
@given(st.lists(st.tuples(KEYS, VALUES, VALUES), min_size=1, max_size=30))
def test_lane_stats_match_python_statistics(spark, rows):
    df = spark.createDataFrame(rows, "vehicle_lane string, m1 double, m2 double")
    got = lane_stats(df, ["m1", "m2"]).collect()
    want = []
    for lane, group in _by_key(rows).items():
        for i, m in ((1, "m1"), (2, "m2")):
            vals = [r[i] for r in group if r[i] is not None]
            want.append(
                (
                    lane,
                    m,
                    len(vals),
                    min(vals) if vals else None,
                    max(vals) if vals else None,
                    statistics.fmean(vals) if vals else None,
                    statistics.stdev(vals) if len(vals) > 1 else None,
                )
            )
    assert_same_rows(got, want, rel=1e-9)


def _destination(lat, lon, km, bearing):
    """The point ``km`` from (lat, lon) along ``bearing`` degrees, on the same sphere."""
    ang = km / EARTH_RADIUS_KM
    phi, lam, th = math.radians(lat), math.radians(lon), math.radians(bearing)
    phi2 = math.asin(math.sin(phi) * math.cos(ang) + math.cos(phi) * math.sin(ang) * math.cos(th))
    lam2 = lam + math.atan2(math.sin(th) * math.sin(ang) * math.cos(phi), math.cos(ang) - math.sin(phi) * math.sin(phi2))
    return math.degrees(phi2), (math.degrees(lam2) + 540.0) % 360.0 - 180.0


@settings(max_examples=15, deadline=None)
@given(
    st.floats(-88.0, 88.0),
    st.floats(-180.0, 180.0),
    st.floats(0.01, 800.0),
    st.lists(st.tuples(st.floats(0.0, 2.0), st.floats(0.0, 360.0)), min_size=1, max_size=40),
)
def test_radius_filter_keeps_exactly_the_points_inside(spark, lat, lon, km, offsets):
    # Points spread around the circle's edge, plus a null coordinate that never qualifies.
    points = [(i, *_destination(lat, lon, km * f, b)) for i, (f, b) in enumerate(offsets)]
    points.append((len(points), None, lon))
    df = spark.createDataFrame(points, "id int, vehicle_y double, vehicle_x double")
    got = {r["id"] for r in within_radius(df, lat, lon, km).collect()}
    exact = {r["id"] for r in df.filter(distance_km(lat, lon) < km).collect()}
    assert got == exact
    clear = {i for i, (f, _) in enumerate(offsets) if f < 0.999}
    far = {i for i, (f, _) in enumerate(offsets) if f > 1.001}
    assert clear <= got and not (far & got)


# Epoch seconds of 2024-05-06 06:00:00 UTC; offsets land on and between window edges.
BASE_SECS = 1714975200
SECS = st.one_of(st.none(), st.integers(0, 400).map(lambda s: BASE_SECS + s), st.sampled_from([BASE_SECS + 30 * i for i in range(14)]))
LANES = st.sampled_from([None, "", "l1", "l2"])
IDS = st.sampled_from([None, "v1", "v2"])


def _label(end_secs: int) -> str:
    return dt.datetime.fromtimestamp(end_secs, tz=dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _window_ends(t: int, size: int, slide: int):
    """Ends of every epoch-aligned half-open window [end - size, end) holding ``t``."""
    first_start = (t - size) // slide * slide + slide
    return [start + size for start in range(first_start, t + 1, slide) if start <= t < start + size]


@FAST
@given(
    st.lists(st.tuples(SECS, LANES, IDS), min_size=1, max_size=30),
    st.sampled_from([WindowSpec("tumbling", "50 seconds"), WindowSpec("sliding", "2 minutes", "30 seconds")]),
)
def test_lane_record_count_puts_each_record_in_its_windows(spark, rows, spec):
    df = spark.createDataFrame(rows, "secs long, vehicle_lane string, vehicle_id string").select(
        F.timestamp_seconds("secs").alias(EVENT_TIME), "vehicle_lane", "vehicle_id"
    )
    got = lane_record_count(df, spec).collect()
    size = 50 if spec.kind == "tumbling" else 120
    slide = 50 if spec.kind == "tumbling" else 30
    counts = collections.Counter()
    for secs, lane, vid in rows:
        if secs is None or lane is None or vid is None:
            continue
        for end in _window_ends(secs, size, slide):
            counts[(_label(end), lane)] += 1
    assert_same_rows(got, [(d, lane, n) for (d, lane), n in counts.items()])
