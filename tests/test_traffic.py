"""Jams, forecasts, exposure and excess emissions checked against plain versions and their laws."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from lanewise.ml.lane_forecast import fit_forecast, forecasts, lane_counts, with_history
from lanewise.operators import jams
from lanewise.operators.components import connected_components
from lanewise.operators.windows import TUMBLING_2M
from lanewise.plans import models, streams, traffic
from lanewise.schemas import FCD_SCHEMA
from lanewise.sources.tables import fcd_trace
from tests.helpers import assert_same_rows


def plain_jams(rows) -> list[tuple]:
    """Jams by flooding from one jammed spot to the next."""
    spots = defaultdict(list)
    for row in set(rows):
        time, vehicle, speed, x, y = row[0], row[2], row[6], row[8], row[9]
        if all(v is not None and math.isfinite(v) for v in (time, speed, x, y)):
            spots[math.floor(time / 120), math.floor(x * 1000), math.floor(y * 1000)].append((vehicle, speed))
    vehicles = {spot: {v for v, _ in seen if v is not None} for spot, seen in spots.items()}
    left = {s for s, seen in spots.items() if len(vehicles[s]) >= 2 and 2 * sum(speed < 3 for _, speed in seen) > len(seen)}
    found = []
    while left:
        jam, edge = set(), [left.pop()]
        while edge:
            spot = edge.pop()
            jam.add(spot)
            beside = {tuple(a + b for a, b in zip(spot, step)) for step in product((-1, 0, 1), repeat=3)} & left
            left -= beside
            edge += beside
        window, x, y = min(jam)
        held = set().union(*(vehicles[s] for s in jam))
        found.append((window * 120, (max(jam)[0] + 1) * 120, x, y, len({s[1:] for s in jam}), len(held)))
    return found


def test_jams_of_random_traffic(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        row = [float(rng.randrange(1200)), 0.0, f"v{rng.randrange(40)}", "l", 0.0, None, rng.choice([0.0, 1.0, 2.9, 3.0, 9.0]), "car",
               13.0 + rng.randrange(14) / 1000 + 0.0005, 52.0 + rng.randrange(14) / 1000 + 0.0005]
        if rng.random() < 0.05:
            row[rng.choice([0, 2, 6, 8, 9])] = None
        rows.append(tuple(row))
    rows += [*rows[:50], (5.0, 0.0, "v1", "l", 0.0, None, float("nan"), "car", 13.0, 52.0), (5.0, 0.0, "v1", "l", 0.0, None, 1.0, "car", float("inf"), 52.0)]
    found = jams.traffic_jams(spark.createDataFrame(rows, FCD_SCHEMA).repartition(3))
    expected = plain_jams(rows)
    assert len(expected) > 3 and max(e[4] for e in expected) > 3
    assert_same_rows(found.collect(), expected)


def test_jams_of_the_tables(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        assert_same_rows(traffic.traffic_jams(spark, folder).collect(), plain_jams(map(tuple, fcd_trace(spark, folder).collect())))


def test_components_of_a_long_chain_a_star_and_a_pair(spark):
    links = [(i + 1, i) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(2001, 2000), (2000, 2001), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1400)} | {2000: 2000, 2001: 2000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_forecast_beats_repeating_and_sees_only_earlier_windows(spark, medium_dir, capfd):
    rows = fcd_trace(spark, medium_dir)
    found = models.forecast_lane_traffic(spark, medium_dir)
    assert "forecast rmse" in capfd.readouterr().out
    values = found.collect()
    assert {r.window_start for r in values} == set(range(15_000, 21_480, 120))
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in values)
    assert models.saved_model(spark, medium_dir, models.FORECAST_MODEL)

    def at(df, start):
        history = with_history(lane_counts(df, 15_000, 21_480))
        model = fit_forecast(history.filter(F.col("window") < 125))
        return {r.vehicle_lane: r.forecast for r in forecasts(model, history.filter(F.col("window") == start // 120)).collect()}

    start = 16_800
    expected = {r.vehicle_lane: pytest.approx(r.forecast) for r in values if r.window_start == start}
    assert at(rows.filter(F.col("timestep_time") < start), start) == expected
    assert at(rows.union(rows).repartition(5), start) == expected


def test_forecast_of_an_empty_trace(spark, tmp_path):
    spark.createDataFrame([], FCD_SCHEMA).write.parquet(str(tmp_path / "fcd_trace.parquet"))
    assert models.forecast_lane_traffic(spark, str(tmp_path)).count() == 0
    assert traffic.traffic_jams(spark, str(tmp_path)).count() == 0


def test_excess_emitters_by_the_saved_model(spark, small_dir):
    found = models.excess_emitters(spark, small_dir).collect()
    before = models.saved_folder(spark, small_dir, models.FOREST_MODEL)
    assert_same_rows(models.excess_emitters(spark, small_dir).collect(), found)
    assert models.saved_folder(spark, small_dir, models.FOREST_MODEL) == before
    records = sum(r.records for r in found)
    mean = sum(r.records * r.observed for r in found) / records
    assert all(r.excess == pytest.approx(r.observed - r.predicted) for r in found)
    assert sum(r.records * abs(r.excess) for r in found) < 0.5 * sum(r.records * abs(r.observed - mean) for r in found)


def test_lane_states_in_tumbling_windows_agree_with_both_monitors(spark, medium_dir, capfd):
    states = {(r.Date, r.LaneId): r for r in streams.final_lane_state(spark, medium_dir, TUMBLING_2M, console=True).collect()}
    assert "VehicleCount" in capfd.readouterr().out
    counts = {(r.Date, r.LaneId): r.VehicleCount for r in streams.final_lane_traffic(spark, medium_dir).collect()}
    sums = {(r.Date, r.LaneId): r.LaneCO for r in streams.final_lane_pollution(spark, medium_dir).collect()}
    assert states
    for key, row in states.items():
        assert row.VehicleCount == counts.get(key, 0)
        assert row.LaneCO == (pytest.approx(sums[key]) if sums.get(key) is not None else None)
