"""Estimated distinct vehicles stay within the stated error of the exact count."""

from __future__ import annotations

import pytest

from lanewise.plans import windows


def _within(est, exact):
    return abs(est - exact) <= max(2, 0.04 * exact)


@pytest.mark.parametrize("method", ["sketch", "hllpp"])
def test_window_estimates_are_close(spark, medium_dir, method):
    exact = {(r.Date, r.LaneId): r.VehicleCount for r in windows.lane_distinct_vehicles_windows(spark, medium_dir).collect()}
    est = {(r.Date, r.LaneId): r.VehicleCount for r in windows.lane_distinct_vehicles_approx(spark, medium_dir, method).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_hourly_rollup_is_close_to_exact_hourly_count(spark, medium_dir, duck_medium):
    got = {(r.Date, r.LaneId): r.VehicleCount for r in windows.lane_distinct_vehicles_hourly(spark, medium_dir).collect()}
    sql = (
        "SELECT strftime(make_timestamp(CAST((floor((1714975200 + timestep_time) / 3600) + 1) * 3600 * 1000000 AS BIGINT)),"
        " '%Y-%m-%d %H:%M:%S') AS d, vehicle_lane, count(DISTINCT vehicle_id) FROM fcd_trace"
        " WHERE timestep_time IS NOT NULL GROUP BY ALL"
    )
    exact = {(d, lane): n for d, lane, n in duck_medium.sql(sql).fetchall()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)
