"""XML flattening against a document-by-document ElementTree reading of the same table."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from lanewise.plans import ingest
from lanewise.sources.trace_xml import FLAT_COLUMNS, VEHICLE_ATTRIBUTES
from tests.helpers import assert_same_rows

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _num(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def brute_force(folder):
    docs = pq.read_table(f"{folder}/trace_xml.parquet").to_pylist()
    rows, rejected = [], []
    for d in docs:
        try:
            root = ET.fromstring(d["xml"])
        except ET.ParseError:
            rejected.append(d["file_name"])
            continue
        for step in root.iter("timestep"):
            t = _num(step.get("time"))
            for v in step.iter("vehicle"):
                vals = [v.get(a) if typ == "string" else _num(v.get(a)) for a, typ in VEHICLE_ATTRIBUTES]
                rows.append((d["file_name"], d["kind"], t, *vals))
    return rows, rejected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_flatten_matches_element_tree(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want, rejected = brute_force(folder)
    messages = []
    got = ingest.flatten_trace_xml(spark, folder, report=messages.append)
    assert got.columns == FLAT_COLUMNS
    assert_same_rows(got.collect(), want)
    assert sorted(r["file_name"] for r in ingest.rejected_trace_xml(spark, folder).collect()) == sorted(rejected)
    assert str(len(rejected)) in messages[0]


def test_cut_off_and_empty_documents(spark):
    # Made-up documents for the test: one cut off, one with an empty timestep and a non-numeric value.
    docs = spark.createDataFrame(
        [
            ("a.xml", "fcd", '<fcd-export><timestep time="1.00"><vehicle id="v1" x="1.5" y="abc"/>'),
            (
                "b.xml",
                "fcd",
                '<fcd-export><timestep time="2.00"/><timestep time="3.00">'
                '<vehicle id="v2" x="2.5" lane=""/></timestep></fcd-export>',
            ),
        ],
        "file_name string, kind string, xml string",
    )
    from lanewise.sources.trace_xml import flatten, rejected_documents

    rows = flatten(docs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.file_name, r.timestep_time, r.vehicle_id, r.vehicle_x, r.vehicle_y, r.vehicle_lane) == (
        "b.xml", 3.0, "v2", 2.5, None, ""
    )
    assert [x.file_name for x in rejected_documents(docs).collect()] == ["a.xml"]


def test_report_from_xml_matches_element_tree(spark, medium_dir):
    import statistics

    want, _ = brute_force(medium_dir)
    lane_at = FLAT_COLUMNS.index("vehicle_lane")
    co_at = FLAT_COLUMNS.index("vehicle_CO")
    by_lane = {}
    for r in want:
        if r[1] == "emission":
            by_lane.setdefault(r[lane_at], []).append(r[co_at])
    assert by_lane
    got = {r.vehicle_lane: r for r in ingest.lane_report_from_xml(spark, medium_dir).filter("measure = 'vehicle_CO'").collect()}
    assert got.keys() == by_lane.keys()
    for lane, vals in by_lane.items():
        vals = [v for v in vals if v is not None]
        assert got[lane].n == len(vals)
        if vals:
            assert abs(got[lane].mean - statistics.fmean(vals)) < 1e-9
        if len(vals) > 1:
            assert abs(got[lane].stddev - statistics.stdev(vals)) < 1e-9


@pytest.mark.parametrize("sensitive", ["true", "false"])
def test_names_and_text_are_exact_and_junk_is_rejected(spark, sensitive):
    # Made-up documents for the test: attributes in other case, outer spaces, and text after the root.
    step = '<fcd-export><timestep time="1"><vehicle id="a" co="9.0" CO="1.0" type="truck "/><vehicle co="9.0" lane=" l "/></timestep></fcd-export>'
    docs = spark.createDataFrame(
        [("good", "fcd", step + "\n<!-- end -->"), ("open", "fcd", step + "<junk"), ("twice", "fcd", step + step)],
        "file_name string, kind string, xml string",
    )
    from lanewise.sources.trace_xml import flatten, rejected_documents

    spark.conf.set("spark.sql.caseSensitive", sensitive)
    try:
        rows = [(r.file_name, r.vehicle_CO, r.vehicle_type, r.vehicle_lane) for r in flatten(docs).collect()]
        assert rows == [("good", 1.0, "truck ", None), ("good", None, None, " l ")]
        assert {r.file_name for r in rejected_documents(docs).collect()} == {"open", "twice"}
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
