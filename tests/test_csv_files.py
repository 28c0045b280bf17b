"""Raw CSV files: header binding by name, cleaning and quarantine, per file."""

from __future__ import annotations

from lanewise.sources.csv_lines import read_emission_csv


def test_raw_files_bind_by_header_and_quarantine_bad_lines(spark, tmp_path):
    # Made-up files: one with a byte-order mark and CRLF line ends, one with its
    # columns in another order, a repeated header, a short line and dirty numbers.
    a = tmp_path / "a.csv"
    a.write_bytes(
        "﻿timestep_time;vehicle_id;vehicle_CO\r\n1.0;car1;2.5\r\n\r\n2.0;car1;nan\r\n"
        "timestep_time;vehicle_id;vehicle_CO\r\n3.0;car2\r\n".encode("utf-8")
    )
    b = tmp_path / "b.csv"
    b.write_text("vehicle_CO;timestep_time;vehicle_id\n0.5;4.0;truck1\n1,5;5.0;truck2\n")
    records, quarantined = read_emission_csv(spark, str(tmp_path))
    got = sorted((r["timestep_time"], r["vehicle_id"], r["vehicle_CO"]) for r in records.collect())
    assert got == [(1.0, "car1", 2.5), (2.0, "car1", None), (4.0, "truck1", 0.5), (5.0, "truck2", None)]
    assert all(r["vehicle_lane"] is None for r in records.collect())
    bad = quarantined.collect()
    assert [(r["line"], r["expected"], r["found"], r["reason"]) for r in bad] == [("3.0;car2", 3, 2, "field_count")]
