"""Row comparison helpers for tests."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def sorted_rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _close(a, b, rel):
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return False


def assert_same_rows(got, want, rel=1e-6):
    g, w = sorted_rows(got), sorted_rows(want)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"\n  got  {a}\n  want {b}"


def assert_matches_sql(df, con, sql, rel=1e-6):
    """The frame has the SQL result's columns and, in any order, its rows."""
    rel_ = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel_.columns]
    assert_same_rows(df.collect(), rel_.fetchall(), rel)
