"""Row identifiers for stored results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uuid(*parts: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 lower-case hex) derived from ``parts``.

    The same parts always give the same id, so re-storing a row overwrites it
    instead of adding a copy.  A null part is encoded distinctly from any text,
    so the null lane has an id of its own.
    """
    encoded = [F.coalesce(F.concat(F.lit("v:"), p.cast("string")), F.lit("n")) for p in parts]
    h = F.md5(F.concat_ws("\u0001", *encoded))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def random_uuid() -> Column:
    """A fresh random UUID per row."""
    return F.expr("uuid()")
