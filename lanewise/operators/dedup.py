"""Per-key reductions: one row per vehicle, distinct counts, newest message per key.

They are aggregations with a partial (map-side) step, so only one row per key
and input partition crosses the shuffle even when one key holds a large share
of the rows.  None sorts or ranks the whole table with a window function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    nulls_last: Sequence[str] = (),
) -> DataFrame:
    """Keep one whole row per ``key`` value: the smallest by ``order_by``.

    Rows compare on ``order_by`` first, then on every remaining column in the
    frame's order, nulls first (columns in ``nulls_last`` sort their nulls
    last).  The result is deterministic, unlike ``dropDuplicates``, and exact
    copies of a row change nothing.  Null keys form one group.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order_by and c != key]
    sort_fields = []
    for i, c in enumerate(order_by):
        if c in nulls_last:
            sort_fields.append(F.col(c).isNull().alias(f"__n{i}"))
        sort_fields.append(F.col(c).alias(f"__o{i}"))
    payload = [F.col(c).alias(f"__r_{c}") for c in rest]
    best = F.min(F.struct(*sort_fields, *payload)).alias("__best")
    reduced = df.groupBy(key).agg(best)
    out = []
    for c in cols:
        if c == key:
            out.append(F.col(key))
        elif c in order_by:
            out.append(F.col(f"__best.__o{list(order_by).index(c)}").alias(c))
        else:
            out.append(F.col(f"__best.__r_{c}").alias(c))
    return reduced.select(*out)


def one_row_per_vehicle(df: DataFrame, order_by: Sequence[str] = ("timestep_time",)) -> DataFrame:
    """The earliest row of each vehicle (time nulls last), ties broken on all other columns."""
    return first_per_key(df, "vehicle_id", list(order_by), nulls_last=["timestep_time"])


def count_vehicles(df: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """One row ``n``: distinct ``key`` values, the null key counting as one value."""
    has_null = F.max(F.col(key).isNull().cast("long"))
    n = F.count_distinct(F.col(key)) + F.coalesce(has_null, F.lit(0).cast("long"))
    return df.agg(n.cast("long").alias("n"))


def newest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is largest by ``order_by`` (the newest message)."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    order = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]
    payload = [F.col(c).alias(f"__r_{c}") for c in rest]
    best = F.max(F.struct(*order, *payload)).alias("__best")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(
        *[F.col(c) if c in keys else F.col(f"__best.__r_{c}").alias(c) for c in cols]
    )


def side_by_side(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of two keyed tables joined in full: a key known to one side keeps its row.

    Nulls in the keys are values like any other, so the null lane of one side meets that of the other.
    """
    same = [left[k].eqNullSafe(right[k]) for k in keys]
    values = [t[c] for t in (left, right) for c in t.columns if c not in keys]
    # An unmatched row has null keys on its other side, and so has a null key: either way the non-null one is right.
    return left.join(right, same, "full").select(*[F.coalesce(left[k], right[k]).alias(k) for k in keys], *values)


def distinct_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` of the rows that differ in any column, each such row once.

    Only these columns and 128 bits of digest for all others are shuffled, so long texts that a
    report doesn't need stay where they are.
    """
    others = [F.col(c) for c in df.columns if c not in keep]
    if not others:
        return df.select(*keep).distinct()
    # The hash skips nulls, so which columns are null is part of what it sees.
    seen = [F.concat(*[F.when(c.isNull(), F.lit("0")).otherwise("1") for c in others]), *others]
    digests = [F.xxhash64(F.lit(salt), *seen).alias(f"__digest{salt}") for salt in (1, 2)]
    return df.select(*keep, *digests).distinct().select(*keep)
