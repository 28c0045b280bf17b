"""Per-lane statistics of several measures in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATS_COLUMNS = ["vehicle_lane", "measure", "n", "min", "max", "mean", "stddev"]


def lane_stats(df: DataFrame, measures: Sequence[str], group: str = "vehicle_lane") -> DataFrame:
    """Per lane and measure: non-null count, min, max, mean and sample stddev.

    One grouped aggregation computes every statistic of every measure, so the
    input is read once however many measures are asked for; the wide result is
    then turned into one row per lane and measure.  The null lane and the empty
    lane are separate groups.  The sample standard deviation is null below two
    values, and all four statistics are null without values.
    """
    aggs = []
    for i, m in enumerate(measures):
        c = F.col(m)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.avg(c).alias(f"mu{i}"),
            F.stddev_samp(c).alias(f"sd{i}"),
        ]
    wide = df.groupBy(group).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"n{i}").alias("n"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
                F.col(f"mu{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
            )
            for i, m in enumerate(measures)
        ]
    )
    return wide.select(F.col(group).alias("vehicle_lane"), F.inline(rows)).select(*STATS_COLUMNS)
