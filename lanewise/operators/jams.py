"""Traffic jams: places and times of slow, dense traffic that touch one another."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.components import connected_components
from lanewise.operators.dedup import distinct_rows
from lanewise.session import stored

CELLS_PER_DEGREE = 1000
WINDOW_SECONDS = 120
SLOW = 3.0  # metres a second
_SPOT = ["window", "cell_x", "cell_y"]
#: Half of a spot's 26 neighbours in time and space; the other half have it among theirs.
_NEXT = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]


def jammed_spots(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells that are jammed in a window, each with a number ``spot``, and the vehicles in each cell and window.

    A cell is jammed if it holds at least two vehicles and more than half of its records are slow.
    Each vehicle's records are counted first, so a busy cell is spread over its vehicles.
    """
    measures = ["timestep_time", "vehicle_speed", "vehicle_x", "vehicle_y"]
    for column in measures:
        df = df.filter(F.abs(column) < float("inf"))  # nor null, nor NaN
    rows = distinct_rows(df, [*measures, "vehicle_id"])
    spot = [F.floor(F.col("timestep_time") / WINDOW_SECONDS).alias("window"),
            *[F.floor(F.col(f"vehicle_{axis}") * CELLS_PER_DEGREE).alias(f"cell_{axis}") for axis in "xy"]]
    each = stored(rows.groupBy(*spot, "vehicle_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("vehicle_speed") < SLOW).alias("slow")), "vehicles-in-cells")
    spots = each.groupBy(*_SPOT).agg(F.count("vehicle_id").alias("vehicles"), F.sum("records").alias("records"), F.sum("slow").alias("slow"))
    jammed = spots.filter("vehicles >= 2 and 2 * slow > records").select(*_SPOT, F.monotonically_increasing_id().alias("spot"))
    return stored(jammed, "jammed-cells"), each.filter("vehicle_id is not null").select(*_SPOT, "vehicle_id")


def traffic_jams(df: DataFrame) -> DataFrame:
    """One row per jam: everything that is linked by jammed cells which touch in space and time.

    ``began`` and ``ended`` in seconds, the smallest cell it began in, the number of cells it
    spread over and of vehicles it held.
    """
    spots, vehicles = jammed_spots(df)
    steps = F.explode(F.array(*[F.struct(*[F.lit(n).alias(c) for n, c in zip(step, _SPOT)]) for step in _NEXT]))
    beside = spots.select(F.col("spot").alias("from"), *_SPOT, steps.alias("step"))
    beside = beside.select("from", *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in _SPOT])
    components = connected_components(beside.join(spots, _SPOT).select("from", "spot"))
    # A spot that touches no other is a jam of its own.
    jam = F.coalesce("component", "spot").alias("jam")
    placed = stored(spots.join(components, spots["spot"] == components["node"], "left").select(jam, *_SPOT), "jams")

    first = F.min(F.struct(*_SPOT))
    jams = placed.groupBy("jam").agg(first.alias("first"), F.max("window").alias("last"))
    cells = placed.select("jam", "cell_x", "cell_y").distinct().groupBy("jam").agg(F.count(F.lit(1)).alias("cells"))
    held = placed.join(vehicles, _SPOT).select("jam", "vehicle_id").distinct().groupBy("jam").agg(F.count(F.lit(1)).alias("vehicles"))
    return jams.join(cells, "jam").join(held, "jam").select(
        (F.col("first.window") * WINDOW_SECONDS).alias("began"), ((F.col("last") + 1) * WINDOW_SECONDS).alias("ended"),
        "first.cell_x", "first.cell_y", "cells", "vehicles")
