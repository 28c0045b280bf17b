"""The three clocks of the monitoring jobs and the labels of their windows.

* Simulation time: ``timestep_time`` seconds after a fixed origin.
* Message time: the broker's record timestamp.
* Processing time: the wall-clock time at which a micro-batch runs.

Window bounds are timestamps; result feeds label a window with text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.schemas import DATE_FORMAT, SIMULATION_ORIGIN_EPOCH


def simulation_time(seconds="timestep_time", origin_epoch: int = SIMULATION_ORIGIN_EPOCH) -> Column:
    """Event time of a simulation second: origin plus ``seconds``; null stays null."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    micros = F.round((s + F.lit(float(origin_epoch))) * F.lit(1_000_000.0)).cast("bigint")
    return F.timestamp_micros(micros)


def message_time(column: str = "timestamp") -> Column:
    """Event time from the broker's record timestamp."""
    return F.col(column).cast("timestamp")


def processing_time() -> Column:
    """Event time from the wall clock of the running micro-batch."""
    return F.current_timestamp()


def window_end_label(window_col: str = "window") -> Column:
    """The window's exclusive end as 'yyyy-MM-dd HH:mm:ss' text (UTC session)."""
    return F.date_format(F.col(f"{window_col}.end"), DATE_FORMAT)


def emit_time_label(now: Column | None = None) -> Column:
    """The wall-clock second at which a window fired, as text."""
    return F.date_format(now if now is not None else F.current_timestamp(), DATE_FORMAT)


def parse_label(text: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' label back to a timestamp; null if it does not parse."""
    return F.try_to_timestamp(text, F.lit(DATE_FORMAT))
