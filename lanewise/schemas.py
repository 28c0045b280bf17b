"""Record layouts shared by every job.

The simulator writes two kinds of per-second vehicle records: an emission
record (20 fields) and a floating-car position record (9 fields, plus a slope
that the position export declares but the live feed never sends).  Result
feeds carry per-lane window aggregates.
"""

from __future__ import annotations

# Emission record fields, in the order the simulator's CSV export writes them.
EMISSION_FIELDS = [
    ("timestep_time", "double"),
    ("vehicle_CO", "double"),
    ("vehicle_CO2", "double"),
    ("vehicle_HC", "double"),
    ("vehicle_NOx", "double"),
    ("vehicle_PMx", "double"),
    ("vehicle_angle", "double"),
    ("vehicle_eclass", "string"),
    ("vehicle_electricity", "double"),
    ("vehicle_fuel", "double"),
    ("vehicle_id", "string"),
    ("vehicle_lane", "string"),
    ("vehicle_noise", "double"),
    ("vehicle_pos", "double"),
    ("vehicle_route", "string"),
    ("vehicle_speed", "double"),
    ("vehicle_type", "string"),
    ("vehicle_waiting", "double"),
    ("vehicle_x", "double"),
    ("vehicle_y", "double"),
]

# Position (floating car data) record fields, in the position export's order.
FCD_FIELDS = [
    ("timestep_time", "double"),
    ("vehicle_angle", "double"),
    ("vehicle_id", "string"),
    ("vehicle_lane", "string"),
    ("vehicle_pos", "double"),
    ("vehicle_slope", "double"),
    ("vehicle_speed", "double"),
    ("vehicle_type", "string"),
    ("vehicle_x", "double"),
    ("vehicle_y", "double"),
]

# The nine position fields a replay producer sends on the position feed.
POSITION_FEED_FIELDS = [f for f in FCD_FIELDS if f[0] != "vehicle_slope"]

# Broker record layout (the columns a Kafka source yields).
MESSAGE_FIELDS = [
    ("key", "binary"),
    ("value", "binary"),
    ("topic", "string"),
    ("partition", "int"),
    ("offset", "bigint"),
    ("timestamp", "timestamp"),
    ("timestampType", "int"),
]

# Measures of the eight-measure lane pollution report.
POLLUTION_REPORT_MEASURES = [
    "vehicle_CO",
    "vehicle_CO2",
    "vehicle_HC",
    "vehicle_NOx",
    "vehicle_PMx",
    "vehicle_noise",
    "vehicle_electricity",
    "vehicle_fuel",
]

# Measures of the energy report.
ENERGY_MEASURES = ["vehicle_electricity", "vehicle_fuel"]

# Every numeric emission measure (the whole-trace statistics).
ALL_MEASURES = POLLUTION_REPORT_MEASURES + ["vehicle_speed", "vehicle_waiting"]

# Pollutants aggregated per lane and window, and their result-feed names.
WINDOW_POLLUTANTS = [
    ("vehicle_CO", "LaneCO"),
    ("vehicle_CO2", "LaneCO2"),
    ("vehicle_HC", "LaneHC"),
    ("vehicle_NOx", "LaneNOx"),
    ("vehicle_PMx", "LanePMx"),
    ("vehicle_noise", "LaneNoise"),
]

# Result feed record layouts.
POLLUTION_RESULT_FIELDS = [("Date", "string"), ("LaneId", "string")] + [
    (name, "double") for _, name in WINDOW_POLLUTANTS
]
TRAFFIC_RESULT_FIELDS = [("Date", "string"), ("LaneId", "string"), ("VehicleCount", "bigint")]
CONGESTION_RESULT_FIELDS = [
    ("Date", "string"),
    ("LaneId", "string"),
    ("VehicleCount", "bigint"),
    ("StoppedCount", "bigint"),
    ("MeanSpeed", "double"),
]
LANE_STATE_FIELDS = POLLUTION_RESULT_FIELDS + [("VehicleCount", "bigint")]

# Topic names used by the monitoring jobs.
EMISSION_TOPIC = "trace-emission"
POSITION_TOPIC = "trace-fcd"
POLLUTION_TOPIC = "lane-pollution"
TRAFFIC_TOPIC = "lane-traffic"
CONGESTION_TOPIC = "lane-congestion"
LANE_STATE_TOPIC = "lane-state"

# Simulation clock origin: simulation second 0 is 2024-05-06 06:00:00 UTC.
SIMULATION_ORIGIN = "2024-05-06 06:00:00"
SIMULATION_ORIGIN_EPOCH = 1714975200

# Seconds in one replay period of the recorded trace.
REPLAY_PERIOD = 21460

# Text format of window labels in the result feeds.
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ddl(fields) -> str:
    """DDL text such as ``a double, b string`` for (name, type-name) pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)


EMISSION_SCHEMA = ddl(EMISSION_FIELDS)
FCD_SCHEMA = ddl(FCD_FIELDS)
MESSAGE_SCHEMA = ddl(MESSAGE_FIELDS)
