"""Loading raw simulator exports: emission CSV lines and XML trace documents.

The batch reports read exports in two raw forms: lines of ';'-separated
emission CSV files (``trace_lines``) and whole XML trace documents
(``trace_xml``).  These jobs turn them into typed records, keep bad input
aside with a reason, and run the lane pollution report straight from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.filters import in_time_range
from lanewise.operators.stats import lane_stats
from lanewise.plans.reports import lane_stats_sql
from lanewise.schemas import EMISSION_FIELDS, POLLUTION_REPORT_MEASURES
from lanewise.session import work_dir
from lanewise.sources import csv_lines, trace_xml
from lanewise.sources.tables import read_table

TIME_START = 500.0
TIME_END = 1000.0


def load_emission_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the emission CSV lines into typed records and store them.

    Writes the records to ``<out_dir>/records`` and the quarantined lines to
    ``<out_dir>/quarantine`` (a new folder under the shared folder when not
    given), and returns the stored records.
    """
    out = out_dir or work_dir(spark, "emission-csv")
    lines = read_table(spark, data_dir, "trace_lines")
    return csv_lines.load_emission_csv(lines, f"{out}/records", f"{out}/quarantine")


def quarantined_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emission CSV lines whose field count differs from their header's."""
    return csv_lines.emission_csv_quarantine(spark, data_dir)


def lane_report_from_csv(
    spark: SparkSession, data_dir: str, start: float = TIME_START, end: float = TIME_END
) -> DataFrame:
    """The eight-measure lane pollution report over records parsed from the CSV lines."""
    records = csv_lines.emission_csv_records(spark, data_dir)
    rows = in_time_range(records.select("timestep_time", "vehicle_lane", *POLLUTION_REPORT_MEASURES), start, end)
    return lane_stats(rows, POLLUTION_REPORT_MEASURES)


def flatten_trace_xml(
    spark: SparkSession, data_dir: str, report: Callable[[str], None] | None = print
) -> DataFrame:
    """One record per timestep and vehicle of every well-formed XML trace document.

    Each document is parsed once, into a table under the shared folder that also lists
    those that are not well-formed; ``report`` gets their number and that folder.
    """
    folder = work_dir(spark, "trace-xml")
    trace_xml.parsed_documents(read_table(spark, data_dir, "trace_xml")).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    if report is not None:
        report(f"XML trace documents not well-formed: {trace_xml.rejects_of(parsed).count()}, marked in {folder}")
    return trace_xml.records_of(parsed)


def rejected_trace_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """XML trace documents that are not well-formed, with the reason."""
    return trace_xml.rejected_documents(read_table(spark, data_dir, "trace_xml"))


def lane_report_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-measure lane pollution report over emission XML documents (whole trace)."""
    records = trace_xml.trace_xml_records(spark, data_dir, kind="emission")
    rows = records.select("vehicle_lane", *POLLUTION_REPORT_MEASURES)
    return lane_stats(rows, POLLUTION_REPORT_MEASURES)


# Reference SQL (DuckDB) ----------------------------------------------------

_DECIMAL = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _bound(name: str, dtype: str) -> str:
    raw = f"CASE WHEN list_position(names, '{name}') IS NOT NULL THEN f[list_position(names, '{name}')] END"
    val = f"nullif({raw}, '')"
    if dtype == "string":
        return f"{val} AS {name}"
    return f"CASE WHEN regexp_matches({val}, '{_DECIMAL}') THEN CAST({val} AS DOUBLE) END AS {name}"


_CSV_BODY = """
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\ufeff', ''), '\\r$', '') AS text
  FROM trace_lines),
h AS (SELECT file_name, text AS header_text, string_split(text, ';') AS names FROM l WHERE line_no = 1),
b AS (
  SELECT l.file_name, l.line_no, l.line, h.names, string_split(l.text, ';') AS f
  FROM l JOIN h ON l.file_name = h.file_name
  WHERE l.line_no > 1 AND l.text <> '' AND l.text <> h.header_text)
"""

LOAD_EMISSION_CSV_SQL = (
    _CSV_BODY
    + "SELECT file_name, line_no, "
    + ", ".join(_bound(n, t) for n, t in EMISSION_FIELDS)
    + " FROM b WHERE len(f) = len(names)"
)

QUARANTINED_CSV_LINES_SQL = (
    _CSV_BODY
    + "SELECT file_name, line_no, line, CAST(len(names) AS INTEGER) AS expected, "
    + "CAST(len(f) AS INTEGER) AS found, 'field_count' AS reason FROM b WHERE len(f) <> len(names)"
)


LANE_REPORT_FROM_CSV_SQL = lane_stats_sql(
    f"SELECT * FROM ({LOAD_EMISSION_CSV_SQL}) r WHERE timestep_time BETWEEN {TIME_START} AND {TIME_END}",
    POLLUTION_REPORT_MEASURES,
)
