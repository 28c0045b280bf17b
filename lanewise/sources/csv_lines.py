"""Typed emission records from raw lines of ';'-separated emission CSV files.

Input is a table of lines (``file_name``, ``line_no`` from 1, ``line``), as a
line-oriented reader yields them.  Line 1 of each file is its header, and
files do not agree on column order, so every field binds to its column by
header name.  The rules:

* A leading byte-order mark and one trailing carriage return are removed.
* Empty lines and later copies of the header are skipped.
* A line whose field count differs from its header's is quarantined with
  reason ``field_count`` and gives no record.
* An empty field is null.  A numeric column takes a field only when it is a
  plain decimal number with a point (optional sign and exponent); ``nan``,
  ``-``, ``n/a`` or a decimal comma give null.  Text is kept exactly.

Each file's header is looked up with an equi-join on ``file_name``: the
header table holds one short row per file, so adaptive execution broadcasts
it when it is small and falls back to a shuffle join (with skew splitting)
when there are very many files.  No file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.schemas import EMISSION_FIELDS
from lanewise.sources.tables import read_table

FIELD_SEPARATOR = ";"
# A plain decimal number with a point: optional sign, digits around the point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

RECORD_COLUMNS = ["file_name", "line_no"] + [n for n, _ in EMISSION_FIELDS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "expected", "found", "reason"]


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """All ';'-separated fields, trailing empty fields included."""
    return F.split(text, FIELD_SEPARATOR, -1)


def _headers(lines: DataFrame, fields) -> DataFrame:
    """One row per file: header text, field count and each column's 1-based position (0 if absent)."""
    header = lines.filter(F.col("line_no") == 1).select("file_name", clean_line(F.col("line")).alias("h"))
    names = split_fields(F.col("h"))
    return header.select(
        "file_name",
        F.col("h").alias("header_text"),
        F.size(names).alias("expected"),
        *[F.array_position(names, F.lit(n)).cast("int").alias(f"pos_{n}") for n, _ in fields],
    )


def _body(lines: DataFrame, fields) -> DataFrame:
    """Data lines that are neither empty nor a repeated header, with their header bound.

    A null ``line_no`` marks a data line whose number the reader did not know.
    """
    body = lines.filter((F.col("line_no") > 1) | F.col("line_no").isNull()).select(
        "file_name", "line_no", "line", clean_line(F.col("line")).alias("text")
    )
    body = body.filter(F.col("text") != "")
    joined = body.join(_headers(lines, fields), "file_name")
    joined = joined.filter(F.col("text") != F.col("header_text"))
    return joined.withColumn("fields", split_fields(F.col("text"))).withColumn("found", F.size("fields"))


def _typed(field: Column, dtype: str) -> Column:
    value = F.when(field != "", field)
    if dtype == "string":
        return value
    return F.when(value.rlike(DECIMAL_PATTERN), value.cast("double"))


def parse_lines(lines: DataFrame, fields=EMISSION_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split raw CSV lines into typed records and quarantined lines.

    Returns ``(records, quarantined)``: records have ``file_name``,
    ``line_no`` and one typed column per field; quarantined lines have
    ``file_name``, ``line_no``, ``line`` (as stored), ``expected`` and
    ``found`` field counts and ``reason``.
    """
    body = _body(lines, fields)
    good = body.filter(F.col("found") == F.col("expected"))
    cols = []
    for n, t in fields:
        pos = F.col(f"pos_{n}")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        cols.append(_typed(raw, t).alias(n))
    records = good.select("file_name", "line_no", *cols)
    quarantined = body.filter(F.col("found") != F.col("expected")).select(
        "file_name",
        "line_no",
        "line",
        F.col("expected").cast("int").alias("expected"),
        F.col("found").cast("int").alias("found"),
        F.lit("field_count").alias("reason"),
    )
    return records, quarantined


def emission_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed emission records of the ``trace_lines`` table of ``data_dir``."""
    return parse_lines(read_table(spark, data_dir, "trace_lines"))[0]


def emission_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of the ``trace_lines`` table of ``data_dir``."""
    return parse_lines(read_table(spark, data_dir, "trace_lines"))[1]


def load_emission_csv(lines: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Parse lines, write records and quarantined lines as Parquet tables, return the records.

    The two tables are written by two jobs over the lines.  The returned
    frame reads the written records table, so later steps do not re-parse.
    """
    records, quarantined = parse_lines(lines)
    spark = lines.sparkSession
    records.write.mode("overwrite").parquet(records_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(records_path)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of raw CSV files as (``file_name``, ``line_no``, ``line``).

    Files are read split by Spark's text reader, so a large file is spread
    over many tasks.  Only the header is numbered (``line_no`` 1): it is the
    first line of the split that starts at byte 0 of its file, found with a
    per-file minimum over those splits.  Data lines carry a null number,
    because a split does not know how many lines precede it.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    firsts = (
        text.filter(F.col("block_start") == 0)
        .groupBy("file_name")
        .agg(F.min("pos").alias("header_pos"))
    )
    marked = text.join(firsts, "file_name", "left")
    is_header = (F.col("block_start") == 0) & (F.col("pos") == F.col("header_pos"))
    return marked.select(
        "file_name",
        F.when(is_header, F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )


def read_emission_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed emission records and quarantined lines of raw ';'-separated CSV files."""
    return parse_lines(read_csv_files(spark, path))
