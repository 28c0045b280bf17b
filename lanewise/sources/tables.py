"""Readers of the project's tables, each with its declared schema.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files).  Declaring the schema skips inference, binds columns by name and lets
column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.schemas import EMISSION_SCHEMA, FCD_SCHEMA, MESSAGE_SCHEMA

TABLE_SCHEMAS = {
    "emission_trace": EMISSION_SCHEMA,
    "fcd_trace": FCD_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "trace_xml": "file_name string, kind string, xml string",
    "trace_lines": "file_name string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """The table's path as a glob, which file streams accept for a file or a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` read with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def emission_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emission_trace")


def fcd_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fcd_trace")
