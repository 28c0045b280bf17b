"""Intermediate tables under the cluster's shared folder, which outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back, so that nothing before it runs again."""
    spark = df.sparkSession
    folder = work_dir(spark, name)
    schema = df.schema
    df.write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)
