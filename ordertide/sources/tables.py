"""Reading the Parquet tables that hold captured streams and lookup data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Callers select the columns they need right away so the
    Parquet scan prunes everything else and receives the pushed filters."""
    return spark.read.parquet(table_path(data_dir, name))
