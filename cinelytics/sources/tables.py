"""Readers for the project's Parquet tables.

Every table lives as ``<root>/<name>.parquet``. Readers select the columns a job needs
right away so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Reads one table; when ``columns`` are given only those are read."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
