"""Named Parquet tables kept side by side in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
