"""Input tables kept as one Parquet dataset per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named input table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by (optionally qualified) name."""
    return spark.table(name)
