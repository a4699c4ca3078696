"""Reading query results back from an external SQL warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climatelake.sinks.warehouse import check_options


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, keeping types and values."""
    return df.toDF(*[c.lower() for c in df.columns])


def warehouse_scan(spark: SparkSession, query: str, *, options: dict[str, str],
                   fmt: str = "jdbc") -> DataFrame:
    """Run ``query`` in the warehouse and return its rows with lower-cased column names.

    For large results pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``options`` (with ``dbtable`` instead of ``query``) so the read
    is split across tasks.
    """
    if fmt == "jdbc":
        check_options(options)
    reader = spark.read.format(fmt).options(**options)
    if "dbtable" not in options:
        reader = reader.option("query", query)
    return lower_case_columns(reader.load())
