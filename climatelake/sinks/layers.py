"""Layer datasets (bronze, silver, gold) stored as ``<root>/<layer>/<dataset>``.

A write returns the dataset read back from storage, so later steps start from the
written files instead of recomputing the plan, and so every copy a job exports is the
one it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.functions import utc_date


def _clean_part(part: str) -> str:
    return part.strip().strip("/").replace(" ", "")


def layer_path(root: str, *parts: str) -> str:
    """Join path parts after stripping spaces and slashes; blank parts are skipped."""
    cleaned = [p for p in (_clean_part(str(x)) for x in parts) if p]
    return "/".join([root.rstrip("/"), *cleaned])


class LayerStore:
    """Reads and writes datasets by layer and name under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, dataset: str) -> str:
        return layer_path(self.root, layer, dataset)

    def read(self, layer: str, dataset: str) -> DataFrame:
        """Read one dataset (``layer_scan``)."""
        return self.spark.read.format(self.fmt).load(self.path(layer, dataset))

    def write(self, df: DataFrame, layer: str, dataset: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write one dataset, replacing its schema on overwrite, and read it back."""
        path = self.path(layer, dataset)
        writer = df.write.format(self.fmt).mode(mode)
        if self.fmt == "delta" and mode == "overwrite":
            writer = writer.option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return self.spark.read.format(self.fmt).load(path)

    def view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a transform as a session view (a model that is not materialized)."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)


def write_partitioned_by_date(store: LayerStore, df: DataFrame, layer: str, dataset: str,
                              ts_column: str = "event_ts", date_column: str = "event_date"
                              ) -> DataFrame:
    """Write partitioned by the UTC calendar date of ``ts_column`` so date filters read
    only matching folders. A NULL timestamp lands in the NULL-date partition."""
    # Rebalance by date: adaptive execution splits a hot date and merges small ones,
    # so each date folder gets a few well-sized files instead of one per task.
    dated = df.withColumn(date_column, utc_date(ts_column)).hint("rebalance", date_column)
    out = store.write(dated, layer, dataset, partition_by=[date_column])
    return out.select(*df.columns, F.col(date_column).cast("date").alias(date_column))


def replace_dates(store: LayerStore, df: DataFrame, layer: str, dataset: str, first: date, last: date,
                  ts_column: str = "event_ts", date_column: str = "event_date") -> None:
    """Put ``df`` in place of all rows that a dataset partitioned by date holds from ``first`` to
    ``last``; files of other dates stay as they are. ``df`` must hold rows of these dates only."""
    path = store.path(layer, dataset)
    dated = df.withColumn(date_column, utc_date(ts_column))
    standing = store.read(layer, dataset)
    columns = [c for c in standing.columns if c != date_column]
    day = F.col(date_column).cast("date")

    def days(rows: DataFrame) -> set[date]:
        return {r[0] for r in rows.select(day.alias("d")).where(F.col("d").between(first, last)).distinct().collect()}

    emptied = days(standing) - days(dated)
    (dated.hint("rebalance", date_column).select(*columns, date_column).write.format(store.fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_column).save(path))
    # Dates that have no rows any more are not among the partitions just written.
    for gone in sorted(emptied):
        standing.select(*columns).limit(0).write.format(store.fmt).mode("overwrite").save(
            f"{path}/{date_column}={gone.isoformat()}")


def create_table(spark: SparkSession, table_name: str, columns: Sequence[tuple[str, str]],
                 path: str | None = None) -> DataFrame:
    """Create or replace an empty catalog table from (name, type) pairs."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in columns)
    empty = spark.createDataFrame([], ddl)
    writer = empty.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table_name)
    return spark.table(table_name)


def schema_name(custom: str | None, default: str = "default") -> str:
    """Catalog schema for a model: a custom name upper-cased, else the default."""
    return custom.strip().upper() if custom and custom.strip() else default


def materialize_model(spark: SparkSession, df: DataFrame, name: str, kind: str = "table",
                      schema: str | None = None, location: str | None = None) -> DataFrame:
    """Materialize a model as a session view or a rebuilt catalog table.

    Tables are replaced on every run; ``location`` keeps their files in a shared folder.
    """
    database = schema_name(schema)
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if database != "default":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    writer = df.write.mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(qualified)
    return spark.table(qualified)
