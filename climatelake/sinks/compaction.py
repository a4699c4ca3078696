"""Merging the many small files that a stream appends to a table.

The stream's files and its log of them stay untouched, so it goes on from its checkpoint. A merge
writes large files to a folder beside the table, with the list of files that they stand for.
``read_merged`` takes the merged folders and what the stream has landed since. Files that a merge
replaced are not deleted, as readers may still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.sinks.versions import new_version, publish, version_path, versions


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Path and size of a dataset's files; of a stream's table, those that its log names."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def _merges(table: str) -> str:
    return table + "_merged"


def _state(spark: SparkSession, table: str) -> tuple[list[str], DataFrame, DataFrame | None]:
    """The merged folders that make up the table, its files landed since, and the replaced ones."""
    landed = _files(spark, table)
    found = versions(spark, _merges(table))
    if not found:
        return [], landed, None
    newest = version_path(_merges(table), found[-1])
    folders = [r.path for r in spark.read.parquet(newest + "/folders").collect()]
    replaced = spark.read.parquet(newest + "/replaced")
    return folders, landed.join(replaced, "path", "left_anti"), replaced


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """Every row of a stream's table once, from merged files where there are some."""
    folders, landed, replaced = _state(spark, table)
    if replaced is None:
        return spark.read.parquet(table)
    # Only files landed since the last merge are named one by one.
    return spark.read.parquet(*folders, *[r.path for r in landed.select("path").collect()])


def merge_files(spark: SparkSession, table: str, target_bytes: int = 128 << 20) -> None:
    """Merge what has landed since the last merge into files of ``target_bytes`` or somewhat more.

    Earlier merged folders stay as they are unless their files are smaller than that on average,
    so all files but one are full. Readers see the merge once it is complete; one that fails
    part way changes nothing.
    """
    folders, landed, replaced = _state(spark, table)
    new = landed.collect()
    small, size = [], sum(r.length for r in new)
    for folder in folders:
        files, length = _files(spark, folder).agg(F.count("*"), F.sum("length")).first()
        if length < files * target_bytes:
            small.append(folder)
            size += length
    if not new and len(small) < 2:
        return
    merges = _merges(table)
    version = version_path(merges, new_version(spark, merges))
    rows = spark.read.parquet(*small, *[r.path for r in new])
    rows.coalesce(max(1, size // target_bytes)).write.parquet(version + "/rows")
    listed = spark.createDataFrame([(r.path,) for r in new], "path string")
    (replaced.union(listed) if replaced is not None else listed).coalesce(1).write.parquet(version + "/replaced")
    kept = [f for f in folders if f not in small] + [version + "/rows"]
    spark.createDataFrame([(f,) for f in kept], "path string").coalesce(1).write.parquet(version + "/folders")
    publish(spark, version)
