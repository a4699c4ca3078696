"""Offset ranges, hourly counts of a stream, and replaced dates. All records are made up."""

from __future__ import annotations

import glob
import os
import random
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from climatelake.plans import survey_jobs
from climatelake.schemas import MESSAGE_SCHEMA, SURVEY_TOPIC
from tests.helpers import rows_equal

START = datetime(2025, 2, 27)


def record(offset: int, hours: float = 0, value: str = '{"dbn":"01M001"}', topic: str = SURVEY_TOPIC, partition: int = 0):
    return None, value.encode(), topic, partition, offset, START + timedelta(hours=hours), 0


def land(spark, folder: str, rows: list, name: str) -> None:
    """Add one file of records to a folder that a stream reads."""
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}-pieces/{name}")
    os.makedirs(folder + "/survey_messages.parquet", exist_ok=True)
    for path in glob.glob(f"{folder}-pieces/{name}/*.parquet"):
        os.link(path, f"{folder}/survey_messages.parquet/{name}.parquet")


def test_backfill_replaces_only_its_dates(spark, scratch_dir):
    root = scratch_dir + "/lake"
    days = [record(i, 24 * i, f'{{"dbn":"0{i}M001"}}') for i in range(5)]  # 27 February to 3 March

    def tables(rows):
        folder = tempfile.mkdtemp(dir=scratch_dir)
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(folder + "/survey_messages.parquet")
        return folder

    survey_jobs.partitioned_silver_write(spark, tables(days), root)
    # Since then a record of 1 March came late, and those of 2 March were removed.
    bronze = [*days[:3], record(9, 49, '{"dbn":"09M001"}'), days[4]]
    survey_jobs.bronze_batch_rebuild(spark, tables(bronze), root)

    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/silver/*/event_date=*/*.parquet")}

    def rows():
        return sorted((r.event_date, r.row_count, r.rebuilt) for r in found.collect())

    before = files()
    found = survey_jobs.silver_backfill(spark, root, date(2025, 3, 1), date(2025, 3, 2))
    expected = [(date(2025, 2, 27), 1, False), (date(2025, 2, 28), 1, False), (date(2025, 3, 1), 2, True),
                (date(2025, 3, 3), 1, False)]
    assert rows() == expected
    changed = dict(before.items() ^ files().items())
    assert all("=2025-03-01" in p or "=2025-03-02" in p for p in changed) and len(before.items() & files().items()) == 3
    silver = spark.read.parquet(f"{root}/silver/survey_events_by_date").drop("load_ts", "ingest_ts")
    once = silver.collect()
    found = survey_jobs.silver_backfill(spark, root, date(2025, 3, 1), date(2025, 3, 2))
    assert rows() == expected
    ok, why = rows_equal(list(map(tuple, silver.sparkSession.read.parquet(
        f"{root}/silver/survey_events_by_date").drop("load_ts", "ingest_ts").collect())), list(map(tuple, once)))
    assert ok, why
    found = survey_jobs.silver_backfill(spark, root, date(2025, 3, 2), date(2025, 3, 1))
    assert {r[2] for r in rows()} == {False}
    assert found.where(F.col("rebuilt")).count() == 0
