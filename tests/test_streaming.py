"""Streams equal their batch counterparts, across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from climatelake.operators import metrics, survey


def _split_records(spark, data_root, folder, out_dir, parts=6):
    """Write the records as several files, ordered by time, to replay them in pieces."""
    records = spark.read.parquet(f"{data_root}/{folder}/survey_messages.parquet")
    ranked = records.withColumn("_piece", F.ntile(parts).over(
        Window.orderBy("timestamp", "partition", "offset")))
    paths = []
    for piece in range(1, parts + 1):
        path = f"{out_dir}/piece-{piece:02d}"
        ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return records, paths


def _land(paths, incoming):
    """Expose finished pieces to the stream by linking their files into its folder."""
    os.makedirs(incoming, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(f"{p}/{name}", f"{incoming}/{os.path.basename(p)}-{name}")


def test_scores_that_are_no_json_numbers_are_null(spark):
    # Made-up payloads for the test.
    rows = spark.createDataFrame([('{"x": "NaN"}',), ('{"x": "Infinity"}',), ('{"x": 1.5}',)], "value string")
    parsed = survey.parse_payload(rows, StructType([StructField("x", DoubleType())]))
    assert [r.x for r in parsed.select("payload.x").collect()] == [None, None, 1.5]
