"""Ordered computations per key that stay parallel when one key holds most rows.

A window partitioned by a key alone sends all of that key's rows to one task. These
helpers split each key's rows into chunks of its ordering value, compute inside each
chunk with a window partitioned by (key, chunk), and carry state between chunks through
a per-chunk summary that has one row per chunk. The result equals the plain window
over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       chunk: Column, out: str = "max_before") -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key with a smaller
    ``order`` (NULL when there is none). ``chunk`` must not decrease with ``order``."""
    keys = list(keys)
    rows = df.withColumn("_chunk", chunk)
    local = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.max(value).over(local))
    summary = rows.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    joined = rows.join(carry, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop(
        "_chunk", "_local", "_carry")


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 order_names: Sequence[str], carry: Sequence[str], chunk: Column
                 ) -> DataFrame:
    """Add ``prev_<c>`` for each carried column and ``has_prev``: the values of the
    previous row of the same key in ``order`` (ascending). ``order_names`` are the
    columns ``order`` sorts on, used to find each chunk's last row."""
    keys = list(keys)
    rows = df.withColumn("_chunk", chunk)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    for c in carry:
        rows = rows.withColumn(f"_lp_{c}", F.lag(c).over(local))
    rows = rows.withColumn("_lrn", F.row_number().over(local))
    last = rows.groupBy(*keys, "_chunk").agg(
        F.max(F.struct(*[F.col(n) for n in order_names], *[F.col(c) for c in carry]))
        .alias("_last"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carry_in = last.select(*keys, "_chunk", F.lag("_last").over(by_chunk).alias("_in"))
    joined = rows.join(carry_in, [*keys, "_chunk"], "left")
    first = F.col("_lrn") == 1
    cols = {f"prev_{c}": F.when(first, F.col(f"_in.{c}")).otherwise(F.col(f"_lp_{c}"))
            for c in carry}
    cols["has_prev"] = ~first | F.col("_in").isNotNull()
    out = joined.withColumns(cols)
    return out.drop("_chunk", "_lrn", "_in", *[f"_lp_{c}" for c in carry])


def number_and_next(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    order_names: Sequence[str], value: str, chunk: Column) -> DataFrame:
    """Add ``seq`` (1-based position within the key in ``order``), ``next_<value>`` (the
    following row's value, NULL for the last) and ``is_last``."""
    keys = list(keys)
    rows = df.withColumn("_chunk", chunk)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(local)).withColumn(
        "_lead", F.lead(value).over(local))
    summary = rows.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("_n"),
        F.min(F.struct(*[F.col(n) for n in order_names], F.col(value).alias("_v")))
        .alias("_first"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    summary = summary.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("_total"),
        F.lead(F.col("_first._v")).over(by_chunk).alias("_next_first"))
    joined = rows.join(summary, [*keys, "_chunk"], "left")
    seq = (F.col("_before") + F.col("_rn")).cast("int")
    return joined.withColumns({
        "seq": seq,
        f"next_{value}": F.coalesce(F.col("_lead"), F.col("_next_first")),
        "is_last": seq == F.col("_total"),
    }).drop("_chunk", "_rn", "_lead", "_before", "_total", "_next_first")


def number_rows(df: DataFrame, order: Sequence[Column], materialize, name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Number rows from 1 in a total ``order`` without a single-task window.

    Rows are range-partitioned by the order and sorted within each partition. The
    partition id is recorded and the rows are written once (``materialize`` takes a
    DataFrame and returns it read back) so ids stay fixed across later reads. Each
    partition's row count, summed over earlier partitions, is its offset (one row per
    partition, so the offsets are a bounded broadcast); rows are then numbered inside
    their own partition.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    written = materialize(ranged)
    counts = written.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order)
    out = written.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
    return out.drop("_part", "_offset")
