"""Type-2 history of school attributes and arrival-lateness of broker records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climatelake.functions import json_object, utc_date
from climatelake.operators.sequence import number_and_next, previous_row, running_max_before
from climatelake.schemas import SCHOOL_CODE, SNAPSHOT_COLUMNS

TRACKED = ("school_name", "district_number", "borough")
HISTORY_ORDER = ("updated_at", "event_ts", "kafka_partition", "kafka_offset")
# Columns that identify one broker record: rows equal in them are copies.
COPY_KEY = ("kafka_partition", "kafka_offset")


def history_rows(silver: DataFrame, key: str = "dbn", tracked=TRACKED, order=HISTORY_ORDER,
                 copy_key=COPY_KEY, partitions: int | None = None) -> DataFrame:
    """The rows a history is built from, with the ``chunk`` each row is computed in.

    Rows need a non-NULL key and update time. Copies of one broker record (same
    ``copy_key``) are kept once: a copy never starts a version, and dropping copies is a
    map-side aggregate, so a record landed many times costs one row per task. The rows
    are then range-partitioned by (key, order), NULL first, and ``chunk`` is the range a
    row falls in. Ranges are contiguous in that order and balanced by sampling, so a
    school holding most of the records spans many chunks and none is larger than one
    range. Write the result before use: the write fixes each row's chunk.
    """
    tracked, order = list(tracked), list(order)
    spark = silver.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = silver.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull()).select(
        key, *order, *tracked).dropDuplicates(list(copy_key))
    ranged = rows.repartitionByRange(n, *[F.asc_nulls_first(c) for c in [key, *order]])
    return ranged.withColumn("chunk", F.spark_partition_id())


def version_starts(rows: DataFrame, key: str = "dbn", tracked=TRACKED, order=HISTORY_ORDER
                   ) -> DataFrame:
    """Rows that start a version: the first row of a key, and every row whose tracked
    values differ from the previous row's (NULL equal to NULL), in ascending order of
    update time, record time, partition and offset (NULL first). ``rows`` come from
    ``history_rows`` and are read twice; pass a written table."""
    tracked, order = list(tracked), list(order)
    order_cols = [F.asc_nulls_first(c) for c in order]
    with_prev = previous_row(rows, [key], order_cols, order, tracked, F.col("chunk"))
    changed = None
    for c in tracked:
        diff = ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        changed = diff if changed is None else (changed | diff)
    return with_prev.where(~F.col("has_prev") | changed).select(
        key, *order, *tracked, F.col(order[0]).alias("valid_from"), "chunk")


def number_versions(starts: DataFrame, key: str = "dbn", tracked=TRACKED,
                    order=HISTORY_ORDER) -> DataFrame:
    """Number versions from 1 per key; each is valid until the next one's start.
    ``starts`` keep the chunks of ``history_rows`` and are read twice; pass a written
    table."""
    tracked, order = list(tracked), list(order)
    order_cols = [F.asc_nulls_first(c) for c in order]
    numbered = number_and_next(starts, [key], order_cols, order, "valid_from", F.col("chunk"))
    return numbered.select(
        key, F.col("seq").alias("version"), *tracked, "valid_from",
        F.col("next_valid_from").alias("valid_to"), F.col("is_last").alias("is_current"))


def attribute_history(silver: DataFrame, materialize: Callable[[DataFrame, str], DataFrame],
                      key: str = "dbn", tracked=TRACKED, order=HISTORY_ORDER,
                      partitions: int | None = None) -> DataFrame:
    """One row per version of a school's tracked attributes (type-2 history).

    A version starts at a key's first row and wherever the tracked values change; it
    is valid from its first row's update time until the next version's. Every step
    works on balanced chunks of each school's rows (see ``history_rows``) and carries
    state between chunks through one summary row per chunk, so no task holds a whole
    school. ``materialize(df, name)`` writes a step's output and returns it read back
    (a layer write or ``DataFrame.checkpoint``); the rows (``history_rows``) and the
    version starts (``version_starts``) go through it.
    """
    rows = materialize(history_rows(silver, key, tracked, order, partitions=partitions),
                       "history_rows")
    starts = materialize(version_starts(rows, key, tracked, order), "version_starts")
    return number_versions(starts, key, tracked, order)


def monthly_snapshots(silver: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each school as it was known at the end of every month, from its first record on.

    Months are UTC months in which some school has a record. A month's row shows the latest record
    up to its end, by the order of the school snapshot, so a later record never changes it;
    ``record_count`` is the number of the school's different records within the month. A school
    is first reduced to one row per month, so the running maximum sees few rows; ``materialize``
    writes these rows and returns them read back.
    """
    month = F.trunc(utc_date("event_ts"), "month")
    carried = [c for c in SNAPSHOT_COLUMNS if c != "dbn"]
    monthly = materialize(silver.where(F.col("dbn").isNotNull()).groupBy("dbn", month.alias("month")).agg(
        F.max(F.struct(*HISTORY_ORDER, *carried)).alias("latest"),
        F.count_distinct(*COPY_KEY).alias("record_count")))
    # One value for each month that the records span.
    months = F.array(*[F.lit(r["month"]) for r in monthly.select("month").distinct().collect()]).cast("array<date>")
    known = monthly.groupBy("dbn").agg(F.min("month").alias("first")).select(
        "dbn", F.explode(F.filter(months, lambda m: m >= F.col("first"))).alias("month"))
    so_far = Window.partitionBy("dbn").orderBy("month")
    return (known.join(monthly, ["dbn", "month"], "left").withColumn("latest", F.max("latest").over(so_far))
            .select("dbn", "month", *[f"latest.{c}" for c in carried],
                    F.coalesce("record_count", F.lit(0)).alias("record_count")))


# Fields whose change makes an open-data record worth publishing again, in the order they are listed.
COMPARED_FIELDS = ("school_name", "total_parent_response_rate", "total_teacher_response_rate",
                   "total_student_response_rate")
FETCH_ORDER = ("fetched_at", "doc_id", "row_index")


def record_changes(records: DataFrame, materialize: Callable[[DataFrame], DataFrame],
                   compared=COMPARED_FIELDS, partitions: int | None = None) -> DataFrame:
    """Records that are their school's first or differ from its record just before.

    ``records`` have ``record``, a map of texts with the school code under ``dbn``, and the columns
    of ``FETCH_ORDER``. Fields are compared as exact text, NULL equal to NULL. Schools are split into
    chunks as in ``history_rows``, so one with most of the records spreads over many tasks.
    ``materialize`` writes the ordered records and returns them read back. Returns doc_id, row_index,
    dbn, ``change`` ('new' or 'changed'), ``changed_fields`` and the record.
    """
    spark, order = records.sparkSession, list(FETCH_ORDER)
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = records.select(F.col("record")["dbn"].alias("dbn"), *order, "record",
                          *[F.col("record")[c].alias(c) for c in compared])
    ranged = materialize(rows.repartitionByRange(n, "dbn", *order).withColumn("chunk", F.spark_partition_id()))
    before = previous_row(ranged, ["dbn"], [F.col(c) for c in order], order, compared, F.col("chunk"))
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in compared]),
                         lambda c: c.isNotNull())
    changed = F.when(F.col("has_prev"), differing).otherwise(F.array().cast("array<string>"))
    return before.withColumn("changed_fields", changed).where(~F.col("has_prev") | (F.size("changed_fields") > 0)).select(
        "doc_id", "row_index", "dbn", F.when(F.col("has_prev"), "changed").otherwise("new").alias("change"),
        "changed_fields", "record")


def late_records(records: DataFrame, delay_seconds: int = 600,
                 chunk_offsets: int = 1 << 16,
                 materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per (topic, partition): distinct records, late records and the greatest lateness.

    A record's lateness is the greatest timestamp among records with a smaller offset
    minus its own, or 0. Copies (same topic, partition, offset) count once. The running
    maximum is computed in offset chunks, so a partition is never one task. The
    deduplicated records are read twice (rows and chunk summaries); ``materialize``
    (a layer write or ``DataFrame.checkpoint``) writes them once so the records are
    scanned and deduplicated once.
    """
    distinct = records.select("topic", "partition", "offset", "timestamp").dropDuplicates(
        ["topic", "partition", "offset"])
    if materialize is not None:
        distinct = materialize(distinct)
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets))
    with_max = running_max_before(
        distinct.withColumn("ts_micros", F.unix_micros("timestamp")),
        ["topic", "partition"], "offset", "ts_micros", chunk, out="max_before")
    lateness = F.greatest(F.col("max_before") - F.col("ts_micros"), F.lit(0))
    scored = with_max.withColumn("lateness_micros", F.coalesce(lateness, F.lit(0)))
    return scored.groupBy("topic", "partition").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("lateness_micros") > F.lit(delay_seconds * 1_000_000))
        .alias("late_count"),
        F.floor(F.max("lateness_micros") / F.lit(1_000_000)).cast("bigint")
        .alias("max_lateness_seconds"))


def republication(records: DataFrame) -> DataFrame:
    """Per topic: landed rows, distinct records, distinct payloads, distinct schools
    (of payloads that are JSON objects) and records per distinct payload.

    Payloads are compared by their SHA-256 digest (32 bytes) rather than their full
    bytes (up to several KB), which shrinks the distinct-value shuffle; two different
    payloads would have to collide under SHA-256 to be counted as one.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    dbn = json_object(text, SCHOOL_CODE)["dbn"]
    digest = F.unhex(F.sha2(F.col("value"), 256))
    rows = records.select("topic", "partition", "offset", digest.alias("digest"),
                          dbn.alias("dbn"))
    out = rows.groupBy("topic").agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("partition", "offset").alias("distinct_records"),
        F.count_distinct("digest").alias("distinct_payloads"),
        F.count_distinct("dbn").alias("distinct_schools"))
    return out.withColumn("republish_factor",
                          F.col("distinct_records") / F.col("distinct_payloads"))
