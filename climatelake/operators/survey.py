"""Survey records: bronze envelope, payload parsing, silver rows and the school snapshot.

Every transform here is a narrow projection except ``school_snapshot`` and
``latest_yearly_scores``, which keep the latest record per key with a partial
(map-side) ``max`` over an ordering struct, so a school that carries a large share of
the records never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from climatelake.functions import (
    audit_timestamp,
    borough_from_code,
    clean_code,
    district_from_code,
    epoch_to_timestamp,
    json_object,
    parse_rate,
)
from climatelake.schemas import (
    RESPONDENT_GROUPS,
    SCORE_PAYLOAD,
    SILVER_PAYLOAD,
    SNAPSHOT_COLUMNS,
    SURVEY_PAYLOAD,
)

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestampType")


def utf8_text(c: Column | str) -> Column:
    """Bytes (or text) as UTF-8 text; invalid byte sequences become U+FFFD."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def bronze_envelope(records: DataFrame, clock=None, decode: bool = True) -> DataFrame:
    """Bronze rows: key and value (decoded to text unless ``decode`` is off), the five
    envelope columns and ``ingest_ts``."""
    key = utf8_text("key") if decode else F.col("key")
    value = utf8_text("value") if decode else F.col("value")
    return records.select(key.alias("key"), value.alias("value"), *ENVELOPE_COLUMNS,
                          audit_timestamp(clock).alias("ingest_ts"))


def light_envelope(records: DataFrame) -> DataFrame:
    """Raw copy for the light stream: value as text and the record timestamp."""
    return records.select(utf8_text("value").alias("value"),
                          F.col("timestamp").alias("kafka_timestamp"))


def _value_text(df: DataFrame, value_col: str) -> Column:
    field = df.schema[value_col]
    if isinstance(field.dataType, BinaryType):
        return utf8_text(value_col)
    return F.col(value_col)


def parse_payload(df: DataFrame, schema: StructType, value_col: str = "value",
                  alias: str = "payload") -> DataFrame:
    """Parse the JSON value into a struct column.

    Names match exactly; unknown fields are ignored; a field whose JSON value does not
    fit its type is NULL; a non-string value read into a string field keeps its JSON
    text; a value that is not a JSON object, or has text after it, gives NULL fields,
    never a lost row.
    """
    return df.withColumn(alias, json_object(_value_text(df, value_col), schema))


def silver_light(raw: DataFrame, value_col: str = "value",
                 timestamp_col: str = "kafka_timestamp") -> DataFrame:
    """Lightly typed survey rows: school code and name, record time, three rates."""
    parsed = parse_payload(raw, SURVEY_PAYLOAD, value_col)
    return parsed.select(
        F.col("payload.dbn").alias("dbn"),
        F.col("payload.school_name").alias("school_name"),
        F.col(timestamp_col).alias("kafka_timestamp"),
        *[parse_rate(F.col(f"payload.total_{g}_response_rate")).alias(f"{g}_response_rate")
          for g in RESPONDENT_GROUPS])


SILVER_COLUMNS = (
    "dbn", "school_name", "parent_response_rate", "teacher_response_rate",
    "student_response_rate", "created_at", "updated_at", "kafka_topic", "kafka_partition",
    "kafka_offset", "event_ts", "ingest_ts", "district_number", "borough", "load_ts")


def silver_survey(bronze: DataFrame, clock=None, value_col: str = "value") -> DataFrame:
    """One typed silver row per bronze row: no filter and no deduplication.

    The value is read against the declared payload, of which only the seven fields
    silver keeps are materialized.

    ``value`` may be bytes or text. Without an ``ingest_ts`` column (records read
    straight from the broker) the load time stands in for it.
    """
    return silver_rows(parse_payload(bronze, SILVER_PAYLOAD, value_col), clock)


def silver_rows(parsed: DataFrame, clock=None) -> DataFrame:
    """Silver rows of records whose ``payload`` has been read."""
    ingest = F.col("ingest_ts") if "ingest_ts" in parsed.columns else audit_timestamp(clock)
    dbn = F.col("payload.dbn")
    return parsed.select(
        dbn.alias("dbn"),
        F.col("payload.school_name").alias("school_name"),
        *[parse_rate(F.col(f"payload.total_{g}_response_rate")).alias(f"{g}_response_rate")
          for g in RESPONDENT_GROUPS],
        epoch_to_timestamp(F.col("payload.`:created_at`")).alias("created_at"),
        epoch_to_timestamp(F.col("payload.`:updated_at`")).alias("updated_at"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("event_ts"),
        ingest.cast("timestamp").alias("ingest_ts"),
        district_from_code(dbn).alias("district_number"),
        borough_from_code(dbn).alias("borough"),
        audit_timestamp(clock).alias("load_ts"),
    )


# Order that decides which silver record of a school is the latest; NULL is lowest.
SNAPSHOT_ORDER = ("updated_at", "event_ts", "kafka_partition", "kafka_offset")


def latest_by(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
              drop_null_keys: bool = True) -> DataFrame:
    """Keep the latest row per key by ``order`` (descending, NULL lowest).

    Expressed as ``max(struct(order..., carry...))``: a partial aggregate that reduces
    each input partition to one row per key before the shuffle, so hot keys cost one
    row per partition rather than all their records in one task. Rows equal in every
    order column are copies; among those the payload columns break the tie
    deterministically. A column that is both in ``order`` and in ``carry`` is sent once.
    Rows with a NULL key are dropped through the aggregate itself
    (they contribute NULL), so no filter on parsed fields is pushed below the scan's
    repartitioning and evaluated twice.
    """
    ordered = {c: f"_o{i}" for i, c in enumerate(order)}
    packed = F.struct(*[F.col(c).alias(name) for c, name in ordered.items()],
                      *[F.col(f"`{c}`") for c in carry if c not in ordered])
    if drop_null_keys:
        has_keys = None
        for k in keys:
            cond = F.col(k).isNotNull()
            has_keys = cond if has_keys is None else (has_keys & cond)
        packed = F.when(has_keys, packed)
    best = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    if drop_null_keys:
        best = best.where(F.col("_latest").isNotNull())
    return best.select(*keys, *[F.col("_latest").getField(ordered.get(c, c)).alias(c) for c in carry])


def latest_payloads(records: DataFrame, value_col: str = "value") -> DataFrame:
    """The latest record of each school, by the order of the snapshot, with its ``payload`` as sent.

    Its rates and codes are then read once a school instead of once a record. The key and the times
    are not sent a second time inside the payload, which is put together again afterwards.
    """
    fields = SILVER_PAYLOAD.fieldNames()
    parsed = parse_payload(records, SILVER_PAYLOAD, value_col).select(
        "topic", "timestamp", "partition", "offset", *[F.col("payload").getField(f).alias(f) for f in fields])
    parsed = parsed.withColumn("updated_at", epoch_to_timestamp("`:updated_at`"))
    order = ["updated_at", "timestamp", "partition", "offset"]
    rest = [f for f in fields if f not in ("dbn", ":updated_at")]
    latest = latest_by(parsed, ["dbn"], order, [*rest, "topic", *order])
    # With the key itself as the payload's code, a later step by school finds its rows dealt and sorted.
    payload = F.struct(*[F.unix_seconds("updated_at").alias(f) if f == ":updated_at" else F.col(f"`{f}`")
                         for f in fields])
    return latest.select(payload.alias("payload"), "topic", *order[1:])


def school_snapshot(silver: DataFrame) -> DataFrame:
    """One current row per school code (exact text): the latest silver record."""
    carry = [c for c in SNAPSHOT_COLUMNS if c != "dbn"]
    latest = latest_by(silver, ["dbn"], list(SNAPSHOT_ORDER), carry)
    return latest.select(*SNAPSHOT_COLUMNS)


def clean_school_codes(silver: DataFrame) -> DataFrame:
    """Each distinct raw school code with its cleaned form, district, borough and count."""
    counts = (silver.where(F.col("dbn").isNotNull())
              .groupBy(F.col("dbn").alias("raw_dbn")).agg(F.count("*").alias("record_count")))
    clean = clean_code("raw_dbn")
    return counts.select(
        "raw_dbn",
        clean.alias("clean_dbn"),
        district_from_code(clean).alias("district_number"),
        borough_from_code(clean).alias("borough"),
        "record_count")


SCORE_COLUMNS = tuple(SCORE_PAYLOAD.fieldNames())


def parse_scores(records: DataFrame, value_col: str = "value", keep_envelope: bool = False
                 ) -> DataFrame:
    """Typed yearly-score payload columns, one row per record."""
    parsed = parse_payload(records, SCORE_PAYLOAD, value_col)
    extra = [c for c in ENVELOPE_COLUMNS if keep_envelope and c in records.columns]
    return parsed.select(*[F.col(f"payload.{c}").alias(c) for c in SCORE_COLUMNS], *extra)


def latest_yearly_scores(scores: DataFrame) -> DataFrame:
    """One score per (dbn, year): the most recently landed record.

    ``scores`` must carry ``timestamp``, ``partition`` and ``offset`` next to the
    payload columns. Rows with NULL dbn or year are dropped.
    """
    carry = [c for c in SCORE_COLUMNS if c not in ("dbn", "year")]
    latest = latest_by(scores, ["dbn", "year"], ["timestamp", "partition", "offset"], carry)
    return latest.select(*SCORE_COLUMNS)
