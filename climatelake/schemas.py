"""Declared schemas of the inputs: broker records, payloads and reference dimensions."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "BINARY": BinaryType(), "INT": IntegerType(),
    "BIGINT": LongType(), "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
}


def _fields(*pairs: str) -> StructType:
    """A flat schema from "name TYPE" pairs (names may contain colons)."""
    fields = []
    for pair in pairs:
        name, type_name = pair.rsplit(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# One broker record: the envelope every message source produces.
MESSAGE_SCHEMA = _fields(
    "key BINARY",
    "value BINARY",
    "topic STRING",
    "partition INT",
    "offset BIGINT",
    "timestamp TIMESTAMP",
    "timestampType INT")

SURVEY_TOPIC = "survey-responses"
SCORE_TOPIC = "climate-scores"

# The five survey fields the light stream and the quality checks use.
SURVEY_PAYLOAD = _fields(
    "dbn STRING",
    "school_name STRING",
    "total_parent_response_rate STRING",
    "total_teacher_response_rate STRING",
    "total_student_response_rate STRING")

# The full survey payload: 13 declared fields, colons part of the names.
SURVEY_PAYLOAD_FULL = _fields(
    ":sid STRING",
    ":id STRING",
    ":position INT",
    ":created_at BIGINT",
    ":created_meta STRING",
    ":updated_at BIGINT",
    ":updated_meta STRING",
    ":meta STRING",
    "dbn STRING",
    "school_name STRING",
    "total_parent_response_rate STRING",
    "total_teacher_response_rate STRING",
    "total_student_response_rate STRING")

# The payload fields silver rows use: parsing only these gives the same values, since
# fields outside a schema are ignored and a mistyped field nulls only itself.
SILVER_PAYLOAD = StructType([f for f in SURVEY_PAYLOAD_FULL.fields
                             if f.name in (":created_at", ":updated_at", "dbn", "school_name",
                                           "total_parent_response_rate",
                                           "total_teacher_response_rate",
                                           "total_student_response_rate")])

# Fields a survey record must carry, in the order missing ones are listed.
REQUIRED_SURVEY_FIELDS = (
    "dbn", "school_name", "total_parent_response_rate",
    "total_teacher_response_rate", "total_student_response_rate")

# A yearly climate-score payload.
SCORE_PAYLOAD = _fields(
    "dbn STRING",
    "school_name STRING",
    "year INT",
    "climate_score DOUBLE",
    "borough STRING",
    "tract_fips STRING")

# What payloads of all topics have in common.
SCHOOL_CODE = _fields("dbn STRING")
SCHOOL_IDENTITY = _fields("dbn STRING", "school_name STRING")

RESPONDENT_GROUPS = ("parent", "teacher", "student")

# Reference dimensions as declared for the gold tables.
QUESTION_SCHEMA = _fields(
    "question_id STRING",
    "short_question_text STRING",
    "full_question_text STRING",
    "survey_group STRING",
    "domain STRING",
    "response_scale STRING",
    "active_from_year INT",
    "active_to_year INT",
    "is_active BOOLEAN")
METRIC_SCHEMA = _fields(
    "metric_name STRING",
    "metric_label STRING",
    "metric_group STRING",
    "definition_text STRING",
    "formula_text STRING",
    "source_table STRING",
    "grain STRING",
    "is_active BOOLEAN")
SVI_DEFINITION_SCHEMA = _fields(
    "theme_id STRING",
    "theme_name STRING",
    "theme_description STRING",
    "metric_name STRING",
    "metric_description STRING",
    "bucket_definition STRING",
    "is_active BOOLEAN")

DIMENSION_SCHEMAS = {
    "climate_questions": QUESTION_SCHEMA,
    "climate_metrics": METRIC_SCHEMA,
    "svi_definitions": SVI_DEFINITION_SCHEMA,
}

# The retrieval index.
METADATA_SCHEMA = _fields(
    "source_type STRING", "source_id STRING", "district_id INT", "school_id STRING")
INDEX_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("text", StringType()),
    StructField("embedding", ArrayType(DoubleType())),
    StructField("metadata", METADATA_SCHEMA),
    StructField("updated_at", TimestampType()),
])

# Snapshot columns, one row per school.
SNAPSHOT_COLUMNS = (
    "dbn", "school_name", "borough", "district_number",
    "student_response_rate", "teacher_response_rate", "parent_response_rate")
