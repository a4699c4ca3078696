"""Staging: rename, cast, trim, lower-case and flatten source columns by a spec."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatelake.functions import borough_from_code, clean_code, epoch_to_timestamp, parse_rate


@dataclass(frozen=True)
class StageColumn:
    """One staged column: target name, source field path and how to conform it."""

    name: str
    source: str
    cast: str | None = None
    trim: bool = False
    lower: bool = False
    convert: str | None = None  # "rate", "epoch", "code" or None

    def expression(self) -> Column:
        c = F.col(self.source)
        if self.convert == "rate":
            c = parse_rate(c)
        elif self.convert == "epoch":
            c = epoch_to_timestamp(c)
        elif self.convert == "code":
            c = clean_code(c)
        if self.trim:
            c = F.regexp_replace(c, r"^\s+|\s+$", "")
        if self.lower:
            c = F.lower(c)
        if self.cast:
            c = c.try_cast(self.cast)
        return c.alias(self.name)


def stage_columns(df: DataFrame, spec: list[StageColumn]) -> DataFrame:
    """Apply a staging spec: one output column per entry, in spec order."""
    return df.select(*[s.expression() for s in spec])


# Staging of parsed survey records: payload fields flattened with plain lower-case
# names, text trimmed, codes cleaned, rates and epochs typed, envelope renamed.
SURVEY_STAGE_SPEC = [
    StageColumn("record_sid", "payload.`:sid`", trim=True),
    StageColumn("record_id", "payload.`:id`", trim=True),
    StageColumn("record_position", "payload.`:position`", cast="int"),
    StageColumn("created_at", "payload.`:created_at`", convert="epoch"),
    StageColumn("updated_at", "payload.`:updated_at`", convert="epoch"),
    StageColumn("dbn", "payload.dbn", convert="code"),
    StageColumn("school_name", "payload.school_name", trim=True),
    StageColumn("parent_response_rate", "payload.total_parent_response_rate", convert="rate"),
    StageColumn("teacher_response_rate", "payload.total_teacher_response_rate", convert="rate"),
    StageColumn("student_response_rate", "payload.total_student_response_rate", convert="rate"),
    StageColumn("topic", "topic", lower=True, trim=True),
    StageColumn("kafka_partition", "partition", cast="int"),
    StageColumn("kafka_offset", "offset", cast="bigint"),
    StageColumn("event_ts", "timestamp", cast="timestamp"),
]


def staged_borough(df: DataFrame) -> DataFrame:
    """Add the borough of the cleaned school code."""
    return df.withColumn("borough", borough_from_code("dbn"))
