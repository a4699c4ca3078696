"""Reports and indexes on a few rows whose results are worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from climatelake.operators import history, metrics, staging, survey, tracts
from climatelake.schemas import SURVEY_PAYLOAD_FULL
from tests.helpers import rows_equal


def check(df, expected):
    ok, why = rows_equal([tuple(r) for r in df.collect()], expected)
    assert ok, why


def payload(dbn, name="A School", rate="0.5"):
    return json.dumps({"dbn": dbn, "school_name": name, "total_parent_response_rate": rate,
                       "total_teacher_response_rate": rate, "total_student_response_rate": rate})


def test_engagement_index_credits_vulnerable_areas(spark):
    snapshot = spark.createDataFrame([
        ("01M001", 1, "Manhattan", 0.5, 0.7, float("nan")),
        ("01M002", 1, "Manhattan", 0.4, 0.4, 0.4),
        ("02M001", 2, "Manhattan", None, 1.5, None),
    ], "dbn string, district_number int, borough string, student_response_rate double, "
       "teacher_response_rate double, parent_response_rate double")
    scores = spark.createDataFrame([("01M001", "36061000100", 0.5), ("02M001", "36061000200", 0.9)],
                                   "dbn string, tract_fips string, svi_overall_score double")
    check(metrics.engagement_index(snapshot, scores), [
        ("01M001", 1, "Manhattan", 0.6, 2, 0.5, 0.9),
        ("01M002", 1, "Manhattan", 0.4, 3, None, 0.4),
        ("02M001", 2, "Manhattan", None, 0, 0.9, None)])


def test_equity_scorecard_takes_the_latest_year_and_ranks_complete_districts(spark):
    scores = spark.createDataFrame([
        ("01M001", 2023, 5.0), ("01M001", 2024, 4.0), ("01M002", 2024, 2.0), ("02M001", 2024, 5.0)],
        "dbn string, year int, climate_score double")
    area = spark.createDataFrame([(1, 0.7)], "district_number int, avg_svi_overall_score double")
    index = spark.createDataFrame([(1, 0.6, 0.9), (1, 0.4, 0.4), (2, 0.4, 0.4), (3, 0.8, 0.8)],
                                  "district_number int, engagement double, engagement_index double")
    check(metrics.equity_scorecard(scores, area, index), [
        (1, 2, 2024, 3.0, 0.5, 0.65, 0.7, 0.39, 2),
        (2, 1, 2024, 5.0, 0.4, 0.4, None, 0.4, 1),
        (3, 1, None, None, 0.8, 0.8, None, None, None)])


def test_vulnerability_profile_counts_matched_tract_rows(spark):
    rows = spark.createDataFrame([("t1", "Low"), ("t1", "Low"), ("t2", "High"), ("t3", "Unknown")],
                                 "tract_fips string, svi_overall_bucket string")
    crosswalk = spark.createDataFrame([("t1", 1), ("t2", 1), ("t2", 2), ("t9", 3)],
                                      "tract_fips string, district_number int")
    check(tracts.district_vulnerability_profile(rows, crosswalk), [(1, 2, 0, 1, 0, 3), (2, 0, 0, 1, 0, 1)])


def test_republication_tells_copies_from_republished_payloads(spark):
    school = payload("01M001")
    records = spark.createDataFrame(
        [("s", 0, 0, school), ("s", 0, 0, school), ("s", 0, 1, school), ("s", 1, 0, "[]")],
        "topic string, partition int, offset long, value string").withColumn("value", F.col("value").cast("binary"))
    check(history.republication(records), [("s", 4, 3, 2, 1, 1.5)])


def test_staged_columns_are_named_typed_and_trimmed(spark):
    value = json.dumps({":sid": " row-1 ", ":position": 3, ":created_at": 1735689600, "dbn": " 01m001",
                        "school_name": " A School ", "total_parent_response_rate": "0.25",
                        "total_teacher_response_rate": "N/A", "total_student_response_rate": 0.5})
    records = spark.createDataFrame([(value, " Survey-Responses", 2, 7, datetime(2025, 1, 1))],
                                    "value string, topic string, partition int, offset long, timestamp timestamp")
    row = staging.stage_columns(survey.parse_payload(records, SURVEY_PAYLOAD_FULL), staging.SURVEY_STAGE_SPEC).first()
    created = row.created_at
    assert row.asDict() == {
        "record_sid": "row-1", "record_id": None, "record_position": 3, "created_at": created, "updated_at": None,
        "dbn": "01M001", "school_name": "A School", "parent_response_rate": 0.25, "teacher_response_rate": None,
        "student_response_rate": 0.5, "topic": "survey-responses", "kafka_partition": 2, "kafka_offset": 7,
        "event_ts": datetime(2025, 1, 1)}
    assert created.timestamp() == 1735689600
