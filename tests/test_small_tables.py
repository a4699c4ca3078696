"""Jobs over a handful of schools and tracts, against results worked out by hand.

All schools, rates and scores are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from climatelake.plans import survey_jobs, vulnerability
from climatelake.schemas import MESSAGE_SCHEMA, SCORE_TOPIC, SURVEY_TOPIC

LOW, HIGH, HIDDEN = "36061000100", "36061000200", "36047000300"


def survey_record(dbn, student, teacher, parent, updated):
    return json.dumps({"dbn": dbn, "school_name": dbn, "total_student_response_rate": student,
                       "total_teacher_response_rate": teacher, "total_parent_response_rate": parent,
                       ":updated_at": updated})


def score_record(dbn, score, borough, tract, year=2024):
    return json.dumps({"dbn": dbn, "school_name": dbn, "year": year, "climate_score": score,
                       "borough": borough, "tract_fips": tract})


SURVEYS = [
    survey_record("01M001", "0.9", "0.8", "0.4", 200),
    survey_record("01M001", "0.1", "0.1", "0.1", 100),  # older, though it landed later
    survey_record("01M002", "0.5", "N/A", "0.6", 100),
    survey_record("02K003", "0.2", "0.6", "", 100),
    survey_record("02K003", "0.2", "0.6", "", 100),  # republished
    '{"dbn":"02K009"} and more',
]
SCORES = [
    score_record("01M001", 1.0, "Manhattan", LOW),
    score_record("01M001", 4.0, "Manhattan", LOW),  # replaces the one before
    score_record("01M002", 3.0, "Manhattan", HIGH),
    score_record("02K003", None, "Brooklyn", HIGH),
    score_record("02K004", 2.0, "Brooklyn", "36047999999"),  # no such tract
    score_record("02K004", 5.0, "Brooklyn", LOW, year=2023),
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="climatelake-small-")
    rows = [(None, value.encode(), topic, 0, offset, datetime(2024, 9, 1, 0, offset), 0)
            for topic, values in ((SURVEY_TOPIC, SURVEYS), (SCORE_TOPIC, SCORES))
            for offset, value in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/survey_messages.parquet")
    tracts = [(LOW, 0.2), (HIGH, 0.9), (HIDDEN, -999.0)]
    spark.createDataFrame([(f, *[s] * 5) for f, s in tracts],
                          "FIPS string, RPL_THEMES double, RPL_THEME1 double, RPL_THEME2 double, "
                          "RPL_THEME3 double, RPL_THEME4 double").write.parquet(f"{folder}/svi_tracts.parquet")
    crosswalk = [(LOW, 1, "Manhattan"), (LOW, 2, "Brooklyn"), (HIGH, 1, "Manhattan"),
                 (HIDDEN, 2, "Brooklyn"), ("36005000900", 3, "Bronx")]
    spark.createDataFrame(crosswalk, "tract_fips string, district_number int, borough string"
                          ).write.parquet(f"{folder}/tract_districts.parquet")
    return folder


def test_tract_file_as_csv_and_tables_replaced_in_place(spark, tables, scratch_dir):
    spark.read.parquet(f"{tables}/svi_tracts.parquet").write.option("header", True).csv(f"{scratch_dir}/tracts")
    for _ in range(2):
        gold = vulnerability.vulnerability_refresh(spark, tables, tract_csv=f"{scratch_dir}/tracts",
                                                   root=f"{scratch_dir}/lake")
    again = vulnerability.vulnerability_refresh(spark, tables)
    assert sorted(map(repr, gold.collect())) == sorted(map(repr, again.collect()))


def test_exported_silver_equals_the_table(spark, tables, scratch_dir):
    silver = survey_jobs.silver_survey_refresh(
        spark, tables, warehouse_table="survey_events", warehouse_format="parquet",
        warehouse_options={"path": f"{scratch_dir}/export"})
    exported = spark.read.parquet(f"{scratch_dir}/export")
    assert sorted(map(repr, exported.collect())) == sorted(map(repr, silver.collect()))
    assert silver.count() == len(SURVEYS) and exported.agg(F.count_distinct("load_ts")).first()[0] == 1
