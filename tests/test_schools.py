"""Schools over all sources and the equity mart, worked out by hand. All rows are made up."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pytest

from climatelake.operators import schools
from climatelake.schemas import MESSAGE_SCHEMA, SCORE_TOPIC, SURVEY_TOPIC

RETURNS = ("return_id long, dbn string, year int, reported_at timestamp, parent_responses long, parents_invited long, "
           "teacher_responses long, teachers_invited long, student_responses long, students_enrolled long")


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


def message(topic, offset, when, dbn, name):
    value = json.dumps({"dbn": dbn, "school_name": name}) if dbn != "broken" else '{"dbn":"01M001"} junk'
    return None, value.encode(), topic, 0, offset, day(when), 0


@pytest.fixture(scope="module")
def messages(spark):
    rows = [message(SURVEY_TOPIC, 0, 3, "01M001", "Old name"), message(SURVEY_TOPIC, 1, 5, " 01m001\t", "New name"),
            message(SCORE_TOPIC, 2, 9, "01M001", "  "), message(SCORE_TOPIC, 3, 10, "01M001", None),
            message(SURVEY_TOPIC, 4, 20, "broken", "x"), message(SURVEY_TOPIC, 5, 1, None, "Nameless"),
            message(SURVEY_TOPIC, 6, 1, "XXM001", "No district"), message(SURVEY_TOPIC, 7, 1, "01Z001", "No borough"),
            message(SURVEY_TOPIC, 8, 4, "02K002", None)]
    return spark.createDataFrame(rows + rows[:3], MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def returns(spark):
    rows = [(1, "01M001", 2024, day(1), 1, 10, 2, 10, 3, 10), (3, "01m001", 2024, day(2), 5, 10, None, 10, 4, 0),
            (2, "01M001", 2024, day(2), 9, 10, 9, 10, 9, 10), (4, "03X003", 2023, day(7), 12, 10, 1, 2, 1, 4),
            (5, "03X003", None, day(8), 1, 1, 1, 1, 1, 1), (6, None, 2024, day(8), 1, 1, 1, 1, 1, 1)]
    return spark.createDataFrame(rows, RETURNS)


def test_spellings_become_one_school(messages, returns):
    found = {r.school_code: tuple(r)[1:] for r in schools.school_dimension(messages, returns).collect()}
    assert found == {
        "01M001": ("New name", 1, "Manhattan", 3, day(1), day(10)),
        "02K002": (None, 2, "Brooklyn", 1, day(4), day(4)),
        "03X003": (None, 3, "Bronx", 1, day(7), day(8))}


def test_latest_return_and_nobody_eligible(returns):
    found = {(r.school_code, r.year, r.respondent_group): (r.responses, r.eligible, r.response_rate)
             for r in schools.response_rates(returns).collect()}
    assert found == {
        ("01M001", 2024, "parent"): (5, 10, 0.5), ("01M001", 2024, "teacher"): (None, 10, None),
        ("01M001", 2024, "student"): (4, 0, None), ("03X003", 2023, "parent"): (12, 10, 1.2),
        ("03X003", 2023, "teacher"): (1, 2, 0.5), ("03X003", 2023, "student"): (1, 4, 0.25)}


def test_facts_join_scores_returns_and_tracts(spark, messages, returns):
    scores = spark.createDataFrame(
        [("01M001", 2024, 3.0, "A", day(1), 0, 1), ("01m001 ", 2024, 4.0, "A", day(2), 0, 2),
         ("02K002", 2022, 2.0, "B", day(1), 0, 3), ("77M777", 2022, 2.0, "B", day(1), 0, 4), ("02K002", None, 1.0, "B", day(1), 0, 5)],
        "dbn string, year int, climate_score double, tract_fips string, timestamp timestamp, partition int, offset long")
    tracts = spark.createDataFrame([("A", 0.2), ("A", 0.4), ("A", None)], "tract_fips string, svi_overall_score double")
    dimension = schools.school_dimension(messages, returns)
    found = sorted(map(tuple, schools.school_year_facts(dimension, scores, returns, tracts).collect()))
    assert found == [
        ("01M001", 2024, 1, "Manhattan", 4.0, None, None, 0.5, "A", pytest.approx(0.3)),
        ("02K002", 2022, 2, "Brooklyn", 2.0, None, None, None, "B", None),
        ("03X003", 2023, 3, "Bronx", None, 0.25, 0.5, 1.2, None, None)]


def test_expected_rates_against_plain_least_squares(spark):
    draw = np.random.default_rng(9)
    themes = draw.random((40, 4)).round(3)
    themes[:, 3] = themes[:, 0]  # two themes that always agree leave the coefficients open
    rates = draw.random((40, 3)).round(3)
    rates[0, 0], rates[1, 1], themes[2, 1] = float("nan"), 1.2, -0.5
    codes = [f"01M{i:03}" for i in range(40)]
    snapshot = spark.createDataFrame([(c, 1, *r) for c, r in zip(codes, rates.tolist())],
                                     "dbn string, district_number int, student_response_rate double, "
                                     "teacher_response_rate double, parent_response_rate double")
    located = spark.createDataFrame([(c, c) for c in codes[:-1]], "dbn string, tract_fips string")
    tracts = spark.createDataFrame([(c, *t) for c, t in zip(codes, themes.tolist())],
                                   "tract_fips string, rpl_theme1 double, rpl_theme2 double, rpl_theme3 double, rpl_theme4 double")
    found = {(r.dbn, r.respondent_group): r for r in schools.expected_rates(snapshot, located, tracts).collect()}
    assert len(found) == 3 * 38 - 2
    for k, group in enumerate(("student", "teacher", "parent")):
        own = [i for i in range(39) if i != 2 and 0 <= rates[i, k] <= 1]
        x = np.column_stack([np.ones(len(own)), themes[own]])
        plain = x @ np.linalg.lstsq(x, rates[own, k], rcond=None)[0]
        assert [found[codes[i], group].expected_rate for i in own] == pytest.approx(plain.tolist())
        assert sum(found[codes[i], group].difference for i in own) == pytest.approx(0, abs=1e-9)
