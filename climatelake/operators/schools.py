"""Schools as one entity over surveys, scores and response counts, and facts about them by year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatelake.functions import (
    borough_from_code,
    clean_code,
    district_from_code,
    exact_mean,
    json_object,
    response_rate,
)
from climatelake.operators.survey import utf8_text
from climatelake.operators.tracts import THEME_COLUMNS
from climatelake.schemas import RESPONDENT_GROUPS, SCHOOL_IDENTITY

SCHOOL_COLUMNS = ("school_code", "school_name", "district_number", "borough", "code_spellings",
                  "first_seen", "last_seen")
FACT_COLUMNS = ("school_code", "year", "district_number", "borough", "climate_score",
                "student_response_rate", "teacher_response_rate", "parent_response_rate",
                "tract_fips", "svi_overall_score")

# Answers received and people eligible per respondent group, in the returns of schools.
COUNT_COLUMNS = {
    "student": ("student_responses", "students_enrolled"),
    "teacher": ("teacher_responses", "teachers_invited"),
    "parent": ("parent_responses", "parents_invited"),
}


def has_text(c: Column) -> Column:
    """Whether a text is neither NULL nor blank."""
    return F.coalesce(c.rlike(r"\S"), F.lit(False))


def school_dimension(messages: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per school, uniting the spellings of its code in messages and returns.

    ``messages`` are broker records of surveys and scores. Codes are cleaned; those without a
    district or a borough are left out. The latest message with a name gives the school's name.
    Rows are first reduced to one per spelling, before they move, so a school with most of the
    messages costs no more than others, and repeated rows change nothing.
    """
    school = json_object(utf8_text("value"), SCHOOL_IDENTITY)
    named = messages.select(school.alias("s"), "topic", "partition", "offset", "timestamp").select(
        F.col("s.dbn").alias("dbn"), F.col("timestamp").alias("seen"),
        F.when(has_text(F.col("s.school_name")), F.struct(
            "timestamp", "topic", "partition", "offset", F.col("s.school_name").alias("name"))).alias("latest"))
    counted = returns.select("dbn", F.col("reported_at").alias("seen"))
    spellings = named.unionByName(counted, allowMissingColumns=True).groupBy("dbn").agg(
        F.max("latest").alias("latest"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    code = F.col("school_code")
    return (spellings.where(F.col("dbn").isNotNull()).withColumn("school_code", clean_code("dbn"))
            .groupBy("school_code").agg(
                F.max("latest")["name"].alias("school_name"), F.count("*").alias("code_spellings"),
                F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .withColumns({"district_number": district_from_code(code), "borough": borough_from_code(code)})
            .where(F.col("district_number").isNotNull() & F.col("borough").isNotNull())
            .select(*SCHOOL_COLUMNS))


def latest_returns(returns: DataFrame) -> DataFrame:
    """The counts that stand for each school and survey year: those of its latest return.

    A return replaces the school's earlier ones of that year; of several in one second, the
    largest ``return_id`` stands. Returns without a code or year replace nothing and are left out.
    """
    counts = [c for pair in COUNT_COLUMNS.values() for c in pair]
    latest = F.max(F.struct("reported_at", "return_id", *counts)).alias("r")
    return (returns.select(clean_code("dbn").alias("school_code"), "year", "reported_at", "return_id", *counts)
            .where(F.col("school_code").isNotNull() & F.col("year").isNotNull())
            .groupBy("school_code", "year").agg(latest)
            .select("school_code", "year", *[f"r.{c}" for c in counts]))


def response_rates(returns: DataFrame) -> DataFrame:
    """Answers over eligible people per school, survey year and respondent group.

    The rate is NULL where a count is missing or nobody was eligible; it is over 1 where more
    answers came in than people were counted.
    """
    groups = F.array(*[F.struct(
        F.lit(g).alias("respondent_group"), F.col(answers).alias("responses"), F.col(people).alias("eligible"))
        for g, (answers, people) in COUNT_COLUMNS.items()])
    return latest_returns(returns).select("school_code", "year", F.explode(groups).alias("g")).select(
        "school_code", "year", "g.*", response_rate("g.responses", "g.eligible").alias("response_rate"))


def school_year_facts(schools: DataFrame, scores: DataFrame, returns: DataFrame, tracts: DataFrame) -> DataFrame:
    """One row per school and year that has a climate score or a return.

    ``scores`` are parsed score records with their envelope; the latest record and the latest
    return of a school and year count. ``schools`` comes from ``school_dimension`` and gives the
    district and borough; codes that it lacks are left out. The tract's vulnerability is the mean
    of all its rows. What is missing is NULL.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset", "climate_score", "tract_fips")).alias("s")
    scored = (scores.withColumn("school_code", clean_code("dbn"))
              .where(F.col("school_code").isNotNull() & F.col("year").isNotNull())
              .groupBy("school_code", "year").agg(latest)
              .select("school_code", "year", "s.climate_score", "s.tract_fips"))
    rated = latest_returns(returns).select("school_code", "year", *[
        response_rate(*COUNT_COLUMNS[g]).alias(f"{g}_response_rate") for g in RESPONDENT_GROUPS])
    vulnerability = tracts.groupBy("tract_fips").agg(exact_mean("svi_overall_score").alias("svi_overall_score"))
    return (scored.join(rated, ["school_code", "year"], "full")
            .join(schools.select("school_code", "district_number", "borough"), "school_code")
            .join(vulnerability, "tract_fips", "left").select(*FACT_COLUMNS))


REPAIR_COLUMNS = ("topic", "partition", "offset", "raw_dbn", "school_name", "candidate_count", "school_code")


def repaired_codes(messages: DataFrame) -> DataFrame:
    """Records without a usable school code, with the code that their school's name points to.

    A code is usable when it has a district and a borough. Names are compared without regard to
    case and surrounding white space, against the names of all records with a usable code. A name
    that several codes have is not guessed at: ``candidate_count`` says how many there are.
    Repeated records count once, and values that are no JSON object are left out.
    """
    place = ["topic", "partition", "offset"]
    school = json_object(utf8_text("value"), SCHOOL_IDENTITY)
    rows = messages.select(*place, school.alias("s")).where(F.col("s").isNotNull()).select(
        *place, F.col("s.dbn").alias("raw_dbn"), F.col("s.school_name").alias("school_name"))
    code = clean_code("raw_dbn")
    usable = F.coalesce(district_from_code(code).isNotNull() & borough_from_code(code).isNotNull(), F.lit(False))
    name = F.when(has_text(F.col("school_name")), F.lower(F.regexp_replace("school_name", r"^\s+|\s+$", "")))
    coded = rows.withColumns({"code": F.when(usable, code), "name": name})
    # Few rows are left for each name before they move, however many records it has.
    candidates = (coded.where("code is not null and name is not null").select("name", "code").distinct()
                  .groupBy("name").agg(F.count("*").alias("n"), F.min("code").alias("code")))
    broken = coded.where("code is null").drop("code").dropDuplicates(place)
    found = broken.join(candidates, "name", "left").withColumns({
        "candidate_count": F.coalesce("n", F.lit(0)), "school_code": F.when(F.col("n") == 1, F.col("code"))})
    return found.select(*REPAIR_COLUMNS)


def expected_rates(snapshot: DataFrame, school_tracts: DataFrame, tracts: DataFrame) -> DataFrame:
    """Each school's response rates beside those that its tract's vulnerability leads to expect.

    For each respondent group, the expected rate is the linear function of the tract's four themes
    that comes closest to all schools' rates, by least squares. ``school_tracts`` names each
    school's tract; a theme is the mean of all the tract's rows. Schools whose rate or themes are
    missing or outside 0 to 1 have no row and no influence.
    """
    themes = tracts.groupBy("tract_fips").agg(*[exact_mean(t).alias(t) for t in THEME_COLUMNS])
    groups = F.array(*[F.struct(F.lit(g).alias("respondent_group"), F.col(f"{g}_response_rate").alias("response_rate"))
                       for g in COUNT_COLUMNS])
    valid = " and ".join(f"{c} between 0 and 1" for c in ("response_rate", *THEME_COLUMNS))
    rows = (snapshot.select("dbn", "district_number", F.explode(groups).alias("g"))
            .select("dbn", "district_number", "g.*")
            .join(school_tracts.select("dbn", "tract_fips"), "dbn").join(themes, "tract_fips").where(valid))
    # Means and covariances are all that the least squares need: one row for each group.
    columns = [*THEME_COLUMNS, "response_rate"]
    pairs = [(i, j) for i in range(5) for j in range(i + 1)]
    moments = rows.groupBy("respondent_group").agg(
        *[F.avg(c) for c in columns], *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).collect()
    expected = F.lit(None).cast("double")
    for group, *values in moments:
        means, spread = np.array(values[:5]), np.zeros((5, 5))
        for (i, j), value in zip(pairs, values[5:]):
            spread[i, j] = spread[j, i] = value
        slopes = np.linalg.pinv(spread[:4, :4], rcond=1e-10, hermitian=True) @ spread[:4, 4]
        fitted = F.lit(float(means[4]))
        for theme, mean, slope in zip(THEME_COLUMNS, means, slopes):
            fitted = fitted + (F.col(theme) - float(mean)) * float(slope)
        expected = F.when(F.col("respondent_group") == group, fitted).otherwise(expected)
    return rows.withColumn("expected_rate", expected).select(
        "dbn", "respondent_group", "district_number", "response_rate", "expected_rate",
        (F.col("response_rate") - F.col("expected_rate")).alias("difference"))
