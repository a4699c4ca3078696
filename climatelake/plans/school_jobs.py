"""Jobs on schools across all sources: master list, codes, rates over time and the equity mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.operators import history, metrics, schools
from climatelake.plans.inputs import Inputs, new_store
from climatelake.schemas import SCORE_TOPIC, SURVEY_TOPIC
from climatelake.session import run_folder
from climatelake.sinks.versions import new_version, publish, read_latest, version_path


class UnknownSchoolError(ValueError):
    """A fact names a school that the school dimension lacks."""


def _dimension(inputs: Inputs) -> DataFrame:
    messages = inputs.records().where(F.col("topic").isin(SURVEY_TOPIC, SCORE_TOPIC))
    return schools.school_dimension(messages, inputs.table("response_counts"))


def school_dimension(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The master list of schools, written as a table.

    With ``root`` the table there is replaced; otherwise each run writes a folder of its own.
    """
    return new_store(spark, "school_dimension", root).write(
        _dimension(Inputs(spark, data_dir)), "gold", "school_dimension")


def response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate per school, survey year and respondent group, from the counts schools file."""
    return schools.response_rates(Inputs(spark, data_dir).table("response_counts"))


def school_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a usable school code and the code found by the school's name, as a table."""
    messages = Inputs(spark, data_dir).records().where(F.col("topic").isin(SURVEY_TOPIC, SCORE_TOPIC))
    return new_store(spark, "school_code_repair").write(
        schools.repaired_codes(messages), "silver", "repaired_school_codes")


def monthly_school_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's name, place and rates as known at the end of every month, as a table."""
    store = new_store(spark, "monthly_school_rates")
    months = history.monthly_snapshots(Inputs(spark, data_dir).silver(),
                                       lambda df: store.write(df, "work", "school_months"))
    return store.write(months, "gold", "monthly_school_rates")


def expected_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools' response rates against what their tract's vulnerability leads to expect."""
    inputs, store = Inputs(spark, data_dir), new_store(spark, "expected_response_rates")
    # Both are used for the fit and for the result; written once, they are parsed once.
    snapshot = store.write(inputs.snapshot(), "work", "school_snapshot")
    tract_rows = inputs.tracts()
    located = store.write(metrics.school_tract_scores(inputs.yearly_scores(), tract_rows), "work", "school_tracts")
    return schools.expected_rates(snapshot, located, tract_rows)


def check_schools(facts: DataFrame, dimension: DataFrame) -> None:
    """Fail when a fact's school is not in the dimension, or is there twice."""
    known = dimension.groupBy("school_code").agg(F.count("*").alias("n"))
    wrong = facts.select("school_code").distinct().join(known, "school_code", "left").where(
        "n is null or n > 1").limit(5).collect()
    if wrong:
        raise UnknownSchoolError("not exactly one school for: " + ", ".join(str(r["school_code"]) for r in wrong))


def write_mart(spark: SparkSession, mart: str, dimension: DataFrame, facts) -> None:
    """Publish the school dimension and the facts of one run together, or neither.

    Both are written to a new version of the mart, which readers see only once every fact has its
    school. ``facts`` is given the written dimension and returns the facts. A run that fails leaves
    the version before in use.
    """
    target = version_path(mart, new_version(spark, mart))
    dimension.write.parquet(f"{target}/school_dimension")
    written = spark.read.parquet(f"{target}/school_dimension")
    facts(written).write.parquet(f"{target}/school_year_facts")
    check_schools(spark.read.parquet(f"{target}/school_year_facts"), written)
    publish(spark, target)


def equity_mart_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the equity mart, a school dimension and facts by school and year; returns the facts.

    With ``root`` the run adds a version to the mart there, which replaces the one before for
    readers (``sinks.versions.read_latest``); otherwise each run writes a folder of its own.
    """
    inputs = Inputs(spark, data_dir)
    mart = f"{(root or run_folder(spark, 'equity_mart_refresh')).rstrip('/')}/gold/equity_mart"
    write_mart(spark, mart, _dimension(inputs), lambda dimension: schools.school_year_facts(
        dimension, inputs.scores(), inputs.table("response_counts"), inputs.tracts()))
    return read_latest(spark, mart, "school_year_facts")
