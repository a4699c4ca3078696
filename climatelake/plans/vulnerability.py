"""Jobs on tract vulnerability and its join to schools and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.operators import metrics, tracts
from climatelake.plans.inputs import Inputs, new_store
from climatelake.sources.seeds import csv_scan


def vulnerability_refresh(spark: SparkSession, data_dir: str, tract_csv: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Tract file -> bronze view -> silver table -> tract table; then the latest yearly
    school scores left-joined to tract vulnerability, written as the gold table.

    ``tract_csv`` names a CSV file with a header to take instead of the ``svi_tracts`` table.
    With ``root`` the tables there are replaced; otherwise each run writes a folder of its own.
    Fails before anything is written when the tract file has no ``FIPS`` column.
    """
    inputs = Inputs(spark, data_dir)
    raw = csv_scan(spark, tract_csv) if tract_csv else inputs.table("svi_tracts")
    tracts.require_columns(raw, ["FIPS"])
    store = new_store(spark, "vulnerability_refresh", root)
    bronze = store.view(tracts.standardize_tracts(raw), "bronze_tracts")
    silver = store.write(tracts.enrich_tracts(bronze), "silver", "svi_tracts")
    tract_table = store.write(tracts.tract_vulnerability(silver), "gold", "tract_vulnerability")
    gold = tracts.school_vulnerability(inputs.yearly_scores(), tract_table)
    # Partitioned by year, so the one-year metric queries read only that year's folder;
    # the rebalance lets adaptive execution split a large year into well-sized files.
    written = store.write(gold.hint("rebalance", "year"), "gold", "school_vulnerability",
                          partition_by=["year"])
    return written.select(*[F.col(c).cast("int").alias(c) if c == "year" else F.col(c)
                            for c in gold.columns])


def climate_by_bucket(spark: SparkSession, data_dir: str, year: int = 2024,
                      limit: int = 50) -> DataFrame:
    """Mean school climate score per tract vulnerability bucket for one year."""
    gold = vulnerability_refresh(spark, data_dir)
    return metrics.metric_by_dimension(gold, "svi_overall_bucket", "climate_score",
                                       "avg_climate_score", limit=limit, year=year)


def climate_by_borough(spark: SparkSession, data_dir: str, year: int = 2024,
                       borough: str = "", limit: int = 50) -> DataFrame:
    """Mean school climate score per borough for one year, optionally one borough."""
    gold = vulnerability_refresh(spark, data_dir)
    return metrics.metric_by_dimension(gold, "borough", "climate_score", "avg_climate_score",
                                       limit=limit, year=year, borough=borough)


def tract_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized, masked and bucketed tract rows, written as the tract table."""
    store = new_store(spark, "tract_vulnerability")
    return store.write(Inputs(spark, data_dir).tracts(), "gold", "tract_vulnerability")


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracts per overall vulnerability bucket."""
    return tracts.bucket_distribution(Inputs(spark, data_dir).tracts())


def area_vulnerability_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tract score per district through the crosswalk."""
    inputs = Inputs(spark, data_dir)
    return tracts.area_vulnerability(inputs.tracts(), inputs.table("tract_districts"),
                                     "district")


def area_vulnerability_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tract score per crosswalk borough."""
    inputs = Inputs(spark, data_dir)
    return tracts.area_vulnerability(inputs.tracts(), inputs.table("tract_districts"),
                                     "borough")


def equity_gap(spark: SparkSession, data_dir: str, rate: str = "student") -> DataFrame:
    """District response rate minus the district's mean tract score."""
    inputs = Inputs(spark, data_dir)
    district = metrics.district_metrics(inputs.snapshot())
    area = tracts.area_vulnerability(inputs.tracts(), inputs.table("tract_districts"),
                                     "district")
    return tracts.equity_gap(district, area, rate)


def tract_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` tract rows by code, for inspection after a load."""
    return metrics.preview_rows(Inputs(spark, data_dir).tracts(), n,
                                order=tracts.TRACT_VULNERABILITY_COLUMNS)


def bucket_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean school response rates per tract vulnerability bucket."""
    inputs = Inputs(spark, data_dir)
    return metrics.bucket_response_rates(inputs.snapshot(), inputs.yearly_scores(),
                                         inputs.tracts())


def engagement_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulnerability-adjusted engagement index per school."""
    inputs = Inputs(spark, data_dir)
    school_tracts = metrics.school_tract_scores(inputs.yearly_scores(), inputs.tracts())
    return metrics.engagement_index(inputs.snapshot(), school_tracts)


def equity_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """District scorecard of climate, engagement and vulnerability with a composite."""
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, "equity_scorecard")
    # The scores and tracts feed two branches each; written once, they are parsed once.
    yearly = store.write(inputs.yearly_scores(), "work", "yearly_scores")
    tract_rows = store.write(inputs.tracts(), "work", "tract_vulnerability")
    school_index = metrics.engagement_index(
        inputs.snapshot(), metrics.school_tract_scores(yearly, tract_rows))
    area = tracts.area_vulnerability(tract_rows, inputs.table("tract_districts"), "district")
    return metrics.equity_scorecard(yearly, area, school_index)



def district_vulnerability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts per vulnerability bucket in each district."""
    inputs = Inputs(spark, data_dir)
    return tracts.district_vulnerability_profile(inputs.tracts(), inputs.table("tract_districts"))
