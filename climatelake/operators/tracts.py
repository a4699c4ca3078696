"""Census-tract vulnerability: standardize, bucket, and join to schools and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatelake.functions import exact_mean, mask_suppressed, pad_tract_code, score_bucket

# Score columns of the tract file (upper case) and of the bronze table (lower case).
SCORE_SOURCE_COLUMNS = ("RPL_THEME1", "RPL_THEME2", "RPL_THEME3", "RPL_THEME4", "RPL_THEMES")
SCORE_COLUMNS = tuple(c.lower() for c in SCORE_SOURCE_COLUMNS)
THEME_COLUMNS = SCORE_COLUMNS[:4]

TRACT_VULNERABILITY_COLUMNS = (
    "tract_fips", "svi_overall_score", "svi_overall_bucket",
    "rpl_theme1", "rpl_theme2", "rpl_theme3", "rpl_theme4")


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, names) -> DataFrame:
    """Fail before any work is written when a required column is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required column(s): {', '.join(missing)}")
    return df


def standardize_tracts(raw: DataFrame, code_column: str = "FIPS") -> DataFrame:
    """Bronze tracts: ``tract_fips`` padded to 11 characters plus the score columns that
    exist, lower-cased; every other column is dropped. ``FIPS`` is required."""
    require_columns(raw, [code_column])
    present = [c for c in SCORE_SOURCE_COLUMNS if c in raw.columns]
    return raw.select(pad_tract_code(code_column).alias("tract_fips"),
                      *[F.col(c).try_cast("double").alias(c.lower()) for c in present])


def bronze_tracts(raw: DataFrame, code_column: str = "FIPS") -> DataFrame:
    """The fixed six-column bronze projection; all five scores must exist."""
    require_columns(raw, [code_column, *SCORE_SOURCE_COLUMNS])
    return standardize_tracts(raw, code_column)


def enrich_tracts(bronze: DataFrame, mask: bool = True) -> DataFrame:
    """Silver tracts: suppressed scores masked to NULL (unless ``mask`` is off) and the
    overall and socioeconomic (theme 1) buckets added."""
    scored = bronze
    if mask:
        scored = bronze.select(
            "tract_fips",
            *[mask_suppressed(c).alias(c) if c in SCORE_COLUMNS else F.col(c)
              for c in bronze.columns if c != "tract_fips"])
    return scored.withColumns({
        "svi_overall_bucket": score_bucket("rpl_themes"),
        "svi_socioeconomic_bucket": score_bucket("rpl_theme1"),
    })


def tract_vulnerability(silver: DataFrame) -> DataFrame:
    """One row per silver tract row: overall score and bucket plus the four themes."""
    return silver.select(
        "tract_fips",
        F.col("rpl_themes").alias("svi_overall_score"),
        "svi_overall_bucket",
        *THEME_COLUMNS)


def tract_vulnerability_from_raw(raw: DataFrame) -> DataFrame:
    """Standardize, mask and bucket the raw tract file in one projection."""
    return tract_vulnerability(enrich_tracts(standardize_tracts(raw)))


SCHOOL_VULNERABILITY_COLUMNS = (
    "dbn", "school_name", "borough", "year", "climate_score", "svi_overall_score",
    "svi_overall_bucket", "rpl_theme1", "rpl_theme2", "rpl_theme3", "rpl_theme4")


def school_vulnerability(climate: DataFrame, tracts: DataFrame) -> DataFrame:
    """Left join of yearly school scores to tract vulnerability on ``tract_fips``.

    Unmatched or NULL tracts give NULL scores and a NULL bucket; a repeated tract
    repeats the school row. Both sides are keyed dimensions (schools by year, tracts),
    so the join is left to adaptive execution, which broadcasts a side only when its
    measured size is under the broadcast threshold.
    """
    t = tracts.select("tract_fips", "svi_overall_score", "svi_overall_bucket",
                      *THEME_COLUMNS)
    joined = climate.join(t, on="tract_fips", how="left")
    return joined.select(*SCHOOL_VULNERABILITY_COLUMNS)


def _area_join(tracts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return tracts.select("tract_fips", "svi_overall_score").join(
        crosswalk.select("tract_fips", "district_number", "borough"), "tract_fips", "inner")


def area_vulnerability(tracts: DataFrame, crosswalk: DataFrame, level: str = "district"
                       ) -> DataFrame:
    """Mean tract score per district (``level="district"``) or per crosswalk borough.

    Inner match on ``tract_fips`` as given; a tract mapped twice counts twice.
    ``tract_count`` counts matched rows, NULL scores included.
    """
    key = {"district": "district_number", "borough": "borough"}[level]
    return (_area_join(tracts, crosswalk).groupBy(key)
            .agg(F.count("*").alias("tract_count"),
                 exact_mean("svi_overall_score").alias("avg_svi_overall_score")))


def equity_gap(district_metrics: DataFrame, district_vulnerability: DataFrame,
               rate: str = "student") -> DataFrame:
    """Per district: a mean response rate minus the district's mean tract score.

    ``district_metrics`` has at most one row per two-digit district number, so the
    vulnerability side joins to a bounded table.
    """
    rate_col = f"avg_{rate}_response_rate"
    left = district_metrics.select("district_number", F.col(rate_col).alias("response_rate"))
    right = district_vulnerability.select("district_number", "avg_svi_overall_score")
    joined = left.join(right, "district_number", "left")
    return joined.select("district_number", "response_rate", "avg_svi_overall_score",
                         (F.col("response_rate") - F.col("avg_svi_overall_score"))
                         .alias("equity_gap"))


def bucket_distribution(tracts: DataFrame) -> DataFrame:
    """Distinct tracts per overall bucket; a tract whose rows disagree counts in each."""
    return (tracts.select("svi_overall_bucket", "tract_fips").distinct()
            .groupBy("svi_overall_bucket").agg(F.count("tract_fips").alias("tract_count")))


BUCKETS = ("Low", "Moderate", "High", "Unknown")


def district_vulnerability_profile(tracts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per district, matched tract rows in each overall bucket and in total.

    The pivot names its values, so Spark plans it without a pass to find them.
    """
    joined = tracts.select("tract_fips", "svi_overall_bucket").join(
        crosswalk.select("tract_fips", "district_number"), "tract_fips", "inner")
    wide = joined.groupBy("district_number").pivot("svi_overall_bucket", list(BUCKETS)).count()
    counts = [F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(f"{b.lower()}_tracts")
              for b in BUCKETS]
    total = sum((F.coalesce(F.col(b), F.lit(0)) for b in BUCKETS), F.lit(0)).cast("bigint")
    return wide.select("district_number", *counts, total.alias("tract_count"))
