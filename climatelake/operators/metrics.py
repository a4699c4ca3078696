"""Grouped metrics over the school snapshot, yearly scores and tract tables.

The snapshot has one row per school and the district tables at most one row per
two-digit district, so windows here run over bounded inputs. Aggregations over raw
records (``approx_school_counts``) rely on partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatelake.functions import band, district_from_code, exact_mean, utc_date
from climatelake.functions.values import BAND_CUTS
from climatelake.operators.sequence import number_rows
from climatelake.schemas import RESPONDENT_GROUPS

RATE_GROUPS_SUMMARY = ("student", "teacher", "parent")


def _rate(group: str) -> str:
    if group not in RESPONDENT_GROUPS:
        raise ValueError(f"rate must be one of {RESPONDENT_GROUPS}, not {group!r}")
    return f"{group}_response_rate"


def _avg_rates(groups: Sequence[str] = RATE_GROUPS_SUMMARY) -> list[Column]:
    return [exact_mean(_rate(g)).alias(f"avg_{g}_response_rate") for g in groups]


def slice_rows(df: DataFrame, **equals) -> DataFrame:
    """AND equality slicers. ``None`` or an empty string means no filter on that column;
    a set slicer drops rows whose column is NULL."""
    for column, value in equals.items():
        if value is None or value == "":
            continue
        df = df.where(F.col(column) == F.lit(value))
    return df


def top_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in a total order: a per-partition top-k, then a merge."""
    return df.orderBy(*order).limit(limit)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in ``order``. For small inputs only (a top-k or a catalogue)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def metric_by_dimension(df: DataFrame, dimension: str, metric: str, metric_alias: str,
                        limit: int = 50, **filters) -> DataFrame:
    """Filter, group by a dimension, average a metric and count rows (NULL metrics
    included); highest mean first, NULL means last, ties by the dimension."""
    grouped = (slice_rows(df, **filters).groupBy(dimension)
               .agg(exact_mean(metric).alias(metric_alias), F.count("*").alias("record_count")))
    return top_rows(grouped, [F.desc_nulls_last(metric_alias), F.asc(dimension)], limit)


def district_metrics(snapshot: DataFrame) -> DataFrame:
    """Per district: mean parent, teacher and student rates and the school count.

    The snapshot holds one row per school code, so counting codes counts schools.
    """
    return (snapshot.where(F.col("district_number").isNotNull())
            .groupBy("district_number")
            .agg(*_avg_rates(RESPONDENT_GROUPS), F.count("dbn").alias("school_count")))


def district_summary(snapshot: DataFrame) -> DataFrame:
    """School count and mean rates per (borough, district); NULL is its own group."""
    return (snapshot.groupBy("borough", "district_number")
            .agg(F.count("*").alias("schools_count"), *_avg_rates()))


def borough_summary(snapshot: DataFrame) -> DataFrame:
    """School count and mean rates per borough, averaged over schools."""
    return snapshot.groupBy("borough").agg(F.count("*").alias("schools_count"), *_avg_rates())


def overall_kpis(snapshot: DataFrame, borough: str | None = "", district: int | None = None
                 ) -> DataFrame:
    """One row of school count and mean rates after the borough and district slicers."""
    sliced = slice_rows(snapshot, borough=borough, district_number=district)
    return sliced.agg(F.count("*").alias("school_count"), *_avg_rates())


def rate_histogram(snapshot: DataFrame, rate: str = "student", bins: int = 10) -> DataFrame:
    """Schools per rate bin over [0, 1]: bin b holds (b-1)/n <= r < b/n, and 1.0 falls
    in the last bin. NULL, NaN and out-of-range rates are left out; empty bins show 0.

    The bin is computed from ``floor(r * n)`` and then corrected against the exact
    double edges, so rounding in the product never moves a rate across an edge.
    """
    r = F.col(_rate(rate))
    n = float(bins)
    valid = snapshot.where(r.isNotNull() & ~F.isnan(r) & (r >= 0) & (r <= 1))
    guess = F.least(F.floor(r * F.lit(n)).cast("int") + 1, F.lit(bins))
    lower = (guess - 1).cast("double") / F.lit(n)
    upper = guess.cast("double") / F.lit(n)
    fixed = (F.when(r < lower, guess - 1)
             .when((r >= upper) & (guess < bins), guess + 1)
             .otherwise(guess))
    counts = valid.select(fixed.alias("bin")).groupBy("bin").agg(
        F.count("*").alias("school_count"))
    spark = snapshot.sparkSession
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        ((F.col("id") - 1).cast("double") / F.lit(n)).alias("lower"),
        (F.col("id").cast("double") / F.lit(n)).alias("upper"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce("school_count", F.lit(0)).cast("bigint").alias("school_count")))


def _valid_rate_rows(snapshot: DataFrame, rate: str) -> DataFrame:
    r = F.col(_rate(rate))
    return snapshot.where(F.col("district_number").isNotNull() & r.isNotNull() & ~F.isnan(r))


def percentile_in_district(snapshot: DataFrame, rate: str = "student") -> DataFrame:
    """Each school's rate percentile within its district: (rank - 1) / (n - 1), ties
    sharing the lower rank, 0 for a district of one school.

    A school's rank is one plus the number of schools of its district with a lower
    rate, so the ordered window runs over the distinct rates of each district (counted
    map-side first), not over its schools: a district holding most schools is still a
    small window. The ranks join back on (district, rate).
    """
    rows = _valid_rate_rows(snapshot, rate).select(
        "dbn", "district_number", F.col(_rate(rate)).alias("rate"))
    counts = rows.groupBy("district_number", "rate").agg(F.count("*").alias("_n"))
    lower = Window.partitionBy("district_number").orderBy("rate").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("district_number")
    ranks = counts.select("district_number", "rate",
                          F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"),
                          F.sum("_n").over(whole).alias("_total"))
    percentile = F.when(F.col("_total") == 1, F.lit(0.0)).otherwise(
        F.col("_lower") / (F.col("_total") - 1))
    return rows.join(ranks, ["district_number", "rate"]).select(
        "dbn", "district_number", "rate", percentile.alias("percentile"))


def rate_outliers(snapshot: DataFrame, rate: str = "student", threshold: float = 2.0
                  ) -> DataFrame:
    """Schools whose rate lies more than ``threshold`` population standard deviations
    from their district's mean rate, with the district's mean, deviation and size.

    District statistics are one map-side combined aggregate (exact decimal sums of the
    rates and of their squares, so they do not depend on partitioning); the result has
    one row per district of a two-digit code, at most 100 rows, and is broadcast to the
    schools. Districts whose schools share one rate (deviation 0) have no outliers.
    """
    rows = _valid_rate_rows(snapshot, rate).select(
        "dbn", "school_name", "district_number", F.col(_rate(rate)).alias("rate"))
    stats = rows.groupBy("district_number").agg(
        F.count("*").alias("district_schools"),
        exact_mean("rate").alias("district_mean"),
        exact_mean(F.col("rate") * F.col("rate")).alias("_mean_square"))
    variance = F.col("_mean_square") - F.col("district_mean") * F.col("district_mean")
    stats = stats.select("district_number", "district_schools", "district_mean",
                         F.sqrt(F.greatest(variance, F.lit(0.0))).alias("district_stddev"))
    z = (F.col("rate") - F.col("district_mean")) / F.col("district_stddev")
    scored = rows.join(F.broadcast(stats), "district_number").withColumn("z_score", z)
    return scored.where((F.col("district_stddev") > 0) & (F.abs("z_score") > threshold)).select(
        "dbn", "school_name", "district_number", "rate", "district_mean", "district_stddev",
        "district_schools", "z_score")


def school_leaderboard(snapshot: DataFrame, rate: str = "student", k: int = 10) -> DataFrame:
    """Per district the ``k`` highest and ``k`` lowest rates, ties by school code.

    ``row_number() <= k`` lets Spark limit each window group before the shuffle.
    """
    rows = _valid_rate_rows(snapshot, rate).select(
        "district_number", "dbn", "school_name", F.col(_rate(rate)).alias("rate"))
    parts = []
    for direction, order in (("top", F.desc("rate")), ("bottom", F.asc("rate"))):
        w = Window.partitionBy("district_number").orderBy(order, F.asc("dbn"))
        parts.append(rows.withColumn("position", F.row_number().over(w))
                     .where(F.col("position") <= k)
                     .withColumn("direction", F.lit(direction)))
    out = parts[0].unionByName(parts[1])
    return out.select("district_number", "direction", "position", "dbn", "school_name", "rate")


# Metric names of a district's metric rows, in their display order.
METRIC_NAMES = (
    ("parent", "Average Parent Response Rate"),
    ("teacher", "Average Teacher Response Rate"),
    ("student", "Average Student Response Rate"),
)
SCHOOL_COUNT_METRIC = "Number of Schools in Snapshot"


def metric_entries() -> Column:
    """A district's metrics as a list of (ordinal, metric_name, value)."""
    entries = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(name).alias("metric_name"),
                        F.col(f"avg_{g}_response_rate").cast("double").alias("value"))
               for i, (g, name) in enumerate(METRIC_NAMES)]
    entries.append(F.struct(F.lit(4).alias("ordinal"), F.lit(SCHOOL_COUNT_METRIC).alias("metric_name"),
                            F.col("school_count").cast("double").alias("value")))
    return F.array(*entries)


def district_metrics_long(metrics: DataFrame) -> DataFrame:
    """District metrics as (district_number, ordinal, metric_name, value) rows."""
    return metrics.select("district_number", F.explode(metric_entries()).alias("m")).select(
        "district_number", "m.ordinal", "m.metric_name", "m.value")


def district_rank(metrics: DataFrame) -> DataFrame:
    """Rank districts on each metric, highest first; ties share a rank."""
    long = district_metrics_long(metrics).where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    w = Window.partitionBy("metric_name").orderBy(F.desc("value"))
    return long.select("metric_name", "district_number", "value",
                       F.rank().over(w).alias("district_rank"))


def engagement_bands(snapshot: DataFrame, cuts: Sequence[float] = BAND_CUTS) -> DataFrame:
    """Three rows per school, one per respondent group, with the rate's band between ``cuts``."""
    groups = F.array(*[F.struct(F.lit(g).alias("respondent_group"),
                                F.col(_rate(g)).alias("rate")) for g in RATE_GROUPS_SUMMARY])
    rows = snapshot.select("dbn", "district_number", "borough",
                           F.explode(groups).alias("g"))
    return rows.select("dbn", "district_number", "borough", "g.respondent_group", "g.rate",
                       band(F.col("g.rate"), cuts).alias("band"))


def distinct_values(df: DataFrame, columns: Sequence[str], order: Sequence[Column],
                    materialize=None) -> DataFrame:
    """Distinct combinations of ``columns`` numbered from 1 in ``order`` (a load check).

    With ``materialize`` (write and read back) the numbering is distributed
    (``sequence.number_rows``); without it a single window numbers the combinations,
    which suits small sets.
    """
    combos = df.select(*columns).distinct()
    out = (number_rows(combos, order, materialize) if materialize is not None
           else numbered(combos, order))
    return out.select("position", *columns)


def score_year_inventory(yearly_scores: DataFrame, materialize=None) -> DataFrame:
    """Distinct (year, borough) pairs, newest year first, numbered from 1."""
    return distinct_values(yearly_scores, ["year", "borough"],
                           [F.desc("year"), F.asc_nulls_last("borough")], materialize)


def top_districts_by_rate(summary: DataFrame, metric: str = "avg_student_response_rate",
                          k: int = 50) -> DataFrame:
    """Districts with the highest mean rate (NaN above numbers, NULL last)."""
    order = [F.desc_nulls_last(metric), F.asc_nulls_last("borough"),
             F.asc_nulls_last("district_number")]
    top = top_rows(summary, order, k)
    out = numbered(top, order)
    return out.select("position", "borough", "district_number",
                      F.col(metric).alias("metric_value"))


def preview_rows(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (all columns, NULL first, when not given)."""
    cols = list(order) if order else df.columns
    rest = [c for c in df.columns if c not in cols]
    return top_rows(df, [F.asc_nulls_first(c) for c in [*cols, *rest]], n)


def district_climate_trend(yearly_scores: DataFrame) -> DataFrame:
    """Mean climate score per district and year, with the change from the nearest
    earlier year of the same district."""
    rows = yearly_scores.withColumn("district_number", district_from_code("dbn")).where(
        F.col("district_number").isNotNull())
    grouped = rows.groupBy("district_number", "year").agg(
        F.count("*").alias("school_count"), exact_mean("climate_score").alias("avg_climate_score"))
    w = Window.partitionBy("district_number").orderBy("year")
    return grouped.select(
        "district_number", "year", "school_count", "avg_climate_score",
        (F.col("avg_climate_score") - F.lag("avg_climate_score").over(w)).alias("change"))


def bucket_response_rates(snapshot: DataFrame, yearly_scores: DataFrame,
                          tracts: DataFrame) -> DataFrame:
    """Mean school rates per tract bucket; a school's tract is the one on its latest
    yearly score that names a tract. Schools without a matching tract form the NULL
    bucket; a tract code whose rows disagree puts the school in each bucket."""
    latest_tract = (yearly_scores.where(F.col("tract_fips").isNotNull())
                    .groupBy("dbn").agg(F.max(F.struct("year", "tract_fips")).alias("t"))
                    .select("dbn", F.col("t.tract_fips").alias("tract_fips")))
    buckets = tracts.select("tract_fips", "svi_overall_bucket").distinct()
    school_bucket = (snapshot.select("dbn", *[_rate(g) for g in RATE_GROUPS_SUMMARY])
                     .join(latest_tract, "dbn", "left")
                     .join(buckets, "tract_fips", "left"))
    return (school_bucket.groupBy("svi_overall_bucket")
            .agg(F.count_distinct("dbn").alias("school_count"), *_avg_rates()))


def district_rate_quantiles(snapshot: DataFrame, rate: str = "student",
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of school rates per district from a mergeable sketch."""
    r = F.col(_rate(rate))
    q = F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy)
    return (_valid_rate_rows(snapshot, rate).groupBy("district_number")
            .agg(F.count("*").alias("rate_count"), q.alias("q"))
            .select("district_number", "rate_count", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def approx_school_counts(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct schools per district and month from HyperLogLog++ sketches,
    which merge map-side; ``record_count`` is exact."""
    rows = silver.where(F.col("dbn").isNotNull() & F.col("district_number").isNotNull())
    return (rows.groupBy("district_number",
                         F.trunc(utc_date("event_ts"), "month").alias("month"))
            .agg(F.approx_count_distinct("dbn", rsd).alias("schools"),
                 F.count("*").alias("record_count")))


def engagement_index(snapshot: DataFrame, school_tracts: DataFrame) -> DataFrame:
    """Vulnerability-adjusted engagement per school.

    ``engagement`` is the mean of the school's valid rates (0 to 1; NULL and NaN
    skipped). ``svi_overall_score`` is the mean score of the school's tract rows.
    The index credits engagement reached in more vulnerable areas:
    ``engagement * (1 + svi_overall_score)``; without a score it equals engagement.
    """
    rates = [F.col(_rate(g)) for g in RATE_GROUPS_SUMMARY]
    valid = [F.when(r.between(0, 1) & ~F.isnan(r), r) for r in rates]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in valid), F.lit(0.0))
    count = sum((v.isNotNull().cast("int") for v in valid), F.lit(0))
    per_school = snapshot.select(
        "dbn", "district_number", "borough",
        F.when(count > 0, total / count).alias("engagement"),
        count.alias("valid_rates"))
    joined = per_school.join(school_tracts, "dbn", "left")
    return joined.select(
        "dbn", "district_number", "borough", "engagement", "valid_rates", "svi_overall_score",
        (F.col("engagement") * (F.lit(1.0) + F.coalesce("svi_overall_score", F.lit(0.0))))
        .alias("engagement_index"))


def school_tract_scores(yearly_scores: DataFrame, tracts: DataFrame) -> DataFrame:
    """Each school's tract (latest yearly score naming one) and its mean overall score."""
    latest_tract = (yearly_scores.where(F.col("tract_fips").isNotNull())
                    .groupBy("dbn").agg(F.max(F.struct("year", "tract_fips")).alias("t"))
                    .select("dbn", F.col("t.tract_fips").alias("tract_fips")))
    scores = tracts.groupBy("tract_fips").agg(exact_mean("svi_overall_score").alias("svi_overall_score"))
    return latest_tract.join(scores, "tract_fips", "left").select("dbn", "tract_fips",
                                                                   "svi_overall_score")


def equity_scorecard(yearly_scores: DataFrame,
                     district_vulnerability: DataFrame, school_index: DataFrame) -> DataFrame:
    """Per district: climate, engagement and vulnerability side by side, with a
    vulnerability-weighted composite and its rank.

    ``latest_climate`` is the mean score of the district's schools in its latest year;
    ``engagement`` the mean school engagement; ``equity_weighted_engagement`` the mean
    engagement index. Means are exact (``exact_mean``), so the composite and its rank do
    not depend on partitioning. ``composite = equity_weighted_engagement * latest_climate / 5``
    puts the 1 to 5 climate scale on 0 to 1, and ``composite_rank`` orders districts by
    it, highest first.
    """
    rows = yearly_scores.withColumn("district_number", district_from_code("dbn")).where(
        F.col("district_number").isNotNull())
    climate_year = rows.groupBy("district_number", "year").agg(
        exact_mean("climate_score").alias("avg_climate"))
    latest_climate = climate_year.groupBy("district_number").agg(
        F.max(F.struct("year", "avg_climate")).alias("c")).select(
        "district_number", F.col("c.year").alias("latest_year"),
        F.col("c.avg_climate").alias("latest_climate"))
    engagement = (school_index.where(F.col("district_number").isNotNull())
                  .groupBy("district_number")
                  .agg(F.count("*").alias("school_count"),
                       exact_mean("engagement").alias("engagement"),
                       exact_mean("engagement_index").alias("equity_weighted_engagement")))
    card = (engagement.join(latest_climate, "district_number", "full")
            .join(district_vulnerability.select("district_number", "avg_svi_overall_score"),
                  "district_number", "left"))
    card = card.withColumn(
        "composite", F.col("equity_weighted_engagement") * F.col("latest_climate") / F.lit(5.0))
    w = Window.orderBy(F.desc_nulls_last("composite"), F.asc("district_number"))
    return card.select(
        "district_number", F.coalesce("school_count", F.lit(0)).alias("school_count"),
        "latest_year", "latest_climate", "engagement", "equity_weighted_engagement",
        "avg_svi_overall_score", "composite",
        F.when(F.col("composite").isNotNull(), F.rank().over(w)).alias("composite_rank"))
