"""Jobs on survey records: bronze rebuild, silver refresh, snapshot and school metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.functions.values import BAND_CUTS
from climatelake.operators import history, landing, metrics, survey
from climatelake.plans.inputs import Inputs, new_store, run_clock
from climatelake.schemas import SURVEY_TOPIC
from climatelake.sinks.layers import LayerStore, replace_dates, write_partitioned_by_date
from climatelake.sinks.warehouse import warehouse_write


def rebuild_bronze(inputs: Inputs, store: LayerStore) -> DataFrame:
    """One bounded read of every survey-topic record into the bronze dataset, replacing
    it; key and value stay bytes and ``ingest_ts`` is the run's clock."""
    bronze = survey.bronze_envelope(inputs.records(SURVEY_TOPIC), clock=inputs.clock,
                                    decode=False)
    return store.write(bronze, "bronze", "survey_events")


def bronze_batch_rebuild(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the bronze survey table from the earliest to the latest record.

    With ``root`` the table there is replaced; otherwise each run writes a folder of its own.
    """
    return rebuild_bronze(Inputs(spark, data_dir), new_store(spark, "bronze_batch_rebuild", root))


def refresh_silver(inputs: Inputs, store: LayerStore, warehouse_table: str | None = None,
                   warehouse_options: dict[str, str] | None = None,
                   warehouse_format: str = "jdbc") -> DataFrame:
    """Read bronze, type every record into silver and overwrite the silver dataset.

    When a warehouse table is named, the rows exported are the written ones, so both
    copies share one ``load_ts``.
    """
    bronze = store.read("bronze", "survey_events")
    written = store.write(survey.silver_survey(bronze, clock=inputs.clock),
                          "silver", "survey_events")
    if warehouse_table:
        warehouse_write(written, warehouse_table, options=warehouse_options or {},
                        fmt=warehouse_format)
    return written


def silver_survey_refresh(spark: SparkSession, data_dir: str,
                          warehouse_table: str | None = None,
                          warehouse_options: dict[str, str] | None = None,
                          warehouse_format: str = "jdbc", root: str | None = None) -> DataFrame:
    """Bronze rebuild, then the silver refresh (and export when a table is named).

    With ``root`` the tables there are replaced; otherwise each run writes a folder of its own.
    """
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, "silver_survey_refresh", root)
    rebuild_bronze(inputs, store)
    return refresh_silver(inputs, store, warehouse_table, warehouse_options, warehouse_format)


BY_DATE = "survey_events_by_date"


def partitioned_silver_write(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver survey rows written partitioned by event date, read back.

    With ``root`` the table there is replaced; otherwise each run writes a folder of its own.
    """
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, "partitioned_silver_write", root)
    return write_partitioned_by_date(store, inputs.silver(), "silver", BY_DATE)


def silver_backfill(spark: SparkSession, root: str, from_date: date = date(2025, 3, 1),
                    to_date: date = date(2025, 3, 31)) -> DataFrame:
    """Build the silver rows of some dates anew from the bronze table under ``root``.

    They replace all that the silver table partitioned by date holds from ``from_date`` to
    ``to_date``, both inclusive; other dates keep their files. Returns the number of rows per date
    in the table and whether this run built them. Running it again gives the same rows.
    """
    store, clock = LayerStore(spark, root), run_clock()
    if from_date <= to_date:
        first, after = (F.timestamp_seconds(F.lit((d - date(1970, 1, 1)).days * 86400))
                        for d in (from_date, to_date + timedelta(days=1)))
        bronze = store.read("bronze", "survey_events").where(
            (F.col("timestamp") >= first) & (F.col("timestamp") < after))
        replace_dates(store, survey.silver_survey(bronze, clock=clock), "silver", BY_DATE, from_date, to_date)
    return (store.read("silver", BY_DATE).groupBy(F.col("event_date").cast("date").alias("event_date"))
            .agg(F.count("*").alias("row_count"), F.bool_and(F.col("load_ts") == F.lit(clock)).alias("rebuilt")))


def landed_offset_ranges(spark: SparkSession, data_dir: str, chunk_offsets: int = 1 << 20) -> DataFrame:
    """The unbroken offset ranges landed per topic partition, with the gaps between them."""
    store = new_store(spark, "landed_offset_ranges")
    return landing.offset_ranges(Inputs(spark, data_dir).records(),
                                 lambda df: store.write(df, "work", "offset_ranges"), chunk_offsets)


def school_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The latest silver record per school code, written as the snapshot table.

    With ``root`` the table there is replaced; otherwise each run writes a folder of its own.
    """
    store = new_store(spark, "school_snapshot", root)
    return store.write(Inputs(spark, data_dir).snapshot(), "gold", "school_snapshot")


def yearly_scores_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One yearly climate score per school and year: the most recently landed."""
    return Inputs(spark, data_dir).yearly_scores()


def clean_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw school codes with their cleaned form, district and borough."""
    return survey.clean_school_codes(Inputs(spark, data_dir).silver())


def district_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response rates and school count per district."""
    return metrics.district_metrics(Inputs(spark, data_dir).snapshot())


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """School count and mean rates per borough and district, written as a table."""
    store = new_store(spark, "district_summary")
    return store.write(metrics.district_summary(Inputs(spark, data_dir).snapshot()),
                       "gold", "district_summary")


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """School count and mean rates per borough, written as a table."""
    store = new_store(spark, "borough_summary")
    return store.write(metrics.borough_summary(Inputs(spark, data_dir).snapshot()),
                       "gold", "borough_summary")


def overall_kpis(spark: SparkSession, data_dir: str, borough: str = "",
                 district: int | None = None) -> DataFrame:
    """Overall mean rates after optional borough and district slicers."""
    return metrics.overall_kpis(Inputs(spark, data_dir).snapshot(), borough, district)


def rate_histogram(spark: SparkSession, data_dir: str, rate: str = "student",
                   bins: int = 10) -> DataFrame:
    """Schools per response-rate bin for one respondent group."""
    return metrics.rate_histogram(Inputs(spark, data_dir).snapshot(), rate, bins)


def percentile_in_district(spark: SparkSession, data_dir: str, rate: str = "student"
                           ) -> DataFrame:
    """Each school's rate percentile within its district."""
    return metrics.percentile_in_district(Inputs(spark, data_dir).snapshot(), rate)


def rate_outliers(spark: SparkSession, data_dir: str, rate: str = "student",
                  threshold: float = 2.0) -> DataFrame:
    """Schools far from their district's mean rate: the outliers of the school bar chart."""
    return metrics.rate_outliers(Inputs(spark, data_dir).snapshot(), rate, threshold)


def district_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked on each district metric, highest first."""
    return metrics.district_rank(metrics.district_metrics(Inputs(spark, data_dir).snapshot()))


def top_districts_by_rate(spark: SparkSession, data_dir: str,
                          metric: str = "avg_student_response_rate", k: int = 50
                          ) -> DataFrame:
    """Districts with the highest mean response rate."""
    summary = metrics.district_summary(Inputs(spark, data_dir).snapshot())
    return metrics.top_districts_by_rate(summary, metric, k)


def school_leaderboard(spark: SparkSession, data_dir: str, rate: str = "student",
                       k: int = 10) -> DataFrame:
    """Per district, the schools with the highest and lowest rates."""
    return metrics.school_leaderboard(Inputs(spark, data_dir).snapshot(), rate, k)


def engagement_bands(spark: SparkSession, data_dir: str,
                     cuts: tuple[float, ...] = BAND_CUTS) -> DataFrame:
    """Engagement band per school and respondent group."""
    return metrics.engagement_bands(Inputs(spark, data_dir).snapshot(), cuts)


def score_year_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct year and borough pairs of the yearly scores, newest first."""
    store = new_store(spark, "score_year_inventory")
    return metrics.score_year_inventory(
        Inputs(spark, data_dir).yearly_scores(),
        materialize=lambda df: store.write(df, "work", "ranged_pairs"))


def district_climate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean climate score per district and year with the yearly change."""
    return metrics.district_climate_trend(Inputs(spark, data_dir).yearly_scores())


def district_rate_quantiles(spark: SparkSession, data_dir: str, rate: str = "student"
                            ) -> DataFrame:
    """Approximate quartiles of school response rates per district."""
    return metrics.district_rate_quantiles(Inputs(spark, data_dir).snapshot(), rate)


def approx_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct schools reporting per district and month."""
    return metrics.approx_school_counts(Inputs(spark, data_dir).silver())


def school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of school name, district and borough, written as a table."""
    store = new_store(spark, "school_history")
    versions = history.attribute_history(Inputs(spark, data_dir).silver(),
                                         lambda df, name: store.write(df, "work", name))
    return store.write(versions, "gold", "school_history")


def late_record_report(spark: SparkSession, data_dir: str, delay_minutes: int = 10
                       ) -> DataFrame:
    """How late records arrive per topic partition, against a deduplication delay."""
    store = new_store(spark, "late_record_report")
    return history.late_records(Inputs(spark, data_dir).records(), delay_minutes * 60,
                                materialize=lambda df: store.write(df, "work", "records"))


def republish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republication and double landing per topic."""
    return history.republication(Inputs(spark, data_dir).records())
