"""Jobs at the edges: open-data publishing, seed loading and column staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.operators import history, staging, survey, tracts
from climatelake.plans.inputs import Inputs, new_store
from climatelake.schemas import DIMENSION_SCHEMAS, SURVEY_PAYLOAD_FULL, SURVEY_TOPIC
from climatelake.session import lake_root
from climatelake.sinks.layers import layer_path, materialize_model
from climatelake.sinks.publish import publish_messages
from climatelake.sources.open_data import open_data_rows
from climatelake.sources.seeds import conform, csv_text

PUBLISH_TOPIC = SURVEY_TOPIC


def open_data_publish(spark: SparkSession, data_dir: str, topic: str = PUBLISH_TOPIC,
                      fmt: str = "parquet", options: dict[str, str] | None = None
                      ) -> DataFrame:
    """Explode open-data responses into records, flag missing fields and publish each
    record as one message. The records are written once and both the messages and the
    returned rows come from that copy; the count of records with missing fields is
    written next to them."""
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, "open_data_publish")
    records = store.write(open_data_rows(inputs.table("open_data_docs")), "raw",
                          "open_data_records")
    path = None if fmt == "kafka" else store.path("outbox", topic)
    publish_messages(records, F.col("record"), topic, fmt=fmt, path=path, options=options)
    store.write(records.agg(F.count("*").alias("records"),
                            F.count_if(F.size("missing_fields") > 0).alias("with_missing_fields")),
                "raw", "open_data_record_counts")
    return records


def open_data_changes(spark: SparkSession, data_dir: str, topic: str = PUBLISH_TOPIC,
                      fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Publish only the open-data records that are new or differ from the fetch before.

    Records without a school code can't be followed and are left out. The changes are written once;
    messages and returned rows come from that copy.
    """
    store = new_store(spark, "open_data_changes")
    records = open_data_rows(Inputs(spark, data_dir).table("open_data_docs"), carry=("fetched_at",))
    followed = records.where(~F.array_contains("missing_fields", "dbn"))
    changes = store.write(history.record_changes(followed, lambda df: store.write(df, "work", "fetched_records")),
                          "raw", "open_data_changes")
    path = None if fmt == "kafka" else store.path("outbox", topic)
    publish_messages(changes, F.col("record"), topic, fmt=fmt, path=path, options=options)
    return changes


def tract_csv_load(spark: SparkSession, csv_path: str, root: str | None = None) -> DataFrame:
    """Load the landed tract file into the raw tract table, keeping tract codes as text.

    Fails before anything is written when the file has no ``FIPS`` column. With ``root`` the table
    there is replaced; otherwise each run writes a folder of its own.
    """
    raw = tracts.standardize_tracts(csv_text(spark, csv_path))
    return new_store(spark, "tract_csv_load", root).write(raw, "raw", "svi_tracts")


def dimension_seed_load(spark: SparkSession, data_dir: str, schema: str = "gold"
                        ) -> DataFrame:
    """Load the three dimensions as catalog tables with declared schemas, replacing
    earlier versions; returns each table's row count."""
    inputs = Inputs(spark, data_dir)
    database = schema.upper()
    location = layer_path(lake_root(spark), "catalog", database.lower() + ".db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    counts = []
    for name, declared in DIMENSION_SCHEMAS.items():
        table = materialize_model(spark, conform(inputs.table(name), declared), name,
                                  schema=database,
                                  location=layer_path(location, name))
        counts.append(table.agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stage_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage survey records for the warehouse: payload flattened to lower-case names,
    text trimmed, codes cleaned, rates and times typed; written as a staging table."""
    inputs = Inputs(spark, data_dir)
    parsed = survey.parse_payload(inputs.records(SURVEY_TOPIC), SURVEY_PAYLOAD_FULL)
    staged = staging.staged_borough(staging.stage_columns(parsed, staging.SURVEY_STAGE_SPEC))
    return new_store(spark, "stage_survey_columns").write(staged, "staging", "survey_records")
