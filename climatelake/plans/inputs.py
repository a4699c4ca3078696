"""Shared derivations of the input tables used by several jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from climatelake.operators import survey, tracts
from climatelake.schemas import SCORE_TOPIC, SURVEY_TOPIC
from climatelake.session import run_folder
from climatelake.sinks.layers import LayerStore
from climatelake.sources.messages import message_batch_source
from climatelake.sources.tables import read_table, table_path


def run_clock() -> datetime:
    """One clock reading per run, shared by every copy the run writes."""
    return datetime.now(timezone.utc)


class Inputs:
    """Lazy access to the input tables of one folder and their common derivations."""

    def __init__(self, spark: SparkSession, data_dir: str, clock: datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.clock = clock or run_clock()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def records(self, topic: str | None = None) -> DataFrame:
        """Broker records landed in ``survey_messages``, optionally of one topic."""
        return message_batch_source(
            self.spark, table_path(self.data_dir, "survey_messages"), topic=topic)

    def silver(self) -> DataFrame:
        """Silver survey rows computed from the survey-topic records."""
        return survey.silver_survey(self.records(SURVEY_TOPIC), clock=self.clock)

    def snapshot(self) -> DataFrame:
        """One current row per school; only its latest record is made a silver row."""
        latest = survey.latest_payloads(self.records(SURVEY_TOPIC))
        return survey.school_snapshot(survey.silver_rows(latest, clock=self.clock))

    def scores(self) -> DataFrame:
        """Parsed yearly-score records with their envelope columns."""
        return survey.parse_scores(self.records(SCORE_TOPIC), keep_envelope=True)

    def yearly_scores(self) -> DataFrame:
        return survey.latest_yearly_scores(self.scores())

    def tracts(self) -> DataFrame:
        """Tract vulnerability rows (standardized, masked, bucketed)."""
        return tracts.tract_vulnerability_from_raw(self.table("svi_tracts"))


def new_store(spark: SparkSession, job: str, root: str | None = None) -> LayerStore:
    """The layer store at ``root``, whose tables a job replaces, or one in a fresh folder."""
    return LayerStore(spark, root or run_folder(spark, job))
