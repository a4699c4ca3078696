"""End-to-end jobs: written layers, failure before writes, pruning and plan shape."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from climatelake.operators import survey, tracts
from climatelake.plans import ingest_jobs, survey_jobs, vulnerability
from climatelake.plans.inputs import Inputs, new_store
from climatelake.sinks.layers import write_partitioned_by_date


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_code_column_fails_before_writing(spark, scratch_dir):
    raw = spark.createDataFrame([(0.1, 0.2)], "RPL_THEMES double, RPL_THEME1 double")
    with pytest.raises(tracts.MissingColumnsError):
        tracts.standardize_tracts(raw)
    folder = f"{scratch_dir}/svi"
    os.makedirs(folder)
    raw.write.parquet(f"{folder}/svi_tracts.parquet")
    root = spark.conf.get("spark.climatelake.root")
    os.makedirs(root, exist_ok=True)
    before = set(os.listdir(root))
    with pytest.raises(tracts.MissingColumnsError):
        vulnerability.vulnerability_refresh(spark, folder)
    assert set(os.listdir(root)) == before


def test_masking_is_optional(spark):
    raw = spark.createDataFrame([("36001000100", -999.0, -999.0)],
                                "FIPS string, RPL_THEME1 double, RPL_THEMES double")
    masked = tracts.enrich_tracts(tracts.standardize_tracts(raw)).first()
    raw_bucket = tracts.enrich_tracts(tracts.standardize_tracts(raw), mask=False).first()
    assert masked.rpl_themes is None and masked.svi_overall_bucket == "Unknown"
    assert raw_bucket.svi_overall_bucket == "Low" and raw_bucket.svi_socioeconomic_bucket == "Low"


def test_silver_keeps_every_record_and_one_load_time(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    silver = survey_jobs.silver_survey_refresh(spark, f"{data_root}/odd")
    n = inputs.records("survey-responses").count()
    assert silver.count() == n
    assert silver.select("load_ts").distinct().count() == 1
    assert silver.select("ingest_ts").distinct().count() == 1


def test_silver_transform_is_narrow_and_jvm_only(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/survey_messages.parquet")
    plan = _plan(survey.silver_survey(records))
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_snapshot_aggregates_before_shuffle(spark, data_root):
    plan = _plan(Inputs(spark, f"{data_root}/sf0.001").snapshot())
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + \
        plan.count("SortAggregate") >= 2


def test_snapshot_deals_and_sorts_schools_once(spark, data_root):
    plan = _plan(Inputs(spark, f"{data_root}/sf0.001").snapshot())
    # One sort before and one after the only exchange.
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [dbn") == 2


def test_snapshot_reads_rates_once_a_school(spark, scratch_dir):
    # Made up for the test: the first school's latest record is known by its time, the second's by its offset.
    sent = [("01M001", 5, "0.5", 0), ("01M001", 9, " 0.75 ", 1), ("01M001", None, "1.0", 2),
            ("02K002", 7, "0.25", 3), ("02K002", 7, "N/A", 4), (None, 8, "0.5", 5)]
    records = [(json.dumps({"dbn": dbn, ":updated_at": at, "total_parent_response_rate": rate}).encode(),
                "survey-responses", 0, offset) for dbn, at, rate, offset in sent]
    (spark.createDataFrame(records, "value binary, topic string, partition int, offset long")
     .selectExpr("binary(null) as key", "*", "timestamp_seconds(0) as timestamp", "0 as timestampType")
     .write.parquet(f"{scratch_dir}/survey_messages.parquet"))
    snapshot = Inputs(spark, scratch_dir).snapshot()
    plan = _plan(snapshot)
    assert "RLIKE" in plan and "RLIKE" not in plan[plan.rindex("Exchange"):]
    found = {r.dbn: (r.parent_response_rate, r.district_number, r.borough) for r in snapshot.collect()}
    assert found == {"01M001": (0.75, 1, "Manhattan"), "02K002": (None, 2, "Brooklyn")}


def test_latest_payload_sends_each_value_once_and_settles_ties(spark):
    # Made up for the test: nothing but the payloads tells the first three records apart.
    sent = [("01M001", 5, "A", "0.5"), ("01M001", 5, "B", "0.1"), ("01M001", 5, "B", "0.25"), ("02K002", None, None, None),
            (None, 9, "C", "1.0")]
    texts = [json.dumps({"dbn": dbn, ":updated_at": at, "school_name": name, "total_parent_response_rate": rate}).encode()
             for dbn, at, name, rate in sent]
    records = spark.createDataFrame([(text, "t", None, None, None) for text in [*texts, b"no object", None]],
                                    "value binary, topic string, partition int, offset long, timestamp timestamp")
    latest = survey.latest_payloads(records)
    packed = re.search(r"partial_max\((.*)", _plan(latest)).group(1)
    assert [len(re.findall(f", {c}#", packed)) for c in ("updated_at", "timestamp", "partition", "offset")] == [1] * 4
    found = {r.payload.dbn: (r.payload[":updated_at"], r.payload.school_name, r.payload.total_parent_response_rate, r.offset)
             for r in latest.collect()}
    assert found == {"01M001": (5, "B", "0.25", None), "02K002": (None, None, None, None)}


def test_snapshot_is_idempotent_under_repeats(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    records = inputs.records("survey-responses")
    once = survey.school_snapshot(survey.silver_survey(records)).collect()
    twice = survey.school_snapshot(survey.silver_survey(records.unionByName(records))).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))


def test_date_partitions_prune(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    store = new_store(spark, "partition_test")
    written = write_partitioned_by_date(store, inputs.silver(), "silver", "by_date")
    day = written.where(F.col("event_date").isNotNull()).select("event_date").first()[0]
    back = store.read("silver", "by_date").where(F.col("event_date") == F.lit(day))
    scan = [line for line in _plan(back).splitlines() if "FileScan" in line][0]
    filters = re.search(r"PartitionFilters: \[([^]]*)\]", scan).group(1)
    assert f"= {day}" in filters and "event_date" in filters
    assert back.count() == inputs.silver().where(F.to_date("event_ts") == F.lit(day)).count()


def test_seed_load_declared_types(spark, data_root):
    counts = {r.table_name: r.row_count for r in
              ingest_jobs.dimension_seed_load(spark, f"{data_root}/odd").collect()}
    inputs = Inputs(spark, f"{data_root}/odd")
    assert counts == {n: inputs.table(n).count() for n in counts}
    assert dict(spark.table("GOLD.climate_questions").dtypes)["is_active"] == "boolean"
    again = {r.table_name: r.row_count for r in
             ingest_jobs.dimension_seed_load(spark, f"{data_root}/odd").collect()}
    assert again == counts


def test_bronze_rebuild_keeps_bytes(spark, data_root):
    bronze = survey_jobs.bronze_batch_rebuild(spark, f"{data_root}/odd")
    records = Inputs(spark, f"{data_root}/odd").records("survey-responses")
    assert dict(bronze.dtypes)["value"] == "binary"
    assert bronze.drop("ingest_ts").exceptAll(records).count() == 0
    assert records.exceptAll(bronze.drop("ingest_ts")).count() == 0


def test_open_data_messages_keep_nulls(spark, data_root):
    records = ingest_jobs.open_data_publish(spark, f"{data_root}/sf0.01")
    root = spark.conf.get("spark.climatelake.root")
    outboxes = [os.path.join(dp, d) for dp, dn, _ in os.walk(root) for d in dn if d == "outbox"]
    assert outboxes
    messages = spark.read.parquet(max(outboxes, key=os.path.getmtime) + "/survey-responses")
    assert messages.count() == records.count()
    assert messages.where(F.col("key").isNotNull()).count() == 0
    texts = [r.v for r in messages.select(F.col("value").cast("string").alias("v")).collect()]
    assert any(":null" in t for t in texts) == any(
        v is None for r in records.collect() for v in r.record.values())


def test_top_k_plans(spark, data_root):
    from climatelake.operators import metrics

    snapshot = Inputs(spark, f"{data_root}/sf0.001").snapshot()
    top = metrics.metric_by_dimension(snapshot, "borough", "student_response_rate", "avg")
    top.collect()
    assert "TakeOrderedAndProject" in _plan(top)
    board = metrics.school_leaderboard(snapshot, k=3)
    board.collect()
    assert "WindowGroupLimit" in _plan(board)


def test_tract_projections_are_narrow(spark, data_root):
    raw = Inputs(spark, f"{data_root}/sf0.001").table("svi_tracts")
    plan = _plan(tracts.tract_vulnerability_from_raw(raw))
    assert "Exchange" not in plan and "Python" not in plan


def test_school_join_keeps_rows_when_tracts_are_unique(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.01")
    unique = inputs.tracts().dropDuplicates(["tract_fips"])
    yearly = inputs.yearly_scores()
    assert tracts.school_vulnerability(yearly, unique).count() == yearly.count()


def test_search_honours_k(spark, data_root):
    from climatelake.plans import retrieval_jobs

    hits = retrieval_jobs.nearest_documents(spark, f"{data_root}/sf0.001", k=3)
    per_request = hits.groupBy("request_id").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert all(r.m == r.n == 3 for r in per_request.collect())


def test_one_year_metrics_read_one_year_folder(spark, data_root):
    df = vulnerability.climate_by_bucket(spark, f"{data_root}/sf0.001", year=2024)
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line][0]
    filters = re.search(r"PartitionFilters: \[([^]]*)\]", scan).group(1)
    assert "year" in filters and "= 2024" in filters
