"""Open-data bodies, what changed between fetches, CSV files and index drift. All rows are made up."""

from __future__ import annotations

import glob
import json
import os
import time
from datetime import datetime

import pytest

from climatelake.functions import exact_mean
from climatelake.operators.history import republication
from climatelake.operators.tracts import MissingColumnsError
from climatelake.plans import ingest_jobs
from climatelake.sources.open_data import open_data_rows
from climatelake.sources.seeds import csv_scan, csv_text, write_csv

BODIES = {
    '\n\t [{"dbn":"a","n":0.50,"e":-1e2,"x":{"y":[1.0,"2"]},"t":true,"z":null}, {}]\r\n': [
        {"dbn": "a", "n": "0.50", "e": "-1e2", "x": '{"y":[1.0,"2"]}', "t": "true", "z": None}, {}],
    '[{"a":"1, 2.50","a":"later \\"3.0\\""}]': [{"a": 'later "3.0"'}],
    '\n{"meta":{"view":{"columns":[{"fieldName":"p"},{"fieldName":"q"},{"fieldName":"p"}]}},"data":[[1,2.0],["x",null,"y",4]]}': [
        {"p": "1", "q": "2.0"}, {"q": None, "p": "y"}],
    '[{"a":"b"}] and more': [], '[{"a":"b"}],[{"a":"b"}]': [], '["a","b"]': [], '["{\\"a\\":1}"]': [], '["c",7,{"a":"b"}]': [{"a": "b"}], '[{"a":"b"},null]': [{"a": "b"}],
    "[]": [], '{"error":true}': [], "<html>": [], '{"meta":{"view":{"columns":[]}},"data":[[1]]} x': [], "": [],
}


def test_records_of_each_body(spark):
    docs = spark.createDataFrame(list(enumerate(BODIES)), "doc_id long, body string")
    found = {}
    for r in open_data_rows(docs).orderBy("doc_id", "row_index").collect():
        found.setdefault(r.doc_id, []).append(r.record)
    assert found == {i: records for i, records in enumerate(BODIES.values()) if records}


def test_means_of_tiny_values(spark):
    values = spark.createDataFrame([(1e-13,), (3e-13,)], "x double")
    assert values.select(exact_mean("x")).first()[0] == pytest.approx(2e-13)


def test_only_changes_are_published(spark, scratch_dir):
    def fetch(i, *schools):
        body = json.dumps([{"dbn": d, "school_name": n, "total_student_response_rate": r, ":position": i} for d, n, r in schools])
        return i, datetime(2025, 1, 10 - i if i < 2 else i), "url", body

    docs = [fetch(0, ("b", "B", "0.5"), ("a", "A2", "0.5")),  # fetched after document 1
            fetch(1, ("a", "A", "0.5"), ("a", "A", "0.5"), (None, "x", "1"), ("", "x", "1")),
            fetch(11, ("a", "A2", "0.5"), ("b", "B", "0.5")),  # nothing new
            fetch(12, ("a", "A2", "0.50"), ("b", None, None)), fetch(13, ("a", "A2", "0.50"), ("b", None, None))]
    spark.createDataFrame(docs, "doc_id long, fetched_at timestamp, url string, body string").write.parquet(
        scratch_dir + "/open_data_docs.parquet")
    before = spark.conf.get("spark.climatelake.root")
    spark.conf.set("spark.climatelake.root", scratch_dir + "/lake")
    try:
        found = ingest_jobs.open_data_changes(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.climatelake.root", before)
    rates = ["total_student_response_rate"]
    assert sorted((r.doc_id, r.row_index, r.dbn, r.change, r.changed_fields) for r in found) == [
        (0, 0, "b", "new", []), (0, 1, "a", "changed", ["school_name"]), (1, 0, "a", "new", []),
        (12, 0, "a", "changed", rates), (12, 1, "b", "changed", ["school_name", *rates])]
    outbox = glob.glob(f"{scratch_dir}/lake/open_data_changes/*/outbox/*")
    messages = [json.loads(r.value) for r in spark.read.parquet(*outbox).collect()]
    assert sorted(m[":position"] for m in messages) == ["0", "0", "1", "12", "12"]
    assert {"dbn": "b", "school_name": None, "total_student_response_rate": None, ":position": "12"} in messages


def test_csv_reads_back_unchanged(spark, scratch_dir):
    texts = [None, "", " ", 'a "quoted", text', "two\nlines\r\nand more", "\\", '"', "NULL", " padded ", "é,;\t#"]
    table = spark.createDataFrame([(t, t, str(i)) for i, t in enumerate(texts)], "a string, b string, i string").coalesce(1)
    write_csv(table, scratch_dir + "/csv")
    found = csv_text(spark, scratch_dir + "/csv").collect()
    assert [tuple(r) for r in found] == [(t, t, str(i)) for i, t in enumerate(texts)]


def test_tract_file_load(spark, scratch_dir):
    with open(scratch_dir + "/tracts.csv", "w") as file:
        file.write('RPL_THEMES,LOCATION,FIPS,RPL_THEME1\n-999,"Tract 1\nof two lines",1001020100,0.25\n,x,360610001001,\n')
    loaded = ingest_jobs.tract_csv_load(spark, scratch_dir + "/tracts.csv", scratch_dir + "/lake")
    assert loaded.columns == ["tract_fips", "rpl_theme1", "rpl_themes"]
    assert sorted(map(tuple, loaded.collect())) == [("01001020100", 0.25, -999.0), ("360610001001", None, None)]
    assert csv_scan(spark, scratch_dir + "/tracts.csv").count() == 2
    with open(scratch_dir + "/other.csv", "w") as file:
        file.write("TRACT,RPL_THEMES\n1,2\n")
    with pytest.raises(MissingColumnsError):
        ingest_jobs.tract_csv_load(spark, scratch_dir + "/other.csv", scratch_dir + "/none")
    assert not os.path.exists(scratch_dir + "/none")
