"""Corpus rendering, index upsert, exact search and open-data records."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pytest
from climatelake.plans import retrieval_jobs
from climatelake.sources.open_data import open_data_rows

TRACTS_DDL = ("tract_fips string, svi_overall_score double, svi_overall_bucket string, "
              "rpl_theme1 double, rpl_theme2 double, rpl_theme3 double, rpl_theme4 double")


def _hash_vector(text):
    d = hashlib.sha256(text.encode("utf-8")).digest()
    return np.array([d[i % 32] / 255 * 2 - 1 for i in range(64)])


def _expected_records(body):
    """Records as Python's JSON reader sees them (raw values, later names winning)."""
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if isinstance(doc, list):
        return [(i, dict(o)) for i, o in enumerate(doc) if isinstance(o, dict)]
    if isinstance(doc, dict) and "meta" in doc and "data" in doc:
        names = [c.get("fieldName") for c in doc["meta"]["view"]["columns"]]
        return [(i, {k: v for k, v in zip(names, row or []) if k is not None})
                for i, row in enumerate(doc["data"] or [])]
    return []


def test_open_data_rows_match_json_reading(spark, data_root):
    # Made-up bodies for the test: a short row, a repeated name, an HTML error page.
    extra = [
        (9001, '{"meta":{"view":{"columns":[{"fieldName":"dbn"},{"fieldName":"dbn"},'
               '{"fieldName":"school_name"}]}},"data":[["01M001","02M002"],["03M003","04M004","X","extra"]]}'),
        (9002, '[{"dbn":"05M005","total_parent_response_rate":0.5,"school_name":null}]'),
        (9003, "<html><body>Service unavailable</body></html>"),
        (9004, '{"error": true, "message": "rate limited"}'),
        # A quote in a name, a repeated name, a nested value and a non-object element.
        (9005, '[{"dbn":"06M006","it\'s":"q","k":1,"k":2,"nested":{"a":[1,2]}}, 7, '
               '{"school_name":"S"}]'),
    ]
    docs = spark.read.parquet(f"{data_root}/sf0.01/open_data_docs.parquet").select("doc_id", "body")
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id bigint, body string"))
    got = {(r.doc_id, r.row_index): (dict(r.record), r.missing_fields)
           for r in open_data_rows(docs).collect()}
    expected = {}
    for r in docs.collect():
        for i, rec in _expected_records(r.body):
            expected[(r.doc_id, i)] = rec
    assert got.keys() == expected.keys()
    for key, rec in expected.items():
        record, _ = got[key]
        assert record.keys() == rec.keys(), key
        for k, raw in rec.items():
            if raw is None or isinstance(raw, str):
                assert record[k] == raw, (key, k)
            else:
                assert json.loads(record[k]) == raw, (key, k)
    assert got[(9001, 0)][0] == {"dbn": "02M002"}
    assert got[(9001, 0)][1] == ["school_name", "total_parent_response_rate",
                                 "total_teacher_response_rate", "total_student_response_rate"]
    assert got[(9002, 0)][0]["total_parent_response_rate"] == "0.5"
    assert got[(9005, 0)][0]["it's"] == "q" and got[(9005, 0)][0]["k"] == "2"
    assert (9005, 1) not in got and got[(9005, 2)][0] == {"school_name": "S"}
    assert got[(9002, 0)][1][0] == "school_name"


def test_index_refresh_job(spark, data_root):
    out = retrieval_jobs.index_refresh(spark, f"{data_root}/sf0.01")
    ids = [r.id for r in out.select("id").collect()]
    assert len(ids) == len(set(ids))
    old = spark.read.parquet(f"{data_root}/sf0.01/doc_vectors.parquet")
    docs = retrieval_jobs.corpus_documents(spark, f"{data_root}/sf0.01")
    assert set(ids) == {r.id for r in old.select("id").collect()} | {
        r.id for r in docs.select("id").collect()}
    assert dict(out.dtypes)["embedding"] == "array<double>"


def test_open_data_rows_match_their_sql_on_odd_bodies(spark, scratch_dir):
    import duckdb

    from climatelake.plans.reference_sql import OPEN_DATA_RECORDS_SQL
    from tests.helpers import rows_equal

    # Made-up bodies for the test: repeated and NULL column names, short and NULL data
    # rows, nested values, non-object elements, empty objects and broken documents.
    bodies = [
        (1, '{"meta":{"view":{"columns":[{"fieldName":"dbn"},{"fieldName":"dbn"},'
            '{"fieldName":"school_name"}]}},"data":[["01M001","02M002"],["03M003","04M004","X","y"]]}'),
        (2, '[{"dbn":"05M005","total_parent_response_rate":0.5,"school_name":null}]'),
        (3, "<html><body>Service unavailable</body></html>"),
        (4, '{"error": true, "message": "rate limited"}'),
        (5, '[{"dbn":"06M006","it\'s":"q","k":1,"k":2,"nested":{"a":[1,2]}}, 7, {"school_name":"S"}]'),
        (6, '{"meta":{"view":{"columns":[{"fieldName":"dbn"},{"fieldName":null},{"x":1}]}},'
            '"data":[["a","b","c"], null, [1, {"z": 2}, null]]}'),
        (7, "[]"),
        (8, '{"meta": null, "data": [["a"]]}'),
        (9, '[{"dbn": "", "school_name": "NULL", "total_parent_response_rate": " "}, {}]'),
    ]
    docs = spark.createDataFrame(bodies, "doc_id bigint, body string")
    path = f"{scratch_dir}/open_data_docs"
    docs.write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW open_data_docs AS SELECT * FROM read_parquet('{path}/*.parquet')")
    expected = con.execute(OPEN_DATA_RECORDS_SQL).fetchall()
    got = [tuple(r) for r in open_data_rows(spark.read.parquet(path)).collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why
    assert len(got) == 10
