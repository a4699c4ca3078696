"""Each stage of the corpus pipeline on whole tables with odd rows, and on an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES

PASSAGE = " ".join(f"made{i} up{i * 7}" for i in range(40))


@pytest.fixture(scope="module")
def documents(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    # Made-up rows for the test: missing ids and texts, copies and a passage of 80 words.
    rows = [(None, None), (900001, None), (900002, ""), (900003, "Plain words about a garden"),
            (900003, "Plain words about a garden"), (900004, "plain WORDS about a garden"),
            (900005, f"First {PASSAGE}"), (900006, f"Another beginning, then {PASSAGE} and an end of its own")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns of the caller that are named as those which steps add.
    extra = {c: F.concat(F.lit("own "), F.col("doc_id")) for c in ("kept", "cuts", "key", "others", "text_sha256", "score")}
    return table.unionByName(odd, allowMissingColumns=True).withColumns(extra)


def test_stages_keep_columns_and_clean_documents(spark, data_root, documents):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    clean = {r.doc_id for r in labels if r.toxic == 0} | {None, *range(900001, 900007)}
    docs, before = documents, None
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == documents.columns, name
        assert kept.where("kept <> concat('own ', doc_id) or cuts <> kept or key <> kept or others <> kept").count() == 0
        rows = kept.select("doc_id", "text").collect()
        if before is None:
            ids = {r.doc_id for r in rows}
            # So few labels teach only some of the abusive words.
            assert len(ids & toxic) <= 0.5 * len(toxic)
            assert len(clean - ids) <= 0.05 * len(clean)
        else:
            assert len(rows) <= len(before), name
        before, docs = rows, spark.createDataFrame(kept.collect(), documents.schema)
    texts = {r.doc_id: r.text for r in before}
    assert 900004 not in texts and sum(r.doc_id == 900003 for r in before) == 1
    assert sum(PASSAGE in (t or "") for t in texts.values()) == 1
    pieces = STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(texts)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stages_on_an_empty_table(spark, data_root, documents, name, stage):
    assert stage(spark, documents.limit(0), f"{data_root}/sf0.01").count() == 0
