"""Clean a document table and lay it out for training, in stages.

Each stage takes the documents that the one before kept, written as Parquet and read again.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.llm import exact_dedup, packing, repeated_passages, simhash, toxicity
from climatelake.llm.frames import set_aside, stored
from climatelake.llm.queries import TOXIC, tokenizer_file
from climatelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject."""
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    aside, restored = set_aside(docs)
    return restored(model.score(aside, "toxicity").where(F.col("toxicity") < TOXIC))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text; the smallest ``doc_id`` stays."""
    aside, restored = set_aside(docs)
    return restored(exact_dedup.equal_documents(aside, keep="smallest").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; the smallest ``doc_id`` stays."""
    return simhash.first_of_groups(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the words of passages that an earlier one holds; lengths follow."""
    cut = repeated_passages.without_repeats(docs)
    changed = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(changed).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
