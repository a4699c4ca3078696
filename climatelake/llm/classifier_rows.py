"""Labelled rows for learning a document classifier, and dense features of texts as rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from climatelake.llm.frames import map_arrow, stored
from climatelake.llm.text_arrays import chunks, text_bytes

# What takes a few megabytes of texts, as bytes and offsets, and gives a row of features for each.
Features = Callable[[np.ndarray, np.ndarray], np.ndarray]


def byte_table(characters: str) -> np.ndarray:
    """Whether each byte value is one of some ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """All different texts with their labels, written once."""
    return stored(different_texts(docs, labels, label, learn), f"{label}-labels")


def different_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """The hash, the text and the label of all different labelled texts.

    Rows without a label and documents where ``learn`` is not true are left out, and copies of
    a text count once, with the larger label. One document is chosen for each text by its hash,
    so texts move once, and neither they nor the labels are broadcast, however few.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    rows = docs.where(learn).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("text"))
    chosen = rows.select("doc_id", "key").join(known.hint("merge"), "doc_id").groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.max("label").alias("label"))
    # Rows that repeat both id and text are together after the join.
    return rows.join(chosen.hint("merge"), ["key", "doc_id"]).groupBy("key", "doc_id").agg(
        F.first("text").alias("text"), F.first("label").alias("label")).drop("doc_id")


def with_features(df: DataFrame, features: Features, to: str = "features") -> DataFrame:
    """Add an array of the features of column ``text``; null texts count as empty."""
    schema = StructType([f for f in df.schema if f.name != to] + [StructField(to, ArrayType(DoubleType()))])

    def step(batches):
        for rows in batches:
            raw, offsets = text_bytes(rows.column("text"))
            found = []
            for first, last in chunks(offsets):
                at = offsets[first:last + 1]
                found.append(features(raw[at[0]:at[-1]], at - at[0]))
            if not found:
                continue
            found = np.concatenate(found)
            starts = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            values = pa.ListArray.from_arrays(starts, pa.array(found.ravel()))
            kept = rows.select([n for n in rows.schema.names if n != to])
            yield pa.RecordBatch.from_arrays([*kept.columns, values], names=schema.names)

    return map_arrow(df, step, schema)
