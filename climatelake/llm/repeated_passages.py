"""Passages that several documents share, found by every window of ``MIN_WORDS`` words.

Each window chooses by its content the run of ``GRAM`` words with the least hash in it, so all
copies of a window choose the same run. Neighbouring windows that choose the same run make up a
block. Only blocks whose run occurs in several documents can hold shared windows, and where
such blocks are equal, one comparison settles all their windows. Where they differ, the first
document of each block brings its windows one by one. Passages, blocks and runs are compared by
64-bit hashes.

A document cuts every word within a window that an earlier document holds. Where that one cuts the
word too, a still earlier one holds it, so each word that goes still stands in some document; a
passage whose parts stand in different earlier documents is left in these parts. A document is its
id and text together, so a repeated row is no second document. A passage repeated within one
document only is left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from climatelake.llm.frames import batch, map_arrow, set_aside, stored
from climatelake.llm.text_arrays import hashes_of, ragged_index, span_hashes, word_bounds

MIN_WORDS = 50
GRAM = 20
WINDOW = MIN_WORDS - GRAM + 1  # starts of runs within a passage

SPANS = "array<struct<start: int, end: int>>"


def window_blocks(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, run hash and content hash of every block.

    ``words`` are the hashes of all texts' words in a row, ``counts`` the words of each text.
    """
    windows = np.maximum(counts - MIN_WORDS + 1, 0)
    if not windows.any():
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(words) - GRAM + 1)
    runs = span_hashes(words, at, at + GRAM)
    before = np.cumsum(counts) - counts
    starts = ragged_index(before, windows)
    chosen = starts + np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(axis=1)[starts]
    begins = np.flatnonzero(np.diff(chosen, prepend=-1))
    n = np.diff(begins, append=len(starts))
    first = starts[begins]
    text = np.repeat(np.arange(len(counts)), windows)[begins]
    content = span_hashes(words, first, first + n - 1 + MIN_WORDS)
    return text, first - before[text], n, runs[chosen[begins]].view(np.int64), content.view(np.int64)


def _blocks(docs: DataFrame) -> DataFrame:
    def step(batches):
        for rows in batches:
            for first, last, words, counts in hashes_of(rows.column("text")):
                text, start, n, run, block = window_blocks(words, counts)
                own = rows.slice(first, last - first).select(["doc_id", "key"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(run),
                     pa.array(block)], names=["doc_id", "key", "start", "n", "run", "block"])

    return map_arrow(docs, step, "doc_id long, key long, start int, n int, run long, block long")


def _windows(docs: DataFrame) -> DataFrame:
    """Each window of the blocks in ``blocks``, with the block's ``several``."""

    def step(batches):
        for rows in batches:
            for first, last, words, counts in hashes_of(rows.column("text")):
                part = rows.slice(first, last - first)
                blocks = pc.list_flatten(part.column("blocks"))
                text = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("blocks")).to_numpy())
                start, n = (pc.struct_field(blocks, x).to_numpy().astype(np.int64) for x in ("start", "n"))
                start, block = ragged_index(start, n), np.repeat(np.arange(len(n)), n)
                at = start + (np.cumsum(counts) - counts)[text[block]]
                own = part.select(["doc_id", "key"]).take(pa.array(text[block]))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(start.astype(np.int32)),
                     pc.struct_field(blocks, "several").take(pa.array(block)),
                     pa.array(span_hashes(words, at, at + MIN_WORDS).view(np.int64))],
                    names=["doc_id", "key", "start", "held", "window"])

    return map_arrow(docs, step, "doc_id long, key long, start int, held boolean, window long")


def _with_first(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` with ``several``, whether more than one document has the value, and ``first``,
    whether the row's document is the earliest of them."""
    order = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.col("key").alias("by"))
    # Written first, so that the join can split a value that very many documents have.
    values = stored(rows.groupBy(by).agg(
        F.min(order)["by"].alias("keeper"), (F.min("key") != F.max("key")).alias("several")), "passages")
    return rows.join(values, by).withColumn("first", F.col("keeper") == F.col("key")).drop("keeper", by)


def _spans(mask: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents that share a passage of at least ``MIN_WORDS`` words with another one.

    Returns ``doc_id``, ``key`` (see ``document_key``), ``repeats``, the shared passages as
    ranges of words, and ``cuts``, those of them that an earlier document (by ``doc_id``, nulls
    last) holds. Null texts count as empty; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("key"), "text")
    blocks = stored(_blocks(docs), "passages")
    runs = stored(blocks.groupBy("run").agg(
        F.min("key").alias("a"), F.max("key").alias("b"), (F.min("block") != F.max("block")).alias("varied"))
        .where("a != b").select("run", "varied"), "passages")
    shared = stored(blocks.join(runs, "run").drop("run"), "passages")
    shared = stored(_with_first(shared, "block"), "passages")
    # Part of a block may stand in other blocks of its run, also in those of earlier documents.
    open_blocks = F.col("varied") & F.col("first")
    chosen = shared.where(open_blocks).groupBy("key").agg(
        F.collect_set(F.struct("start", "n", "several")).alias("blocks"))
    windows = stored(_windows(docs.join(chosen, "key")), "passages")
    found = shared.where(F.col("several") & ~open_blocks).select("doc_id", "key", "start", "n", "first").union(
        _with_first(windows, "window").where("several or held").select("doc_id", "key", "start", F.lit(1), "first"))
    spans = found.groupBy("key", "doc_id").agg(F.collect_set(F.struct(
        "start", (F.col("start") + F.col("n") + (MIN_WORDS - 1)).alias("end"), "first")).alias("found"))

    def merge(batches):
        for rows in (whole.slice(i, 500) for whole in batches for i in range(0, len(whole), 500)):
            repeats, cuts = [], []
            for found in rows.column("found"):
                start, end, first = (pc.struct_field(found.values, x).to_numpy(zero_copy_only=False)
                                     for x in ("start", "end", "first"))
                mask = np.zeros((2, end.max()), bool)
                for a, b, kept in zip(start.tolist(), end.tolist(), first.astype(int).tolist()):
                    mask[kept, a:b] = True
                repeats.append(_spans(mask[0] | mask[1]))
                cuts.append(_spans(mask[0]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("key"), pa.array(repeats, kind), pa.array(cuts, kind)],
                names=["doc_id", "key", "repeats", "cuts"])

    return map_arrow(spans, merge, f"doc_id long, key long, repeats {SPANS}, cuts {SPANS}")


def document_key():
    """Identifies a document by id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words that stand in a passage of an earlier document; all rows stay.

    A cut takes the words and the white space after each of them. Of each passage of ``MIN_WORDS``
    words that documents shared, one document at most keeps all words. Where two documents lose
    different passages from the same surroundings, what is left may form a new shared passage,
    which a second run cuts.
    """
    cuts = repeated_passages(docs).where(F.size("cuts") > 0).select("key", "cuts")
    aside, restored = set_aside(docs)
    rows = aside.withColumn("key", document_key()).join(cuts, "key", "left").drop("key")
    schema = StructType([StructField("text", StringType()) if f.name == "text" else f for f in aside.schema])

    def step(batches):
        for part in batches:
            texts = part.column("text").to_pylist()
            for i, spans in enumerate(part.column("cuts").to_pylist()):
                if spans:
                    raw = np.frombuffer(texts[i].encode(), np.uint8)
                    starts, _, _ = word_bounds(raw, np.array([0, len(raw)]))
                    starts, kept = np.append(starts, len(raw)), np.ones(len(raw), bool)
                    for x in spans:
                        kept[starts[x["start"]]:starts[x["end"]]] = False
                    texts[i] = raw[kept].tobytes().decode()
            yield batch({n: pa.array(texts, pa.string()) if n == "text" else part.column(n) for n in schema.names})

    return restored(map_arrow(rows, step, schema))
