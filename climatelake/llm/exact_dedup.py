"""Find equal documents by sorting their content.

Texts are equal when they are identical after lower-casing A-Z. Sampled splitters divide
the sorted order of (first bytes, digest, id) among the tasks, so that even one text that a
third of all rows share is spread over many of them. Sorting puts equal texts side by side;
each text is compared in full with the one before it. A run of equal texts that reaches the
edge of a task's range is added up with its other parts by digest. Whole texts would be no safe
splitters, as these pass through the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from climatelake.llm.frames import batch, fields, map_arrow, stored

PREFIX_BYTES = 32
RESULT = ["keep_id", "group_size", "kept", "text_sha256"]


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _with_keys(rows: pa.RecordBatch) -> pa.RecordBatch:
    texts = [x.encode() for x in _lowered(rows.column("text")).to_pylist()]
    return pa.RecordBatch.from_arrays(
        [*rows.columns, pa.array([x[:PREFIX_BYTES] for x in texts], pa.binary()),
         pa.array([hashlib.sha256(x).hexdigest() for x in texts])],
        names=[*rows.schema.names, "_first_bytes", "text_sha256"])


def _finished(rows: pa.Table, runs: np.ndarray, edge: bool, largest: bool) -> pa.RecordBatch:
    """Complete runs with their size, the id that stays in each and the one row that has it."""
    # Null ids lose against all others.
    ids = pc.fill_null(rows.column("doc_id"), -2**63 if largest else 2**63 - 1).to_numpy()
    _, start, size = np.unique(runs, return_index=True, return_counts=True)
    # Rows of a run are sorted by id, nulls first.
    known = np.add.reduceat(pc.is_valid(rows.column("doc_id")).to_numpy().astype(np.int64), start)
    best = start + size - 1 if largest else start + np.where(known > 0, size - known, 0)
    stays = np.zeros(len(ids), bool)
    stays[best] = True
    columns = {n: rows.column(n).combine_chunks() for n in rows.schema.names}
    return batch(columns | {
        "_run_keep": np.repeat(ids[best], size), "_run_size": np.repeat(size, size),
        "_stays": stays, "_edge": np.full(len(ids), edge)})


def equal_documents(docs: DataFrame, keep: str = "largest",
                    carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    ``keep`` says whether the largest or the smallest ``doc_id`` of a group stays; where rows
    repeat that id with the same text, one of them stays. Null texts count as empty, null ids
    lose against all others. Returns the columns ``carry`` (all by default; columns named as
    the results below give way), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    largest = keep == "largest"
    carried = [c for c in carry or docs.columns if c not in RESULT]
    source = docs.select(*dict.fromkeys(["doc_id", "text", *carried])).withColumn(
        "doc_id", F.col("doc_id").cast("long"))
    keyed = map_arrow(source, lambda batches: map(_with_keys, batches), StructType(
        [*source.schema, StructField("_first_bytes", source.selectExpr("binary('')").schema[0].dataType),
         StructField("text_sha256", StringType())]))
    order = ["_first_bytes", "text_sha256", "doc_id"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)

    names = [*dict.fromkeys(["doc_id", *carried]), "text_sha256"]
    schema = StructType(fields(keyed, *names) + [
        StructField("_run_keep", LongType()), StructField("_run_size", LongType()),
        StructField("_stays", BooleanType()), StructField("_edge", BooleanType())])

    def neighbours(batches):
        held, held_runs, last, run = None, np.zeros(0, np.int64), None, 0
        for rows in batches:
            if not rows.num_rows:
                continue
            texts = _lowered(rows.column("text"))
            new = np.ones(len(texts), bool)
            new[0] = texts[0].as_py() != last
            new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(False)
            last = texts[-1].as_py()
            runs = np.concatenate([held_runs, run + np.cumsum(new)])
            run = int(runs[-1])
            table = pa.Table.from_batches([rows.select(names)])
            table = pa.concat_tables([held, table]) if held is not None else table
            # The first run and the last one may go on in the ranges of other tasks.
            opened, closed = np.searchsorted(runs, [2, run])
            opened = min(opened, closed)
            if opened:
                yield _finished(table.slice(0, opened), runs[:opened], True, largest)
            if closed > opened:
                yield _finished(table.slice(opened, closed - opened), runs[opened:closed], False, largest)
            held, held_runs = table.slice(closed), runs[closed:]
        if held is not None:
            yield _finished(held, held_runs, True, largest)

    runs = stored(map_arrow(ordered, neighbours, schema), "exact-dedup")
    pick = F.max if largest else F.min
    # At most two runs a task reach an edge, and only those that go on in another task are needed.
    edges = runs.where("_edge and _stays").groupBy("text_sha256").agg(
        pick("_run_keep").alias("_keep"), F.sum("_run_size").alias("_size"), F.count("*").alias("_parts")
    ).where("_parts > 1").drop("_parts")
    keep_id = F.coalesce("_keep", "_run_keep")
    nothing = F.lit(-2**63 if largest else 2**63 - 1)
    return runs.join(F.broadcast(edges), "text_sha256", "left").select(
        *[c for c in names if c in carried],
        F.when(keep_id != nothing, keep_id).alias("keep_id"),
        F.coalesce("_size", "_run_size").alias("group_size"),
        (F.col("_stays") & (F.col("_run_keep") == keep_id)).alias("kept"), "text_sha256")
