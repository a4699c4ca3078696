"""Pack tokenized documents into sequences of a fixed length, with the least empty room.

Each sequence is filled by minimum bin slack: the longest piece left opens it, and a
subset-sum table over the lengths still available (a bit set of reachable sums) finds the
combination that fills the rest best. Pieces of one length are alike, so the plan is made
from the number of pieces per length, at most ``capacity`` numbers however many documents
there are, and each combination is used for as many sequences as the counts allow.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from climatelake.llm.frames import batch, fields, map_arrow, stored
from climatelake.llm.text_arrays import chunks, text_bytes
from climatelake.llm.word_table import word_table


def fullest_combination(room: int, counts: np.ndarray) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` best, from ``counts`` pieces per length."""
    full, reach, steps = 1 << room, 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, copies = min(int(counts[length]), room // length), 1
        while left and not reach & full:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & (2 * full - 1)
            left -= copies
            copies *= 2
        if reach & full:
            break
    total, used = reach.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            used[length] = used.get(length, 0) + copies
    return used


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Place all pieces, given their number per length; the last length is the capacity.

    Returns rows (length, first rank, first sequence, pieces per sequence, offset): among the
    pieces of a length, those from the first rank on go to successive sequences.
    """
    left, ranks = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    capacity, sequence, plan = len(counts) - 1, 0, []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return np.array(plan, np.int64).reshape(-1, 5)
        left[longest] -= 1
        used = fullest_combination(capacity - longest, left)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(int(left[k]) // n for k, n in used.items()), 0
        for length, n in sorted(used.items(), reverse=True):
            plan.append((length, ranks[length], sequence, n, offset))
            ranks[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of a document: place, length and checksum of its ids.

    ``part`` and ``rank`` number the pieces of a length within each task.
    """
    schema = StructType(fields(docs, "doc_id") + [
        StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids_crc32", LongType()),
        StructField("part", IntegerType()), StructField("rank", LongType())])

    def step(batches):
        table, seen = word_table(tokenizer), np.zeros(capacity + 1, np.int64)
        for rows in batches:
            _, offsets = text_bytes(rows.column("text"))
            for first, last in chunks(offsets):
                part = rows.slice(first, last - first)
                ids, at = table.encode(pc.fill_null(part.column("text"), "").to_pylist())
                owner, piece, lengths, sums = [], [], [], []
                for i in range(len(part)):
                    own = np.append(ids[at[i]:at[i + 1]], end_id).astype("<u4")
                    for k in range(0, len(own), capacity):
                        owner.append(i)
                        piece.append(k // capacity)
                        lengths.append(min(capacity, len(own) - k))
                        sums.append(zlib.crc32(own[k:k + capacity].tobytes()))
                lengths, piece = np.array(lengths, np.int64), np.array(piece, np.int32)
                order = np.argsort(lengths, kind="stable")
                own, begin, n = np.unique(lengths[order], return_index=True, return_counts=True)
                rank = np.empty(len(lengths), np.int64)
                rank[order] = np.arange(len(order)) - np.repeat(begin, n) + seen[lengths[order]]
                seen[own] += n
                yield batch({
                    "doc_id": part.column("doc_id").take(pa.array(owner)), "piece": piece,
                    "start": piece.astype(np.int64) * capacity, "length": lengths,
                    "ids_crc32": np.array(sums, np.int64),
                    "part": np.full(len(rank), TaskContext.get().partitionId(), np.int32),
                    "rank": rank})

    return map_arrow(docs.select("doc_id", "text"), step, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Give every document's tokens a place in sequences of at most ``capacity`` tokens.

    A document is its text's ids (null text: none) and ``end_id``. Only documents longer than
    a sequence are cut. Repeated rows are packed once each, and an empty table gives no rows.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "packing")
    counted = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counted.select(
        "part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # Lengths and ranks as one sorted key, so that one search finds a piece's row of the plan.
    most = int(counts.max(initial=0)) + 1
    keys = plan[:, 0] * most + plan[:, 1]

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = StructType(fields(pieces, *names) + [
        StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches):
        for rows in batches:
            length = rows.column("length").to_numpy()
            rank = rows.column("rank").to_numpy() + rows.column("earlier").to_numpy()
            row = plan[np.searchsorted(keys, length * most + rank, "right") - 1]
            nth = rank - row[:, 1]
            yield batch({n: rows.column(n) for n in names} | {
                "sequence_id": row[:, 2] + nth // row[:, 3],
                "offset": row[:, 4] + nth % row[:, 3] * length})

    return map_arrow(pieces.join(earlier, ["part", "length"]), place, schema)
