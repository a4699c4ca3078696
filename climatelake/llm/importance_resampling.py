"""Draw documents that resemble a target collection, by importance resampling.

Texts are bags of hashed features: runs of consecutive words, each in one of a number of
buckets by its CRC-32. A bucket's gain says how much more often the target has it than the
documents do; a document's weight is the mean gain of its features. Random noise that depends on
the document's id alone is added to the weights, and the documents with the highest sums are
drawn, which equals drawing without replacement in proportion to the weights' exponentials.

The CRC-32 of many features is taken at once. A byte adds to a checksum what depends on its value
and its distance from the end only, so a table of these contributions, combined by exclusive or
over each feature's bytes, gives the checksum but for a constant that depends on the length. Long
features are combined in blocks of ``BLOCK`` bytes, from the first to the last.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from climatelake.llm.frames import batch, fields, map_arrow, stored
from climatelake.llm.text_arrays import LOWER, chunks, ragged_index, text_bytes, word_bounds

BLOCK = 64

# Words are runs of the letters a-z, digits and characters outside ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def _append_zeros(states: np.ndarray, n: int) -> np.ndarray:
    """What checksums' variable part becomes when ``n`` zero bytes follow."""
    for _ in range(n):
        states = (states >> np.uint32(8)) ^ _BY_DISTANCE[0][states & np.uint32(255)]
    return states


_BY_DISTANCE = np.zeros((BLOCK, 256), np.uint32)
_BY_DISTANCE[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
for _d in range(1, BLOCK):
    _BY_DISTANCE[_d] = _append_zeros(_BY_DISTANCE[_d - 1], 1)
# The same for a whole block of zeros, by each of the four bytes of the state before it.
_BY_BLOCK = [_append_zeros(np.arange(256, dtype=np.uint32) << np.uint32(8 * k), BLOCK) for k in range(4)]
_BY_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _combined(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The variable part of the checksums of spans of 1 to ``BLOCK`` bytes."""
    lengths = ends - starts
    at = ragged_index(starts, lengths)
    distance = np.repeat(ends, lengths) - 1 - at
    return np.bitwise_xor.reduceat(_BY_DISTANCE[distance, raw[at]], np.cumsum(lengths) - lengths)


def span_checksums(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span ``starts[i]`` to ``ends[i]`` of a byte array; spans aren't empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    # The first block takes what is over, so that whole blocks follow.
    at = starts + (lengths - 1) % BLOCK + 1
    state = _combined(raw, starts, at)
    going = np.flatnonzero(at < ends)
    while len(going):
        begin = at[going]
        before = state[going]
        moved = _BY_BLOCK[0][before & np.uint32(255)]
        for k in range(1, 4):
            moved = moved ^ _BY_BLOCK[k][(before >> np.uint32(8 * k)) & np.uint32(255)]
        state[going] = moved ^ _combined(raw, begin, begin + BLOCK)
        at[going] += BLOCK
        going = going[at[going] < ends[going]]
    sizes, which = np.unique(lengths, return_inverse=True)
    constants = np.array([_BY_LENGTH[n] if n <= BLOCK else zlib.crc32(bytes(n)) for n in sizes.tolist()], np.uint32)
    return state ^ constants[which]


def feature_buckets(raw: np.ndarray, offsets: np.ndarray, longest_run: int,
                    buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it belongs to, and the number of words in each text.

    Features are all runs of 1 to ``longest_run`` consecutive words of a text, joined by one space.
    """
    raw = LOWER[raw]
    starts, ends, counts = word_bounds(raw, offsets, _BETWEEN)
    lengths, text = ends - starts, np.repeat(np.arange(len(counts)), counts)
    # All words in a row with one space after each, so that every run of words is one span.
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    begin = np.cumsum(lengths + 1) - lengths - 1
    joined[ragged_index(begin, lengths)] = raw[ragged_index(starts, lengths)]
    found, owners = [], []
    for run in range(1, longest_run + 1):
        first = np.arange(max(len(text) - run + 1, 0))
        first = first[text[first] == text[first + run - 1]]
        last = first + run - 1
        found.append(span_checksums(joined, begin[first], begin[last] + lengths[last]) % np.uint32(buckets))
        owners.append(text[first])
    return np.concatenate(found), np.concatenate(owners), counts


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts are in each bucket; null texts have none."""

    def step(batches):
        total = np.zeros(buckets, np.int64)
        for rows in batches:
            raw, offsets = text_bytes(rows.column("text"))
            for first, last in chunks(offsets):
                at = offsets[first:last + 1]
                found, _, _ = feature_buckets(raw[at[0]:at[-1]], at - at[0], longest_run, buckets)
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield batch({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    rows = map_arrow(texts.select("text"), step, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the documents.

    One feature is added to every bucket, and the result is rounded down.
    """
    s, t, n = documents.astype(np.float64), target.astype(np.float64), len(documents)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest_run: int = 1) -> DataFrame:
    """Each document's ``n_words``, ``n_features`` and ``weight``: the mean gain, rounded down.

    A document without features has weight 0.
    """
    schema = StructType(fields(docs, "doc_id") + [
        StructField(n, LongType()) for n in ("n_words", "n_features", "weight")])

    def step(batches):
        for rows in batches:
            raw, offsets = text_bytes(rows.column("text"))
            for first, last in chunks(offsets):
                at = offsets[first:last + 1]
                found, text, words = feature_buckets(raw[at[0]:at[-1]], at - at[0], longest_run, len(gains))
                n = np.bincount(text, minlength=last - first)
                total = np.zeros(last - first, np.int64)
                np.add.at(total, text, gains[found])
                yield batch({"doc_id": rows.column("doc_id").slice(first, last - first), "n_words": words,
                             "n_features": n, "weight": total // np.maximum(n, 1)})

    return map_arrow(docs.select("doc_id", "text"), step, schema)


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, that depends on seed and id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, resembling ``target``.

    Both tables have a column ``text``; null texts count as empty, and an empty target weighs by
    rarity in the documents. Returns one row per row of ``docs``: doc_id, n_features, weight, score
    and rank. ``rank`` counts the drawn documents by falling score, ties to the smaller doc_id
    (nulls first), and is null for all others. Repeated rows are ranked one by one. Other columns
    take no part; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    rows = stored(weighted(docs, gains, longest_run).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible")), "resampling")
    drawn = rows.where("eligible").count() * percent // 100
    # Scores are whole numbers within some tens of thousands, so this window stays small.
    better = Window.orderBy(F.desc("score"))
    by_score = rows.where("eligible").groupBy("score").count().withColumn("reached", F.sum("count").over(better))
    least = by_score.where(F.col("reached") >= max(drawn, 1)).agg(F.max("score")).first()[0]
    near = F.col("eligible") & (F.col("score") >= least) if drawn else F.lit(False)

    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    # Row ids hold the range's number above 33 bits and the place in the range below.
    placed = stored(rows.where(near).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), "resampling")
    part = F.shiftright("row", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    begins = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    rank = F.col("begin") + F.col("row").bitwiseAND(F.lit(2**33 - 1)) + 1
    names = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.withColumn("part", part).join(F.broadcast(begins), "part").select(
        *names, F.when(rank <= drawn, rank).alias("rank"))
    return ranked.unionByName(rows.where(~near).select(*names, F.lit(None).cast("long").alias("rank")))
