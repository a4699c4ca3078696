"""Near-duplicate documents by SimHash fingerprints, found through multi-index hashing.

Fingerprints that differ in few bits differ in fewer still in one of their segments. So each is
filed under the value of every segment and looks up the values near its own ones: the small
Hamming balls around them. Whatever it meets there is compared in full.

All near copies of a common text may have one segment alike. A segment's value that more than
``CROWD`` fingerprints have isn't opened: whoever looks it up goes to a second table, under whole
fingerprints with one bit changed, where no more than 65 can meet, whatever the texts are.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from climatelake.llm.components import connected_components
from climatelake.llm.frames import map_arrow, stored

BITS = 64
SEED = 42
MAX_DISTANCE = 2
CROWD = 200


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The bits set in over half the XXH64 hashes of a text's word shingles.

    A-Z count as a-z, and words are runs of bytes other than ASCII white space. A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends + 1])[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())],
                      dtype=">u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8)).reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, to: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint, as a signed 64-bit integer. Null texts count as empty."""
    schema = StructType([f for f in docs.schema if f.name != to] + [StructField(to, LongType())])

    def step(batches):
        import pyarrow as pa

        for rows in batches:
            values = [fingerprint(x, shingle_words)
                      for x in pc.fill_null(rows.column("text"), "").to_pylist()]
            kept = rows.select([n for n in rows.schema.names if n != to])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(np.array(values, np.uint64).view(np.int64))],
                names=[*kept.schema.names, to])

    return map_arrow(docs, step, schema)


def _ball(value: Column, width: int, radius: int) -> Column:
    """A value of some bits and, with ``radius`` 1, all those that differ from it in one bit."""
    if not radius:
        return F.array(value)
    return F.concat(F.array(value), F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda bit: value.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit))))


def _links_by_value(prints: DataFrame) -> DataFrame:
    """Links among fingerprints of which many have a segment in common.

    Two differ in at most two bits exactly when changing at most one bit in each gives the same
    value; those that meet at a value are linked to the first of them.
    """
    filed = prints.select("fingerprint", F.explode(_ball(F.col("fingerprint"), BITS, 1)).alias("value"))
    first = F.min("fingerprint").over(Window.partitionBy("value"))
    return filed.select(F.col("fingerprint").alias("a"), first.alias("b")).where(_near("a", "b"))


def _near(a: str, b: str) -> Column:
    return (F.col(a) != F.col(b)) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_DISTANCE)


def fingerprint_links(prints: DataFrame, segments: int = 2, crowd: int = CROWD) -> DataFrame:
    """Pairs of different fingerprints that join all those within two bits into one component.

    ``prints`` has one column, ``fingerprint``, without repeats.
    """
    if segments < 2:
        raise ValueError("fingerprints need two segments or more")
    cuts = [BITS * i // segments for i in range(segments + 1)]
    own, radius = F.col("fingerprint"), MAX_DISTANCE // segments

    def values(radius: int) -> DataFrame:
        balls = [_ball(F.shiftrightunsigned(own, low).bitwiseAND(F.lit((1 << high - low) - 1)), high - low, radius)
                 for low, high in zip(cuts, cuts[1:])]
        return prints.select(own, F.posexplode(F.array(*balls)).alias("segment", "ball")).select(
            "fingerprint", "segment", F.explode("ball").alias("value"))

    place = ["segment", "value"]
    table = values(0).withColumnRenamed("fingerprint", "b")
    counts = table.groupBy(*place).agg(F.count("*").alias("n"))
    opened = table.join(counts.where(F.col("n") <= crowd), place).select(*place, "b")
    closed = counts.where(F.col("n") > crowd).select(*place, F.lit(None).cast("long").alias("b"))
    # Spark takes the exploded balls for as small as the fingerprints, and would broadcast them.
    met = values(radius).withColumnRenamed("fingerprint", "a").join(opened.union(closed).hint("merge"), place)
    met = stored(met.where(F.col("b").isNull() | _near("a", "b")).select("a", "b"), "simhash")
    crowded = met.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    return met.where("b is not null").union(_links_by_value(crowded))


def _grouped(docs: DataFrame, kept: list[str], shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Columns of ``docs`` with their fingerprints, and the smallest one that each linked one can reach."""
    marked = stored(fingerprints(docs, shingle_words).select(*kept, "fingerprint"), "simhash")
    links = fingerprint_links(marked.select("fingerprint").distinct())
    roots = connected_components(links, "simhash").withColumnRenamed("node", "fingerprint")
    return marked, roots


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Every row's fingerprint and the smallest ``doc_id`` that it can reach by links.

    Documents are linked when their fingerprints differ in at most two bits. Returns the
    columns of ``docs`` but its text, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``. Rows without a ``doc_id`` take part but give no component its name.
    """
    kept = [c for c in docs.columns if c not in ("text", "fingerprint", "component_id", "root")]
    marked, roots = _grouped(docs, kept, shingle_words)
    # Documents are first reduced to one row per fingerprint, and meet their group's name in one join.
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).join(roots, "fingerprint", "left")
    prints = prints.withColumn("root", F.coalesce("root", "fingerprint"))
    names = prints.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    names = stored(prints.join(names, "root").select("fingerprint", "component_id"), "simhash")
    return marked.join(names, "fingerprint").select(
        *kept, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest ``doc_id``, nulls last.

    Of rows that repeat both id and text any one stays. All columns are kept.
    """
    key = F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text")))
    keyed = docs.select(key.alias("key"), "doc_id", "text", F.struct("*").alias("row"))
    marked, roots = _grouped(keyed.select("key", "doc_id", "text"), ["key", "doc_id"], shingle_words)
    order = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("by"), "key")
    least = marked.groupBy("fingerprint").agg(F.min(order).alias("least")).join(roots, "fingerprint", "left")
    first = least.groupBy(F.coalesce("root", "fingerprint")).agg(F.min("least")["key"].alias("key")).select("key")
    # Both steps deal the documents by key, so these move once.
    return keyed.select("key", "row").join(first.hint("merge"), "key", "left_semi").dropDuplicates(
        ["key"]).select("row.*")
