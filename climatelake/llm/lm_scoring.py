"""Language-model scores of documents by deleted interpolation.

The probability of a token after another one is a mixture of three estimates: the bigram's
relative frequency, the token's relative frequency and one share for every known token and
one for all unknown ones. The mixture's weights depend on how often the context was seen;
expectation-maximisation learns them from documents whose counts are deleted from the
estimates meanwhile.

Texts are packed into blocks of some megabytes. A block sends each of its distinct n-grams
once, with a count, to the n-gram's key range, where the counts of all blocks are added up and
sent back. So a frequent n-gram costs one entry a block, and no task holds more than its block
or its key range.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from climatelake.llm.frames import batch, fields, id_remainder, map_arrow, spread, stored
from climatelake.llm.text_arrays import hashes_of, mix, ragged_index, text_bytes

BLOCK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
END = np.uint64(0x5EED0FED0C5EED01)
STEPS = 8  # per doubling of a ratio of two estimates, in the counts that weights are learned from
NEVER = -9999


def _packed(rows: pa.Table, deleted: bool) -> pa.RecordBatch:
    """One row that holds a block of documents."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows)
    size = pc.sum(pc.binary_length(rows.column("text"))).as_py() or 0
    return batch({"block": [uuid.uuid4().hex], "deleted": [deleted], "size": [size],
                  "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _unpacked(docs: bytes) -> pa.RecordBatch:
    table = pa.ipc.open_stream(docs).read_all().combine_chunks()
    return table.to_batches()[0]


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, learn, deleted) as blocks; deleted ones are in their own blocks."""

    def step(batches):
        waiting = {True: [], False: []}
        sizes = {True: 0, False: 0}
        for rows in batches:
            text = pc.fill_null(rows.column("text"), "")
            rows = rows.set_column(rows.schema.get_field_index("text"), "text", text)
            _, offsets = text_bytes(text)
            for first in range(0, len(rows), 500):
                part = rows.slice(first, 500)
                size = int(offsets[first + len(part)] - offsets[first])
                for deleted in (True, False):
                    own = part.filter(pc.equal(part.column("deleted"), deleted))
                    if len(own):
                        waiting[deleted].append(own)
                        sizes[deleted] += size * len(own) // len(part)
                    if sizes[deleted] >= BLOCK_BYTES:
                        yield _packed(pa.Table.from_batches(waiting[deleted]), deleted)
                        waiting[deleted], sizes[deleted] = [], 0
        for deleted, parts in waiting.items():
            if parts:
                yield _packed(pa.Table.from_batches(parts), deleted)

    return map_arrow(docs, step, "block string, deleted boolean, size long, docs binary")


class _Tokens:
    """The tokens of a block, each with the one before it; every text ends with an end token."""

    def __init__(self, texts: pa.Array):
        found = [(h, n) for _, _, h, n in hashes_of(texts)]
        hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64)
        words = np.concatenate([n for _, n in found]) if found else np.zeros(0, np.int64)
        self.lengths = words + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = np.full(int(self.lengths.sum()), END)
        self.tokens[ragged_index(self.starts, words)] = hashes
        # What precedes a text's first token is the end of another text.
        self.contexts = np.roll(self.tokens, 1)
        self.contexts[self.starts] = END

    def grams(self, n: int) -> np.ndarray:
        if n == 1:
            return self.tokens
        return mix(self.contexts * np.uint64(0x9FB21C651E98DF25) + self.tokens)


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each key range begins among sorted keys, and the end."""
    own = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(own, np.arange(parts + 1, dtype=np.uint64))


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, which a first byte tells."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _wide(counts: bytes) -> np.ndarray:
    """What ``_narrow`` wrote, as 64-bit numbers."""
    return np.frombuffer(counts, f"<u{counts[0]}", offset=1).astype(np.int64)


def gram_counts(blocks: DataFrame, parts: int, size: int = 0) -> DataFrame:
    """For each block and key range, how often its n-grams occur in all learning documents.

    ``counts`` are in the order of the block's sorted distinct n-grams (see ``_narrow``), and
    ``rest`` the same without deleted documents (for blocks of those). One row of each range
    has the sums for the whole range: tokens and distinct n-grams, with and without.
    """

    def ask(batches):
        for rows in batches:
            for block, deleted, docs in zip(rows.column("block"), rows.column("deleted"), rows.column("docs")):
                docs = _unpacked(docs.as_py())
                tokens = _Tokens(docs.column("text"))
                learn = np.repeat(docs.column("learn").to_numpy(zero_copy_only=False), tokens.lengths)
                for n in (1, 2):
                    keys, at = np.unique(tokens.grams(n), return_inverse=True)
                    counts = np.bincount(at[learn], minlength=len(keys))
                    cuts = _ranges(keys, parts)
                    used = np.flatnonzero(np.diff(cuts))
                    yield batch({
                        "n": np.full(len(used), n, np.int32), "part": used.astype(np.int32),
                        "block": [block.as_py()] * len(used), "deleted": [deleted.as_py()] * len(used),
                        "keys": pa.array([keys[cuts[p]:cuts[p + 1]].tobytes() for p in used], pa.binary()),
                        "counts": pa.array([_narrow(counts[cuts[p]:cuts[p + 1]]) for p in used], pa.binary())})

    asked = map_arrow(blocks, ask, "n int, part int, block string, deleted boolean, keys binary, counts binary")

    def add_up(group: pa.Table) -> pa.Table:
        rows = group.select(["keys", "counts", "deleted"]).to_pydict()
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_wide(c) for c in rows["counts"]])
        gone = np.repeat(rows["deleted"], [len(k) for k in keys])
        # Sums of doubles are exact up to 2**53 occurrences of one n-gram.
        total = np.bincount(at, counts, len(distinct)).astype(np.int64)
        rest = total - np.bincount(at[gone], counts[gone], len(distinct)).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        own = [at[e - len(k):e] for e, k in zip(ends, keys)]
        first = np.arange(len(keys)) == 0
        return pa.table({
            "n": group.column("n"), "part": group.column("part"), "block": group.column("block"),
            "deleted": group.column("deleted"),
            "counts": pa.array([_narrow(total[i]) for i in own], pa.binary()),
            "rest": pa.array([_narrow(rest[i]) if d else None for i, d in zip(own, rows["deleted"])], pa.binary()),
            "tokens": first * int(total.sum()), "distinct": first * int((total > 0).sum()),
            "rest_tokens": first * int(rest.sum()), "rest_distinct": first * int((rest > 0).sum())})

    return spread(asked, size, "n", "part").groupBy("n", "part").applyInArrow(
        add_up, "n int, part int, block string, deleted boolean, counts binary, rest binary, "
                "tokens long, distinct long, rest_tokens long, rest_distinct long")


def _estimates(docs: bytes, found: pa.Table, column: str, n_tokens: int,
               n_distinct: int) -> tuple[pa.RecordBatch, _Tokens, np.ndarray, list]:
    """A block's tokens with their counts, contexts' frequency classes and three estimates."""
    docs = _unpacked(docs)
    tokens = _Tokens(docs.column("text"))
    found = found.sort_by([("n", "ascending"), ("part", "ascending")])
    count = {}
    for n in (1, 2):
        rows = found.filter(pc.equal(found.column("n"), n)).column(column).to_pylist()
        keys, at = np.unique(tokens.grams(n), return_inverse=True)
        own = np.concatenate([np.zeros(0), *map(_wide, rows)])
        count[n] = own[at]
        if n == 1:
            # A context is a token of the same block, but for the end token's count all texts have it.
            context = own[np.searchsorted(keys, tokens.contexts)]
    seen = np.divide(count[2], context, out=np.zeros(len(context)), where=context > 0)
    classes = np.log2(context + 1).astype(np.int64)
    return docs, tokens, count[1], [classes, seen, count[1] / max(n_tokens, 1), 1 / (n_distinct + 1)]


def learn_weights(cells: list, classes: int = 64, rounds: int = 100) -> np.ndarray:
    """Mixture weights per class of context frequency, by expectation-maximisation.

    ``cells`` are rows (class, bigram and token estimate as steps above the uniform one,
    count). One count is added for each estimate, so none gets weight zero; a class without
    counts takes the weights of the next lower one.
    """
    weights = np.full((classes, 3), 1 / 3)
    table = np.array([tuple(c) for c in cells], np.float64).reshape(-1, 4)
    for k in range(classes):
        own = table[table[:, 0] == k]
        if not len(own):
            weights[k] = weights[k - 1] if k else weights[k]
            continue
        odds = np.column_stack([np.where(own[:, i] == NEVER, 0, 2 ** (own[:, i] / STEPS)) for i in (1, 2)]
                               + [np.ones(len(own))])
        for _ in range(rounds):
            share = odds * weights[k]
            share *= (own[:, 3] / share.sum(axis=1))[:, None]
            weights[k] = (share.sum(axis=0) + 1) / (own[:, 3].sum() + 3)
    return weights


def score_documents(docs: DataFrame, learn: Column, deleted_one_in: int = 10) -> DataFrame:
    """The log10 probability of every text, and that under add-one token frequencies.

    Counts come from the documents where ``learn`` is true; one in ``deleted_one_in`` of them
    is deleted while the weights are learned. Null texts count as empty: one end token. An
    empty table gives no rows. Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score.
    """
    learn = F.coalesce(learn, F.lit(False))
    deleted = learn & (F.pmod(F.xxhash64("doc_id"), F.lit(deleted_one_in)) == 0)
    blocks = stored(text_blocks(docs.select("doc_id", "text", learn.alias("learn"), deleted.alias("deleted"))), "lm")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    found = stored(gram_counts(blocks, 1 + size // RANGE_BYTES, size), "lm")
    n_tokens, n_distinct, rest_tokens, rest_distinct = found.where("n = 1").agg(*[
        F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "rest_tokens", "rest_distinct")]).first()

    def classed(block: pa.Table, counts: pa.Table) -> pa.Table:
        *_, (classes, seen, alone, least) = _estimates(
            block.column("docs")[0].as_py(), counts, "rest", rest_tokens, rest_distinct)
        with np.errstate(divide="ignore"):
            steps = [np.where(p > 0, np.round(STEPS * np.log2(p / least)), NEVER).astype(np.int64)
                     for p in (seen, alone)]
        cells, n = np.unique(np.column_stack([classes, *steps]), axis=0, return_counts=True)
        return pa.table({"class": cells[:, 0], "pair": cells[:, 1], "alone": cells[:, 2], "n": n})

    def by_block(only: str) -> tuple:
        counts = found.where(only).select("block", "n", "part", "counts", "rest")
        return tuple(spread(df, size, "block").groupBy("block") for df in (blocks.where(only), counts))

    left, right = by_block("deleted")
    cells = left.cogroup(right).applyInArrow(classed, "class long, pair long, alone long, n long")
    # At most one row per class and pair of steps, however large the corpus is.
    weights = learn_weights(cells.groupBy("class", "pair", "alone").agg(F.sum("n")).collect())

    def scored(block: pa.Table, counts: pa.Table) -> pa.Table:
        docs, tokens, count, (classes, seen, alone, least) = _estimates(
            block.column("docs")[0].as_py(), counts, "counts", n_tokens, n_distinct)
        own = weights[classes]
        logs = np.log10(own[:, 0] * seen + own[:, 1] * alone + own[:, 2] * least)
        base = np.log10((count + 1) / (n_tokens + n_distinct + 1))
        add = lambda x: np.add.reduceat(x, tokens.starts)
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": pc.invert(docs.column("learn")),
            "n_tokens": tokens.lengths, "n_known": add((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(tokens.lengths), n_tokens), "base_score": add(base), "score": add(logs)})

    left, right = by_block("true")
    return left.cogroup(right).applyInArrow(scored, StructType(fields(docs, "doc_id") + [
        StructField("held_out", BooleanType()), StructField("n_tokens", LongType()),
        StructField("n_known", LongType()), StructField("train_tokens", LongType()),
        StructField("base_score", DoubleType()), StructField("score", DoubleType())]))


def split_scores(docs: DataFrame, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Scores learned from all documents but those whose id falls into one part of a fixed split."""
    return score_documents(docs, id_remainder("doc_id", parts) != held_out)
