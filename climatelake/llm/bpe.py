"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

Texts are split into words and packed into blocks of some megabytes. A block keeps the places of
its words and lists each distinct word once. It sends the list, cut by the words' key ranges, to
the tasks that encode each distinct word of all blocks once; the ids come back to the block, which
puts them in the words' places. So a frequent word costs one entry a block. A block numbers its
words by how often they occur, and those that occur equally often by their bytes: small numbers
and words that begin alike take little room on their way between the tasks.

``encode`` adds the token ids of every text as little-endian unsigned 32-bit integers;
``decode`` turns such ids into text. Null texts count as empty and have no ids; an empty table
gives no rows. Rows keep their other columns, but not their order.
"""

from __future__ import annotations

import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from climatelake.llm.frames import batch, map_arrow, schema_with, spread, stored, with_column
from climatelake.llm.text_arrays import chunks, text_bytes
from climatelake.llm.word_table import Slots, load_tokenizer, word_table

BLOCK_BYTES = 16 << 20
RANGE_BYTES = 64 << 20
WORDS_AT_ONCE = 20_000
# How Parquet writes what travels: words and ids by what they share with the one before, slots by
# their steps, and places byte by byte, as their upper bytes are mostly zero.
ENCODINGS = {"word": "DELTA_BYTE_ARRAY", "ids": "DELTA_BYTE_ARRAY", "slot": "DELTA_BINARY_PACKED",
             "places": "BYTE_STREAM_SPLIT"}


def _packed(**columns: pa.Array | np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, compression="zstd", compression_level=9, use_dictionary=False,
                   column_encoding={name: ENCODINGS[name] for name in columns}, write_statistics=False,
                   store_schema=False)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)


def _packed_rows(parts: list[pa.RecordBatch]) -> bytes:
    """Rows with columns of any type."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for part in parts:
            out.write_batch(part)
    return sink.getvalue().to_pybytes()


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def _block(parts: list[pa.RecordBatch], found: list[np.ndarray], words: Slots, size: int) -> pa.RecordBatch:
    """One row with the rows of a block, the places of their words and the words in their order."""
    listed = _binary([w.encode() if isinstance(w, str) else w for w in words])
    slots = np.concatenate(found)
    counted = pa.table({"count": np.bincount(slots, minlength=len(listed)), "word": listed})
    order = pc.sort_indices(counted, [("count", "descending"), ("word", "ascending")])
    rank = np.empty(len(listed), np.int32)
    rank[order.to_numpy()] = np.arange(len(listed), dtype=np.int32)
    return batch({"block": [uuid.uuid4().hex], "size": [size], "rows": _binary([_packed_rows(parts)]),
                  "places": _binary([_packed(places=rank[slots])]),
                  "words": _binary([_packed(word=listed.take(order))])})


def _text_blocks(df: DataFrame, tokenizer: str, text: str, names: list[str]) -> DataFrame:
    """The columns ``names`` and the number of words of each row in blocks, with the places of all
    their words in the block's list."""

    def step(batches):
        split = word_table(tokenizer).split
        parts, places, words, size = [], [], Slots(), 0
        for some in batches:
            _, offsets = text_bytes(some.column(text))
            for first, last in chunks(offsets):
                rows = some.slice(first, last - first)
                found = [np.fromiter(map(words.__getitem__, own), np.int32, len(own))
                         for own in map(split, pc.fill_null(rows.column(text), "").to_pylist())]
                places.append(np.concatenate(found))
                # The numbers of words come last, whatever the other columns are called.
                parts.append(pa.RecordBatch.from_arrays(
                    [*(rows.column(n) for n in names), pa.array(list(map(len, found)), pa.int32())],
                    [*names, "n_words"]))
                size += int(offsets[last] - offsets[first])
                if size >= BLOCK_BYTES:
                    yield _block(parts, places, words, size)
                    parts, places, words, size = [], [], Slots(), 0
        if parts:
            yield _block(parts, places, words, size)

    schema = "block string, size long, rows binary, places binary, words binary"
    return stored(map_arrow(df, step, schema), "bpe")


def _word_ids(blocks: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """For each block and key range, the ids of the block's words in that range."""
    parts = 1 + size // RANGE_BYTES

    def ask(batches):
        for rows in batches:
            for block, words in zip(rows.column("block").to_pylist(), rows.column("words").to_pylist()):
                words = _unpacked(words).column("word").combine_chunks()
                own = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words)) % parts
                slots = np.argsort(own, kind="stable").astype(np.int32)
                cuts = np.searchsorted(own[slots], np.arange(parts + 1))
                for part in np.flatnonzero(np.diff(cuts)):
                    some = slots[cuts[part]:cuts[part + 1]]
                    yield batch({"part": [int(part)], "of": [block],
                                 "words": _binary([_packed(slot=some, word=words.take(pa.array(some)))])})

    def encode_range(group: pa.Table) -> pa.Table:
        table = word_table(tokenizer)
        asked = [_unpacked(x) for x in group.column("words").to_pylist()]
        words = pa.concat_tables(asked).column("word").combine_chunks().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        # Lists of ids take many times the room of their bytes, so only some words' lists are held at once.
        coded = []
        for k in range(0, len(distinct), WORDS_AT_ONCE):
            some = distinct[k:k + WORDS_AT_ONCE]
            found = table.ids_of(some if table.folds else [w.decode() for w in some])
            coded.append(_binary([np.array(x, "<u4").tobytes() for x in found]))
        ids = pa.chunked_array(coded, pa.binary()).combine_chunks()
        ends = np.cumsum([0, *map(len, asked)])
        back = [_packed(slot=x.column("slot").combine_chunks(), ids=ids.take(words.indices.slice(first, len(x))))
                for x, first in zip(asked, ends)]
        return pa.table({"of": group.column("of"), "ids": _binary(back)})

    asked = map_arrow(blocks.select("block", "words"), ask, "part long, of string, words binary")
    return spread(asked, size, "part").groupBy("part").applyInArrow(encode_range, "of string, ids binary")


def _in_places(values: pa.Array, places: pa.Array, ends: np.ndarray) -> pa.Array:
    """The values in some places one after the other, cut where each row's places end."""
    raw, at = text_bytes(values.take(places))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer(at[ends].astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw))])


def encode(df: DataFrame, tokenizer: str, text: str = "text", to: str = "token_ids",
           drop_text: bool = False) -> DataFrame:
    """Add the ids of column ``text``, without the special tokens a model would add around it.

    An earlier column of the name ``to`` gives way.
    """
    kept = [f for f in df.schema if f.name != to and not (drop_text and f.name == text)]
    schema = StructType(kept + [StructField(to, BinaryType())])
    blocks = _text_blocks(df, tokenizer, text, [f.name for f in kept])
    size = blocks.agg(F.sum("size")).first()[0] or 0

    def place(block: pa.Table, found: pa.Table) -> pa.Table:
        *columns, n_words = pa.ipc.open_stream(block.column("rows")[0].as_py()).read_all().columns
        places = _unpacked(block.column("places")[0].as_py()).column("places").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(n_words.to_numpy())]).astype(np.int64)
        ids = _binary([])
        if len(found):
            ids = pa.concat_tables(map(_unpacked, found.column("ids").to_pylist())).sort_by("slot")
            ids = ids.column("ids").combine_chunks()
        return pa.Table.from_arrays([*columns, _in_places(ids, places, ends)], schema.names)

    left = spread(blocks.select("block", "rows", "places"), size, "block").groupBy("block")
    right = spread(_word_ids(blocks, tokenizer, size), size, "of").groupBy("of")
    return left.cogroup(right).applyInArrow(place, schema)


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id.

    Such vocabularies write each byte as one character: printable Latin-1 characters stand
    for themselves, the other bytes for the characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = load_tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        known = all(c in byte_of for c in token)
        pieces[i] = bytes(byte_of[c] for c in token) if known else token.encode()
    return pieces


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text of column ``ids`` (a byte-level vocabulary).

    The table of each id's piece is as small as the vocabulary, so every task joins its rows with
    a whole copy. Special tokens appear as written; ids outside the vocabulary give no text.
    """

    def step(batches):
        pieces = _binary([*token_bytes(tokenizer), b""])
        for some in batches:
            _, offsets = text_bytes(some.column(ids))
            for first, last in chunks(offsets):
                rows = some.slice(first, last - first)
                raw, at = text_bytes(rows.column(ids))
                places = np.minimum(np.frombuffer(raw.tobytes(), "<u4"), len(pieces) - 1)
                joined = _in_places(pieces, pa.array(places), at // 4)
                texts = [x.decode("utf-8", "replace") for x in joined.to_pylist()]
                yield with_column(rows, to, pa.array(texts, pa.string()))

    return map_arrow(df, step, schema_with(df, to, StringType()))
