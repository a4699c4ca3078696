"""Whole batches of texts as NumPy arrays: word bounds, word hashes and counts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Letters A-Z count as a-z. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# One random 64-bit value per byte and an odd multiplier make a polynomial hash of a word
# that all workers compute alike.
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any range of them is evenly filled."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of the texts in them."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each (one text may hold more)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_bounds(raw: np.ndarray, offsets: np.ndarray,
                between: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words in each text.

    ``between`` says for each byte value whether it separates words.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~between[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, np.flatnonzero(ends) + 1, counts


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each range ``starts[i]`` to ``ends[i]``."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table("up", _BASE, len(values)), out=total[1:])
    down = _power_table("down", _BASE_INVERSE, len(values) + 1)
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACES,
                folded: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words in each text.

    Bytes with the same value in ``folded`` count as one.
    """
    starts, ends, counts = word_bounds(raw, offsets, between)
    return span_hashes(_BYTE_VALUES[folded[raw]], starts, ends), counts


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's values, given how many values each text has."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def hashes_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``word_hashes`` over a batch, a few megabytes at a time: first, last, hashes, counts."""
    raw, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        at = offsets[first:last + 1]
        yield first, last, *word_hashes(raw[at[0]:at[-1]], at - at[0])


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i]`` of all ranges in a row."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
