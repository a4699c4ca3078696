"""How many tokens every beginning of a text has, counted once and kept beside the text.

The tokens of a word's beginning are its last token and the tokens of what stands before that.
A token can be the last one exactly when the tokenizer keeps it apart from the token before it,
so the count at each place follows from an earlier one, without encoding any beginning. The
counts of all beginnings of a text then answer how many tokens a part of it has, or how much of
it fits into a number of tokens: see ``tokens_until`` and ``longest_within``.

The tokenizer is a byte-level one that splits texts into contractions, words, numbers, signs and
white space, each with one space before it at most. A beginning that ends within a string that
stands for a special token counts as ordinary text; the whole string is one token.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from climatelake.llm.bpe import token_bytes
from climatelake.llm.frames import kept_for_stage, map_arrow, schema_with, with_column
from climatelake.llm.text_arrays import chunks, ragged_index, text_bytes
from climatelake.llm.word_table import WHITE_SPACE, Slots, load_tokenizer

# Nothing joins what stands before white space with what follows, so texts are cut there.
_UNITS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_LEADING = re.compile(f"[{WHITE_SPACE}]*")
# Contractions that are one word only when complete.
_WHOLE = ("'re", "'ve", "'ll")
# Most units are a space with letters, digits or signs after it, which a plain pattern splits as the tokenizer does.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af"
_PLAIN = re.compile(f"[ \\n][!-&(-~{_LETTERS}]+")
_PLAIN_WORDS = re.compile(f" ?[{_LETTERS}]+| ?[0-9]+| ?[^ \\n0-9{_LETTERS}]+|\\n")
MOST_UNITS = 400_000
PAIR_SLOTS = 1 << 21


def _byte_ends(text: str) -> np.ndarray:
    """Where each character of a text ends in its UTF-8 bytes."""
    raw = np.frombuffer(text.encode(), np.uint8)
    return np.flatnonzero(np.append(raw[1:] & 0xC0 != 0x80, len(raw) > 0)) + 1


class TokenTree:
    """The vocabulary as a tree of bytes, to find all tokens within many words at once."""

    def __init__(self, vocabulary: dict[bytes, int]):
        nodes, self.tokens = {b"": 0}, [-1]
        for token, number in vocabulary.items():
            for end in range(1, len(token) + 1):
                if token[:end] not in nodes:
                    nodes[token[:end]] = len(nodes)
                    self.tokens.append(-1)
            self.tokens[nodes[token]] = number
        steps = np.array([(nodes[t[:-1]] << 8 | t[-1], n) for t, n in nodes.items() if t], np.int64)
        steps = steps[np.argsort(steps[:, 0])]
        self.steps, self.targets = steps[:, 0].copy(), steps[:, 1].copy()
        self.tokens = np.array(self.tokens)

    def matches(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and number of every token in the words; ``ends`` has each byte's word's end."""
        start = np.arange(len(raw))
        at, node, found = start, np.zeros(len(raw), np.int64), []
        while len(start):
            step = node << 8 | raw[at]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            going = np.flatnonzero(self.steps[place] == step)
            start, at, node = start[going], at[going] + 1, self.targets[place[going]]
            token = self.tokens[node]
            hits = np.flatnonzero(token >= 0)
            found.append((start[hits], at[hits], token[hits]))
            going = np.flatnonzero(at < ends[start])
            start, at, node = start[going], at[going], node[going]
        return tuple(map(np.concatenate, zip(*found)))


class PrefixCounter:
    """Counts tokens of all beginnings; remembers words, as most of them come back."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.written = {number: token for token, number in vocabulary.items()}
        as_bytes = token_bytes(path)
        self.tree = TokenTree({as_bytes[number]: number for number in self.written})
        marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = re.compile("|".join(map(re.escape, marks))) if marks else None
        # Pairs of tokens already tried; a pair whose slot another one has taken is tried again.
        self.pairs, self.apart = np.full(PAIR_SLOTS, -1, np.int64), np.zeros(PAIR_SLOTS, bool)
        self._clear()

    def _clear(self) -> None:
        self.slots = Slots()
        self.counts = np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def _stay_apart(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token can follow the one before it (-1: begin a word) in an encoding."""
        pair = (before + 1) << 20 | token
        slot = (pair * 0x9E3779B1 >> 15) % PAIR_SLOTS
        unknown = np.flatnonzero(self.pairs[slot] != pair)
        answers = self.apart[slot]
        if len(unknown):
            codes, which = np.unique(pair[unknown], return_inverse=True)
            fresh = np.empty(len(codes), bool)
            for i, code in enumerate(codes.tolist()):
                own = [(code >> 20) - 1, code & 0xFFFFF][code < 1 << 20:]
                fresh[i] = [t.id for t in self.tokenizer.model.tokenize("".join(map(self.written.get, own)))] == own
            answers[unknown] = fresh[which]
            self.pairs[slot[unknown]], self.apart[slot[unknown]] = pair[unknown], answers[unknown]
        return answers

    def _words(self, raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The counts after each byte of all words in a row, given how many bytes each has."""
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        start, end, token = self.tree.matches(raw, first + np.repeat(lengths, lengths))
        # By the number of bytes from the word's begin, as each count needs those of shorter beginnings.
        size = end - first[start]
        order = np.argsort(size.astype(np.uint16) if lengths.max() < 1 << 16 else size, kind="stable")
        cuts = np.searchsorted(size[order], np.arange(1, lengths.max() + 2))
        last, counts = np.full(len(raw), -1), np.zeros(len(raw), np.int32)
        for a, b in zip(cuts[:-1], cuts[1:]):
            some = order[a:b]
            begin, own = start[some], token[some]
            inside = begin > first[begin]
            right = np.flatnonzero(self._stay_apart(np.where(inside, last[begin - 1], -1), own))
            begin, inside = begin[right], inside[right]
            place = end[some[right]] - 1
            last[place], counts[place] = own[right], np.where(inside, counts[begin - 1], 0) + 1
        return counts

    def _split(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _units(self, units: list[str], split: Callable[[str], list[str]]) -> np.ndarray:
        """The counts after each character of all units in a row; words must end between units."""
        text = "".join(units)
        words, numbers = split(text), {}
        which = np.array([numbers.setdefault(w, len(numbers)) for w in words])
        different = "".join(numbers)
        word_ends = _byte_ends(different)[np.cumsum([*map(len, numbers)]) - 1]
        sizes = np.diff(word_ends, prepend=0)
        counts = self._words(np.frombuffer(different.encode(), np.uint8), sizes)
        by_byte = counts[ragged_index((word_ends - sizes)[which], sizes[which])]
        # Add the tokens of the unit's earlier words.
        ends = _byte_ends(text)
        total = np.concatenate([[0], np.cumsum(counts[word_ends - 1][which])])
        word_starts = np.concatenate([[0], np.cumsum(sizes[which])])
        unit_starts = np.concatenate([[0], ends[np.cumsum([*map(len, units)]) - 1]])
        begins = np.searchsorted(word_starts, unit_starts)
        by_byte += np.repeat(total[:-1] - np.repeat(total[begins[:-1]], np.diff(begins)), sizes[which]).astype(np.int32)
        # Only the last byte of a character ends a beginning of the text.
        return by_byte[ends - 1]

    def _odd_unit(self, unit: str) -> np.ndarray:
        """The same for one unit whose beginnings may fall into other words than the whole."""
        counts, white = self._units([unit], self._split), _LEADING.match(unit).end()
        if white > 1:
            # White space at the end of a text is one word, though its last character may belong to the next.
            counts[:white] = self._units([unit[:white]], self._split)
        place = 0
        for word in self._split(unit):
            if word in _WHOLE:
                counts[place + 1] = counts[place] + 1
            place += len(word)
        return counts

    def _count_new(self) -> None:
        new, self.slots.new = self.slots.new, []
        kinds = [1 if _PLAIN.fullmatch(u) else 4 if "'" in u or not 0 <= _LEADING.match(u).end() < min(2, len(u))
                 else 2 if _LEADING.match(u).end() else 3 for u in new]
        own = {k: [u for u, kind in zip(new, kinds) if kind == k] for k in (1, 2, 3, 4)}
        found = [self._units(own[1], _PLAIN_WORDS.findall)] if own[1] else []
        found += [self._units(own[2], self._split)] if own[2] else []
        if own[3]:
            # Without white space before them, units need some to keep them apart: one token each.
            apart = self._units(["\n" + u for u in own[3]], self._split)
            found.append(np.delete(apart, np.cumsum([0, *(len(u) + 1 for u in own[3][:-1])])) - 1)
        found += map(self._odd_unit, own[4])
        sizes = np.array([len(u) for k in own for u in own[k]])
        starts = len(self.counts) + np.cumsum(sizes) - sizes
        order = np.argsort(np.argsort(kinds, kind="stable"))
        self.counts = np.concatenate([self.counts, *found])
        self.starts = np.concatenate([self.starts, starts[order]])
        self.lengths = np.concatenate([self.lengths, sizes[order]])

    def ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The counts after every character of all texts in a row, and each text's length.

        Strings that stand for special tokens count as ordinary text.
        """
        if len(self.slots) > MOST_UNITS:
            self._clear()
        rows = [np.fromiter(map(self.slots.__getitem__, _UNITS.findall(t)), np.int64) for t in texts]
        if self.slots.new:
            self._count_new()
        slots = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        starts, lengths = self.starts[slots], self.lengths[slots]
        total = np.concatenate([[0], np.cumsum(self.counts[starts + lengths - 1])])
        first = np.cumsum([0, *map(len, rows)])
        before = total[:-1] - np.repeat(total[first[:-1]], np.diff(first))
        counts = self.counts[ragged_index(starts, lengths)] + np.repeat(before, lengths)
        return counts.astype(np.int32), np.fromiter(map(len, texts), np.int64, len(texts))

    def marked(self, text: str) -> np.ndarray:
        """The counts after every character of a text that holds special tokens."""
        found, begin, before = [], 0, 0
        for mark in self.marks.finditer(text):
            counts, _ = self.ordinary([text[begin:mark.end() - 1]])
            found.append(before + counts)
            before += 1 + (int(counts[mark.start() - begin - 1]) if mark.start() > begin else 0)
            found.append(np.array([before], np.int32))
            begin = mark.end()
        return np.concatenate([*found, before + self.ordinary([text[begin:]])[0]])

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The counts after every character of all texts in a row, and each text's length."""
        marked = [i for i, t in enumerate(texts) if self.marks and "<" in t and self.marks.search(t)]
        if not marked:
            return self.ordinary(texts)
        found, begin = [], 0
        for i in marked:
            found += [self.ordinary(texts[begin:i])[0], self.marked(texts[i])]
            begin = i + 1
        found.append(self.ordinary(texts[begin:])[0])
        return np.concatenate(found).astype(np.int32), np.fromiter(map(len, texts), np.int64, len(texts))


def prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "prefix_tokens",
                  drop_text: bool = False) -> DataFrame:
    """Add the number of tokens after every character of column ``text``, as an array.

    The numbers are those that the tokenizer library gives for each beginning, without tokens
    that a model would add around it. Null texts count as empty and have an empty array. All rows
    and other columns stay; one named ``to`` gives way. An empty table gives no rows.
    """
    schema = schema_with(docs, to, ArrayType(IntegerType()))
    if drop_text:
        schema = StructType([f for f in schema if f.name != text])

    def step(batches):
        counter = kept_for_stage(tokenizer, lambda: PrefixCounter(tokenizer))
        for part in batches:
            _, offsets = text_bytes(part.column(text))
            for first, last in chunks(offsets):
                rows = part.slice(first, last - first)
                counts, lengths = counter.count(pc.fill_null(rows.column(text), "").to_pylist())
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(ends), pa.array(counts))
                yield with_column(rows, to, values).select(schema.names)

    return map_arrow(docs, step, schema)


def tokens_until(counts: Column, length: Column | int | None = None) -> Column:
    """The number of tokens of a text's first ``length`` characters, or of the whole text."""
    place = F.size(counts) if length is None else F.least(F.lit(length), F.size(counts))
    return F.when(place <= 0, F.lit(0)).otherwise(F.element_at(counts, F.greatest(place, F.lit(1)))).cast("long")


def longest_within(counts: Column, budget: Column | int) -> Column:
    """The length of the longest beginning of a text that has at most ``budget`` tokens."""
    fits = F.array_position(F.reverse(F.transform(counts, lambda n: n <= budget)), True)
    return F.when(fits > 0, F.size(counts) - fits + 1).otherwise(F.lit(0)).cast("long")
