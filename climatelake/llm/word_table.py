"""A table of distinct words and their token ids, kept by a worker while it encodes texts.

Tokenizers of the byte-pair kind never merge across the words that their split pattern
gives, so a word has the same ids wherever it stands. Each word is encoded when it is first
met; the ids of a text are then looked up by the positions of its words.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from climatelake.llm.frames import kept_for_stage
from climatelake.llm.text_arrays import ragged_index

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# One space stays with the word that follows it, other white space stands alone.
_WORDS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
MAX_WORDS = 400_000


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads; each task of Spark keeps to its own core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Slots(dict):
    """Gives each new word the next free row of the table."""

    def __init__(self):
        super().__init__()
        self.new: list[str | bytes] = []

    def __missing__(self, word: str | bytes) -> int:
        self[word] = slot = len(self)
        self.new.append(word)
        return slot


class WordTable:
    """Encodes texts word by word; holds at most about ``MAX_WORDS`` words and then starts anew."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        # Strings such as an end-of-text mark are found before words are split, so a text
        # that holds one is encoded whole.
        marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = re.compile("|".join(map(re.escape, marks)), re.IGNORECASE) if marks else None
        # Some tokenizers drop white space and capitals; then words are simply what stands between.
        self.folds = self._ids("Ab \nCd") == self._ids("ab") + self._ids("cd")
        self._clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.slots = Slots()
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def split(self, text: str) -> list[str | bytes]:
        """The words of a text; a text that holds a mark is one word."""
        if self.marks is not None and "<" in text and self.marks.search(text):
            return [text]
        return text.encode().lower().split() if self.folds else _WORDS.findall(text)

    def ids_of(self, new: list[str | bytes]) -> list[list[int]]:
        """The ids of each of some words that ``split`` gave."""
        found: list[list[int]] = [[]] * len(new)
        mixed = []
        for i, word in enumerate(new):
            # Nothing splits a folded word of letters, so it goes to the vocabulary's merges at once.
            if isinstance(word, bytes) and word.isalpha():
                found[i] = [t.id for t in self.tokenizer.model.tokenize(word.decode())]
            else:
                mixed.append(i)
        for k in range(0, len(mixed), 20_000):
            some = mixed[k:k + 20_000]
            texts = [new[i].decode() if isinstance(new[i], bytes) else new[i] for i in some]
            for i, e in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[i] = e.ids
        return found

    def _encode_new(self) -> None:
        new, self.slots.new = self.slots.new, []
        found = self.ids_of(new)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = len(self.ids) + np.cumsum(lengths)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        self.starts = np.concatenate([self.starts, ends - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        if len(self.slots) > MAX_WORDS:
            self._clear()
        rows = []
        for text in texts:
            words = self.split(text)
            rows.append(np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words)))
        if self.slots.new:
            self._encode_new()
        slots = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = ends[np.cumsum([0, *map(len, rows)])]
        return self.ids[ragged_index(self.starts[slots], lengths)], bounds


def word_table(path: str) -> WordTable:
    """The table for a tokenizer file that this worker's tasks of one stage fill together."""
    return kept_for_stage(path, lambda: WordTable(path))
