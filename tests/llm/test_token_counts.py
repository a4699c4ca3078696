"""Token counts of all beginnings of texts against the tokenizer library. Texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climatelake.llm.token_counts import PrefixCounter, longest_within, prefix_counts, tokens_until

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", "re", "ing", " the", "Won", " ", "  ", "\n", "\t", "'", "'re", "'s", "'ll", "<|endoftext|>", "<|end",
         "é", "ß", "中", "\U0001f600", "1", "23", "!", "...", "=", "\x1c", "\x85", "Ġ", "　"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text: str) -> list[int]:
    return [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]


def test_every_beginning_of_odd_texts(library):
    draw, counter = random.Random(3), PrefixCounter(PATH)
    for _ in range(300):
        texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(4)]
        counts, lengths = counter.count(texts)
        assert lengths.tolist() == [len(t) for t in texts]
        assert counts.tolist() == [n for t in texts for n in expected(library, t)]


def test_questions_about_a_table(spark, library):
    long = " ".join(f"word{i} isn't{i % 7}" for i in range(3000)) + "x" * 3000 + " " * 500
    rows = [(1, "A short text, isn't it?", "extra"), (1, "A short text, isn't it?", "extra"), (2, None, None),
            (3, "", "extra"), (None, long, "extra")]
    # A column that is named as the result gives way.
    table = spark.createDataFrame(rows, "doc_id long, text string, prefix_tokens string")
    counts = F.col("prefix_tokens")
    found = prefix_counts(table, PATH).select(
        "text", tokens_until(counts).alias("all"), tokens_until(counts, 7).alias("seven"),
        longest_within(counts, 4).alias("fits"), longest_within(counts, 0).alias("none")).collect()
    assert len(found) == len(rows)
    for row in found:
        text = (row.text or "")[:40]
        own = expected(library, text)
        assert row.all == len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert row.seven == (own[:7] or [0])[-1] and row.none == 0
        assert row.fits == max([n + 1 for n, tokens in enumerate(own) if tokens <= 4], default=0)
    assert prefix_counts(table.limit(0), PATH).count() == 0
