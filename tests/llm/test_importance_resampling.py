"""Importance resampling against plain Python. Texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from climatelake.llm.importance_resampling import resample, span_checksums

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans():
    draw = random.Random(7)
    raw = np.frombuffer(draw.randbytes(9000), np.uint8)
    starts = np.array([draw.randrange(4000) for _ in range(300)])
    ends = starts + np.array([draw.choice([1, 2, 7, 63, 64, 65, 128, 129, 4999]) for _ in starts])
    assert span_checksums(raw, starts, ends).tolist() == [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(starts, ends)]


def features(text: str | None, longest_run: int) -> list[bytes]:
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return [b" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest_run", [1, 2])
def test_drawn_documents(spark, longest_run):
    draw = random.Random(8)
    words = ["School", "étude", "x1", "rate", "the", "B" * 200, "garden", "Straße"]
    texts = [" ,".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "...", texts[0], texts[0]]
    docs = [(i, t, "extra") for i, t in enumerate(texts)] + [(0, texts[0], "extra"), (None, texts[1], None)]
    target = ["The garden, the SCHOOL garden", None, "rate"]
    found = resample(spark.createDataFrame(docs, "doc_id long, text string, rank string").repartition(7),
                     spark.createDataFrame([(t,) for t in target], "text string"),
                     percent=30, least_words=10, longest_run=longest_run, buckets=50).collect()

    def counts(all_texts):
        return np.bincount([zlib.crc32(f) % 50 for t in all_texts for f in features(t, longest_run)], minlength=50).tolist()

    s, t = counts(d[1] for d in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 50) / ((a + 1) * (sum(t) + 50)))) for a, b in zip(s, t)]
    expected, eligible = [], []
    for i, text, _ in docs:
        own = features(text, longest_run)
        weight = sum(gains[zlib.crc32(f) % 50] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        row = [i, len(own), weight, score, None]
        expected.append(row)
        if len(features(text, 1)) >= 10:
            eligible.append(row)
    eligible.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * 30 // 100], 1):
        row[4] = rank
    key = lambda r: [(x is None, x or 0) for x in r]
    assert sorted(map(list, found), key=key) == sorted(expected, key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    row = resample(docs, docs.limit(0), percent=100, least_words=3).collect()
    assert [(r.doc_id, r.n_features, r["rank"]) for r in row] == [(1, 3, 1)]
