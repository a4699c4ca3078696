"""Corpus operators against brute force, round trips and held-out labels, on odd rows too.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climatelake.llm import (bpe, chat_format, classifier_rows, exact_dedup, lm_scoring, neighbours, packing, quality_ranking,
                             repeated_passages, simhash, toxicity)
from climatelake.llm.frames import id_remainder, stored

SCHEMA = "doc_id long, text string, kept string, root string, token_ids string"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


TEXTS = [
    (1, "Same text"), (2, "same TEXT"), (2, "same TEXT"), (3, None), (4, ""), (None, "  \n"),
    (5, "It's  a b\n\n <|endoftext|>  x  Éİ ΣΣ \U0001f600 <|ENDOFTEXT|>"),
    (6, words(1, 6000)), (7, words(2, 80)), (8, "x " + words(2, 80) + " y"), (9, words(2, 30) + " " + words(3, 60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "extra", "extra", "extra") for r in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes(docs, nothing):
    rows = bpe.decode(bpe.encode(docs, BYTE_BPE), BYTE_BPE).collect()
    library = Tokenizer.from_file(BYTE_BPE)
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(nothing, BYTE_BPE).count() == 0
    assert bpe.decode(bpe.encode(nothing, BYTE_BPE), BYTE_BPE).count() == 0


def test_words_and_their_places_travel_in_little_room(spark):
    rng = np.random.default_rng(1)
    words = ["".join(map(chr, w)) for w in rng.integers(97, 103, (20_000, 8))]
    # Made up for the test: few words are frequent and most are rare.
    drawn = (len(words) ** rng.random((200, 1000))).astype(int) - 1
    rows = [(i, " ".join(words[w] for w in own)) for i, own in enumerate(drawn)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    block = bpe._text_blocks(texts, BYTE_BPE, "text", ["doc_id"]).first()
    packed = sum(len(block[c]) for c in block.__fields__ if c not in ("block", "size"))
    assert packed < 0.24 * block["size"]


def test_words_are_encoded_and_decoded_across_blocks(docs, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 1)
    monkeypatch.setattr(bpe, "RANGE_BYTES", 1000)
    monkeypatch.setattr(bpe, "WORDS_AT_ONCE", 3)
    one = bpe.decode(bpe.encode(docs.coalesce(1), BYTE_BPE, to="kept", drop_text=True), BYTE_BPE, "kept", "root")
    assert one.columns == ["doc_id", "token_ids", "kept", "root"]
    library = Tokenizer.from_file(BYTE_BPE)
    expected = [(i, "extra", library.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS]
    found = one.collect()
    rows = [(r.doc_id, r.token_ids, np.frombuffer(r.kept, "<u4").tolist()) for r in found]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert sorted(r.root for r in found) == sorted(
        library.decode(ids, skip_special_tokens=False) for _, _, ids in expected)


def test_encoding_without_case_or_spaces_equals_the_library(docs):
    library = Tokenizer.from_file(WORD_BPE)
    for r in bpe.encode(docs, WORD_BPE).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids


def test_ids_that_are_cut_or_unknown_decode_without_failing(spark):
    library = Tokenizer.from_file(BYTE_BPE)
    half = library.encode("\U0001f600", add_special_tokens=False).ids[:1]
    ids = [np.array(x, "<u4").tobytes() for x in (half, [10**9], [])] + [None]
    rows = bpe.decode(spark.createDataFrame(list(enumerate(ids)), "n int, token_ids binary"), BYTE_BPE).collect()
    assert {r.n: r.decoded for r in rows} == {0: library.decode(half), 1: "", 2: "", 3: ""}


def test_packing_places_every_token_once(docs, nothing):
    pieces = packing.pack_documents(docs, WORD_BPE, capacity=512).collect()
    library = Tokenizer.from_file(WORD_BPE)
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in TEXTS)
    assert sum(p.length for p in pieces) == total
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 512 and len(sequences) == -(-total // 512)
    assert packing.pack_documents(nothing, WORD_BPE).count() == 0


def test_fullest_combination_against_all_subsets():
    counts = np.zeros(30, np.int64)
    counts[[4, 7, 9]] = [1, 2, 1]
    for room in range(30):
        sums = {4 * a + 7 * b + 9 * c for a in range(2) for b in range(3) for c in range(2)}
        used = packing.fullest_combination(room, counts)
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in used.items())


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_equal_documents(docs, nothing, keep):
    rows = exact_dedup.equal_documents(docs, keep=keep).collect()
    groups = {}
    for i, text in TEXTS:
        groups.setdefault((text or "").lower() if (text or "").isascii() else text, []).append(i)
    assert len(rows) == len(TEXTS) and sum(r.kept for r in rows) == len(groups)
    same = [r for r in rows if r.text_sha256 == hashlib.sha256(b"same text").hexdigest()]
    assert [(r.group_size, r.keep_id) for r in same] == [(3, 2 if keep == "largest" else 1)] * 3
    assert exact_dedup.equal_documents(nothing).count() == 0


def test_simhash_groups_against_all_pairs(spark, docs, nothing):
    base = words(5, 400).split()
    near = [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 400, 8)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = simhash.near_duplicates(table).collect()
    prints = {r.fingerprint: int(r.fingerprint, 16) for r in rows}
    for r in rows:
        reached, border = {r.fingerprint}, [r.fingerprint]
        while border:
            a = border.pop()
            for b in prints.keys() - reached:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    reached.add(b)
                    border.append(b)
        assert r.component_id == min(x.doc_id for x in rows if x.fingerprint in reached and x.doc_id is not None)
    first = simhash.first_of_groups(table).collect()
    assert sorted(r.doc_id for r in first) == sorted({r.component_id for r in rows})
    assert simhash.near_duplicates(nothing).count() == 0


def test_shared_passages_and_their_removal(docs, nothing):
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    # Document 9 shares 30 words only.
    assert {i: [tuple(s) for s in r.repeats] for i, r in found.items()} == {7: [(0, 80)], 8: [(1, 81)]}
    assert not found[7].cuts and [tuple(s) for s in found[8].cuts] == [(1, 81)]
    left = {(r.doc_id, r.text) for r in repeated_passages.without_repeats(docs).collect()}
    assert left == {(i, "x y" if i == 8 else t) for i, t in TEXTS}
    assert repeated_passages.without_repeats(nothing).count() == 0


def left_words(texts: list[list[str]]) -> list[list[str]]:
    """By brute force, the words of each text outside the windows of 50 words that an earlier text holds."""
    holders = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            holders.setdefault(tuple(text[at:at + 50]), []).append((i, at))
    cut = [[False] * len(t) for t in texts]
    for found in holders.values():
        for i, at in found:
            if i != found[0][0]:
                cut[i][at:at + 50] = [True] * 50
    return [[w for w, gone in zip(t, c) if not gone] for t, c in zip(texts, cut)]


def test_cut_words_stay_in_another_document(spark):
    texts = []
    for case in range(30):
        passage, beside = words(1000 + case, 80).split(), words(2000 + case, 15).split()
        changed = [*passage[:60], "changed", *passage[61:]]
        for body in (passage, passage, passage + beside, passage + beside, changed, changed + beside):
            texts.append(words(3000 + len(texts), 10).split() + body + words(9000 + len(texts), 10).split())
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in repeated_passages.without_repeats(table).collect()}
    assert {w for t in left.values() for w in t} == {w for t in texts for w in t}
    assert left == dict(enumerate(left_words(texts)))
    again = spark.createDataFrame([(i, " ".join(t)) for i, t in left.items()], "doc_id long, text string")
    assert repeated_passages.repeated_passages(again).count() == 0


def test_passages_that_end_in_a_frequent_line_are_found(spark):
    line = words(1, 35).split()
    texts = [words(100 + i, 20).split() + line + words(500 + i, 20).split() for i in range(100)]
    for pair in range(20):
        lead = words(5000 + pair, 20).split()
        texts += [lead + line + words(6000 + 2 * pair + k, 20).split() for k in range(2)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.repeats] for r in repeated_passages.repeated_passages(table).collect()}
    assert found == {i: [(0, 55)] for i in range(100, 140)}


@pytest.mark.parametrize("segments, crowd", [(2, 200), (2, 3), (3, 200), (4, 2), (5, 200)])
def test_fingerprint_links_against_all_pairs(spark, segments, crowd):
    draw = random.Random(segments)
    prints = [draw.getrandbits(64) for _ in range(60)]
    for base in prints[:20]:
        # Copies with few changed bits, some of them in different segments, and a crowd with one half alike.
        prints += [base ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(8)]
    prints += [prints[0] ^ draw.getrandbits(5) for _ in range(20)] + [0, 1 << 60 | 1 << 61, 2**64 - 1]
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})

    def joined(links):
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            root[find(a)] = find(b)
        groups = {}
        for p in prints:
            groups.setdefault(find(p), set()).add(p)
        return {frozenset(g) for g in groups.values()}

    near = {(a, b) for a in prints for b in prints if a != b and ((a ^ b) & 2**64 - 1).bit_count() <= 2}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {tuple(r) for r in simhash.fingerprint_links(table, segments, crowd).collect()}
    assert found <= near and joined(found) == joined(near)


def plain_fingerprint(text: str) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_against_plain_python():
    for text in [*(t or "" for _, t in TEXTS), "A b", "one", "É É é É"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_language_model_against_plain_python(spark):
    """Scores from counts and weights that a plain loop finds; counts beyond 32 bits keep their size."""
    large = np.array([3, 2**40 + 1])
    assert lm_scoring._wide(lm_scoring._narrow(large)).tolist() == large.tolist()
    texts = [words(i % 7, 5 + i) + " the the end" for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learn = [i % 5 != 0 for i in range(40)]
    rows = {r.doc_id: r for r in lm_scoring.score_documents(table, F.col("doc_id") % 5 != 0).collect()}
    tokens = [[*t.split(), None] for t in texts]
    single, pairs = {}, {}
    for own in (t for t, known in zip(tokens, learn) if known):
        for before, token in zip([None, *own], own):
            single[token] = single.get(token, 0) + 1
            pairs[before, token] = pairs.get((before, token), 0) + 1
    n = sum(single.values())
    for i, own in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not learn[i], len(own), n)
        assert r.n_known == sum(t in single for t in own)
        assert r.base_score == pytest.approx(sum(np.log10((single.get(t, 0) + 1) / (n + len(single) + 1)) for t in own))
        # A mixture lies between the least and the largest of its three estimates.
        estimates = [(pairs.get((b, t), 0) / max(single.get(b, 0), 1), single.get(t, 0) / n, 1 / (len(single) + 1))
                     for b, t in zip([None, *own], own)]
        low, high = (sum(np.log10(f(e)) for e in estimates) for f in (lambda e: max(min(e), 1e-300), max))
        assert low <= r.score <= high


def test_language_model_counts_and_order(docs, nothing):
    rows = lm_scoring.score_documents(docs, F.lit(True)).collect()
    assert len(rows) == len(TEXTS)
    tokens = sum(len((t or "").encode().split()) + 1 for _, t in TEXTS)
    assert {r.train_tokens for r in rows} == {tokens}
    assert all(r.n_known == r.n_tokens and r.score > r.base_score for r in rows if r.n_tokens > 50)
    assert lm_scoring.score_documents(nothing, F.lit(True)).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    values = np.random.default_rng(1).standard_normal((400, 12))
    values[200:240] = values[0]  # copies of a query: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, k=5).collect()
    hits = total = 0
    for q in range(0, 400, 50):
        distance = np.sqrt(((values - values[q]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(400), distance)) if i != q][:5]
        own = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        hits, total = hits + len(set(own) & set(expected)), total + 5
        if q in (0, 200):
            assert own == expected
    assert hits / total >= 0.9
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("ids, k", [(np.arange(300), 5), (np.arange(300) // 40, 5), (np.arange(300) % 2, 3)])
def test_queries_searched_together_find_what_each_finds_alone(ids, k):
    values = np.random.default_rng(2).standard_normal((300, 6))
    values[100:140] = values[0]
    index = neighbours.CollisionIndex(ids, values)
    found = index.nearest(values[::20], ids[::20], k)
    for query, own, (near, distance) in zip(values[::20], ids[::20], found):
        (alone, _), = index.nearest(query[None], np.array([own]), k)
        assert near.tolist() == alone.tolist() and own not in near
        assert len(near) == len(set(near)) == min(k, len(set(ids)) - 1)
        apart = np.sqrt(((values - query) ** 2).sum(axis=1))
        assert sorted(zip(distance, near)) == list(zip(distance, near))
        assert all(d == apart[ids == i].min() for i, d in zip(near, distance))


def test_single_precision_vectors_are_kept_in_their_own_size(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(neighbours, "stored", lambda df, job: kept.append(stored(df, job)) or kept[-1])
    values = np.random.default_rng(4).standard_normal((60, 6)).astype(np.float32).tolist()
    rows = [*enumerate(values), (7, values[8]), (None, values[0]), (90, None), (91, [None] * 6), (92, [float("inf")] * 6),
            (93, [0.0] * 6), (94, []), (95, [1.0, 2.0])]
    found = {}
    for kind in ("float", "double"):
        table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
        found[kind] = sorted(neighbours.nearest_vectors(table, F.col("vec_id") % 7 == 0, k=4).collect())
    sizes = [df.selectExpr(f"sum(octet_length({name})) / sum(octet_length({ids}) / 8 * size)").first()[0]
             for df, (name, ids) in zip(kept, [("vectors", "vector_ids"), ("querys", "query_ids")] * 2)]
    assert sizes == [4, 4, 8, 8]
    assert found["float"] == found["double"] and {r.query_id for r in found["float"]} == set(range(0, 60, 7))


def test_nearest_vectors_never_broadcast_the_queries(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_chat_round_trip_and_rewritten_history(spark):
    turns = [("user", r"\### Assistant: </turn> ok"), ("assistant", r"<b>\l</turn>"), ("", "")]
    assert chat_format.parse_tagged(chat_format.tagged_turns(turns)) == turns
    renderer = chat_format.Renderer(lambda t: f"{len(t)}:" + "".join(x for _, x in t))
    assert [renderer.add("user", "a")[3], renderer.add("user", "b")[3]] == [True, True]
    rows = [(1, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(100)] + [(2, 0, None, None)]
    digests = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    learned = "".join(f"text {i}" for i in range(1, 100, 2))
    assert (digests[1].n_turns, digests[1].loss_chars) == (100, len(learned))
    assert digests[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and digests[2].n_turns == 1


def test_templates_see_all_turns_of_long_conversations(spark):
    def numbered(turns):
        return "".join(f"{i} {text}\n" for i, (_, text) in enumerate(turns))

    def last_forty(turns):
        return "".join(f"{text}\n" for _, text in turns[-40:])

    def system_last(turns):
        system = "".join(text for role, text in turns if role == "system")
        return "".join(f"{text}\n" for role, text in turns if role != "system") + system

    # Made-up turns.
    turns = [("system" if i == 0 else "user", f"text {i}") for i in range(60)]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string")
    for template, rewriting in ((numbered, []), (last_forty, range(40, 60)), (system_last, range(1, 60))):
        rows = chat_format.format_turns(table, template).collect()
        assert [i for i, r in enumerate(rows) if r.rewritten] == list(rewriting)
        begin = max(rewriting, default=0)
        assert "".join(r.formatted for r in rows[begin:]) == template(turns)


@pytest.mark.parametrize("fit, label, parts, threshold", [
    (toxicity.fit_toxicity, "toxic", 5, 0.5), (quality_ranking.fit_quality, "quality", 4, 0.7)])
def test_classifiers_on_held_out_labels(spark, data_root, docs, fit, label, parts, threshold):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = fit(table, labels, id_remainder("doc_id", parts) != 0)
    held = model.score(table).where(id_remainder("doc_id", parts) == 0).join(labels, "doc_id")
    right = held.agg(F.avg(((F.col("score") >= threshold).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.9
    assert all(0 <= r.score <= 1 for r in model.score(docs).collect())
    # Without labels every text gets one score.
    assert fit(table, labels.limit(0), F.lit(True)).score(docs).select("score").distinct().count() == 1


def test_labelled_texts_move_once(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, None), (4, ""), (5, "c"), (None, "d")],
                                  "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, None), (3, 0), (4, 0), (6, 1), (None, 1)],
                                   "doc_id long, quality int")
    rows = classifier_rows.different_texts(table, labels, "quality", F.lit(True))
    plan = rows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moves = [part for part in plan.split("\n\n") if re.match(r"\(\d+\) (Broadcast)?Exchange", part)]
    assert sum("text#" in part.split("Arguments")[0] for part in moves) == 1
    assert not any("BroadcastExchange" in part for part in moves)
    assert sorted((r.text, r.label) for r in rows.collect()) == [("", 0.0), ("a", 1.0), ("b", 0.0)]


def test_classifiers_learn_from_every_labelled_text(spark):
    table = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = table.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("quality"))
    rows = classifier_rows.learning_rows(table, labels, "quality", F.lit(True))
    assert rows.count() == 30_000
    ready = rows.withColumn("_features", F.array("label"))
    pairs = quality_ranking._pairs(ready, 10_000 // quality_ranking.SLOT_TEXTS, 2)
    each = pairs.groupBy("key").agg(F.count("*").alias("n"), F.min(F.abs(F.col("difference")[0])).alias("apart"))
    assert each.where("n = 2 and apart = 1").count() == 30_000
    assert quality_ranking._quantile(table, F.col("doc_id").cast("double"), 0.25) == 7499.75
