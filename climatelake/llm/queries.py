"""The corpus operators over the tables of a folder, as functions of (spark, data_dir).

Tokenizer files come from ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.llm import (
    bpe,
    exact_dedup,
    importance_resampling,
    lm_scoring,
    neighbours,
    packing,
    quality_ranking,
    repeated_passages,
    simhash,
    token_counts,
    toxicity,
    whitening,
)
from climatelake.llm.frames import id_remainder, stored
from climatelake.sources.tables import read_table

TOXIC = 0.5


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the other documents."""
    return lm_scoring.split_scores(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learned from labelled ones outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = quality_ranking.fit_quality(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_ranking.GOOD).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each document and the text they decode to, as digests."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, path, drop_text=True), path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return exact_dedup.equal_documents(read_table(spark, data_dir, "documents"), carry=["doc_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share a passage of 50 words or more with others, and where it is."""
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents")).drop("key")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it has more tokens than a limit."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    counted = token_counts.prefix_counts(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), drop_text=True)
    tokens = token_counts.tokens_until(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest components of each embedding, uncorrelated and of variance one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, components=8, scale=1024, shift=100_000)
    rows = stored(model.apply(vectors), "whitening")
    error = whitening.identity_error(rows, len(model.explained))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, among all with their weights."""
    return importance_resampling.resample(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
