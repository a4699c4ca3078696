"""Jobs that build the retrieval index and answer the request table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climatelake.operators import answers, corpus, metrics, vectors
from climatelake.plans.inputs import Inputs, new_store

ENCODER_DIMENSIONS = 256


def _corpus(inputs: Inputs) -> DataFrame:
    return corpus.corpus_documents(inputs.table("climate_questions"),
                                   inputs.table("climate_metrics"),
                                   inputs.table("svi_definitions"), inputs.tracts())


def corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active dimension rows and all tracts rendered as retrieval documents."""
    return _corpus(Inputs(spark, data_dir)).select(*corpus.CORPUS_COLUMNS)


def hash_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-element hash vector of each corpus text."""
    return vectors.hash_embeddings(_corpus(Inputs(spark, data_dir)))


def model_embeddings(spark: SparkSession, data_dir: str,
                     encoder_factory: Callable[[], Callable] | None = None,
                     dimensions: int = ENCODER_DIMENSIONS) -> DataFrame:
    """Each corpus text embedded by the caller's encoder, or by its hashed words without one."""
    docs = _corpus(Inputs(spark, data_dir))
    if encoder_factory is None:
        return vectors.lexical_embeddings(docs, dimensions)
    return vectors.model_embeddings(docs, encoder_factory, dimensions)


def index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild documents, hash-embed them and upsert them by id into the index; the new
    index is written to a new folder and returned."""
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, "index_refresh")
    docs = _corpus(inputs)
    # Written once: the repeated-id check and the upsert both read this copy.
    rows = store.write(vectors.index_rows(docs, inputs.clock),
                       "work", "index_rows")
    updated = vectors.index_upsert(inputs.table("doc_vectors"), rows)
    return store.write(updated, "index", "doc_vectors")


def index_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entries the retrieval index lacks, holds with an old text, or holds for nothing."""
    inputs = Inputs(spark, data_dir)
    return vectors.index_drift(inputs.table("doc_vectors"), _corpus(inputs))


def _hits(inputs: Inputs, k: int = vectors.DEFAULT_K) -> DataFrame:
    return vectors.nearest_documents(inputs.table("doc_vectors"), inputs.table("rag_requests"), k)


def nearest_documents(spark: SparkSession, data_dir: str, k: int = vectors.DEFAULT_K
                      ) -> DataFrame:
    """The k index documents nearest to each request's embedded question."""
    return _hits(Inputs(spark, data_dir), k)


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's retrieved documents as tagged context lines."""
    inputs = Inputs(spark, data_dir)
    return answers.request_context(inputs.table("rag_requests"), _hits(inputs))


def request_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's retrieved documents as citations in rank order."""
    return answers.request_citations(_hits(Inputs(spark, data_dir)))


def _district_metrics(inputs: Inputs) -> DataFrame:
    return metrics.district_metrics(inputs.snapshot())


def district_metric_rows(spark: SparkSession, data_dir: str,
                         source: str = answers.DEFAULT_SOURCE) -> DataFrame:
    """Each request's district metrics as named, ordered rows."""
    inputs = Inputs(spark, data_dir)
    return answers.district_metric_rows(inputs.table("rag_requests"),
                                        _district_metrics(inputs), source)


def compare_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows of the primary and, for comparisons, the other district."""
    inputs = Inputs(spark, data_dir)
    return answers.compare_districts(inputs.table("rag_requests"), _district_metrics(inputs))


def request_metrics_text(spark: SparkSession, data_dir: str,
                         source: str = answers.DEFAULT_SOURCE) -> DataFrame:
    """Each request's district metrics as text lines."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("rag_requests")
    sides = answers.compare_districts(requests, _district_metrics(inputs))
    return answers.request_metrics_text(requests, sides, source)


def _prompts(inputs: Inputs, source: str = answers.DEFAULT_SOURCE) -> DataFrame:
    requests = inputs.table("rag_requests")
    context = answers.request_context(requests, _hits(inputs))
    sides = answers.compare_districts(requests, _district_metrics(inputs))
    return answers.request_prompts(requests, context,
                                   answers.request_metrics_text(requests, sides, source))


def request_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled prompt template per request."""
    return _prompts(Inputs(spark, data_dir))


def _generated(prompts: DataFrame, generator_factory: Callable | None) -> DataFrame:
    if generator_factory is None:
        return answers.summary_answers(prompts)
    return answers.generate_answers(prompts, generator_factory)


def generate_answers(spark: SparkSession, data_dir: str,
                     generator_factory: Callable | None = None) -> DataFrame:
    """Generated text (or the error) per request; written before it is returned so the
    generator is called once per request. Without a generator, the text sums up what was found."""
    generated = _generated(_prompts(Inputs(spark, data_dir)), generator_factory)
    return new_store(spark, "generate_answers").write(generated, "gold", "generated_answers")


def split_answer(spark: SparkSession, data_dir: str,
                 generator_factory: Callable | None = None) -> DataFrame:
    """Generated text split into a one-line answer and up to five bullets."""
    generated = generate_answers(spark, data_dir, generator_factory)
    answer, bullets = answers.split_answer(generated["generated_text"])
    return generated.select("request_id", "generated_text", answer.alias("answer"),
                            bullets.alias("bullets"))


def answer_requests(spark: SparkSession, data_dir: str,
                    generator_factory: Callable | None = None) -> DataFrame:
    """One answer row per request: answer, bullets, district metrics and citations.

    Hits, district metric rows and generated text are each written once and read back,
    so the snapshot and the search run once and the generator is called once per
    request even though several steps use their results.
    """
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, "answer_requests")
    requests = inputs.table("rag_requests")
    hits = store.write(_hits(inputs), "gold", "request_hits")
    sides = store.write(answers.compare_districts(requests, _district_metrics(inputs)),
                        "gold", "request_metric_rows")
    prompts = answers.request_prompts(
        requests, answers.request_context(requests, hits),
        answers.request_metrics_text(requests, sides))
    generated = store.write(_generated(prompts, generator_factory), "gold", "generated_answers")
    return answers.assemble_answers(requests, generated, sides,
                                    answers.request_citations(hits))


def approx_nearest_documents(spark: SparkSession, data_dir: str, k: int = vectors.DEFAULT_K,
                             candidates: int = 4 * vectors.DEFAULT_K) -> DataFrame:
    """Approximate k nearest documents per request: a float32 candidate pass per group
    of documents, then exact re-scoring of the candidates."""
    inputs = Inputs(spark, data_dir)
    return vectors.nearest_documents(inputs.table("doc_vectors"), inputs.table("rag_requests"),
                                     k, candidates=candidates)
