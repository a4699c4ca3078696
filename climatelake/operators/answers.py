"""Per-request answer assembly: metric rows, context, prompts, generation, citations.

Requests are a table; every step keeps one row per request (or per request and item)
and joins by ``request_id``. Per-request lists (hits, metric lines) are bounded by
``k`` and by the four district metrics, so collecting them per request is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatelake.functions import shortest_decimal_text
from climatelake.operators.metrics import SCHOOL_COUNT_METRIC, metric_entries
from climatelake.session import ship_package

DEFAULT_SOURCE = "school_snapshot"

# Source types that keep their own tag in context lines; any other becomes CONTEXT.
TAGGED_SOURCE_TYPES = ("climate_question", "climate_metric", "svi_definition", "svi_tract")

NO_CONTEXT = "[no semantic context found]"
NO_METRICS = "[no numeric climate metrics found]"
NO_PRIMARY_METRICS = "[no metrics for primary district]"
NO_COMPARISON_METRICS = "[no metrics for comparison district]"
NO_METRICS_AVAILABLE = "[no metrics available]"
# The fixed answer where a generator returns blank text.
FALLBACK_ANSWER = "I wasn't able to generate an answer from the available school climate and SVI context."

MODES = ("district_risk_overview", "explain_metric", "explain_question", "compare_districts")
DEFAULT_MODE = "district_risk_overview"


def metric_rows_for(asked: DataFrame, metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Metric rows for each row of ``asked`` (``keys`` plus ``district_id``; NULL
    districts give nothing): the three mean rates, each omitted when NULL, and the
    school count, 0 for a district absent from ``metrics``.

    ``metrics`` has at most one row per two-digit district number (at most 100 rows), so it is
    broadcast with each district's entries in one row, and requests stay where they are.
    """
    asked = asked.where(F.col("district_id").isNotNull())
    known = metrics.select("district_number", metric_entries().alias("entries"))
    nothing = F.array(F.struct(F.lit(4).alias("ordinal"), F.lit(SCHOOL_COUNT_METRIC).alias("metric_name"),
                               F.lit(0.0).alias("value")))
    joined = asked.join(F.broadcast(known), asked["district_id"] == known["district_number"], "left")
    entries = F.filter(F.coalesce("entries", nothing), lambda e: e["value"].isNotNull())
    return joined.select(*keys, "district_id", F.explode(entries).alias("e")).select(*keys, "district_id", "e.*")


def district_metric_rows(requests: DataFrame, metrics: DataFrame,
                         source: str = DEFAULT_SOURCE) -> DataFrame:
    """Up to four named metric rows per request with a district."""
    rows = metric_rows_for(requests.select("request_id", "district_id"), metrics,
                           ["request_id"])
    return rows.select("request_id", "district_id", "ordinal", "metric_name", "value",
                       F.lit(None).cast("int").alias("district_rank"),
                       F.lit(None).cast("int").alias("year"),
                       F.lit(source).alias("source"))


def _compares(requests: DataFrame) -> Column:
    return ((F.lower(F.col("mode")) == F.lit("compare_districts"))
            & F.col("district_id").isNotNull() & (F.col("district_id") != 0)
            & F.col("other_district_id").isNotNull() & (F.col("other_district_id") != 0))


def request_sides(requests: DataFrame) -> DataFrame:
    """(request_id, side, district_id): the primary side always, the comparison side
    when the request compares two non-zero districts."""
    primary = F.struct(F.lit("primary").alias("side"), F.col("district_id").alias("district"))
    comparison = F.struct(F.lit("comparison").alias("side"),
                          F.col("other_district_id").alias("district"))
    sides = F.when(_compares(requests), F.array(primary, comparison)).otherwise(F.array(primary))
    return requests.select("request_id", F.explode(sides).alias("s")).select(
        "request_id", "s.side", F.col("s.district").alias("district_id"))


def compare_districts(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Metric rows per request and side: the primary district's always, the other
    district's too for comparison requests."""
    rows = metric_rows_for(request_sides(requests), metrics, ["request_id", "side"])
    return rows.select("request_id", "side", "district_id", "ordinal", "metric_name", "value")


def _collect_lines(df: DataFrame, keys: list[str], order: str, line: Column,
                   name: str) -> DataFrame:
    packed = F.collect_list(F.struct(F.col(order).alias("o"), line.alias("t")))
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(packed), lambda x: x["t"]), "\n").alias(name))


def context_tag(source_type: Column) -> Column:
    """Upper-cased source type when it is one of the known types (any case), else
    CONTEXT."""
    lowered = F.lower(source_type)
    return F.when(lowered.isin(list(TAGGED_SOURCE_TYPES)), F.upper(source_type)).otherwise(
        F.lit("CONTEXT"))


def context_line() -> Column:
    """'- [{TAG} {source_id}] {text}', dropping the id and its space when it is empty."""
    sid = F.col("source_id")
    ident = F.when(sid.isNull() | (sid == ""), F.lit("")).otherwise(F.concat(F.lit(" "), sid))
    return F.concat(F.lit("- ["), context_tag(F.col("source_type")), ident, F.lit("] "),
                    F.coalesce(F.col("text"), F.lit("")))


def request_context(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """One context text per request: its hits as tagged lines in rank order."""
    lines = _collect_lines(hits, ["request_id"], "rank", context_line(), "context")
    out = requests.select("request_id").join(lines, "request_id", "left")
    return out.select("request_id", F.coalesce("context", F.lit(NO_CONTEXT)).alias("context"))


def metric_value_text(ordinal: Column, value: Column) -> Column:
    """The school count as an integer; other values as the shortest round-trip decimal."""
    return F.when(ordinal == 4, value.cast("bigint").cast("string")).otherwise(
        shortest_decimal_text(value))


def request_metrics_text(requests: DataFrame, side_rows: DataFrame,
                         source: str = DEFAULT_SOURCE) -> DataFrame:
    """Metric lines per request; comparison requests get a block per district."""
    line = F.concat(F.lit("- "), F.col("metric_name"), F.lit(": "),
                    metric_value_text(F.col("ordinal"), F.col("value")),
                    F.lit(f" (source={source})"))
    per_side = _collect_lines(side_rows, ["request_id", "side"], "ordinal", line, "lines")
    wide = per_side.groupBy("request_id").agg(
        F.max(F.when(F.col("side") == "primary", F.col("lines"))).alias("primary"),
        F.max(F.when(F.col("side") == "comparison", F.col("lines"))).alias("comparison"))
    req = requests.select("request_id", "district_id", "other_district_id",
                          _compares(requests).alias("compares"))
    joined = req.join(wide, "request_id", "left")
    compared = F.concat(
        F.lit("Primary district metrics (district_id="),
        F.coalesce(F.col("district_id").cast("string"), F.lit("")), F.lit("):\n"),
        F.coalesce(F.col("primary"), F.lit(NO_PRIMARY_METRICS)),
        F.lit("\n\nComparison district metrics (district_id="),
        F.coalesce(F.col("other_district_id").cast("string"), F.lit("")), F.lit("):\n"),
        F.coalesce(F.col("comparison"), F.lit(NO_COMPARISON_METRICS)))
    single = F.coalesce(F.col("primary"), F.lit(NO_METRICS))
    return joined.select("request_id",
                         F.when(F.col("compares"), compared).otherwise(single).alias("metrics"))


def template_name(mode: Column) -> Column:
    """The prompt template for a mode: lower-cased (not trimmed); NULL, empty or
    unknown modes use the overview."""
    lowered = F.lower(mode)
    return F.when(lowered.isin(list(MODES[1:])), lowered).otherwise(F.lit(DEFAULT_MODE))


# Prompt wording per template; {question}, {context} and {metrics} are filled in order.
PROMPT_TEMPLATES = {
    "district_risk_overview": (
        "You summarize school climate and community vulnerability for a school district.\n"
        "Question: {question}\n\nRetrieved context:\n{context}\n\nDistrict metrics:\n{metrics}\n\n"
        "Give a one-sentence answer, then up to five short bullet points on risks and strengths."),
    "explain_metric": (
        "You explain how a school climate metric is defined and what it shows.\n"
        "Question: {question}\n\nRetrieved context:\n{context}\n\nDistrict metrics:\n{metrics}\n\n"
        "Give a one-sentence answer, then up to five bullets covering definition, formula and reading."),
    "explain_question": (
        "You explain what a school survey question asks and how to read its answers.\n"
        "Question: {question}\n\nRetrieved context:\n{context}\n\nDistrict metrics:\n{metrics}\n\n"
        "Give a one-sentence answer, then up to five bullets on wording, audience and scale."),
    "compare_districts": (
        "You compare two school districts on climate and vulnerability.\n"
        "Question: {question}\n\nRetrieved context:\n{context}\n\nDistrict metrics:\n{metrics}\n\n"
        "Give a one-sentence answer, then up to five bullets contrasting the districts."),
}


def _fill(template: str) -> Column:
    head, rest = template.split("{question}")
    mid, tail = rest.split("{context}")
    mid2, end = tail.split("{metrics}")
    return F.concat(F.lit(head), F.coalesce(F.col("question"), F.lit("")), F.lit(mid),
                    F.col("context"), F.lit(mid2), F.col("metrics"), F.lit(end))


def request_prompts(requests: DataFrame, context: DataFrame, metrics_text: DataFrame
                    ) -> DataFrame:
    """The chosen template per request, filled with question, context and metrics."""
    joined = (requests.select("request_id", "question", template_name(F.col("mode"))
                              .alias("template"))
              .join(context, "request_id", "left").join(metrics_text, "request_id", "left"))
    metrics = F.when(F.coalesce(F.col("metrics"), F.lit("")) == "",
                     F.lit(NO_METRICS_AVAILABLE)).otherwise(F.col("metrics"))
    filled = joined.withColumn("metrics", metrics).withColumn(
        "context", F.coalesce(F.col("context"), F.lit(NO_CONTEXT)))
    prompt = None
    for name, text in PROMPT_TEMPLATES.items():
        branch = F.col("template") == name
        prompt = (F.when(branch, _fill(text)) if prompt is None
                  else prompt.when(branch, _fill(text)))
    return filled.select("request_id", "template", "question", "context", "metrics",
                         prompt.alias("prompt"))


GENERATED_SCHEMA = "request_id long, template string, generated_text string, error string"


def generate_answers(prompts: DataFrame, generator_factory: Callable[[], Callable[[str, str], str]]
                     ) -> DataFrame:
    """Send each prompt to a caller's text generator; keep its text, or the error, per request.

    ``generator_factory()`` runs once per task and returns ``generate(template, prompt)``.
    No content becomes an empty string. Retries and repeated actions call the generator
    again, so write the result before reusing it.
    """
    ship_package(prompts.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = generator_factory()
        for batch in batches:
            texts, errors = [], []
            for template, prompt in zip(batch["template"], batch["prompt"]):
                try:
                    texts.append(generate(template, prompt) or "")
                    errors.append(None)
                except Exception as exc:  # the error is the result for this request
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_id": batch["request_id"], "template": batch["template"],
                                "generated_text": texts, "error": errors})

    return prompts.select("request_id", "template", "prompt").mapInPandas(run, GENERATED_SCHEMA)


def split_answer(text: Column, max_bullets: int = 5, fallback: str = FALLBACK_ANSWER
                 ) -> tuple[Column, Column]:
    """(answer, bullets): lines stripped and blank ones dropped; the first line is the
    answer, the next ``max_bullets`` are bullets without leading '-', '•' or spaces.
    Blank or NULL text gives the fallback answer and no bullets."""
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                                 lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")),
                     lambda x: x != "")
    answer = F.coalesce(F.try_element_at(lines, F.lit(1)), F.lit(fallback))
    bullets = F.transform(F.slice(lines, 2, max_bullets),
                          lambda x: F.regexp_replace(x, r"^[-• ]+", ""))
    return answer, bullets


def request_citations(hits: DataFrame) -> DataFrame:
    """One citation per hit in rank order: document id (else source id, else
    'unknown'), source type (else 'unknown') and source id (NULL when empty)."""
    sid = F.when(F.col("source_id") == "", F.lit(None)).otherwise(F.col("source_id"))
    return hits.select("request_id", "rank",
                       F.coalesce(F.col("id"), sid, F.lit("unknown")).alias("citation_id"),
                       F.coalesce(F.col("source_type"), F.lit("unknown")).alias("source_type"),
                       sid.alias("source_id"))


def assemble_answers(requests: DataFrame, generated: DataFrame, side_rows: DataFrame,
                     citations: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One row per request: answer, bullets, metric rows and citations (rank order)."""
    answer, bullets = split_answer(F.col("generated_text"))
    text = generated.select("request_id", answer.alias("answer"),
                            bullets.alias("high_level_bullets"), "error")
    side_order = F.when(F.col("side") == "primary", 0).otherwise(1)
    metric_item = F.struct(side_order.alias("o1"), F.col("ordinal").alias("o2"),
                           F.struct("side", "district_id", "metric_name", "value",
                                    F.lit(None).cast("int").alias("district_rank"),
                                    F.lit(None).cast("int").alias("year"),
                                    F.lit(source).alias("source")).alias("m"))
    metrics = side_rows.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(metric_item)), lambda x: x["m"]).alias("metrics"))
    cite_item = F.struct(F.col("rank").alias("o"),
                         F.struct("citation_id", "source_type", "source_id").alias("c"))
    cites = citations.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(cite_item)), lambda x: x["c"]).alias("citations"))
    out = (requests.select("request_id").join(text, "request_id", "left")
           .join(metrics, "request_id", "left").join(cites, "request_id", "left"))
    empty = {c: F.array().cast(out.schema[c].dataType) for c in ("metrics", "citations")}
    return out.select(
        "request_id", F.coalesce("answer", F.lit(FALLBACK_ANSWER)).alias("answer"),
        F.coalesce("high_level_bullets", F.array().cast("array<string>")).alias("high_level_bullets"),
        *[F.coalesce(F.col(c), none).alias(c) for c, none in empty.items()], "error")


def summary_answers(prompts: DataFrame, most_context: int = 3, most_metrics: int = 2) -> DataFrame:
    """Text for each request where no generator is given, taken from what was found for it.

    The first line says how many documents and metric lines there are; up to ``most_context``
    context lines and ``most_metrics`` metric lines follow. Same columns as ``generate_answers``.
    """
    def items(column: str) -> Column:
        return F.filter(F.split(column, "\n"), lambda line: line.startswith("- "))

    context, metrics = items("context"), items("metrics")
    first = F.concat(F.size(context).cast("string"), F.lit(" retrieved document(s) and "),
                     F.size(metrics).cast("string"), F.lit(" district metric(s) inform this answer."))
    text = F.array_join(F.concat(F.array(first), F.slice(context, 1, most_context),
                                 F.slice(metrics, 1, most_metrics)), "\n")
    return prompts.select("request_id", "template", text.alias("generated_text"),
                          F.lit(None).cast("string").alias("error"))
