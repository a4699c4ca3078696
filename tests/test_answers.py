"""Request-level answer assembly: hand-built tables with odd rows, and whole input tables
against a plain rendering of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from climatelake.operators import answers

METRICS_DDL = ("district_number int, avg_parent_response_rate double, "
               "avg_teacher_response_rate double, avg_student_response_rate double, "
               "school_count bigint")
REQUESTS_DDL = ("request_id bigint, question string, district_id int, other_district_id int, "
                "year int, mode string")


def _metrics(spark):
    return spark.createDataFrame([
        (2, 0.5, 0.75, 0.8123, 3),
        (7, None, 0.9, float("nan"), 1),
        (29, 0.1, 0.2, 0.3, 12),
    ], METRICS_DDL)


def _requests(spark):
    return spark.createDataFrame([
        (1, "How is district 2?", 2, None, 2024, "district_risk_overview"),
        (2, "Compare", 2, 29, None, " Compare_Districts"),   # padded: not a comparison
        (3, "Compare", 2, 29, 2024, "COMPARE_DISTRICTS"),
        (4, "Unknown district", 99, None, 2024, None),
        (5, None, None, None, None, ""),
        (6, "Compare with zero", 7, 0, 2024, "compare_districts"),
        (7, "Compare unknown", 0, 99, 2024, "compare_districts"),
        (8, "Metric?", 7, None, 2024, "explain_metric"),
    ], REQUESTS_DDL)


def test_district_metric_rows(spark):
    rows = answers.district_metric_rows(_requests(spark), _metrics(spark)).collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r.request_id, []).append((r.ordinal, r.metric_name, r.value))
    assert sorted(by_req[1]) == [(1, "Average Parent Response Rate", 0.5),
                                 (2, "Average Teacher Response Rate", 0.75),
                                 (3, "Average Student Response Rate", 0.8123),
                                 (4, "Number of Schools in Snapshot", 3.0)]
    assert sorted(by_req[4]) == [(4, "Number of Schools in Snapshot", 0.0)]
    assert 5 not in by_req
    ords = sorted(o for o, _, _ in by_req[8])
    assert ords == [2, 3, 4]  # NULL parent mean omitted, NaN kept
    assert all(r.year is None and r.district_rank is None and r.source == "school_snapshot"
               for r in rows)


def test_compare_sides(spark):
    rows = answers.compare_districts(_requests(spark), _metrics(spark)).collect()
    sides = {(r.request_id, r.side, r.district_id) for r in rows}
    assert (3, "comparison", 29) in sides and (3, "primary", 2) in sides
    assert not any(r.side == "comparison" and r.request_id in (1, 2, 6, 7) for r in rows)
    assert {(r.request_id, r.side) for r in rows if r.request_id == 7} == {(7, "primary")}


def test_metrics_text_blocks(spark):
    requests, metrics = _requests(spark), _metrics(spark)
    sides = answers.compare_districts(requests, metrics)
    text = {r.request_id: r.metrics for r in
            answers.request_metrics_text(requests, sides).collect()}
    assert text[1] == ("- Average Parent Response Rate: 0.5 (source=school_snapshot)\n"
                       "- Average Teacher Response Rate: 0.75 (source=school_snapshot)\n"
                       "- Average Student Response Rate: 0.8123 (source=school_snapshot)\n"
                       "- Number of Schools in Snapshot: 3 (source=school_snapshot)")
    assert text[3].startswith("Primary district metrics (district_id=2):\n- Average Parent")
    assert "\n\nComparison district metrics (district_id=29):\n- Average Parent Response Rate: 0.1" \
        in text[3]
    assert text[4] == "- Number of Schools in Snapshot: 0 (source=school_snapshot)"
    assert text[5] == "[no numeric climate metrics found]"
    assert "Average Student Response Rate: nan" in text[8]


def test_context_lines_and_citations(spark):
    requests = _requests(spark)
    hits = spark.createDataFrame([
        (1, 2, "svi_tract::1", "SVI_Tract", "1", "tract text"),
        (1, 1, "climate_metric::m", "climate_metric", "m", "metric text"),
        (3, 1, "x::", "other", "", "odd text"),
        (3, 2, None, None, None, "orphan text"),
    ], "request_id bigint, rank int, id string, source_type string, source_id string, text string")
    ctx = {r.request_id: r.context for r in answers.request_context(requests, hits).collect()}
    assert ctx[1] == "- [CLIMATE_METRIC m] metric text\n- [SVI_TRACT 1] tract text"
    assert ctx[3] == "- [CONTEXT] odd text\n- [CONTEXT] orphan text"
    assert ctx[4] == "[no semantic context found]"
    cites = {(r.request_id, r.rank): (r.citation_id, r.source_type, r.source_id)
             for r in answers.request_citations(hits).collect()}
    assert cites[(3, 1)] == ("x::", "other", None)
    assert cites[(3, 2)] == ("unknown", "unknown", None)


def test_prompt_template_choice(spark):
    requests = _requests(spark)
    ctx = requests.select("request_id", F.lit("ctx").alias("context"))
    met = requests.select("request_id", F.when(F.col("request_id") == 8, F.lit(""))
                          .otherwise(F.lit("m")).alias("metrics"))
    rows = {r.request_id: r for r in answers.request_prompts(requests, ctx, met).collect()}
    assert rows[1].template == "district_risk_overview"
    assert rows[2].template == "district_risk_overview"  # not trimmed, so unknown
    assert rows[3].template == "compare_districts"
    assert rows[5].template == "district_risk_overview"
    assert rows[8].template == "explain_metric" and rows[8].metrics == "[no metrics available]"
    p = rows[1].prompt
    assert p.index("How is district 2?") < p.index("ctx") < p.index("\nm\n")


def test_split_answer(spark):
    texts = ["Answer line\n- one\n•  two\n\n  - - three\nfour\nfive\nsix\nseven",
             "   \n\t", None, "only", "a\n-\tb\n- •"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    a, b = answers.split_answer(F.col("t"))
    rows = df.select(a.alias("a"), b.alias("b")).collect()
    assert rows[0].a == "Answer line" and rows[0].b == ["one", "two", "three", "four", "five"]
    assert rows[1].a == ("I wasn't able to generate an answer from the available school climate and SVI "
                         "context.") and rows[1].b == []
    assert rows[2].a == answers.FALLBACK_ANSWER
    assert rows[3].a == "only" and rows[3].b == []
    assert rows[4].b == ["\tb", ""]


def test_generation_errors_stay_per_request(spark):
    prompts = spark.createDataFrame([(1, "explain_metric", "p1"), (2, "explain_metric", "boom")],
                                    "request_id bigint, template string, prompt string")

    def factory():
        def generate(template, prompt):
            if prompt == "boom":
                raise RuntimeError("service unavailable")
            return None if prompt == "p1" else prompt
        return generate

    rows = {r.request_id: r for r in answers.generate_answers(prompts, factory).collect()}
    assert rows[1].generated_text == "" and rows[1].error is None
    assert rows[2].generated_text is None and "service unavailable" in rows[2].error


def _number_text(ordinal, value):
    """A metric value as the text rule states it, from Python's shortest repr."""
    import math
    from decimal import Decimal

    if ordinal == 4:
        return str(int(value))
    if math.isnan(value):
        return "nan"
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else text + ".0"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metrics_text_matches_a_plain_rendering(spark, data_root, folder):
    from climatelake.plans import retrieval_jobs

    path = f"{data_root}/{folder}"
    requests = {r.request_id: r for r in spark.read.parquet(f"{path}/rag_requests.parquet")
                .select("request_id", "district_id", "other_district_id").collect()}
    sides = {}
    for r in retrieval_jobs.compare_districts(spark, path).collect():
        sides.setdefault((r.request_id, r.side), []).append((r.ordinal, r.metric_name, r.value))
    got = {r.request_id: r.metrics for r in
           retrieval_jobs.request_metrics_text(spark, path).collect()}
    assert got.keys() == requests.keys()

    def lines(key):
        return "\n".join(f"- {name}: {_number_text(o, v)} (source=school_snapshot)"
                         for o, name, v in sorted(sides.get(key, [])))

    for rid, req in requests.items():
        primary, comparison = lines((rid, "primary")), lines((rid, "comparison"))
        if (rid, "comparison") in sides:
            expected = (f"Primary district metrics (district_id={req.district_id}):\n"
                        f"{primary or '[no metrics for primary district]'}\n\n"
                        f"Comparison district metrics (district_id={req.other_district_id}):\n"
                        f"{comparison}")
        else:
            expected = primary or "[no numeric climate metrics found]"
        assert got[rid] == expected, rid


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prompts_of_whole_tables_follow_the_template_rule(spark, data_root, folder):
    from climatelake.plans import retrieval_jobs

    path = f"{data_root}/{folder}"
    modes = {r.request_id: (r.mode, r.question) for r in
             spark.read.parquet(f"{path}/rag_requests.parquet").collect()}
    context = {r.request_id: r.context for r in
               retrieval_jobs.request_context(spark, path).collect()}
    metrics = {r.request_id: r.metrics for r in
               retrieval_jobs.request_metrics_text(spark, path).collect()}
    rows = {r.request_id: r for r in retrieval_jobs.request_prompts(spark, path).collect()}
    assert rows.keys() == modes.keys()
    known = {"explain_metric", "explain_question", "compare_districts"}
    for rid, (mode, question) in modes.items():
        lowered = (mode or "").lower() or "district_risk_overview"
        r = rows[rid]
        assert r.template == (lowered if lowered in known else "district_risk_overview")
        assert r.question == question and r.context == context[rid]
        assert r.metrics == (metrics[rid] or "[no metrics available]")
        at = r.prompt.index(r.context)
        assert r.prompt.index(r.metrics, at + len(r.context)) > at
        if question is not None:
            assert r.prompt.index(question) < at
