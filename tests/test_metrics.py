"""Metrics, windows and approximate aggregates against brute-force Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from climatelake.operators import history, metrics
from climatelake.plans import survey_jobs, vulnerability
from climatelake.plans.inputs import Inputs

SNAPSHOT_DDL = ("dbn string, school_name string, borough string, district_number int, "
                "student_response_rate double, teacher_response_rate double, "
                "parent_response_rate double")


def _snapshot(spark):
    nan = float("nan")
    rows = [("01M001", "A", "Manhattan", 1, 0.0, 0.5, 0.5),
            ("01M002", "B", "Manhattan", 1, 0.1, 0.5, None),
            ("01M003", "C", "Manhattan", 1, 0.3, 0.5, 0.2),
            ("01M004", "D", "Manhattan", 1, 0.7, 0.9, 0.1),
            ("01M005", "E", "Manhattan", 1, 1.0, 0.9, 0.1),
            ("01M006", "F", "Manhattan", 1, 0.3, None, 0.1),
            ("02M001", "G", "Manhattan", 2, -0.1, 0.1, 0.1),
            ("02M002", "H", "Manhattan", 2, 1.1, 0.1, 0.1),
            ("02M003", "I", "Manhattan", 2, nan, 0.1, 0.1),
            ("02M004", "J", None, 2, None, 0.1, 0.1),
            ("ZZ9", "K", None, None, 0.99999, 0.2, 0.2)]
    return spark.createDataFrame(rows, SNAPSHOT_DDL)


def test_rate_histogram_edges(spark):
    rows = {r.bin: r for r in metrics.rate_histogram(_snapshot(spark)).collect()}
    assert sorted(rows) == list(range(1, 11))
    counts = {b: r.school_count for b, r in rows.items()}
    # 0.0 -> 1, 0.1 -> 2, 0.3 x2 -> 4, 0.7 -> 8, 0.99999 and 1.0 -> 10
    assert counts == {1: 1, 2: 1, 3: 0, 4: 2, 5: 0, 6: 0, 7: 0, 8: 1, 9: 0, 10: 2}
    assert rows[4].lower == 3 / 10 and rows[4].upper == 4 / 10


def test_percentile_and_leaderboard(spark):
    snap = _snapshot(spark)
    pct = {r.dbn: r.percentile for r in metrics.percentile_in_district(snap).collect()}
    assert pct["01M001"] == 0.0 and pct["01M005"] == 1.0
    assert pct["01M003"] == pct["01M006"] == 2 / 5
    assert "02M003" not in pct and "02M004" not in pct and "ZZ9" not in pct
    board = metrics.school_leaderboard(snap, k=2).collect()
    top1 = [(r.position, r.dbn) for r in board if r.district_number == 1 and r.direction == "top"]
    assert sorted(top1) == [(1, "01M005"), (2, "01M004")]
    bottom2 = [(r.position, r.dbn) for r in board
               if r.district_number == 2 and r.direction == "bottom"]
    assert sorted(bottom2) == [(1, "02M001"), (2, "02M002")]


def test_district_rank_ties(spark):
    m = spark.createDataFrame([(1, 0.5, 0.5, 0.5, 3), (2, 0.5, None, float("nan"), 3),
                               (3, 0.9, 0.1, 0.2, 1)],
                              "district_number int, avg_parent_response_rate double, "
                              "avg_teacher_response_rate double, avg_student_response_rate double, "
                              "school_count bigint")
    ranks = {(r.metric_name, r.district_number): r.district_rank
             for r in metrics.district_rank(m).collect()}
    assert ranks[("Average Parent Response Rate", 3)] == 1
    assert ranks[("Average Parent Response Rate", 1)] == ranks[("Average Parent Response Rate", 2)] == 2
    assert ("Average Teacher Response Rate", 2) not in ranks
    assert ("Average Student Response Rate", 2) not in ranks
    assert ranks[("Number of Schools in Snapshot", 1)] == 1


def test_overall_kpis_slicers(spark):
    snap = _snapshot(spark)
    one = metrics.overall_kpis(snap, borough="Bronx").collect()
    assert len(one) == 1 and one[0].school_count == 0 and one[0].avg_student_response_rate is None
    d2 = metrics.overall_kpis(snap, district=2).first()
    assert d2.school_count == 4 and math.isnan(d2.avg_student_response_rate)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_tolerance(spark, data_root, folder):
    snap = Inputs(spark, f"{data_root}/{folder}").snapshot()
    got = {r.district_number: r for r in metrics.district_rate_quantiles(snap).collect()}
    pdf = snap.toPandas()
    pdf = pdf[pdf.district_number.notna() & pdf.student_response_rate.notna()]
    for district, g in pdf.groupby("district_number"):
        values = sorted(g.student_response_rate)
        n = len(values)
        row = got[int(district)]
        assert row.rate_count == n
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            exact = max(1, math.ceil(q * n))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_school_counts_within_tolerance(spark, data_root, folder):
    silver = Inputs(spark, f"{data_root}/{folder}").silver()
    got = {(r.district_number, r.month): r for r in metrics.approx_school_counts(silver).collect()}
    pdf = silver.select("dbn", "district_number", "event_ts").toPandas().dropna(
        subset=["dbn", "district_number"])
    pdf["month"] = pd.to_datetime(pdf.event_ts).dt.to_period("M").dt.start_time.dt.date
    exact = pdf.groupby(["district_number", "month"]).agg(n=("dbn", "nunique"), rows=("dbn", "size"))
    assert len(exact) == len(got)
    within5 = 0
    for (d, m), e in exact.iterrows():
        r = got[(int(d), m)]
        assert r.record_count == e.rows
        assert abs(r.schools - e.n) <= math.ceil(0.10 * e.n)
        within5 += abs(r.schools - e.n) <= math.ceil(0.05 * e.n)
    assert within5 >= 0.95 * len(exact)


def null_first(value):
    """Sort key placing NULL before every value."""
    return (value is not None, value)


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_history_matches_sequential_scan(spark, data_root, partitions):
    silver = Inputs(spark, f"{data_root}/odd").silver()
    got = history.attribute_history(silver, lambda df, name: df.checkpoint(),
                                    partitions=partitions).collect()
    rows = [r for r in silver.select("dbn", "updated_at", "event_ts", "kafka_partition",
                                     "kafka_offset", "school_name", "district_number",
                                     "borough").collect()
            if r.dbn is not None and r.updated_at is not None]
    by_school = defaultdict(list)
    for r in rows:
        by_school[r.dbn].append(r)
    expected = []
    for dbn, rs in by_school.items():
        rs.sort(key=lambda r: (r.updated_at, null_first(r.event_ts), null_first(r.kafka_partition),
                               null_first(r.kafka_offset)))
        versions, prev = [], object()
        for r in rs:
            attrs = (r.school_name, r.district_number, r.borough)
            if attrs != prev:
                versions.append((attrs, r.updated_at))
            prev = attrs
        for i, (attrs, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append((dbn, i + 1, *attrs, start, end, i + 1 == len(versions)))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_bucket_response_rates_cover_every_school(spark, data_root):
    out = vulnerability.bucket_response_rates(spark, f"{data_root}/odd").collect()
    snap = survey_jobs.school_snapshot(spark, f"{data_root}/odd")
    assert sum(r.school_count for r in out) >= snap.count()
    assert any(r.svi_overall_bucket is None for r in out)


def test_distributed_numbering_matches_a_sort(spark, scratch_dir):
    from pyspark.sql import functions as F

    from climatelake.operators.sequence import number_rows
    from climatelake.sinks.layers import LayerStore

    store = LayerStore(spark, scratch_dir)
    rows = [(i % 7, None if i % 5 == 0 else f"b{i % 11}") for i in range(300)]
    df = spark.createDataFrame(rows, "year int, borough string").distinct()
    order = [F.desc("year"), F.asc_nulls_last("borough")]
    got = number_rows(df, order, lambda d: store.write(d, "work", "ranged"), partitions=5)
    expected = sorted({(y, b) for y, b in rows}, key=lambda t: (-t[0], t[1] is None, t[1] or ""))
    assert [(r.year, r.borough) for r in got.orderBy("position").collect()] == expected
    assert [r.position for r in got.orderBy("position").collect()] == list(range(1, len(expected) + 1))


def test_history_of_a_hot_school_with_copies(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        # One school holds most records; many share one update time, as republished
        # records do, and every fifth record also lands three more times as copies.
        dbn = "01M000001" if i % 10 else f"02K{i:06d}"
        updated = base + dt.timedelta(hours=i // 200)
        name = f"School {i // 45}" if i % 13 else None
        row = (dbn, updated, base + dt.timedelta(seconds=i), 0, i, name, 1, "manhattan")
        rows += [row] * (4 if i % 5 == 0 else 1)
    silver = spark.createDataFrame(
        rows, "dbn string, updated_at timestamp, event_ts timestamp, kafka_partition int, "
              "kafka_offset long, school_name string, district_number int, borough string")
    got = history.attribute_history(silver, lambda df, name: df.checkpoint(), partitions=16).collect()
    expected = []
    for dbn in sorted({r[0] for r in rows}):
        own = sorted({r for r in rows if r[0] == dbn}, key=lambda r: (r[1], r[2], r[3], r[4]))
        versions, prev = [], object()
        for r in own:
            if r[5:] != prev:
                versions.append((r[5:], r[1]))
            prev = r[5:]
        for i, (attrs, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append((dbn, i + 1, *attrs, start, end, i + 1 == len(versions)))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_rate_outliers_match_brute_force(spark):
    import statistics

    rows = []
    for i in range(40):
        rows.append((f"01M{i:06d}", f"S{i}", 1, 0.5 + 0.01 * (i % 5)))
    rows.append(("01M999999", "Far", 1, 0.05))
    rows += [("02K000001", "Alone", 2, 0.9)]
    rows += [(f"03Q{i:06d}", "Same", 3, 0.7) for i in range(6)]
    # Rows a snapshot can hold that must be left out: NULL or NaN rates, no district.
    rows += [("04X000001", "Null rate", 4, None), ("04X000002", "NaN rate", 4, float("nan")),
             ("99", "No district", None, 0.0)]
    snap = spark.createDataFrame(
        [(d, n, "manhattan", k, r, r, r) for d, n, k, r in rows],
        "dbn string, school_name string, borough string, district_number int, "
        "student_response_rate double, teacher_response_rate double, parent_response_rate double")
    got = {r.dbn: r for r in metrics.rate_outliers(snap).collect()}
    expected = {}
    valid = [r for r in rows if r[2] is not None and r[3] is not None and not math.isnan(r[3])]
    for district in {r[2] for r in valid}:
        rates = [r[3] for r in valid if r[2] == district]
        mean, sd = statistics.fmean(rates), statistics.pstdev(rates)
        for d, _, _, rate in (r for r in valid if r[2] == district):
            if sd > 0 and abs(rate - mean) / sd > 2.0:
                expected[d] = (rate - mean) / sd
    assert set(got) == set(expected) == {"01M999999"}
    for d, z in expected.items():
        assert math.isclose(got[d].z_score, z, rel_tol=1e-9)
        assert got[d].district_schools == 41


def test_percentile_in_a_district_holding_most_schools(spark):
    rows = [(f"01M{i:06d}", 1, [0.5, 0.25, 0.75, 1.0, 0.5][i % 5]) for i in range(500)]
    rows += [("02K000001", 2, 0.3), ("03Q000001", 3, None), ("03Q000002", 3, float("nan"))]
    snap = spark.createDataFrame(
        [(d, "s", "b", k, r, r, r) for d, k, r in rows],
        "dbn string, school_name string, borough string, district_number int, "
        "student_response_rate double, teacher_response_rate double, parent_response_rate double")
    got = {r.dbn: r.percentile for r in metrics.percentile_in_district(snap).collect()}
    valid = [(d, k, r) for d, k, r in rows if r is not None and not math.isnan(r)]
    expected = {}
    for d, k, r in valid:
        same = [x for _, kk, x in valid if kk == k]
        lower = sum(1 for x in same if x < r)
        expected[d] = 0.0 if len(same) == 1 else lower / (len(same) - 1)
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[d], expected[d], abs_tol=1e-12) for d in expected)


def test_lateness_across_many_offset_chunks(spark):
    import datetime as dt
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for offset in range(400):
        # One hot partition: record times wander, so some records arrive late; every
        # seventh record also lands twice more as copies.
        ts = base + dt.timedelta(seconds=offset * 10 - rng.choice([0, 0, 0, 90, 400, 1200]))
        rows += [("t", 0, offset, ts)] * (3 if offset % 7 == 0 else 1)
    rows += [("t", 1, 5, base), ("u", 0, 0, base)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                          "timestamp timestamp")
    got = {(r.topic, r.partition): (r.record_count, r.late_count, r.max_lateness_seconds)
           for r in history.late_records(records, delay_seconds=300, chunk_offsets=16,
                                         materialize=lambda df: df.checkpoint()).collect()}
    expected = {}
    for key in {(t, p) for t, p, _, _ in rows}:
        seen = sorted({(o, ts) for t, p, o, ts in rows if (t, p) == key})
        late, worst, latest = 0, 0, None
        for _, ts in seen:
            lateness = max(0.0, (latest - ts).total_seconds()) if latest is not None else 0.0
            late += lateness > 300
            worst = max(worst, int(lateness))
            latest = ts if latest is None else max(latest, ts)
        expected[key] = (len(seen), late, worst)
    assert got == expected
