"""Row comparison that tolerates float rounding, NaN and time-zone representation."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("survey_messages", "svi_tracts", "tract_districts", "open_data_docs", "doc_vectors",
          "rag_requests", "response_counts", "climate_questions", "climate_metrics", "svi_definitions")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "nan" if isinstance(x, float) and math.isnan(x) else str(x))
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(got: list[tuple], expected: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    g = [tuple(_norm(x) for x in r) for r in got]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if len(g) != len(e):
        return False, f"row counts differ: {len(g)} vs {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for a, b in zip(g, e):
        if not _close(a, b):
            return False, f"first difference:\n  got      {a}\n  expected {b}"
    return True, ""
