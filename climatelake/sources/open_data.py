"""Open-data API responses turned into one record per school row.

A response body is either a JSON array of objects, or a ``{"meta": ..., "data": ...}``
document whose rows are positional arrays named by ``meta.view.columns[].fieldName``.
Anything else (an HTML error page, an error object, broken JSON) yields no records, nor does an
element of the array that is no object. Each document is parsed and exploded inside its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from climatelake.functions import json_object, json_records, mark_json_numbers, unmark_json_numbers
from climatelake.operators.quality import missing_fields

VIEW_DOCUMENT = StructType([
    StructField("meta", StructType([StructField("view", StructType([
        StructField("columns", ArrayType(StructType([StructField("fieldName", StringType())])))
    ]))])),
    StructField("data", ArrayType(ArrayType(StringType()))),
])


def _last_of_each(names: Column, values: Column) -> Column:
    """Names zipped with values, stopping at the shorter, as a map; a repeated name keeps the
    later value and a NULL name is left out, as maps cannot hold either."""
    n = F.least(F.size(names), F.size(values))
    names = F.slice(names, 1, n)
    pairs = F.arrays_zip(names.alias("k"), F.slice(values, 1, n).alias("v"))
    kept = F.filter(pairs, lambda x, i: x["k"].isNotNull() & ~F.exists(
        F.slice(names, i + 2, F.greatest(n - i - 1, F.lit(0))), lambda y: y.eqNullSafe(x["k"])))
    return F.map_from_entries(F.transform(kept, lambda x: F.struct(x["k"], unmark_json_numbers(x["v"]))))


def open_data_rows(docs: DataFrame, body_col: str = "body", carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, row_index, record, missing_fields) for every school row of every document, with the
    document's columns ``carry``.

    A body is parsed once, as what its first character says it is, into a list of records, each a
    map of field names to text: strings as given, other values as their JSON text, null as NULL.
    """
    first = F.regexp_extract(body_col, r"^[ \t\r\n]*(.)", 1)
    body = mark_json_numbers(F.col(body_col))
    parsed = docs.select(
        "doc_id", *carry, F.when(first == "[", json_records(body)).alias("objects"),
        F.when(first == "{", json_object(body, VIEW_DOCUMENT)).alias("view"))
    objects = F.transform("objects", lambda r: _last_of_each(F.map_keys(r), F.map_values(r)))
    names = F.transform("view.meta.view.columns", lambda c: unmark_json_numbers(c["fieldName"]))
    no_values = F.array().cast("array<string>")
    rows = F.transform("view.data", lambda row: _last_of_each(names, F.coalesce(row, no_values)))
    records = parsed.select("doc_id", *carry, F.posexplode(F.coalesce(objects, rows)).alias("row_index", "record"))
    return records.where(F.col("record").isNotNull()).select(
        "doc_id", F.col("row_index").cast("int"), "record",
        missing_fields(F.col("record")).alias("missing_fields"), *carry)
