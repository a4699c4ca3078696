"""Reference dimensions loaded with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Quotes within quoted values are doubled, and a quoted value may hold line breaks.
QUOTING = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}
# Stands for a missing value while a file is read; no text holds it.
_MISSING = "\ufdd0"


def csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with every value as the text it is; an empty field is NULL, ``""`` an empty text.

    Reads back unchanged what ``write_csv`` wrote. One task reads a file, as a line break may lie
    within a value.
    """
    return spark.read.options(**QUOTING, nullValue=_MISSING, emptyValue="").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV from which ``csv_text`` reads every value back, NULL apart from empty text."""
    df.write.options(**QUOTING, nullValue="", emptyValue='""', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").csv(path)


def seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A header CSV seed read with its declared schema (quoted commas allowed)."""
    return spark.read.schema(schema).options(**QUOTING).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             text_columns: tuple[str, ...] = ("FIPS",)) -> DataFrame:
    """A header CSV: with a declared schema when given (preferred: one pass), else
    inferred types with code columns kept as text so leading zeros survive."""
    reader = spark.read.options(**QUOTING)
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", True).csv(path).schema
    fields = [StructField(f.name, StringType(), True) if f.name in text_columns else f
              for f in inferred.fields]
    return spark.read.options(**QUOTING).schema(StructType(fields)).csv(path)
