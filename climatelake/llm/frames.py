"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from climatelake.session import run_folder, ship_package

TASK_BYTES = 32 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a result once to the run's shared folder and read it back.

    Later steps start from the files, so a lost executor never makes them compute other
    rows than the ones already used.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to one task for each ``TASK_BYTES`` of texts, where that is more than usual."""
    tasks = size // TASK_BYTES
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df


def id_remainder(id_column: str, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``: a fixed split of the documents."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % parts


_kept: dict[str, object] = {}


def kept_for_stage(key: str, make: Callable[[], object]) -> object:
    """Something costly that this worker's tasks of one stage share; a later stage frees it."""
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def _begin_task() -> None:
    stage = TaskContext.get().stageId()
    if _kept.get("stage") != stage:
        _kept.clear()
        _kept["stage"] = stage


def map_arrow(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package importable on the workers."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _begin_task()
        yield from step(batches)

    return df.mapInArrow(run, schema)


def fields(df: DataFrame, *names: str) -> list[StructField]:
    """The schema fields of some columns, all nullable."""
    return [StructField(n, df.schema[n].dataType) for n in names]


def set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``doc_id`` and ``text`` with all other columns in one, ``others``, and what undoes that.

    So no column of the caller can clash with those that a step adds.
    """
    names = [c for c in docs.columns if c not in ("doc_id", "text")]
    others = F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.lit(None)

    def restored(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c)
                           for c in docs.columns])

    return docs.select("doc_id", "text", others.alias("others")), restored


def schema_with(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema with one column added at the end; an earlier one of that name gives way."""
    return StructType([f for f in df.schema if f.name != name] + [StructField(name, kind)])


def with_column(rows: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The rows of ``schema_with``."""
    kept = [c for c in rows.schema.names if c != name]
    return pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), values], [*kept, name])


def batch(columns: dict[str, object]) -> pa.RecordBatch:
    """A record batch of NumPy arrays, lists and Arrow arrays."""
    arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))
