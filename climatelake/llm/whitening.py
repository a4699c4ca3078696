"""Whiten vectors: turn them so that their components are uncorrelated and have variance one.

The vectors' sums and covariance are added up by Spark, in one pass each. The covariance's
eigenvectors are first found in single precision and then corrected in double precision by
matrix products alone, each round about squaring the error. Where eigenvalues lie so close that
a round cannot tell their vectors apart, a small eigenproblem within their common space does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from climatelake.llm.frames import batch, map_arrow

ROUNDS = 12
ROWS = 4096
LARGEST = 2.0 ** 31


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues, better eigenvectors and how much these changed, from approximate ones."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ (a @ x)
    values = np.diag(s) / (1 - np.diag(r))
    error = 2 * (np.linalg.norm(s - np.diag(np.diag(s)), 2) + np.linalg.norm(a, 2) * np.linalg.norm(r, 2))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > error
    change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
    x = x + x @ change
    order = np.argsort(values)
    x, values = x[:, order], values[order]
    # Runs of neighbours that are too close to tell apart.
    cuts = np.flatnonzero(np.diff(values) > error) + 1
    for group in np.split(np.arange(len(values)), cuts):
        if len(group) > 1:
            # Without the part that all of them share, what is left tells them apart.
            part, middle = x[:, group], values[group].mean()
            inner = part.T @ (a @ part - middle * part)
            x[:, group] = part @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return values, x, float(np.abs(change).max())


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    The largest entry of each vector is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    before = np.inf
    for _ in range(ROUNDS):
        _, x, change = _corrected(a, x)
        if change < 1e-15 or change >= before / 2 and change < 1e-10:
            break
        before = change
    for _ in range(2):  # close eigenvalues make the rounds lose some of the right angles
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    signs = np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])
    return values[order] * scale, x * signs


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds neither null nor non-finite entries."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _whole(vectors: pa.Array, size: int, scale: int, shift: int) -> np.ndarray:
    """A block of vectors as whole numbers, one row each."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.floor(np.clip(values * scale, -LARGEST, LARGEST)).astype(np.int64) + shift


def _square_sums(rows: np.ndarray) -> list[int]:
    """The exact sum of squares of every row, however large."""
    high, low = rows >> 25, rows & (2 ** 25 - 1)
    a, b, c = ((x * y).sum(axis=1).tolist() for x, y in ((high, high), (high, low), (low, low)))
    return [(x << 50) + (y << 26) + z for x, y, z in zip(a, b, c)]


@dataclass
class Whitening:
    """What turns vectors into whitened ones."""

    size: int
    scale: int
    shift: int
    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component, divided by its standard deviation
    explained: list[float]  # each component's share of the whole variance

    def apply(self, df: DataFrame, vector: str = "embedding") -> DataFrame:
        """Add ``whitened``, an array of components, and ``deviation`` to all usable rows.

        ``deviation`` is the exact squared distance of ``n`` times the vector's whole numbers from
        the sums of all vectors, up to 38 digits. ``vector`` is dropped, and columns named as the
        results give way. Rows whose vector is not usable, or has another length, are left out.
        """
        names = [c for c in df.columns if c not in (vector, "whitened", "deviation")]
        schema = StructType([*df.select(*names).schema, StructField("whitened", ArrayType(DoubleType())),
                             StructField("deviation", DecimalType(38, 0))])
        count, mean = len(self.explained), self.sums / max(self.n, 1)

        def step(batches):
            for whole in batches:
                for i in range(0, len(whole), ROWS):
                    rows = whole.slice(i, ROWS)
                    x = _whole(rows.column("_vector"), self.size, self.scale, self.shift)
                    y = (x - mean) @ self.directions
                    ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * count)
                    columns = {n: rows.column(n) for n in names}
                    yield batch(columns | {
                        "whitened": pa.ListArray.from_arrays(ends, pa.array(y.ravel())),
                        "deviation": pa.array([str(d) for d in _square_sums(self.n * x - self.sums)]).cast(
                            pa.decimal128(38, 0))})

        x = F.col(vector)
        fitting = df.where(usable(x) & (F.size(x) == self.size))
        return map_arrow(fitting.select(*names, x.cast("array<double>").alias("_vector")), step, schema)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8, scale: int = 1,
                  shift: int = 0) -> Whitening:
    """Learn the whitening of all usable vectors of a table, repeated rows counting each time.

    Each entry first becomes the whole number ``floor(scale * entry) + shift``; products beyond
    2**31 count as that. Where lengths differ, vectors of the most frequent length take part (the
    larger one of two). Up to ``components`` components are kept, those of largest variance first;
    components without variance can't be whitened and are left out, so a table of equal vectors or
    without any has none.
    """
    x = F.col(vector)
    rows = vectors.where(usable(x)).select(x.cast("array<double>").alias("v"))
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return Whitening(1, scale, shift, 0, np.zeros(1, np.int64), np.zeros((1, 0)), [])
    size, n = lengths
    rows = rows.where(F.size("v") == size)

    def add(batches):
        total = np.zeros(size, np.int64)
        for whole in batches:
            total += _whole(whole.column("v"), size, scale, shift).sum(axis=0)
        yield batch({"i": np.arange(size), "s": total})

    sums = np.zeros(size, np.int64)
    for i, s in map_arrow(rows, add, "i long, s long").groupBy("i").agg(F.sum("s")).collect():
        sums[i] = s
    mean = sums / n

    upper = np.triu_indices(size)

    def multiply(batches):
        total = np.zeros((size, size))
        for whole in batches:
            for i in range(0, len(whole), ROWS):
                centred = _whole(whole.column("v").slice(i, ROWS), size, scale, shift) - mean
                total += centred.T @ centred
        yield batch({"i": upper[0], "j": upper[1], "s": total[upper]})

    covariance = np.zeros((size, size))
    # One row for each pair of dimensions, however many vectors there are.
    for i, j, s in map_arrow(rows, multiply, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s")).collect():
        covariance[i, j] = covariance[j, i] = s / n
    values, x = eigenvectors(covariance)
    kept = np.flatnonzero(values > values[0] * 1e-12)[:components] if values[0] > 0 else np.zeros(0, np.int64)
    return Whitening(size, scale, shift, n, sums, x[:, kept] / np.sqrt(values[kept]),
                     (values[kept] / np.trace(covariance)).tolist())


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of column ``whitened`` differs from the identity."""
    y = [F.col("whitened")[i] for i in range(components)]
    cells = [F.abs(F.covar_pop(y[i], y[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.select(F.greatest(F.lit(0.0), F.lit(0.0), *cells)).first()[0] if cells else 0.0
