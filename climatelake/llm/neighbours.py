"""Nearest vectors by collision counting over sorted projections.

Vectors lie in blocks. A block sorts its vectors along a number of random projections. For a
query, a window around the query's own projection is widened step by step in all of them
(each step stands for a coarser hash, without hashing anew), and a vector that falls into
the windows of enough projections is measured exactly. The search ends once the k-th distance
found is within the windows' half width, since a vector nearer than that would lie in most
windows, or when the windows hold the whole block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climatelake.llm.frames import batch, map_arrow, stored

BLOCK_ROWS = 16_384
QUERY_ROWS = 1_024
SEARCHED_ROWS = 128
PROJECTIONS = 40
THRESHOLD = 0.5
WIDEN = 1.5


@lru_cache(maxsize=4)
def _directions(size: int, projections: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, projections))


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = PROJECTIONS):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.directions = _directions(vectors.shape[1], projections)
        values = (self.vectors @ self.directions).T
        self.order = list(np.argsort(values, axis=1))
        self.sorted = [x[o] for x, o in zip(values, self.order)]
        self.needed = int(np.ceil(THRESHOLD * projections))
        self.copies = int(np.unique(self.ids, return_counts=True)[1].max())
        # The first half width: a small part of the spread that the projections show.
        self.least = max(float(np.subtract(*np.quantile(self.sorted, [0.9, 0.1]))) / 64, 1e-12)

    def nearest(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and distances of the nearest vectors with other ids, ties to the smaller id."""
        # One product a query: a product of all of them may round otherwise.
        at = np.array([query @ self.directions for query in queries]).T

        @cache
        def windows(width: float) -> tuple[np.ndarray, np.ndarray]:
            """Where the windows of this half width begin and end, for all queries at once."""
            begin = [s.searchsorted(x - width) for s, x in zip(self.sorted, at)]
            end = [s.searchsorted(x + width, "right") for s, x in zip(self.sorted, at)]
            return np.transpose(begin), np.transpose(end)

        return [self._search(i, query, own_id, k, windows) for i, (query, own_id) in enumerate(zip(queries, own_ids))]

    def _search(self, i: int, query: np.ndarray, own_id: int, k: int, windows: Callable) -> tuple[np.ndarray, np.ndarray]:
        n, m = len(self.ids), len(self.sorted)
        hits, distance = np.zeros(n, np.int64), np.full(n, np.inf)
        width = self.least
        low = high = windows(width)[0][i].tolist()
        while True:
            new_low, new_high = (ends[i].tolist() for ends in windows(width))
            hits += np.bincount(np.concatenate(
                [o[a:b] for o, a, b in zip(self.order, new_low, low)]
                + [o[a:b] for o, a, b in zip(self.order, high, new_high)]), minlength=n)
            low, high = new_low, new_high
            fresh = np.flatnonzero((hits >= self.needed) & np.isinf(distance))
            if len(fresh):
                apart = self.vectors.take(fresh, axis=0)
                apart -= query
                apart *= apart
                distance[fresh] = np.sqrt(apart.sum(axis=1))
            found = np.flatnonzero(np.isfinite(distance) & (self.ids != own_id))
            whole = sum(high) - sum(low) == n * m
            if whole or len(found) >= k and np.partition(distance[found], k - 1)[k - 1] <= width:
                # No id has more rows than ``copies``, so the k nearest ids are among so many rows.
                if len(found) > (most := k * self.copies):
                    found = found[distance[found] <= np.partition(distance[found], most - 1)[most - 1]]
                found = found[np.lexsort((self.ids[found], distance[found]))]
                _, first = np.unique(self.ids[found], return_index=True)
                if whole or len(first) >= k:
                    found = found[np.sort(first)[:k]]
                    return self.ids[found], distance[found]
            width *= WIDEN


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Without vectors that are null or zero or hold null or non-finite components."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0))


def _blocks(vectors: DataFrame, rows: int, prefix: str, number: type) -> DataFrame:
    """Vectors (id, vector) of one length each as rows of up to ``rows`` vectors, kept as that kind of number."""

    def step(batches):
        for part in batches:
            lengths = pc.list_value_length(part.column("vector")).to_numpy()
            for size in np.unique(lengths):
                own = part.filter(pa.array(lengths == size))
                for i in range(0, len(own), rows):
                    some = own.slice(i, rows)
                    values = pc.list_flatten(some.column("vector")).to_numpy()
                    yield batch({f"{prefix}_ids": [some.column("id").to_numpy().tobytes()],
                                 f"{prefix}s": [values.astype(number).tobytes()], "size": np.array([size], np.int32)})

    return map_arrow(vectors, step, f"{prefix}_ids binary, {prefix}s binary, size int")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors, by Euclidean distance, of every row where ``is_query`` holds.

    All rows with another id are candidates; a repeated id counts once, by its nearest vector,
    and asks once. Vectors that are null, zero or not finite take no part, and vectors of
    another length never meet. Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller id; no rows where there is no candidate.
    """
    # Single precision stays so where vectors are kept and sent; all arithmetic is in double precision.
    number = np.float32 if dict(vectors.select(F.col(vector).alias("x")).dtypes)["x"] == "array<float>" else np.float64
    usable = _usable(vectors, vector).where(F.col(id_column).isNotNull())
    rows = usable.select(F.col(id_column).cast("long").alias("id"),
                         F.col(vector).cast("array<double>").alias("vector"))
    blocks = stored(_blocks(rows, BLOCK_ROWS, "vector", number), "nearest")
    asking = usable.where(is_query).groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(F.col(vector).cast("array<double>")).alias("vector"))
    queries = stored(_blocks(asking, QUERY_ROWS, "query", number), "nearest")
    # Every query block meets every vector block once: each goes to all groups, one a vector block.
    dealt = blocks.withColumn("group", F.xxhash64("vector_ids", "vectors"))
    groups = sorted({r["group"] for r in dealt.select("group").collect()})
    asked = queries.withColumn("group", F.explode(F.lit(groups).cast("array<long>")))
    # A block is much work for its few megabytes, so tasks are not merged by their size.
    tasks = max(1, 4 * len(groups))
    dealt, asked = (x.repartition(tasks, "group", "size") for x in (dealt, asked))

    def search(batches):
        index, indexed = None, None
        for part in batches:
            for i in range(len(part)):
                size = part.column("size")[i].as_py()
                if indexed != (ids := part.column("vector_ids")[i].as_py()):
                    values = np.frombuffer(part.column("vectors")[i].as_py(), number)
                    index, indexed = CollisionIndex(np.frombuffer(ids, np.int64), values.reshape(-1, size)), ids
                asked_ids = np.frombuffer(part.column("query_ids")[i].as_py(), np.int64)
                points = np.frombuffer(part.column("querys")[i].as_py(), number).reshape(-1, size).astype(np.float64)
                found = [x for j in range(0, len(points), SEARCHED_ROWS)
                         for x in index.nearest(points[j:j + SEARCHED_ROWS], asked_ids[j:j + SEARCHED_ROWS], k)]
                yield batch({
                    "query_id": np.repeat(asked_ids, [len(x) for x, _ in found]),
                    "vec_id": np.concatenate([x for x, _ in found]),
                    "score": np.concatenate([d for _, d in found])})

    # Copied to all groups, the queries are too many to broadcast, though their files are small.
    pairs = dealt.hint("merge").join(asked, ["group", "size"]).select("vector_ids", "vectors", "query_ids", "querys", "size")
    found = map_arrow(pairs, search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
