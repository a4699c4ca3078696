"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatelake.llm.frames import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With ``larger_only`` all neighbours count and the larger ones are linked; otherwise the
    smaller ones count, and they and the node itself are linked.
    """
    if larger_only:
        edges = edges.union(edges.select("b", "a"))
    # The minimum is taken before rows move, and a join may split a node with many neighbours.
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    both = edges.join(least, "a")
    if larger_only:
        linked = both.where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        linked = both.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least)
    return linked.distinct()


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two columns of one ordered type. Returns ``node`` and ``root`` for every
    node with a link to another one. Linking to the least neighbour, to the larger and the
    smaller side in turn, ends after a number of passes that grows with the logarithm of the
    longest chain. Each pass is written to the shared folder.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), job)
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = links.agg(*digest).first()
    while before[0]:
        links = stored(_star(_star(links, True), False), job)
        after = links.agg(*digest).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
