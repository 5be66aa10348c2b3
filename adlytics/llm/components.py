"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.staging import Staged


def connected_components(links: DataFrame, staged: Staged) -> DataFrame:
    """Columns ``id``, ``component``: the smallest id that each linked id reaches.

    ``links`` has two bigint columns ``a`` and ``b`` in any order. Large-star
    and small-star steps hang every node below the smallest neighbour it knows,
    until all components are stars; the number of steps grows with the logarithm
    of the longest path. Each step is a minimum per node, which Spark combines
    before the shuffle, and a join that adaptive execution splits for nodes with
    very many links. Only two numbers a step come to the driver.
    """
    edges = staged.keep(_ordered(links.select("a", "b")))
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged.keep(_ordered(small.union(least.select("a", "least"))))
        staged.drop_before(2)
        now = _state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger id first, without self-links."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
