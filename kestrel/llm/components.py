"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import staged


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Join the neighbours of every node to the smallest of them and the node itself."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (links.join(smallest, "a").where(F.col("b") > F.col("a") if larger_only else F.lit(True))
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (``a``, ``b``; direction does not matter).

    Each round joins larger neighbours, then smaller ones, to the least of a node's neighbourhood, so that every
    component shrinks to a star in a number of rounds that grows with the logarithm of its size. A node with any
    number of links is only ever aggregated. Returns ``node`` and ``component``; nodes without a link to
    another node are not in it. Null ends are ignored.
    """
    current = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    state = None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                current.select("b", "b")).distinct()
        state = mark
        both = current.unionAll(current.select("b", "a"))
        large = _to_smallest(both, larger_only=True).where("a <> b").distinct()
        ends = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(ends, "a")
        current = staged(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .unionAll(ends.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
