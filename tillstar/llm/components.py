"""Connected components of links between numbered nodes, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.scratch import settle


def _hook(links: DataFrame) -> DataFrame:
    """Link every node to the least of the nodes next to its own neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node it is linked with.

    ``links`` has long columns ``a`` and ``b``. Rounds of two steps, each a
    grouping and a join, turn the links into stars around the roots: first all
    larger neighbours of a node move to its least neighbour, then its smaller
    ones do. Loops and null links are ignored; nodes without links don't
    appear. The number of rounds grows with the logarithm of the longest path.
    """
    larger = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = settle(larger.where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _hook(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        small = _hook(large)
        links = settle(
            small.select("a", F.col("least").alias("b"))
            .unionAll(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        # Equal counts and hashes of two rounds: nothing has moved.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
