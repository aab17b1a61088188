"""Groups of linked nodes in a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with ``low``, the smallest of ``a`` and all that it is linked to."""
    return links.join(links.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")), "a")


def linked_groups(links: DataFrame, folder: str) -> DataFrame:
    """``(node, first)`` for every node of ``links`` (``a``, ``b``) that is linked to another one.

    ``first`` is the smallest node that can be reached.  Each round hangs a node's larger
    neighbours, then its smaller ones, below its smallest neighbour, and is written to
    ``folder``.  When a round changes nothing, every link leads to a smallest node.
    Long chains halve in each round, so few rounds are needed.
    """
    spark = links.sparkSession
    now, before, number = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None, 0
    while True:
        path = f"{folder}/links-{number}"
        now.where("a != b").distinct().write.parquet(path)
        now = spark.read.schema(now.schema).parquet(path)
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        both = now.union(now.select("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _to_smallest(larger)
        now = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", "low"))
        before, number = state, number + 1
    return now.select(F.col("a").alias("node"), F.col("b").alias("first")).union(
        now.select("b", "b").distinct())
