"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.session import work_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to a new folder of the shared work area, and read back."""
    path = work_path(frame.sparkSession, name, uuid.uuid4().hex)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _smallest(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` with ``m``, the smallest of ``u`` and its neighbours ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def _unsettled(edges: DataFrame) -> DataFrame:
    """Nodes that have a smaller neighbour and any other one too."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")) \
        .union(edges.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("edges")).where("up > 0 AND edges > 1")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each end of the edges ``(u, v)``; a component is its smallest node.

    Alternates two steps until each node's only edge leads to a smallest node: larger
    neighbours move to a node's smallest neighbour, then smaller ones do.  The
    rounds grow with the logarithm of the longest path.
    """
    edges = stored(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    while _unsettled(edges).limit(1).count():
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _smallest(large)
        moved = small.select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(small.select("u", F.col("m").alias("v")))
        edges = stored(moved.where("u != v").distinct(), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
