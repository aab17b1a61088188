"""Ordering operators."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logward.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def order_logs(df: DataFrame, by: list[Column]) -> DataFrame:
    """Sort documents (range-partitioned, distributed sort)."""
    return df.orderBy(*by)


def global_rank(df: DataFrame, by: list[Column], out: str = "rank") -> DataFrame:
    """Add a 1-based rank without gaps in the order ``by`` (which must be total).

    A window with no partition would send every row to one task.  Instead
    the frame is range-partitioned and sorted, then checkpointed to the
    shared folder so its partitions are fixed.  Each row's rank is its
    position within its partition plus the row count of all earlier
    partitions; those offsets form a table with one row per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Writing a checkpoint runs the plan a second time; caching the sorted
    # rows for the length of that write keeps the sort from running twice.
    sorted_rows = df.orderBy(*by).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ids = (ids.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = ids.join(F.broadcast(offsets), on="_part", how="inner")
    return ranked.withColumn(out, (F.col("_off") + F.col("_pos") + 1).cast("int")).drop(
        "_mid", "_part", "_pos", "_off")
