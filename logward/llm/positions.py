"""Places of rows within groups of any size.

A window over a whole group would send it to one task.  Here rows are sorted
across all partitions and stored once, and only a small table of runs (one row
per partition and group) is summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` keeps the partition above this bit.
_PARTITION_BIT = 33


def store_sorted(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Write ``rows`` to the new ``folder`` in the order of ``group`` and ``order``; read them with ``_row``.

    Partition bounds are sampled anew each time, so places count only within one
    stored copy.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_row", _PARTITION_BIT))


def group_runs(stored: DataFrame, group: str) -> DataFrame:
    """A row per partition and group: ``_first`` row, rows ``_before`` it in the group, and ``_size`` of the group."""
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return stored.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")) \
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))) \
        .withColumn("_size", F.sum("_rows").over(whole))


def with_places(stored: DataFrame, runs: DataFrame, group: str) -> DataFrame:
    """Add the columns of ``runs`` and ``place``, a row's place in its group from 0."""
    runs = runs.withColumnsRenamed({group: "_group", "_part": "_run_part"})
    joined = stored.join(runs, (stored["_part"] == runs["_run_part"]) & stored[group].eqNullSafe(runs["_group"]))
    return joined.withColumn("place", F.col("_row") - F.col("_first") + F.col("_before")).drop("_group", "_run_part")
