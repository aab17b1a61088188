"""How far the distribution of a value has moved between two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distribution_shifts(values: DataFrame, by: list[str], block: int = 1024) -> DataFrame:
    """Means and greatest difference of cumulative shares per ``by``, before and after a cut.

    ``values`` has ``by``, ``value`` (never null) and ``after``, whether a row lies after the
    cut.  ``shift`` is the two-sample Kolmogorov-Smirnov distance, from 0 for equal
    distributions to 1.  A period without rows gives null for its mean and for ``shift``.

    Rows are counted per value before any shuffle.  Running totals are taken within
    blocks of ``block`` and continued by the totals of earlier blocks, so a value with
    many distinct numbers, like a byte count, is ordered by many tasks.
    """
    counts = values.groupBy(*by, "value").agg(
        F.count_if(~F.col("after")).alias("n0"), F.count_if("after").alias("n1")) \
        .withColumn("_block", F.floor(F.col("value") / F.lit(block)))
    ordered = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*by)
    blocks = counts.groupBy(*by, "_block").agg(
        *[F.sum(n).alias(n) for n in ("n0", "n1")],
        *[F.sum(F.col("value") * F.col(n)).alias(f"sum{n[1]}") for n in ("n0", "n1")])
    totals = blocks.select(*by, "_block", *[column for i in "01" for column in (
        F.coalesce(F.sum(f"n{i}").over(ordered), F.lit(0)).alias(f"earlier{i}"),
        F.nullif(F.sum(f"n{i}").over(every), F.lit(0)).alias(f"total{i}"),
        F.sum(f"sum{i}").over(every).alias(f"all{i}"))])
    within = Window.partitionBy(*by, "_block").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.withColumns({f"up_to{i}": F.sum(f"n{i}").over(within) for i in "01"}).join(totals, [*by, "_block"])
    share0, share1 = ((F.col(f"earlier{i}") + F.col(f"up_to{i}")) / F.col(f"total{i}") for i in "01")
    return running.groupBy(*by).agg(F.max(F.col("all0") / F.col("total0")).alias("mean_before"),
                                    F.max(F.col("all1") / F.col("total1")).alias("mean_after"),
                                    F.max(F.abs(share0 - share1)).alias("shift"))
