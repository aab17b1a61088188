"""Successes after failures: which attempts led to each success."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def successes_after_failures(attempts: DataFrame, by: str, tried: str, keep: tuple[str, ...] = (),
                             bucket_seconds: int = 60) -> DataFrame:
    """Each success of ``by`` that failures precede, with the failures since the success before it.

    ``attempts`` needs ``record_id``, ``event_ts``, a boolean ``success``, ``by`` and ``tried``.  At equal
    times failures come first, then record ids decide.  Returns ``record_id``, ``event_ts``, ``by``,
    ``tried`` and ``keep`` of the success, ``failures``, ``distinct_tried`` and ``first_failure_at``.

    A guessing program may make most of all attempts, so they are put in order within
    short stretches of time.  Failures at the end of a stretch belong to the first success
    of a later one, which a summary with one row per stretch tells.
    """
    success = F.when(F.col("success"), F.struct("event_ts", "record_id", tried, *keep))
    stretch = F.floor(F.unix_micros("event_ts") / F.lit(bucket_seconds * 1_000_000))
    rows = attempts.select(by, stretch.alias("_stretch"), F.col("event_ts").alias("_at"), F.col(tried).alias("_tried"),
                           F.col("record_id").alias("_id"), success.alias("_success"))

    latest_first = Window.partitionBy(by, "_stretch").orderBy(
        F.desc("_at"), F.col("_success").isNull(), F.desc("_id"))
    until_now = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumn("_next", F.last("_success", ignorenulls=True).over(until_now))

    later = Window.partitionBy(by).orderBy(F.desc("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    # Successes compare by time first, so the smallest is the earliest.
    summary = rows.groupBy(by, "_stretch").agg(F.min("_success").alias("_first")) \
        .select(by, "_stretch", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    failures = inside.where(F.col("_success").isNull()).join(summary, [by, "_stretch"]) \
        .withColumn("_next", F.coalesce("_next", "_later")).where(F.col("_next").isNotNull())
    return failures.groupBy(by, "_next").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("_tried").alias("distinct_tried"),
        F.min("_at").alias("first_failure_at")).select(
            *[f"_next.{name}" for name in ("record_id", "event_ts", tried, *keep)], by,
            "failures", "distinct_tried", "first_failure_at")
