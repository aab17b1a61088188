"""How unusual each hour of a series of events is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logward.functions.times import floor_time


def hourly_scores(events: DataFrame, series: list[str], hours: int, ts: str = "event_ts") -> DataFrame:
    """Score the hours in which a series has events, against all its ``hours``.

    Returns the ``series`` columns, ``window_start``, ``events``, ``expected`` (the mean count of
    an hour) and ``score`` (standard deviations above it; 0 if all hours are alike).  Empty
    hours count as zeros without being created: they add their known share to the mean
    and the deviation.  A series is summed up per hour before its hours meet in one task.
    """
    counts = events.groupBy(*series, floor_time(F.col(ts), 3600).alias("window_start")) \
                   .agg(F.count(F.lit(1)).alias("events"))
    whole = Window.partitionBy(*series)
    scored = counts.withColumn("expected", F.sum("events").over(whole) / F.lit(float(hours)))
    empty = F.lit(hours) - F.count(F.lit(1)).over(whole)
    squares = F.sum(F.pow(F.col("events") - F.col("expected"), F.lit(2))).over(whole) \
        + empty * F.pow("expected", F.lit(2))
    deviation = F.sqrt(squares / F.lit(float(hours)))
    return scored.withColumn("_deviation", deviation).select(
        *series, "window_start", "events", "expected",
        F.when(F.col("_deviation") > 0, (F.col("events") - F.col("expected")) / F.col("_deviation"))
         .otherwise(F.lit(0.0)).alias("score"))
