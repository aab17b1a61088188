"""Events of one client grouped into sessions of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_sessions(events: DataFrame, client: str, label: str = "label", ts: str = "event_ts",
                   pause_seconds: int = 1800) -> DataFrame:
    """Sessions of ``client``: a pause longer than ``pause_seconds`` starts a new one.

    Returns ``client``, ``started_at``, ``ended_at``, ``requests`` and ``attacks`` (the distinct
    labels, sorted and joined by spaces).  Events without a client or time are left out.

    Events are summed up per client and stretch of ``pause_seconds`` first.  Two events of
    one stretch always belong together, so only these sums are put in order and stitched
    together.  A client with a large share of all events is summed up by many tasks.
    """
    stretch = F.floor(F.unix_micros(ts) / F.lit(pause_seconds * 1_000_000))
    parts = (events.filter(F.col(client).isNotNull() & F.col(ts).isNotNull())
                   .groupBy(client, stretch.alias("_stretch"))
                   .agg(F.min(ts).alias("started_at"), F.max(ts).alias("ended_at"),
                        F.count(F.lit(1)).alias("requests"), F.collect_set(label).alias("_labels")))
    order = Window.partitionBy(client).orderBy("_stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    opens = F.when(pause <= pause_seconds * 1_000_000, 0).otherwise(1)
    numbered = (parts.withColumn("_opens", opens)
                     .withColumn("_session", F.sum("_opens").over(order)))
    return (numbered.groupBy(client, "_session")
                    .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                         F.sum("requests").alias("requests"),
                         F.array_join(F.array_sort(F.array_distinct(F.flatten(
                             F.collect_set("_labels")))), " ").alias("attacks"))
                    .drop("_session"))
