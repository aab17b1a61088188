"""Seconds between consecutive requests of the same client.

A client's requests are ordered by server time (ties by event time, then
record id) and each row gets the whole seconds since the previous one;
the first row of a sequence gets the sentinel ``-999.0``.

A single scanning client can make a large share of all requests, so the
sequence is not computed in one window partition per client.  Rows are
partitioned by (client, time bucket of the server time): ``lag`` gives
the gap of every row but the first of a bucket, and the first row takes
the last server time of the client's previous non-empty bucket from a
small per-(client, bucket) summary.  The result is exact for any bucket
width; a narrower width bounds the largest task more tightly.  The default
of one minute means the busiest client-minute, not the busiest client,
sizes the largest task, while the summary stays far smaller than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_REQUEST = -999.0
SECONDS_PER_DAY = 86400
# Rows outside any sequence are spread over this many window partitions.
_SPREAD = 4096


def time_between_requests(df: DataFrame, client: str = "c_ip", time: str = "servertime",
                          order_tail: tuple[str, ...] = ("event_ts", "record_id"),
                          slice_col: str | None = None, modulo_day: bool = False,
                          bucket_seconds: int = 60, out: str = "time_between_requests",
                          id_col: str = "record_id") -> DataFrame:
    """Add ``out``: seconds since the client's previous request, as a double.

    ``slice_col`` restarts the sequences within each value of that column
    (rows where it is null belong to no sequence); ``modulo_day`` keeps
    only the remainder of each gap modulo one day.  Rows with a null
    client or server time get null.
    """
    group = [client] + ([slice_col] if slice_col else [])
    seq = F.col(client).isNotNull() & F.col(time).isNotNull()
    if slice_col:
        seq = seq & F.col(slice_col).isNotNull()
    secs = F.unix_seconds(F.col(time))
    spread = F.pmod(F.xxhash64(F.col(id_col)), F.lit(_SPREAD))
    keyed = (df.withColumn("_seq", seq)
               .withColumn("_sec", secs)
               .withColumn("_bucket", F.when(F.col("_seq"), F.floor(secs / F.lit(bucket_seconds)))
                                       .otherwise(spread)))

    part = ["_seq", *group, "_bucket"]
    within = Window.partitionBy(*part).orderBy(F.col(time), *[F.col(c) for c in order_tail])
    rows = keyed.withColumn("_prev", F.lag("_sec").over(within))

    # The summary keeps ``_seq`` as a column (not a literal), so the join
    # below has the same keys as the window: the windowed rows are already
    # partitioned by them and only the small summary is shuffled.
    carry = (keyed.filter(F.col("_seq"))
                  .groupBy(*part).agg(F.max("_sec").alias("_last"))
                  .withColumn("_carry", F.lag("_last").over(
                      Window.partitionBy("_seq", *group).orderBy("_bucket")))
                  .select(*part, "_carry"))

    joined = rows.join(carry, on=part, how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap = F.col("_sec") - prev
    if modulo_day:
        gap = F.pmod(gap, F.lit(SECONDS_PER_DAY))
    value = (F.when(~F.col("_seq"), F.lit(None).cast("double"))
              .when(prev.isNull(), F.lit(FIRST_REQUEST))
              .otherwise(gap.cast("double")))
    return joined.withColumn(out, value).drop("_seq", "_sec", "_bucket", "_prev", "_carry")
