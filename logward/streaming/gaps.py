"""Per-client request gaps on a stream, carried from one micro-batch to the next.

Each micro-batch is an ordinary table, so its gaps come from the same window as in a
batch job, which spreads a busy client over many tasks.  What later batches need to know
is stored beside the stream's checkpoint:

* ``last``: each client's last request, in two copies that take turns.  A batch reads
  the copy of the batch before it and writes the other one, so a repeated batch finds
  what it found the first time.  Clients that were idle for longer than ``ttl`` of
  server time leave the table.
* ``requests``: the rows written so far, by event day and batch.  A repeated delivery
  is found there by its record id; only the days that a batch touches are read.

No watermark is involved, so rows that arrive late are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.times import utc_date
from logward.operators.documents import one_per_record
from logward.operators.gaps import FIRST_REQUEST, time_between_requests
from logward.sources.tables import stored_table

GAP_COLUMNS = ["record_id", "c_ip", "servertime", "time_between_requests"]
_REQUESTS = ("record_id string, c_ip string, servertime timestamp, time_between_requests double, "
             "event_date date, batch_id long")
_LAST = "c_ip string, last long"


def parse_seconds(duration: str) -> int:
    """``'2 days'`` / ``'5 seconds'`` / ``'3 hours'`` -> seconds."""
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * units[unit])


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    table = stored_table(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def last_requests(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """``c_ip`` and ``last`` (server time in seconds) as batch ``batch_id`` left them."""
    if batch_id < 0:
        return spark.createDataFrame([], _LAST)
    return _table(spark, f"{store}/last/{batch_id % 2}", _LAST)


def request_gaps(spark: SparkSession, store: str) -> DataFrame:
    """The gaps of all requests seen so far, one row per record."""
    return _table(spark, f"{store}/requests", _REQUESTS).select(*GAP_COLUMNS)


def _with_gaps(requests: DataFrame, last: DataFrame, ttl_seconds: int) -> DataFrame:
    """Gaps within a batch; a client's first request there follows on its ``last`` one.

    Requests older than ``last`` start a sequence of their own and get -999.0.
    """
    seconds = F.unix_seconds("servertime")
    known = requests.join(last, "c_ip", "left").withColumn("_fresh", F.coalesce(seconds >= F.col("last"), F.lit(True)))
    gap = F.col("time_between_requests")
    since = F.when(gap == FIRST_REQUEST, (seconds - F.col("last")).cast("double")).otherwise(gap)
    follows = F.col("_fresh") & (since <= ttl_seconds)
    return time_between_requests(known, slice_col="_fresh") \
        .withColumn("time_between_requests", F.when(gap.isNotNull(), F.when(follows, since).otherwise(FIRST_REQUEST))) \
        .drop("last", "_fresh")


@contextmanager
def batch_gaps(requests: DataFrame, batch_id: int, store: str, ttl: str = "2 days") -> Iterator[DataFrame]:
    """The new requests of micro-batch ``batch_id`` with ``time_between_requests``.

    ``requests`` needs ``record_id``, ``event_ts``, ``servertime`` and ``c_ip``.  Null clients
    or server times give null.  Gaps longer than ``ttl`` and requests older than the
    client's last one give -999.0.  Records of earlier batches are left out.
    """
    spark, ttl_seconds = requests.sparkSession, parse_seconds(ttl)
    arrived = one_per_record(requests).withColumn("event_date", utc_date(F.col("event_ts"))).persist()
    logs = None
    try:
        seconds = F.unix_seconds("servertime")
        # A clock that runs ahead must not expire everybody else's last request.
        past = F.when(F.col("servertime") <= F.current_timestamp(), seconds)
        newest, days = arrived.agg(F.max(past), F.collect_set("event_date")).first()
        seen = _table(spark, f"{store}/requests", _REQUESTS).where(
            (F.col("event_date").isin(days) | F.col("event_date").isNull()) & (F.col("batch_id") < batch_id))
        last = last_requests(spark, store, batch_id - 1)
        logs = _with_gaps(arrived.join(seen.select("record_id"), "record_id", "left_anti"), last, ttl_seconds).persist()
        (logs.select(*GAP_COLUMNS, "event_date", F.lit(batch_id).cast("long").alias("batch_id"))
             .hint("rebalance", "event_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "batch_id").parquet(f"{store}/requests"))
        latest = logs.where("c_ip IS NOT NULL AND servertime IS NOT NULL").select("c_ip", seconds.alias("last"))
        (last.unionByName(latest).groupBy("c_ip").agg(F.max("last").alias("last"))
             .where(F.col("last") >= (newest or 0) - ttl_seconds)
             .write.mode("overwrite").parquet(f"{store}/last/{batch_id % 2}"))
        yield logs.drop("event_date")
    finally:
        arrived.unpersist()
        if logs is not None:
            logs.unpersist()
