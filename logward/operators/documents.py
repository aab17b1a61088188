"""Selecting, unwrapping and slicing log documents."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.functions.patterns import wildcard_match
from logward.functions.times import parse_iso_utc

# Wildcard patterns that pick each log family out of the shipped documents.
GENERAL_LOG_PATTERN = "*\\general.log"
IIS_PATTERN = "*IIS-Logging*"
SYSTEM_PATTERN = "*System"
SECURITY_PATTERN = "*Security"
APPLICATION_CHANNEL = "Application"


def source_field(name: str) -> Column:
    """A field of the hit's ``_source`` document."""
    return F.col("_source").getField(name)


def event_time() -> Column:
    """``_source.@timestamp`` read as UTC; null if it does not parse."""
    return parse_iso_utc(source_field("@timestamp"))


def unwrap_source(hits: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Promote fields of ``_source`` to top-level columns beside the envelope.

    ``record_id`` and ``index_name`` carry ``_id`` and ``_index``; struct
    fields keep their nesting (``beat`` stays a struct).
    """
    names = fields or hits.schema["_source"].dataType.fieldNames()
    return hits.select(F.col("_id").alias("record_id"), F.col("_index").alias("index_name"),
                       *[source_field(n).alias(n) for n in names])


def one_per_record(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Keep one row per document id.

    Repeated deliveries carry identical documents, so any copy will do.
    This plans as an aggregate with a map-side partial step: copies
    collapse before the shuffle, so even a heavily repeated id stays cheap.
    """
    return df.dropDuplicates([key])


def wildcard_filter(df: DataFrame, column: Column | str, pattern: str) -> DataFrame:
    """Rows whose ``column`` wholly matches a search-style wildcard pattern."""
    col = F.col(column) if isinstance(column, str) else column
    return df.filter(wildcard_match(col, pattern))


def match_filter(df: DataFrame, column: Column | str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive)."""
    col = F.col(column) if isinstance(column, str) else column
    return df.filter(col == F.lit(value))


def _iso(ts: datetime | str) -> datetime:
    if isinstance(ts, datetime):
        return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(ts.replace("Z", "+00:00"))


def time_range(df: DataFrame, start: datetime | str, end: datetime | str,
               ts: Column | str = "event_ts", text: Column | None = None) -> DataFrame:
    """Rows with ``start <= ts < end``: one half-open time slice.

    When the raw ISO text is given as ``text``, a coarse filter on its date
    prefix is added first; Parquet statistics can then skip row groups
    outside the slice before any timestamp is parsed.
    """
    lo, hi = _iso(start), _iso(end)
    col = F.col(ts) if isinstance(ts, str) else ts
    out = df
    if text is not None:
        lo_day = lo.astimezone(timezone.utc).strftime("%Y-%m-%d")
        hi_day = (hi.astimezone(timezone.utc) + timedelta(days=1)).strftime("%Y-%m-%d")
        out = out.filter((text >= F.lit(lo_day)) & (text < F.lit(hi_day)))
    return out.filter((col >= F.lit(lo)) & (col < F.lit(hi)))


def slice_hits(hits: DataFrame, start: datetime | str | None, end: datetime | str | None) -> DataFrame:
    """Hits of the slice ``[start, end)`` by event time; all if no slice is given."""
    if start is None or end is None:
        return hits
    return time_range(hits, start, end, ts=event_time(), text=source_field("@timestamp"))


def union_logs(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, filling missing columns with null; repeats kept."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def mysql_documents(hits: DataFrame) -> DataFrame:
    """MySQL general-log documents: ``source`` ends with ``general.log``."""
    return wildcard_filter(hits, source_field("source"), GENERAL_LOG_PATTERN)


def iis_documents(hits: DataFrame) -> DataFrame:
    """IIS request records: ``log_name`` contains ``IIS-Logging``."""
    return wildcard_filter(hits, source_field("log_name"), IIS_PATTERN)


def security_documents(hits: DataFrame) -> DataFrame:
    """Windows Security records: ``log_name`` ends with ``Security``."""
    return wildcard_filter(hits, source_field("log_name"), SECURITY_PATTERN)


def system_documents(hits: DataFrame) -> DataFrame:
    """Windows System records: ``log_name`` ends with ``System``."""
    return wildcard_filter(hits, source_field("log_name"), SYSTEM_PATTERN)


def application_documents(hits: DataFrame) -> DataFrame:
    """Windows Application records: ``log_name`` equals ``Application``."""
    return match_filter(hits, source_field("log_name"), APPLICATION_CHANNEL)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy row work at least as many tasks as the cluster has cores.

    A small input may arrive as one file with one row group, which Spark
    reads in a single task.  Such a frame is redistributed round-robin;
    a large input already has more splits than cores and passes through
    untouched, so this never adds a shuffle at scale.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
