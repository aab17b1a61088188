"""Raw hits: scanning, unwrapping, slicing, filtering and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.times import utc_date
from logward.operators.documents import (GENERAL_LOG_PATTERN, IIS_PATTERN, APPLICATION_CHANNEL,
                                         event_time, match_filter as keep_equal, source_field,
                                         time_range as keep_slice, union_logs as append_by_name,
                                         wildcard_filter as keep_matching)
from logward.operators.lookups import collect_bounded
from logward.plans.common import output_path
from logward.sources.tables import family_hits, stored_table

# Field that tells the log kind apart in each family.
LOG_KEY = {"filebeat": "source", "winlogbeat": "log_name"}
STORE_COLUMNS = ["family", "index_name", "record_id", "event_ts", "event_date", "log_key",
                 "message"]


def tag_hits(hits: DataFrame, family: str) -> DataFrame:
    """One row per hit: family, ids, parsed event time and the log-kind field."""
    return hits.select(F.lit(family).alias("family"), F.col("_id").alias("record_id"),
                       F.col("_index").alias("index_name"), event_time().alias("event_ts"),
                       source_field(LOG_KEY[family]).alias("log_key"))


def store_rows(hits: DataFrame, family: str) -> DataFrame:
    """Hits as document-store rows; the whole ``_source`` is kept as JSON text."""
    return hits.select(
        F.lit(family).alias("family"), F.col("_index").alias("index_name"),
        F.col("_id").alias("record_id"), event_time().alias("event_ts"),
        utc_date(event_time()).alias("event_date"),
        source_field(LOG_KEY[family]).alias("log_key"), source_field("message").alias("message"),
        F.to_json(F.col("_source")).alias("source_json"))


def land_documents(spark: SparkSession, batches: list[DataFrame], store: str) -> None:
    """Insert documents whose ``(index_name, record_id)`` is not yet stored.

    Repeats within the input collapse first (map-side partial dedupe).
    Copies of a document share family and event date, so the anti-join
    reads only the store partitions of the ``(family, event_date)`` pairs
    the input touches: their list (one entry per family and day, bounded)
    becomes a partition filter that prunes the scan.  Rerunning any input
    adds nothing.  The write asks AQE to rebalance by partition, so a day
    holding a large share of all rows is split over several tasks and
    files instead of one.
    """
    new = append_by_name(*batches).dropDuplicates(["index_name", "record_id"])
    stored = stored_table(spark, store)
    if stored is not None:
        stored = stored.select("family", "event_date", "index_name", "record_id")
        touched = collect_bounded(new.select("family", "event_date").distinct())
        if not touched:
            return
        days = F.lit(False)
        for fam in sorted({r["family"] for r in touched}):
            dates = sorted({r["event_date"] for r in touched
                            if r["family"] == fam and r["event_date"] is not None})
            same = F.col("event_date").isin(*dates) if dates else F.lit(False)
            if any(r["family"] == fam and r["event_date"] is None for r in touched):
                same = same | F.col("event_date").isNull()
            days = days | ((F.col("family") == fam) & same)
        stored = stored.filter(days)
        cond = ((new["family"] == stored["family"])
                & new["event_date"].eqNullSafe(stored["event_date"])
                & (new["index_name"] == stored["index_name"])
                & (new["record_id"] == stored["record_id"]))
        new = new.join(stored, cond, "left_anti")
    (new.hint("rebalance", "family", "event_date").write.mode("append")
        .partitionBy("family", "event_date").parquet(store))


# ---------------------------------------------------------------- jobs


def scan_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both hit tables read with a declared schema, one row per hit, tagged by family."""
    return append_by_name(tag_hits(family_hits(spark, tables_dir, "filebeat"), "filebeat"),
                          tag_hits(family_hits(spark, tables_dir, "winlogbeat"), "winlogbeat"))


def unwrap_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of each MySQL hit's source document as top-level columns."""
    hits = family_hits(spark, tables_dir, "filebeat")
    beat = source_field("beat")
    return hits.select(F.col("_id").alias("record_id"), F.col("_index").alias("index_name"),
                       source_field("@timestamp").alias("timestamp_text"),
                       source_field("source").alias("source"),
                       source_field("offset").alias("offset"),
                       source_field("message").alias("message"),
                       beat.getField("name").alias("beat_name"),
                       beat.getField("hostname").alias("beat_hostname"),
                       beat.getField("version").alias("beat_version"))


def union_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MySQL and Windows hits appended by column name, every hit kept."""
    def promoted(family: str, key: str) -> DataFrame:
        hits = family_hits(spark, tables_dir, family)
        return hits.select(F.col("_id").alias("record_id"), F.col("_index").alias("index_name"),
                           source_field("@timestamp").alias("timestamp_text"),
                           source_field(key).alias(key), source_field("message").alias("message"))
    out = append_by_name(promoted("filebeat", "source"), promoted("winlogbeat", "log_name"))
    return out.select("record_id", "index_name", "timestamp_text", "source", "log_name", "message")


def time_range(spark: SparkSession, tables_dir: str, start: str = "2024-05-08T00:00:00Z",
               end: str = "2024-05-09T00:00:00Z") -> DataFrame:
    """MySQL hits of one half-open time slice ``[start, end)``."""
    hits = family_hits(spark, tables_dir, "filebeat")
    rows = hits.select(F.col("_id").alias("record_id"), event_time().alias("event_ts"),
                       source_field("@timestamp").alias("_text"))
    return keep_slice(rows, start, end, text=F.col("_text")).select("record_id", "event_ts")


def wildcard_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits selected by search-style wildcard: general logs and IIS records."""
    out = []
    for family, field, pattern in (("filebeat", "source", GENERAL_LOG_PATTERN),
                                   ("winlogbeat", "log_name", IIS_PATTERN)):
        hits = family_hits(spark, tables_dir, family)
        picked = keep_matching(hits, source_field(field), pattern)
        out.append(picked.select(F.lit(f"{family}_hits").alias("tbl"),
                                 F.col("_id").alias("record_id"),
                                 source_field(field).alias("value")))
    return append_by_name(*out)


def match_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows hits of the Application channel by exact name."""
    hits = family_hits(spark, tables_dir, "winlogbeat")
    picked = keep_equal(hits, source_field("log_name"), APPLICATION_CHANNEL)
    return picked.select(F.col("_id").alias("record_id"), source_field("log_name").alias("log_name"))


def land_log_documents(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Both hit tables landed into one date-partitioned store, upserting on (index, id)."""
    store = store or output_path(spark, tables_dir, "documents")
    land_documents(spark, [store_rows(family_hits(spark, tables_dir, "filebeat"), "filebeat"),
                           store_rows(family_hits(spark, tables_dir, "winlogbeat"), "winlogbeat")],
                   store)
    return spark.read.parquet(store).select(*STORE_COLUMNS)


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the raw
# tables registered as views under their own names.

_TS_SQL = r"""CASE WHEN regexp_full_match(_source."@timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
  THEN try_cast(replace(replace(_source."@timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

SCAN_LOGS_SQL = f"""
SELECT 'filebeat' AS family, _id AS record_id, _index AS index_name, {_TS_SQL} AS event_ts,
       _source.source AS log_key FROM filebeat_hits
UNION ALL
SELECT 'winlogbeat', _id, _index, {_TS_SQL}, _source.log_name FROM winlogbeat_hits"""

UNWRAP_SOURCE_SQL = """
SELECT _id AS record_id, _index AS index_name, _source."@timestamp" AS timestamp_text,
       _source.source AS source, _source."offset" AS "offset", _source.message AS message,
       _source.beat.name AS beat_name, _source.beat.hostname AS beat_hostname,
       _source.beat.version AS beat_version
FROM filebeat_hits"""

UNION_LOGS_SQL = """
SELECT _id AS record_id, _index AS index_name, _source."@timestamp" AS timestamp_text,
       _source.source AS source, CAST(NULL AS VARCHAR) AS log_name, _source.message AS message
FROM filebeat_hits
UNION ALL
SELECT _id, _index, _source."@timestamp", NULL, _source.log_name, _source.message
FROM winlogbeat_hits"""

TIME_RANGE_SQL = f"""
SELECT record_id, event_ts FROM (
  SELECT _id AS record_id, {_TS_SQL} AS event_ts FROM filebeat_hits)
WHERE event_ts >= TIMESTAMP '2024-05-08 00:00:00' AND event_ts < TIMESTAMP '2024-05-09 00:00:00'"""

WILDCARD_FILTER_SQL = """
SELECT 'filebeat_hits' AS tbl, _id AS record_id, _source.source AS value FROM filebeat_hits
WHERE ends_with(_source.source, 'general.log')
UNION ALL
SELECT 'winlogbeat_hits', _id, _source.log_name FROM winlogbeat_hits
WHERE contains(_source.log_name, 'IIS-Logging')"""

MATCH_FILTER_SQL = """
SELECT _id AS record_id, _source.log_name AS log_name FROM winlogbeat_hits
WHERE _source.log_name = 'Application'"""

LAND_LOG_DOCUMENTS_SQL = f"""
SELECT DISTINCT ON (index_name, record_id) family, index_name, record_id, event_ts,
       CAST(event_ts AS DATE) AS event_date, log_key, message FROM (
  SELECT 'filebeat' AS family, _index AS index_name, _id AS record_id, {_TS_SQL} AS event_ts,
         _source.source AS log_key, _source.message AS message FROM filebeat_hits
  UNION ALL
  SELECT 'winlogbeat', _index, _id, {_TS_SQL}, _source.log_name, _source.message
  FROM winlogbeat_hits)"""
