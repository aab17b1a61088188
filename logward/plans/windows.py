"""Windows event logs: Security, System and Application tables and inventories."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.hexids import hex_to_decimal
from logward.functions.times import utc_date
from logward.operators import fields as fieldops
from logward.operators.documents import (application_documents, event_time, one_per_record,
                                         security_documents, slice_hits, source_field,
                                         system_documents)
from logward.operators.flatten import blank_placeholders as blank_map
from logward.operators.flatten import event_field, snake_case, trailing_columns as keep_trailing
from logward.operators.lookups import collect_bounded
from logward.operators.ordering import global_rank
from logward.plans.common import output_path
from logward.sources.tables import family_hits

# Security event fields promoted to columns (ed_ + snake case).
SECURITY_KEYS = ["SubjectUserSid", "SubjectUserName", "SubjectDomainName", "SubjectLogonId",
                 "TargetUserName", "LogonType", "IpAddress", "IpPort", "ProcessId", "ProcessName",
                 "HandleId", "ObjectName", "PrivilegeList", "Service"]
# Security fields holding hexadecimal ids, decoded to decimal text.
SECURITY_HEX_KEYS = ["ProcessId", "SubjectLogonId"]
# System event fields kept side by side with the shipper fields.
SYSTEM_KEYS = {"param1": "ed_param1", "param2": "ed_param2", "Binary": "ed_binary"}
# Application event fields.
APPLICATION_KEYS = {**{f"param{i}": f"ed_param{i}" for i in range(1, 15)}, "Data": "ed_data"}
# Fields whose sparsity the Security inventory reports on in any case.
FLATTEN_KEYS = ["ProcessId", "SubjectLogonId", "HandleId", "Service", "ProcessName",
                "PrivilegeList"]


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family_hits(spark, tables_dir, "winlogbeat")


def _docs(hits: DataFrame) -> DataFrame:
    """Envelope and source fields of Windows hits as columns."""
    return hits.select(F.col("_id").alias("record_id"), event_time().alias("event_ts"),
                       *[source_field(n).alias(n) for n in
                         ("log_name", "source_name", "computer_name", "event_id", "level",
                          "process_id", "beat", "event_data")])


def security_table(hits: DataFrame) -> DataFrame:
    """Security records: promoted fields, ``-`` blanked, gaps filled, hex ids decoded."""
    docs = _docs(security_documents(hits)).withColumn("event_data",
                                                      blank_map(F.col("event_data")))
    cols = []
    for key in SECURITY_KEYS:
        value = F.coalesce(event_field(F.col("event_data"), key), F.lit(""))
        if key in SECURITY_HEX_KEYS:
            value = hex_to_decimal(value)
        cols.append(value.alias("ed_" + snake_case(key)))
    return docs.select("record_id", "event_ts", "event_id", "computer_name",
                       F.col("beat.name").alias("beat_name"),
                       F.col("beat.hostname").alias("beat_hostname"), *cols, "event_data")


def system_table(hits: DataFrame) -> DataFrame:
    """System records with shipper fields and selected event fields, uncleaned."""
    docs = _docs(system_documents(hits))
    return docs.select("record_id", "event_ts", "event_id", "source_name", "computer_name",
                       "level", F.col("beat.name").alias("beat_name"),
                       F.col("beat.hostname").alias("beat_hostname"),
                       F.col("beat.version").alias("beat_version"),
                       *[event_field(F.col("event_data"), k).alias(n)
                         for k, n in SYSTEM_KEYS.items()], "event_data")


def application_table(hits: DataFrame) -> DataFrame:
    """Application records: time, process id and event fields, gaps filled with ''."""
    docs = _docs(application_documents(hits))
    return docs.select("record_id", "event_ts", "process_id",
                       *[F.coalesce(event_field(F.col("event_data"), k), F.lit("")).alias(n)
                         for k, n in APPLICATION_KEYS.items()], "event_data")


def write_event_table(table: DataFrame, path: str) -> None:
    """Store an event table in a new folder, partitioned by UTC event date."""
    # Rebalancing by date keeps a few files per date; AQE splits a date that
    # holds a large share of the rows over several tasks.
    (table.withColumn("event_date", utc_date(F.col("event_ts")))
          .hint("rebalance", "event_date")
          .write.partitionBy("event_date").parquet(path))


def _stored(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Store ``table`` as a run of its own below ``path``, so no row of an earlier run is in it."""
    columns = [c for c in table.columns if c != "event_data"]
    run = f"{path}/run={uuid.uuid4().hex}"
    write_event_table(one_per_record(table), run)
    # With the schema given, a run without any record reads as an empty table.
    return spark.read.schema(table.schema).parquet(run).select(*columns)


# ---------------------------------------------------------------- jobs


def security_event_table(spark: SparkSession, tables_dir: str, path: str | None = None,
                         start: str | None = None, end: str | None = None) -> DataFrame:
    """Windows Security audit records as a clean flat table, stored by event date."""
    table = security_table(slice_hits(_hits(spark, tables_dir), start, end))
    return _stored(spark, table, path or output_path(spark, tables_dir, "security_events"))


def system_event_table(spark: SparkSession, tables_dir: str, path: str | None = None,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Windows System records as a flat table, stored by event date."""
    table = system_table(slice_hits(_hits(spark, tables_dir), start, end))
    return _stored(spark, table, path or output_path(spark, tables_dir, "system_events"))


def application_event_table(spark: SparkSession, tables_dir: str, path: str | None = None,
                            start: str | None = None, end: str | None = None) -> DataFrame:
    """Windows Application records as a flat table, stored by event date."""
    table = application_table(slice_hits(_hits(spark, tables_dir), start, end))
    return _stored(spark, table, path or output_path(spark, tables_dir, "application_events"))


def flatten_beat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipper's name, host and version as columns for every Windows document."""
    hits = _hits(spark, tables_dir)
    beat = source_field("beat")
    return one_per_record(hits.select(
        F.col("_id").alias("record_id"), beat.getField("name").alias("beat_name"),
        beat.getField("hostname").alias("beat_hostname"),
        beat.getField("version").alias("beat_version")))


def flatten_event_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen Security event fields as columns, values unchanged."""
    docs = security_documents(_hits(spark, tables_dir))
    ed = source_field("event_data")
    return one_per_record(docs.select(
        F.col("_id").alias("record_id"),
        *[event_field(ed, k).alias("ed_" + snake_case(k)) for k in FLATTEN_KEYS]))


def blank_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Security event field, with the ``-`` placeholder made empty."""
    docs = one_per_record(security_documents(_hits(spark, tables_dir)).select(
        F.col("_id").alias("record_id"), source_field("event_data").alias("event_data")))
    return docs.select("record_id", F.explode(blank_map(F.col("event_data"))).alias("key", "value"))


def hex_to_decimal_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hexadecimal process and logon ids of Security records as decimal text."""
    docs = security_documents(_hits(spark, tables_dir))
    ed = source_field("event_data")
    raw = docs.select(F.col("_id").alias("record_id"),
                      event_field(ed, "ProcessId").alias("process_id_raw"),
                      event_field(ed, "SubjectLogonId").alias("logon_id_raw"))
    return one_per_record(raw.select(
        "record_id", "process_id_raw", hex_to_decimal(F.col("process_id_raw")).alias("process_id_dec"),
        "logon_id_raw", hex_to_decimal(F.col("logon_id_raw")).alias("logon_id_dec")))


def decode_hex_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security fields that hold hex ids throughout, every value decoded."""
    docs = one_per_record(security_documents(_hits(spark, tables_dir)).select(
        F.col("_id").alias("record_id"), source_field("event_data").alias("event_data")))
    return fieldops.decode_hex_fields(docs)


def prune_sparse_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each Security field is missing, and which fields are worth keeping."""
    docs = one_per_record(security_documents(_hits(spark, tables_dir)).select(
        F.col("_id").alias("record_id"), source_field("event_data").alias("event_data")))
    return fieldops.prune_sparse_fields(docs)


def event_data_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-field keys seen per Windows channel, with document counts."""
    docs = one_per_record(_hits(spark, tables_dir).select(
        F.col("_id").alias("record_id"), source_field("log_name").alias("log_name"),
        source_field("event_data").alias("event_data")))
    return fieldops.event_data_keys(docs)


def order_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application records ranked newest first (ties by record id)."""
    docs = one_per_record(application_documents(_hits(spark, tables_dir)).select(
        F.col("_id").alias("record_id"), event_time().alias("event_ts")))
    return global_rank(docs, [F.col("event_ts").desc_nulls_last(), F.col("record_id").asc()])


def trailing_columns(spark: SparkSession, tables_dir: str, n: int = 27) -> DataFrame:
    """Application records: event time and process id plus the last ``n`` event fields.

    The event fields are all keys seen in Application records, flattened in
    code-point order; the key list is an aggregate collected bounded.
    """
    docs = one_per_record(_docs(application_documents(_hits(spark, tables_dir))))
    keys = fieldops.event_data_keys(docs.select("log_name", "event_data"))
    names = sorted(r["key"] for r in collect_bounded(keys.select("key").distinct()))
    used: set[str] = set()
    columns = {}
    for key in names:
        name = "ed_" + snake_case(key)
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        columns[name] = F.coalesce(event_field(F.col("event_data"), key), F.lit(""))
    flat = docs.select("record_id", "event_ts", "process_id",
                       *[c.alias(n) for n, c in columns.items()])
    return keep_trailing(flat, ["record_id", "event_ts", "process_id"], n)


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the raw
# tables registered as views under their own names.

_EVENT_TS_SQL = r"""CASE WHEN regexp_full_match(s."@timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
  THEN try_cast(replace(replace(s."@timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

_HEX_SQL = r"""CASE WHEN {0} = '' THEN ''
  WHEN regexp_full_match({0}, '(0[xX])?[0-9A-Fa-f]{{1,16}}')
  THEN CAST(CAST('0x' || regexp_replace({0}, '^0[xX]', '') AS UBIGINT) AS VARCHAR) END"""


def _docs_sql(where: str) -> str:
    return f"""WITH docs AS (
  SELECT DISTINCT ON (_id) _id AS record_id, _source AS s FROM winlogbeat_hits WHERE {where})
"""


_SECURITY = "ends_with(_source.log_name, 'Security')"
_SYSTEM = "ends_with(_source.log_name, 'System')"
_APPLICATION = "_source.log_name = 'Application'"

SECURITY_EVENT_TABLE_SQL = _docs_sql(_SECURITY) + ", blanked AS (SELECT record_id, " + \
    _EVENT_TS_SQL + " AS event_ts, s.event_id AS event_id, s.computer_name AS computer_name, " + \
    "s.beat.name AS beat_name, s.beat.hostname AS beat_hostname, " + ", ".join(
        f"coalesce(CASE WHEN s.event_data['{k}'] = '-' THEN '' ELSE s.event_data['{k}'] END, '')"
        f" AS ed_{snake_case(k)}" for k in SECURITY_KEYS) + " FROM docs)\nSELECT record_id, " + \
    "event_ts, event_id, computer_name, beat_name, beat_hostname, " + ", ".join(
        (_HEX_SQL.format(f"ed_{snake_case(k)}") + f" AS ed_{snake_case(k)}")
        if k in SECURITY_HEX_KEYS else f"ed_{snake_case(k)}" for k in SECURITY_KEYS) + " FROM blanked"

SYSTEM_EVENT_TABLE_SQL = _docs_sql(_SYSTEM) + "SELECT record_id, " + _EVENT_TS_SQL + \
    """ AS event_ts, s.event_id AS event_id, s.source_name AS source_name,
  s.computer_name AS computer_name, s.level AS level, s.beat.name AS beat_name,
  s.beat.hostname AS beat_hostname, s.beat.version AS beat_version,
  s.event_data['param1'] AS ed_param1, s.event_data['param2'] AS ed_param2,
  s.event_data['Binary'] AS ed_binary FROM docs"""

APPLICATION_EVENT_TABLE_SQL = _docs_sql(_APPLICATION) + "SELECT record_id, " + _EVENT_TS_SQL + \
    " AS event_ts, s.process_id AS process_id, " + ", ".join(
        f"coalesce(s.event_data['{k}'], '') AS {n}" for k, n in APPLICATION_KEYS.items()) + \
    " FROM docs"

FLATTEN_BEAT_SQL = """SELECT DISTINCT ON (_id) _id AS record_id, _source.beat.name AS beat_name,
  _source.beat.hostname AS beat_hostname, _source.beat.version AS beat_version
FROM winlogbeat_hits"""

FLATTEN_EVENT_DATA_SQL = _docs_sql(_SECURITY) + "SELECT record_id, " + ", ".join(
    f"s.event_data['{k}'] AS ed_{snake_case(k)}" for k in FLATTEN_KEYS) + " FROM docs"

BLANK_PLACEHOLDERS_SQL = _docs_sql(_SECURITY) + """, pairs AS (
  SELECT record_id, unnest(map_entries(s.event_data)) AS e FROM docs)
SELECT record_id, e.key AS key, CASE WHEN e.value = '-' THEN '' ELSE e.value END AS value FROM pairs"""

HEX_TO_DECIMAL_SQL = _docs_sql(_SECURITY) + """, raw AS (
  SELECT record_id, s.event_data['ProcessId'] AS process_id_raw,
         s.event_data['SubjectLogonId'] AS logon_id_raw FROM docs)
SELECT record_id, process_id_raw, """ + _HEX_SQL.format("process_id_raw") + \
    " AS process_id_dec, logon_id_raw, " + _HEX_SQL.format("logon_id_raw") + \
    " AS logon_id_dec FROM raw"

DECODE_HEX_FIELDS_SQL = _docs_sql(_SECURITY) + r""", pairs AS (
  SELECT record_id, e.key AS key, CASE WHEN e.value = '-' THEN '' ELSE e.value END AS raw
  FROM (SELECT record_id, unnest(map_entries(s.event_data)) AS e FROM docs)),
hex_keys AS (
  SELECT key FROM pairs GROUP BY key
  HAVING count(*) FILTER (WHERE raw IS NOT NULL AND raw <> '') > 0
     AND bool_and(regexp_full_match(raw, '0[xX][0-9A-Fa-f]{1,16}'))
         FILTER (WHERE raw IS NOT NULL AND raw <> ''))
SELECT record_id, key, raw, """ + _HEX_SQL.format("raw") + """ AS decoded
FROM pairs WHERE key IN (SELECT key FROM hex_keys)"""

PRUNE_SPARSE_FIELDS_SQL = _docs_sql(_SECURITY) + """, n AS (SELECT count(*) AS total FROM docs),
present AS (
  SELECT k AS key, count(*) AS docs FROM (SELECT unnest(map_keys(s.event_data)) AS k FROM docs)
  GROUP BY k)
SELECT key, CAST((n.total - docs) AS DOUBLE) / n.total AS null_share,
       (CAST((n.total - docs) AS DOUBLE) / n.total < 0.9)
       OR key IN ('Service', 'ProcessName', 'PrivilegeList', 'HandleId') AS kept
FROM present, n"""

EVENT_DATA_KEYS_SQL = """WITH docs AS (SELECT DISTINCT ON (_id) _id, _source AS s FROM winlogbeat_hits)
SELECT log_name, key, count(*) AS docs FROM (
  SELECT s.log_name AS log_name, unnest(map_keys(s.event_data)) AS key FROM docs)
GROUP BY log_name, key"""

ORDER_LOGS_SQL = _docs_sql(_APPLICATION) + ", t AS (SELECT record_id, " + _EVENT_TS_SQL + \
    """ AS event_ts FROM docs)
SELECT record_id, event_ts,
       CAST(row_number() OVER (ORDER BY event_ts DESC NULLS LAST, record_id) AS INTEGER) AS rank
FROM t"""
