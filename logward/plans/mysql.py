"""MySQL general logs: parsing, SQL-injection features, scoring and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions import mysql as sqlf
from logward.functions.times import parse_log_time
from logward.operators.alerts import window_alerts
from logward.operators.documents import (event_time, mysql_documents, one_per_record,
                                         slice_hits, source_field, spread)
from logward.operators.scoring import LinearDetector
from logward.plans.common import load_detector
from logward.sources.tables import family_hits

LOG_COLUMNS = ["record_id", "event_ts", "source", "message", "servertime", "entry_type",
               "query", "command", "where_clause"]


def split_lines(hits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """General-log documents with the raw line split into its three fields."""
    docs = spread(mysql_documents(hits).select(
        F.col("_id").alias("record_id"), event_time().alias("event_ts"),
        source_field("source").alias("source"), source_field("message").alias("message"), *keep))
    parts = sqlf.split_general_log(F.col("message"))
    return docs.select("record_id", "event_ts", "source", "message",
                       parts["servertime_text"].alias("servertime_text"),
                       parts["entry_type_raw"].alias("entry_type_raw"),
                       parts["query"].alias("query"), *keep)


def mysql_log_table(hits: DataFrame, literal: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per general-log hit: server time, entry type, statement, command, WHERE.

    Repeated hits are not removed here; row-level outputs call
    :func:`one_per_record` once they are narrow.
    """
    lines = split_lines(hits, keep)
    return lines.select(
        "record_id", "event_ts", "source", "message",
        parse_log_time(F.col("servertime_text")).alias("servertime"),
        sqlf.entry_type(F.col("entry_type_raw"), literal).alias("entry_type"),
        "query",
        sqlf.sql_command(F.col("query"), literal).alias("command"),
        sqlf.where_clause(F.col("query")).alias("where_clause"), *keep)


def sql_feature_table(logs: DataFrame, literal: bool = False,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """The eleven SQL-injection features of each log row, never null.

    ``keep`` names log columns carried along (for custom feature steps).
    """
    q = F.coalesce(F.col("query"), F.lit(""))
    flags = sqlf.command_flags(F.col("command"), literal)
    feats = {
        "is_select": flags["is_select"], "is_create": flags["is_create"],
        "is_insert": flags["is_insert"], "is_alter": flags["is_alter"],
        "is_drop": flags["is_drop"],
        "cleaned_query_length": sqlf.cleaned_query_length(q),
        "sleep_check": sqlf.sleep_check(q, literal),
        "complexity": sqlf.sql_complexity(q),
        "comment_check": sqlf.comment_check(q, literal),
        "hex_check": sqlf.hex_check(q),
        "repeats": sqlf.adjacent_repeats(q),
    }
    return logs.select("record_id", "event_ts", *keep,
                       *[feats[n].cast("int").alias(n) for n in sqlf.SQL_FEATURES])


def label_sql(features: DataFrame, detector, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score SQL feature rows: ``record_id, event_ts, label_id, label``.

    A trained detector gives no ``label_id``.
    """
    if not isinstance(detector, LinearDetector):
        return detector.predict(features)
    label_id, label = detector.predict({n: F.col(n) for n in sqlf.SQL_FEATURES})
    return features.select("record_id", "event_ts", *keep, label_id.alias("label_id"),
                           label.alias("label"))


def label_mysql_hits(hits: DataFrame, detector, features_fn=None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Hits -> labelled DB documents (copies not removed; sets ignore them).

    ``features_fn`` lets a caller add or replace feature columns before
    scoring; it receives the feature table (with ``query`` and ``command``
    carried along) and returns it.  ``keep`` names hit columns carried along.
    """
    if features_fn is None:
        feats = sql_feature_table(mysql_log_table(hits, keep=keep), keep=keep)
    else:
        feats = sql_feature_table(mysql_log_table(hits, keep=keep), keep=("query", "command", *keep))
    if features_fn is not None:
        feats = feats.transform(features_fn)
    return label_sql(feats, detector, keep)


# ---------------------------------------------------------------- jobs


def mysql_logs(spark: SparkSession, tables_dir: str, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """MySQL general-log table: server time, entry type, statement, command, WHERE.

    With ``start`` and ``end``, only the documents of that slice.
    """
    hits = slice_hits(family_hits(spark, tables_dir, "filebeat"), start, end)
    return one_per_record(mysql_log_table(hits))


def mysql_logs_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The general-log table with entry type and command as the legacy code cut them."""
    return one_per_record(mysql_log_table(family_hits(spark, tables_dir, "filebeat"),
                                          literal=True))


def split_general_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each general-log line split into server time text, raw entry type and statement."""
    lines = split_lines(family_hits(spark, tables_dir, "filebeat"))
    return one_per_record(lines.select("record_id", "servertime_text", "entry_type_raw",
                                       "query"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipper timestamps and MySQL server times parsed as UTC; bad text gives null."""
    lines = split_lines(family_hits(spark, tables_dir, "filebeat"))
    return one_per_record(lines.select(
        "record_id", "event_ts", "servertime_text",
        parse_log_time(F.col("servertime_text")).alias("servertime")))


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mysql_log_table(family_hits(spark, tables_dir, "filebeat"))


def command_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which SQL verbs each statement's first word contains."""
    logs = _logs(spark, tables_dir)
    flags = sqlf.command_flags(F.col("command"))
    return one_per_record(logs.select("record_id", "command",
                                      *[c.alias(n) for n, c in flags.items()]))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements without ASCII punctuation, and their remaining length."""
    logs = _logs(spark, tables_dir)
    return one_per_record(logs.select(
        "record_id", sqlf.strip_punctuation(F.col("query")).alias("cleaned_query"),
        sqlf.cleaned_query_length(F.col("query")).alias("cleaned_query_length")))


def sleep_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements calling a delay function (time-based injection)."""
    logs = _logs(spark, tables_dir)
    return one_per_record(logs.select("record_id",
                                      sqlf.sleep_check(F.col("query")).alias("sleep_check")))


def sql_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement complexity: counted upper-case SQL keywords."""
    logs = _logs(spark, tables_dir)
    return one_per_record(logs.select("record_id",
                                      sqlf.sql_complexity(F.col("query")).alias("complexity")))


def comment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements containing SQL comment markers."""
    logs = _logs(spark, tables_dir)
    return one_per_record(logs.select("record_id",
                                      sqlf.comment_check(F.col("query")).alias("comment_check")))


def hex_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements holding a hexadecimal literal or hex-looking token."""
    logs = _logs(spark, tables_dir)
    return one_per_record(logs.select("record_id",
                                      sqlf.hex_check(F.col("query")).alias("hex_check")))


def adjacent_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest repetition of a word following itself (column-count probing)."""
    logs = _logs(spark, tables_dir)
    return one_per_record(logs.select("record_id",
                                      sqlf.adjacent_repeats(F.col("query")).alias("repeats")))


def sql_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven-column SQL-injection feature vector of every DB document."""
    return one_per_record(sql_feature_table(_logs(spark, tables_dir)))


def sql_features_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL feature vector as the legacy detector computed it."""
    logs = mysql_log_table(family_hits(spark, tables_dir, "filebeat"), literal=True)
    return one_per_record(sql_feature_table(logs, literal=True))


def mysql_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every DB document scored by the fixed linear DB detector."""
    detector = load_detector(spark, tables_dir, "DB")
    return one_per_record(label_mysql_hits(family_hits(spark, tables_dir, "filebeat"), detector))


def mysql_alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly DB alert rows, computed but not stored."""
    detector = load_detector(spark, tables_dir, "DB")
    labeled = label_mysql_hits(family_hits(spark, tables_dir, "filebeat"), detector)
    return window_alerts(labeled, "DB")


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the raw
# tables registered as views under their own names.  Tests compare each
# job with its statement.

ISO_UTC_SQL = r"""CASE WHEN regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?Z')
  THEN try_cast(replace(replace({0}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

LEGACY_SQL = r"""CASE WHEN regexp_full_match({0}, '\d{{6}} +\d{{1,2}}:\d{{2}}:\d{{2}}')
  THEN try_strptime('20' || regexp_replace({0}, ' +', ' ', 'g'), '%Y%m%d %-H:%M:%S') END"""

GENERAL_LOG_LINES_SQL = rf"""
WITH hits AS (
  SELECT DISTINCT ON (_id) _id AS record_id, _source AS s FROM filebeat_hits
  WHERE ends_with(_source.source, 'general.log')),
lines AS (
  SELECT record_id, {ISO_UTC_SQL.format('s."@timestamp"')} AS event_ts,
         s.source AS source, s.message AS message, string_split(s.message, chr(9)) AS f
  FROM hits),
fields AS (
  SELECT record_id, event_ts, source, message,
         CASE WHEN len(f) = 3 THEN f[1] ELSE '' END AS servertime_text,
         CASE WHEN len(f) = 3 THEN f[2] ELSE '' END AS entry_type_raw,
         CASE WHEN len(f) = 3 THEN f[3] ELSE replace(message, chr(9), ' ') END AS query
  FROM lines),
logs AS (
  SELECT *, coalesce({ISO_UTC_SQL.format('servertime_text')},
                     {LEGACY_SQL.format('servertime_text')}) AS servertime,
         regexp_replace(entry_type_raw, '^\s*\d+\s+', '') AS entry_type,
         CASE WHEN entry_type_raw = '' THEN ''
              WHEN strpos(entry_type_raw, ' ') > 0 THEN substr(entry_type_raw, strpos(entry_type_raw, ' '))
              ELSE right(entry_type_raw, 1) END AS entry_type_literal,
         split_part(query, ' ', 1) AS command,
         CASE WHEN strpos(query, ' ') > 0 THEN split_part(query, ' ', 1)
              WHEN query = '' THEN '' ELSE left(query, length(query) - 1) END AS command_literal,
         CASE WHEN strpos(query, 'WHERE') > 0 THEN substr(query, strpos(query, 'WHERE') + 6)
              ELSE '' END AS where_clause,
         regexp_extract_all(query, '[\p{{L}}\p{{N}}_]+') AS toks
  FROM fields),
pairs AS (
  SELECT *, list_transform(list_filter(range(1, len(toks)), lambda i: toks[i] = toks[i + 1]),
                           lambda i: toks[i]) AS followers
  FROM logs),
feats AS (
  SELECT *,
    length(regexp_replace(query, '[!-/:-@\[-`{{-~]', '', 'g')) AS cleaned_query_length,
    CAST(contains(query, 'SLEEP') OR contains(query, 'WAITFOR') OR contains(query, 'DELAY')
         OR contains(query, 'pg_sleep') OR contains(query, 'sleep') AS INTEGER) AS sleep_check,
    CAST(contains(query, 'SLEEP') AS INTEGER) AS sleep_check_literal,
    CAST((length(query) - length(replace(query, 'FROM', ''))) // 4
       + (length(query) - length(replace(query, 'SELECT', ''))) // 6
       + (length(query) - length(replace(query, 'INSERT', ''))) // 6
       + (length(query) - length(replace(query, 'UPDATE', ''))) // 6
       + (length(query) - length(replace(query, 'MERGE', ''))) // 5
       + (length(query) - length(replace(query, 'JOIN', ''))) // 4
       + (length(query) - length(replace(query, 'WHERE', ''))) // 5
       + (length(query) - length(replace(query, 'GROUP BY', ''))) // 8
       + (length(query) - length(replace(query, 'ORDER BY', ''))) // 8
       + (length(query) - length(replace(query, 'WHEN', ''))) // 4
       + (length(query) - length(replace(query, 'UNION', ''))) // 5 AS INTEGER) AS complexity,
    CAST(contains(query, '--') OR contains(query, '*/') OR contains(query, '/*') AS INTEGER) AS comment_check,
    CAST(contains(query, '--') AS INTEGER) AS comment_check_literal,
    CAST(coalesce(list_bool_or(list_transform(toks, lambda t:
           regexp_full_match(t, '(0[xX])?[0-9A-Fa-f]+') AND regexp_matches(t, '[0-9]')
           AND regexp_matches(t, '[A-Za-z]'))), false) AS INTEGER) AS hex_check,
    CASE WHEN len(followers) = 0 THEN 0
         ELSE list_max(list_transform(list_distinct(followers),
                lambda v: len(list_filter(followers, lambda y: y = v)))) + 1 END AS repeats
  FROM pairs)
"""

MYSQL_LOGS_SQL = GENERAL_LOG_LINES_SQL + """
SELECT record_id, event_ts, source, message, servertime, entry_type, query, command, where_clause
FROM feats"""

MYSQL_LOGS_LITERAL_SQL = GENERAL_LOG_LINES_SQL + """
SELECT record_id, event_ts, source, message, servertime, entry_type_literal AS entry_type, query,
       command_literal AS command, where_clause
FROM feats"""

SPLIT_GENERAL_LOG_SQL = GENERAL_LOG_LINES_SQL + """
SELECT record_id, servertime_text, entry_type_raw, query FROM feats"""

PARSE_TIMESTAMP_SQL = GENERAL_LOG_LINES_SQL + """
SELECT record_id, event_ts, servertime_text, servertime FROM feats"""

COMMAND_FLAGS_SQL = GENERAL_LOG_LINES_SQL + """
SELECT record_id, command,
  CAST(contains(lower(command), 'select') AS INTEGER) AS is_select,
  CAST(contains(lower(command), 'update') AS INTEGER) AS is_update,
  CAST(contains(lower(command), 'create') AS INTEGER) AS is_create,
  CAST(contains(lower(command), 'delete') AS INTEGER) AS is_delete,
  CAST(contains(lower(command), 'insert') AS INTEGER) AS is_insert,
  CAST(contains(lower(command), 'alter') AS INTEGER) AS is_alter,
  CAST(contains(lower(command), 'drop') AS INTEGER) AS is_drop
FROM feats"""

STRIP_PUNCTUATION_SQL = GENERAL_LOG_LINES_SQL + r"""
SELECT record_id, regexp_replace(query, '[!-/:-@\[-`{-~]', '', 'g') AS cleaned_query,
       cleaned_query_length FROM feats"""

SLEEP_CHECK_SQL = GENERAL_LOG_LINES_SQL + "SELECT record_id, sleep_check FROM feats"
SQL_COMPLEXITY_SQL = GENERAL_LOG_LINES_SQL + "SELECT record_id, complexity FROM feats"
COMMENT_CHECK_SQL = GENERAL_LOG_LINES_SQL + "SELECT record_id, comment_check FROM feats"
HEX_CHECK_SQL = GENERAL_LOG_LINES_SQL + "SELECT record_id, hex_check FROM feats"
ADJACENT_REPEATS_SQL = GENERAL_LOG_LINES_SQL + "SELECT record_id, repeats FROM feats"

_FEATURE_LIST_SQL = """
  CAST(contains(lower({cmd}), 'select') AS INTEGER) AS is_select,
  CAST(contains(lower({cmd}), 'create') AS INTEGER) AS is_create,
  CAST(contains(lower({cmd}), 'insert') AS INTEGER) AS is_insert,
  CAST(contains(lower({cmd}), 'alter') AS INTEGER) AS is_alter,
  CAST(contains(lower({cmd}), 'drop') AS INTEGER) AS is_drop,
  cleaned_query_length, {sleep} AS sleep_check, complexity, {comment} AS comment_check,
  hex_check, repeats"""

SQL_FEATURES_SQL = GENERAL_LOG_LINES_SQL + "SELECT record_id, event_ts," + _FEATURE_LIST_SQL.format(
    cmd="command", sleep="sleep_check", comment="comment_check") + " FROM feats"

SQL_FEATURES_LITERAL_SQL = GENERAL_LOG_LINES_SQL + "SELECT record_id, event_ts," + \
    _FEATURE_LIST_SQL.format(cmd="command_literal", sleep="sleep_check_literal",
                             comment="comment_check_literal") + " FROM feats"

DB_SCORES_SQL = GENERAL_LOG_LINES_SQL + ", vec AS (SELECT record_id, event_ts," + \
    _FEATURE_LIST_SQL.format(cmd="command", sleep="sleep_check", comment="comment_check") + """
  FROM feats),
long AS (
  UNPIVOT (SELECT record_id, event_ts, 1 AS bias, * EXCLUDE (record_id, event_ts) FROM vec)
  ON COLUMNS(* EXCLUDE (record_id, event_ts)) INTO NAME feature VALUE value),
classes AS (SELECT DISTINCT label_id, label FROM model_labels WHERE family = 'DB'),
scores AS (
  SELECT d.record_id, d.event_ts, c.label_id, c.label,
         coalesce(sum(w.weight * l.value), 0) AS score
  FROM (SELECT DISTINCT record_id, event_ts FROM vec) d
  CROSS JOIN classes c
  LEFT JOIN long l ON l.record_id = d.record_id
  LEFT JOIN (SELECT DISTINCT label_id, feature, weight FROM detector_weights WHERE family = 'DB') w
    ON w.label_id = c.label_id AND w.feature = l.feature
  GROUP BY ALL),
best AS (
  SELECT record_id, event_ts, label_id, label FROM scores
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY score DESC, label_id) = 1)
"""

MYSQL_PREDICTIONS_SQL = DB_SCORES_SQL + "SELECT record_id, event_ts, label_id, label FROM best"

MYSQL_ATTACK_ALERTS_SQL = DB_SCORES_SQL + """
, windows AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
         array_to_string(list_sort(list_distinct(list(label) FILTER (WHERE label <> 'clean'))), ' ') AS attacks
  FROM best WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT window_start, 'DB' AS log_type, attacks, 'ALERT! DB has detected attacks.' AS subject,
       'DB has detected the following attacks: ' || attacks || chr(10) AS body
FROM windows WHERE attacks <> ''"""
