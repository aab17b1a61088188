"""IIS request records: flat table, request gaps, web features, scoring, alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions import web as webf
from logward.functions.times import server_time
from logward.operators.alerts import window_alerts
from logward.operators.documents import (event_time, iis_documents, one_per_record,
                                         source_field, spread, time_range)
from logward.operators.flatten import event_field
from logward.operators.gaps import time_between_requests as add_request_gaps
from logward.operators import lookups
from logward.operators.lookups import (allowlist_entries, fit_ports, fit_vocabulary as top_words,
                                       vocabulary_words)
from logward.operators.scoring import LinearDetector
from logward.plans.common import load_detector
from logward.sources.tables import family_hits, read_table

# Output column -> W3C field in event_data.
IIS_FIELDS = {
    "c_ip": "c-ip", "s_ip": "s-ip", "cs_method": "cs-method", "cs_uri_query": "cs-uri-query",
    "cs_uri_stem": "cs-uri-stem", "cs_cookie": "csCookie", "cs_referer": "csReferer",
    "cs_user_agent": "csUser-Agent", "s_port": "s-port", "sc_status": "sc-status",
}
LOG_COLUMNS = ["record_id", "event_ts", "servertime", "time_between_requests", "c_ip",
               "cs_bytes", "sc_bytes", "s_ip", "cs_method", "cs_uri_query", "cs_uri_stem",
               "cs_cookie", "cs_referer", "cs_user_agent", "s_port", "sc_status"]
RAW_REQUEST_FIELDS = ("c_ip", "cs_method", "cs_uri_stem", "cs_uri_query", "sc_status",
                      "cs_user_agent")
FEATURE_COLUMNS = ["record_id", "event_ts", "port_flags", *webf.STATUS_FEATURES, "vocab_flags",
                   "time_between_requests", "cs_bytes", "sc_bytes", "unknown_agent"]


def request_columns() -> list[Column]:
    """Ids, times, byte counts and W3C fields of a hit as columns."""
    ed = source_field("event_data")
    return [F.col("_id").alias("record_id"), event_time().alias("event_ts"),
            server_time(event_field(ed, "date"), event_field(ed, "time")).alias("servertime"),
            event_field(ed, "cs-bytes").try_cast("long").alias("cs_bytes"),
            event_field(ed, "sc-bytes").try_cast("long").alias("sc_bytes"),
            *[event_field(ed, key).alias(name) for name, key in IIS_FIELDS.items()]]


def iis_fields(hits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """IIS hits flattened to one row each, before copies are removed and gaps added."""
    return spread(iis_documents(hits).select(*request_columns(), *keep))


def iis_log_table(hits: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """One row per IIS document with its request gap (copies removed first)."""
    docs = one_per_record(iis_fields(hits))
    return add_request_gaps(docs, bucket_seconds=bucket_seconds).select(*LOG_COLUMNS)


class WebFeaturizer:
    """Fixed lookups that turn IIS rows into web features.

    ``ports`` and ``vocabulary`` are fixed once (fitted or loaded) and kept
    with the features so the vector layout never changes between runs.
    ``literal=True`` reads the HTTP method where the query string and
    status were meant, as the legacy feature code did.
    """

    # Allowlists up to this many entries are inlined as an ``isin`` test;
    # longer ones are broadcast and joined, which keeps the plan small.
    INLINE_ALLOWLIST = 1000

    def __init__(self, ports: list[str], vocabulary: list[str], allowlist: list[str],
                 literal: bool = False):
        self.ports = list(ports)
        self.vocabulary = list(vocabulary)
        self.allowlist = list(allowlist)
        self.literal = literal

    def unknown_agent(self, agent: Column) -> Column:
        """1 unless the normalised agent is an allowlist entry (inline form)."""
        known = webf.normalize_agent(agent).isin(*self.allowlist) if self.allowlist else F.lit(False)
        return F.when(F.coalesce(known, F.lit(False)), F.lit(0)).otherwise(F.lit(1))

    def with_agent_flag(self, logs: DataFrame, agent: str = "cs_user_agent",
                        out: str = "unknown_agent") -> DataFrame:
        """Add ``out``: 1 unless the normalised ``agent`` is an allowlist entry.

        A short allowlist is an inline test.  A longer one (already bounded
        when it was loaded) is broadcast and left-joined on the normalised
        agent; its entries are distinct, so the join adds no rows.
        """
        if len(self.allowlist) <= self.INLINE_ALLOWLIST:
            return logs.withColumn(out, self.unknown_agent(F.col(agent)))
        entries = logs.sparkSession.createDataFrame(
            [(e,) for e in sorted(set(self.allowlist))], "_agent string")
        keyed = logs.withColumn("_agent", webf.normalize_agent(F.col(agent)))
        joined = keyed.join(F.broadcast(entries.withColumn("_known", F.lit(True))), "_agent", "left")
        flag = F.when(F.col("_known").isNotNull(), F.lit(0)).otherwise(F.lit(1))
        return joined.withColumn(out, flag).drop("_agent", "_known")

    def columns(self, with_ports: bool = True) -> dict[str, Column]:
        text = F.col("cs_method") if self.literal else F.col("cs_uri_query")
        status = F.col("cs_method") if self.literal else F.col("sc_status")
        cols: dict[str, Column] = {}
        if with_ports:
            cols["port_flags"] = webf.one_hot(F.col("s_port"), self.ports)
        cols.update(webf.status_flags(status))
        cols["vocab_flags"] = webf.vocabulary_flags(text, self.vocabulary)
        cols["time_between_requests"] = F.coalesce(F.col("time_between_requests"), F.lit(0.0))
        cols["cs_bytes"] = F.coalesce(F.col("cs_bytes"), F.lit(0).cast("long"))
        cols["sc_bytes"] = F.coalesce(F.col("sc_bytes"), F.lit(0).cast("long"))
        cols["unknown_agent"] = F.col("unknown_agent")
        return cols

    def transform(self, logs: DataFrame, with_ports: bool = True,
                  keep: tuple[str, ...] = ()) -> DataFrame:
        cols = self.columns(with_ports)
        return self.with_agent_flag(logs).select("record_id", "event_ts", *keep, *[c.alias(n) for n, c in cols.items()])

    @staticmethod
    def detector_inputs(features: DataFrame, vocabulary: list[str]) -> dict[str, Column]:
        """Feature name -> value as the IIS detector names them."""
        names = {s: F.col(s) for s in webf.STATUS_FEATURES}
        names["unknown_agent"] = F.col("unknown_agent")
        for pos in range(len(vocabulary)):
            names[f"vocab_{pos}"] = F.get(F.col("vocab_flags"), pos)
        return names


def load_featurizer(spark: SparkSession, tables_dir: str, logs: DataFrame | None = None,
                    literal: bool = False) -> WebFeaturizer:
    """Featurizer with the allowlist and vocabulary tables; ports fitted on ``logs``."""
    ports = fit_ports(logs) if logs is not None else []
    return WebFeaturizer(ports, vocabulary_words(read_table(spark, tables_dir, "uri_vocabulary")),
                         allowlist_entries(read_table(spark, tables_dir, "agent_allowlist")),
                         literal=literal)


def label_web(features: DataFrame, detector, vocabulary: list[str],
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Score web feature rows: ``record_id, event_ts, label_id, label``.

    A trained detector gives no ``label_id``.
    """
    if not isinstance(detector, LinearDetector):
        return detector.predict(features)
    label_id, label = detector.predict(WebFeaturizer.detector_inputs(features, vocabulary))
    return features.select("record_id", "event_ts", *keep, label_id.alias("label_id"),
                           label.alias("label"))


def label_requests(requests: DataFrame, featurizer: WebFeaturizer, detector: LinearDetector,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Label requests without working out their gaps, which a linear detector doesn't read.

    No request is shuffled by client, so a busy one costs no more than others.
    """
    rows = requests.withColumn("time_between_requests", F.lit(None).cast("double"))
    feats = featurizer.transform(rows, with_ports=False, keep=keep)
    return label_web(feats, detector, featurizer.vocabulary, keep)


def label_iis_logs(logs: DataFrame, featurizer: WebFeaturizer, detector,
                   features_fn=None) -> DataFrame:
    """IIS log rows -> labels, by a linear or a trained detector.

    The linear detector reads no port flags.

    ``features_fn`` receives the feature table with the raw request fields
    carried along and returns it with features added or replaced.
    """
    ports = not isinstance(detector, LinearDetector)
    if features_fn is None:
        feats = featurizer.transform(logs, with_ports=ports)
    else:
        feats = featurizer.transform(logs, with_ports=ports, keep=RAW_REQUEST_FIELDS)
        feats = feats.transform(features_fn)
    return label_web(feats, detector, featurizer.vocabulary)


# ---------------------------------------------------------------- jobs


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return family_hits(spark, tables_dir, "winlogbeat")


def iis_logs(spark: SparkSession, tables_dir: str, start: str | None = None,
             end: str | None = None) -> DataFrame:
    """IIS request records as a flat table with server time, bytes and request gaps.

    With ``start`` and ``end``, only the records of that slice; their gaps reach back before it.
    """
    logs = iis_log_table(_hits(spark, tables_dir))
    return logs if start is None or end is None else time_range(logs, start, end)


def time_between_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the same client's previous request, over all IIS records."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)))
    return add_request_gaps(docs).select("record_id", "c_ip", "servertime",
                                         "time_between_requests")


def time_between_requests_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request gaps restarting every hour of event time, whole days dropped."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)))
    sliced = docs.withColumn("_slice", F.floor(F.unix_seconds("event_ts") / F.lit(3600)))
    return add_request_gaps(sliced, slice_col="_slice", modulo_day=True).select(
        "record_id", "c_ip", "servertime", "time_between_requests")


def web_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web-request feature vector of every IIS record (port list fitted on the input)."""
    logs = iis_log_table(_hits(spark, tables_dir))
    return load_featurizer(spark, tables_dir, logs).transform(logs).select(*FEATURE_COLUMNS)


def web_features_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web features as the legacy feature code computed them, reading the HTTP method."""
    logs = iis_log_table(_hits(spark, tables_dir))
    featurizer = load_featurizer(spark, tables_dir, logs, literal=True)
    return featurizer.transform(logs).select(*FEATURE_COLUMNS)


def iis_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every IIS record scored by the fixed linear IIS detector."""
    logs = iis_log_table(_hits(spark, tables_dir))
    featurizer = load_featurizer(spark, tables_dir)
    return label_iis_logs(logs, featurizer, load_detector(spark, tables_dir, "IIS"))


def iis_alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly IIS alert rows, computed but not stored.  Gaps are computed before scoring."""
    logs = iis_log_table(_hits(spark, tables_dir))
    featurizer = load_featurizer(spark, tables_dir)
    labeled = label_iis_logs(logs, featurizer, load_detector(spark, tables_dir, "IIS"))
    return window_alerts(labeled, "IIS")


def server_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IIS ``date`` and ``time`` fields of every request record, joined and parsed as UTC."""
    ed = source_field("event_data")
    docs = iis_documents(_hits(spark, tables_dir)).select(
        F.col("_id").alias("record_id"), event_field(ed, "date").alias("date"),
        event_field(ed, "time").alias("time"))
    return one_per_record(docs).select(
        "record_id", "date", "time", server_time(F.col("date"), F.col("time")).alias("servertime"))


def load_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The browser allowlist: distinct non-blank raw lines, kept untrimmed."""
    return lookups.load_allowlist(read_table(spark, tables_dir, "agent_allowlist"))


def flag_unknown_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised user agents and whether each is missing from the browser allowlist."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)))
    featurizer = load_featurizer(spark, tables_dir)
    return featurizer.with_agent_flag(docs).select(
        "record_id", webf.normalize_agent(F.col("cs_user_agent")).alias("user_agent"),
        "unknown_agent")


def unusual_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose HTTP method is not one of the five ordinary ones."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)))
    return docs.select("record_id", "cs_method",
                       webf.unusual_method(F.col("cs_method")).alias("unusual_method"))


def vocabulary_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vocabulary words occur as tokens of each request's query string."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)))
    words = vocabulary_words(read_table(spark, tables_dir, "uri_vocabulary"))
    return docs.select("record_id",
                       webf.vocabulary_flags(F.col("cs_uri_query"), words).alias("vocab_flags"))


def status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six HTTP status codes marked on each request by substring test."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)))
    flags = webf.status_flags(F.col("sc_status"))
    return docs.select("record_id", "sc_status", *[c.alias(n) for n, c in flags.items()])


def one_hot_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server ports one-hot encoded against the port list fitted on the input."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)))
    ports = fit_ports(docs)
    return docs.select("record_id", "s_port",
                       webf.one_hot(F.col("s_port"), ports).alias("port_flags"))


def fit_vocabulary(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent query-string words across all IIS requests."""
    docs = one_per_record(iis_fields(_hits(spark, tables_dir)).select("record_id",
                                                                      "cs_uri_query"))
    return top_words(docs, "cs_uri_query", k)


def extract_referer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referring URLs pulled from the free-text ``CustomFields`` some sites log."""
    hits = iis_documents(_hits(spark, tables_dir))
    ed = source_field("event_data")
    rows = hits.filter(F.coalesce(F.map_contains_key(ed, F.lit("CustomFields")), F.lit(False)))
    out = rows.select(F.col("_id").alias("record_id"),
                      event_field(ed, "CustomFields").alias("custom_fields"))
    return one_per_record(out.withColumn("referer",
                                         webf.extract_referer(F.col("custom_fields"))))


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the raw
# tables registered as views under their own names.

_STRIP_SQL = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

IIS_DOCS_SQL = r"""
WITH hits AS (
  SELECT DISTINCT ON (_id) _id AS record_id, _source AS s FROM winlogbeat_hits
  WHERE contains(_source.log_name, 'IIS-Logging')),
f AS (
  SELECT record_id,
    CASE WHEN regexp_full_match(s."@timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN try_cast(replace(replace(s."@timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_ts,
    try_strptime(s.event_data['date'] || ' ' || s.event_data['time'], '%Y-%m-%d %H:%M:%S') AS servertime,
    s.event_data['c-ip'] AS c_ip,
    try_cast(s.event_data['cs-bytes'] AS BIGINT) AS cs_bytes,
    try_cast(s.event_data['sc-bytes'] AS BIGINT) AS sc_bytes,
    s.event_data['s-ip'] AS s_ip, s.event_data['cs-method'] AS cs_method,
    s.event_data['cs-uri-query'] AS cs_uri_query, s.event_data['cs-uri-stem'] AS cs_uri_stem,
    s.event_data['csCookie'] AS cs_cookie, s.event_data['csReferer'] AS cs_referer,
    s.event_data['csUser-Agent'] AS cs_user_agent, s.event_data['s-port'] AS s_port,
    s.event_data['sc-status'] AS sc_status, s.event_data AS event_data
  FROM hits),
seq AS (
  SELECT *, c_ip IS NOT NULL AND servertime IS NOT NULL AS is_seq,
         floor(epoch(event_ts) / 3600) AS slice FROM f),
logs AS (
  SELECT *,
    CASE WHEN NOT is_seq THEN NULL ELSE coalesce(CAST(epoch(servertime) - lag(epoch(servertime)) OVER (
      PARTITION BY is_seq, c_ip ORDER BY servertime, event_ts NULLS FIRST, record_id) AS DOUBLE), -999.0)
    END AS time_between_requests,
    CASE WHEN NOT is_seq OR slice IS NULL THEN NULL ELSE coalesce(CAST((epoch(servertime) - lag(epoch(servertime)) OVER (
      PARTITION BY is_seq, c_ip, slice ORDER BY servertime, event_ts NULLS FIRST, record_id)) % 86400 AS DOUBLE), -999.0)
    END AS time_between_requests_literal
  FROM seq)
"""

_WEB_SQL = IIS_DOCS_SQL + r""",
allow AS (
  SELECT DISTINCT entry FROM agent_allowlist
  WHERE entry IS NOT NULL AND regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''),
vocab AS (SELECT list(word ORDER BY position) AS words FROM uri_vocabulary),
ports AS (
  SELECT coalesce(list(s_port ORDER BY NOT regexp_full_match(s_port, '\d+'),
                       try_cast(s_port AS DECIMAL(38, 0)), s_port), []) AS plist
  FROM (SELECT DISTINCT s_port FROM logs WHERE s_port IS NOT NULL)),
web AS (
  SELECT l.*,
    replace(regexp_replace(cs_user_agent, '^\s+|\s+$', '', 'g'), '+', ' ') AS user_agent,
    CASE WHEN replace(regexp_replace(cs_user_agent, '^\s+|\s+$', '', 'g'), '+', ' ') IN (SELECT entry FROM allow)
         THEN 0 ELSE 1 END AS unknown_agent,
    list_transform(p.plist, lambda x: CAST(coalesce(l.s_port = x, false) AS INTEGER)) AS port_flags,
    regexp_extract_all(coalesce(cs_uri_query, ''), '[\p{L}\p{N}_]+') AS query_toks,
    regexp_extract_all(coalesce(cs_method, ''), '[\p{L}\p{N}_]+') AS method_toks,
    v.words AS words
  FROM logs l, ports p, vocab v),
feats AS (
  SELECT *,
    CAST(coalesce(contains(sc_status, '200'), false) AS INTEGER) AS status_200,
    CAST(coalesce(contains(sc_status, '206'), false) AS INTEGER) AS status_206,
    CAST(coalesce(contains(sc_status, '302'), false) AS INTEGER) AS status_302,
    CAST(coalesce(contains(sc_status, '304'), false) AS INTEGER) AS status_304,
    CAST(coalesce(contains(sc_status, '404'), false) AS INTEGER) AS status_404,
    CAST(coalesce(contains(sc_status, '500'), false) AS INTEGER) AS status_500,
    CAST(coalesce(contains(cs_method, '200'), false) AS INTEGER) AS status_200_literal,
    CAST(coalesce(contains(cs_method, '206'), false) AS INTEGER) AS status_206_literal,
    CAST(coalesce(contains(cs_method, '302'), false) AS INTEGER) AS status_302_literal,
    CAST(coalesce(contains(cs_method, '304'), false) AS INTEGER) AS status_304_literal,
    CAST(coalesce(contains(cs_method, '404'), false) AS INTEGER) AS status_404_literal,
    CAST(coalesce(contains(cs_method, '500'), false) AS INTEGER) AS status_500_literal,
    list_transform(words, lambda w: CAST(list_contains(query_toks, w) AS INTEGER)) AS vocab_flags,
    list_transform(words, lambda w: CAST(list_contains(method_toks, w) AS INTEGER)) AS vocab_flags_literal
  FROM web)
"""

IIS_LOGS_SQL = IIS_DOCS_SQL + """
SELECT record_id, event_ts, servertime, time_between_requests, c_ip, cs_bytes, sc_bytes, s_ip,
       cs_method, cs_uri_query, cs_uri_stem, cs_cookie, cs_referer, cs_user_agent, s_port, sc_status
FROM logs"""

TIME_BETWEEN_REQUESTS_SQL = IIS_DOCS_SQL + """
SELECT record_id, c_ip, servertime, time_between_requests FROM logs"""

TIME_BETWEEN_REQUESTS_LITERAL_SQL = IIS_DOCS_SQL + """
SELECT record_id, c_ip, servertime, time_between_requests_literal AS time_between_requests FROM logs"""

WEB_FEATURES_SQL = _WEB_SQL + """
SELECT record_id, event_ts, port_flags, status_200, status_206, status_302, status_304, status_404,
       status_500, vocab_flags, coalesce(time_between_requests, 0.0) AS time_between_requests,
       coalesce(cs_bytes, 0) AS cs_bytes, coalesce(sc_bytes, 0) AS sc_bytes, unknown_agent
FROM feats"""

WEB_FEATURES_LITERAL_SQL = _WEB_SQL + """
SELECT record_id, event_ts, port_flags, status_200_literal AS status_200,
       status_206_literal AS status_206, status_302_literal AS status_302,
       status_304_literal AS status_304, status_404_literal AS status_404,
       status_500_literal AS status_500, vocab_flags_literal AS vocab_flags,
       coalesce(time_between_requests, 0.0) AS time_between_requests,
       coalesce(cs_bytes, 0) AS cs_bytes, coalesce(sc_bytes, 0) AS sc_bytes, unknown_agent
FROM feats"""

SERVER_TIME_SQL = r"""
SELECT record_id, date, time, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS servertime
FROM (SELECT DISTINCT ON (_id) _id AS record_id, _source.event_data['date'] AS date,
             _source.event_data['time'] AS time
      FROM winlogbeat_hits WHERE contains(_source.log_name, 'IIS-Logging'))"""

LOAD_ALLOWLIST_SQL = r"""
SELECT DISTINCT entry FROM agent_allowlist
WHERE entry IS NOT NULL AND regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''"""

FLAG_UNKNOWN_AGENTS_SQL = _WEB_SQL + "SELECT record_id, user_agent, unknown_agent FROM feats"

UNUSUAL_METHOD_SQL = IIS_DOCS_SQL + """
SELECT record_id, cs_method,
       CASE WHEN cs_method IN ('GET', 'POST', 'PUT', 'PATCH', 'DELETE') THEN 0 ELSE 1 END AS unusual_method
FROM logs"""

VOCABULARY_FLAGS_SQL = _WEB_SQL + "SELECT record_id, vocab_flags FROM feats"

STATUS_FLAGS_SQL = _WEB_SQL + """
SELECT record_id, sc_status, status_200, status_206, status_302, status_304, status_404, status_500
FROM feats"""

ONE_HOT_PORTS_SQL = _WEB_SQL + "SELECT record_id, s_port, port_flags FROM feats"

FIT_VOCABULARY_SQL = IIS_DOCS_SQL + r"""
, words AS (
  SELECT unnest(regexp_extract_all(coalesce(cs_uri_query, ''), '[\p{L}\p{N}_]+')) AS word FROM logs),
counts AS (SELECT word, count(*) AS occurrences FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) - 1 AS INTEGER) AS position,
       word, occurrences
FROM counts QUALIFY position < 50"""

EXTRACT_REFERER_SQL = IIS_DOCS_SQL + r"""
SELECT record_id, event_data['CustomFields'] AS custom_fields,
       coalesce(regexp_replace(string_split(event_data['CustomFields'], 'referer')[2],
                               '^\s+|\s+$', '', 'g'), '') AS referer
FROM logs WHERE map_contains(event_data, 'CustomFields')"""

IIS_SCORES_SQL = _WEB_SQL + """,
long AS (
  SELECT record_id, event_ts, feature, value FROM (
    SELECT record_id, event_ts, 1 AS bias, status_200, status_206, status_302, status_304,
           status_404, status_500, unknown_agent FROM feats)
  UNPIVOT (value FOR feature IN (bias, status_200, status_206, status_302, status_304, status_404,
                                 status_500, unknown_agent))
  UNION ALL
  SELECT record_id, event_ts, 'vocab_' || CAST(i - 1 AS VARCHAR) AS feature, vocab_flags[i] AS value
  FROM (SELECT record_id, event_ts, vocab_flags, generate_subscripts(vocab_flags, 1) AS i FROM feats)),
classes AS (SELECT DISTINCT label_id, label FROM model_labels WHERE family = 'IIS'),
scores AS (
  SELECT d.record_id, d.event_ts, c.label_id, c.label, coalesce(sum(w.weight * l.value), 0) AS score
  FROM (SELECT DISTINCT record_id, event_ts FROM feats) d
  CROSS JOIN classes c
  LEFT JOIN long l ON l.record_id = d.record_id
  LEFT JOIN (SELECT DISTINCT label_id, feature, weight FROM detector_weights WHERE family = 'IIS') w
    ON w.label_id = c.label_id AND w.feature = l.feature
  GROUP BY ALL),
best AS (
  SELECT record_id, event_ts, label_id, label FROM scores
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY score DESC, label_id) = 1)
"""

IIS_PREDICTIONS_SQL = IIS_SCORES_SQL + "SELECT record_id, event_ts, label_id, label FROM best"

IIS_ATTACK_ALERTS_SQL = IIS_SCORES_SQL + """
, windows AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
         array_to_string(list_sort(list_distinct(list(label) FILTER (WHERE label <> 'clean'))), ' ') AS attacks
  FROM best WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT window_start, 'IIS' AS log_type, attacks, 'ALERT! IIS has detected attacks.' AS subject,
       'IIS has detected the following attacks: ' || attacks || chr(10) AS body
FROM windows WHERE attacks <> ''"""

STREAM_REQUEST_GAPS_SQL = IIS_DOCS_SQL + """
SELECT record_id, c_ip, servertime,
       CASE WHEN time_between_requests > 172800 THEN -999.0 ELSE time_between_requests END
         AS time_between_requests
FROM logs"""
