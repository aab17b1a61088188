"""Declared schemas of the shipped log documents and lookup tables.

Hits are read with these schemas, never inferred, so batch and streaming
reads agree and a malformed file cannot change a job's columns.
"""

from pyspark.sql import types as T

BEAT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("version", T.StringType()),
])

# A document shipped by the file shipper (MySQL general, error and slow logs).
FILEBEAT_SOURCE = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("beat", BEAT),
])

# A Windows event-log record; IIS request records carry W3C fields in
# ``event_data``.
WINLOGBEAT_SOURCE = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("log_name", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("computer_name", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("record_number", T.StringType()),
    T.StructField("process_id", T.LongType()),
    T.StructField("thread_id", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("message", T.StringType()),
    T.StructField("beat", BEAT),
    T.StructField("event_data", T.MapType(T.StringType(), T.StringType())),
])


def hit_schema(source: T.StructType) -> T.StructType:
    """The search-hit envelope around a document."""
    return T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_source", source),
    ])


FILEBEAT_HIT = hit_schema(FILEBEAT_SOURCE)
WINLOGBEAT_HIT = hit_schema(WINLOGBEAT_SOURCE)

HIT_SCHEMAS = {"filebeat": FILEBEAT_HIT, "winlogbeat": WINLOGBEAT_HIT}

AGENT_ALLOWLIST = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("entry", T.StringType()),
])

URI_VOCABULARY = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("word", T.StringType()),
])

MODEL_LABELS = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("label_id", T.LongType()),
    T.StructField("label", T.StringType()),
])

DETECTOR_WEIGHTS = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("label_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

TRAINING_LABELS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
    T.StructField("analyst", T.StringType()),
])

TABLE_SCHEMAS = {
    "filebeat_hits": FILEBEAT_HIT,
    "winlogbeat_hits": WINLOGBEAT_HIT,
    "agent_allowlist": AGENT_ALLOWLIST,
    "uri_vocabulary": URI_VOCABULARY,
    "model_labels": MODEL_LABELS,
    "detector_weights": DETECTOR_WEIGHTS,
    "training_labels": TRAINING_LABELS,
}
