"""Continuous DB and IIS detectors, restartable, feeding one alerts table.

Each detector reads hits as a stream with a declared schema and runs the
batch scoring code inside ``foreachBatch``.  A micro-batch's alert rows
are written to the partition ``(log_type, batch_id)`` with dynamic
overwrite, so a batch replayed after a failure replaces its own rows:
the checkpoint records source progress, and alerts are neither lost nor
repeated across restarts.  :func:`merged_alerts` folds the per-batch rows
into one row per window and family.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logward.operators.alerts import merge_alerts, window_attacks
from logward.operators.scoring import LinearDetector
from logward.plans.iis import WebFeaturizer, iis_fields, label_iis_logs
from logward.plans.mysql import label_mysql_hits
from logward.sources.tables import read_hits, stored_table
from logward.streaming.gaps import batch_gaps

BATCH_ALERT_SCHEMA = "window_start timestamp, attacks string, log_type string, batch_id long"


# Files admitted per micro-batch unless the caller says otherwise.
MAX_FILES_PER_TRIGGER = "256"


@dataclass
class StreamSource:
    """Where a family's hits arrive: a folder of files, optionally name-filtered."""

    path: str
    fmt: str = "parquet"
    options: dict[str, str] | None = None

    def read(self, spark: SparkSession, family: str) -> DataFrame:
        options = dict(self.options or {})
        if "maxBytesPerTrigger" not in options:
            options.setdefault("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        return read_hits(spark, self.path, family, fmt=self.fmt, stream=True, options=options)


def write_batch_alerts(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's alert rows; a replay of the batch replaces them."""
    (rows.select("window_start", "attacks", "log_type", F.lit(batch_id).cast("long").alias("batch_id"))
         .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("log_type", "batch_id").parquet(path))


def merged_alerts(spark: SparkSession, path: str, log_types: list[str]) -> DataFrame:
    """Per-batch alert rows merged into one row per window and family."""
    rows = stored_table(spark, path, BATCH_ALERT_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], BATCH_ALERT_SCHEMA)
    return merge_alerts(rows.filter(F.col("log_type").isin(*log_types)))


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None,
           name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def start_mysql_detector(spark: SparkSession, source: StreamSource, detector: LinearDetector,
                         alerts_path: str, checkpoint: str, trigger: dict | None = None,
                         features_fn=None, width: str = "1 hour",
                         name: str | None = None) -> StreamingQuery:
    """Start the DB detector: each micro-batch is labelled and its windows alerted."""
    hits = source.read(spark, "filebeat")

    def handle(batch: DataFrame, batch_id: int) -> None:
        labeled = label_mysql_hits(batch, detector, features_fn)
        write_batch_alerts(window_attacks(labeled, "DB", width), alerts_path, batch_id)

    return _start(hits, handle, checkpoint, trigger, name)


def start_iis_detector(spark: SparkSession, source: StreamSource, detector: LinearDetector,
                       featurizer: WebFeaturizer, alerts_path: str, checkpoint: str,
                       trigger: dict | None = None, ttl: str = "2 days", features_fn=None,
                       width: str = "1 hour", name: str | None = None) -> StreamingQuery:
    """Start the IIS detector: each micro-batch gets its request gaps, labels and alerts."""
    hits = source.read(spark, "winlogbeat")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with batch_gaps(iis_fields(batch), batch_id, f"{checkpoint}/gaps", ttl) as logs:
            labeled = label_iis_logs(logs, featurizer, detector, features_fn)
            write_batch_alerts(window_attacks(labeled, "IIS", width), alerts_path, batch_id)

    return _start(hits, handle, checkpoint, trigger, name)


def start_request_gaps(spark: SparkSession, source: StreamSource, store: str,
                       checkpoint: str, trigger: dict | None = None,
                       ttl: str = "2 days") -> StreamingQuery:
    """Stream per-client request gaps into ``store``; ``gaps.request_gaps`` reads them."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with batch_gaps(iis_fields(batch), batch_id, store, ttl):
            pass

    return _start(source.read(spark, "winlogbeat"), handle, checkpoint, trigger, None)
