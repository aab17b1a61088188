"""Windowed alerts under an event-time watermark, emitted once per window.

Labelled DB and IIS rows are grouped into tumbling windows of event time.
The watermark trails the newest event time by ``delay``; a window is
emitted once the watermark passes its end and never again, and a record
whose window already ended before the watermark of the previous
micro-batch is dropped instead of reopening it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logward.operators.alerts import with_alert_text
from logward.operators.documents import union_logs
from logward.operators.scoring import CLEAN, LinearDetector
from logward.plans.iis import WebFeaturizer, iis_fields, label_web
from logward.plans.mysql import label_mysql_hits


def labeled_stream(db_hits: DataFrame, iis_hits: DataFrame, db: LinearDetector,
                   web: LinearDetector, featurizer: WebFeaturizer) -> DataFrame:
    """``(event_ts, log_type, label)`` rows of both families, stream or batch."""
    db_rows = label_mysql_hits(db_hits, db).select("event_ts", F.lit("DB").alias("log_type"),
                                                   "label")
    logs = iis_fields(iis_hits).withColumn("time_between_requests", F.lit(None).cast("double"))
    feats = featurizer.transform(logs, with_ports=False)
    web_rows = label_web(feats, web, featurizer.vocabulary).select(
        "event_ts", F.lit("IIS").alias("log_type"), "label")
    return union_logs(db_rows, web_rows)


def watermarked_alerts(labeled: DataFrame, delay: str = "5 seconds",
                       width: str = "1 hour") -> DataFrame:
    """Alert rows per window and family, final once the watermark passes the window."""
    attack = F.when(F.col("label") != F.lit(CLEAN), F.col("label"))
    grouped = (labeled.withWatermark("event_ts", delay)
                      .groupBy(F.window("event_ts", width).alias("w"), "log_type")
                      .agg(F.collect_set(attack).alias("names")))
    return grouped.select(F.col("w.start").alias("window_start"), "log_type",
                          F.array_join(F.array_sort("names"), " ").alias("attacks"))


def start_late_data_alerts(spark: SparkSession, labeled: DataFrame, out_path: str,
                           checkpoint: str, delay: str = "5 seconds", width: str = "1 hour",
                           trigger: dict | None = None) -> StreamingQuery:
    """Write watermarked window verdicts to a Parquet table in append mode."""
    rows = watermarked_alerts(labeled, delay, width)
    writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("path", out_path).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_window_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alert rows (windows with at least one attack) from the verdict table."""
    rows = spark.read.parquet(path).filter(F.col("attacks") != "")
    return with_alert_text(rows)
