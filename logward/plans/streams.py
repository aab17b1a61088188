"""Streaming jobs over the hit tables of a folder.

Each job streams the table files of ``tables_dir`` with an
``availableNow`` trigger (consume what is there, then stop), keeping
checkpoints and outputs in the shared folder.  Running a job again
resumes from its checkpoint: nothing new arrives, nothing is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logward.plans.common import load_detector, output_path
from logward.plans.iis import load_featurizer
from logward.session import ship_package
from logward.sources.tables import FAMILY_TABLES
from logward.streaming import detect, gaps, late

RUN_TO_END = {"availableNow": True}


def table_source(tables_dir: str, family: str) -> detect.StreamSource:
    """Stream the hit table of ``family`` inside ``tables_dir``, a file or a folder of part files."""
    # A stream reads a single file only through a pattern.
    return detect.StreamSource(f"{tables_dir}/{FAMILY_TABLES[family]}.parque[t]")


def _await(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = output_path(spark, tables_dir, f"streams/{name}")
    return base + "/checkpoint", base + "/out"


def _alerts_path(spark: SparkSession, tables_dir: str) -> str:
    return output_path(spark, tables_dir, "streams/alerts")


def _run_mysql(spark: SparkSession, tables_dir: str) -> StreamingQuery:
    checkpoint, _ = _paths(spark, tables_dir, "db_detector")
    return detect.start_mysql_detector(
        spark, table_source(tables_dir, "filebeat"), load_detector(spark, tables_dir, "DB"),
        _alerts_path(spark, tables_dir), checkpoint, trigger=RUN_TO_END)


def _run_iis(spark: SparkSession, tables_dir: str) -> StreamingQuery:
    checkpoint, _ = _paths(spark, tables_dir, "iis_detector")
    return detect.start_iis_detector(
        spark, table_source(tables_dir, "winlogbeat"), load_detector(spark, tables_dir, "IIS"),
        load_featurizer(spark, tables_dir), _alerts_path(spark, tables_dir), checkpoint,
        trigger=RUN_TO_END)


def mysql_detect_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DB detector as a restartable stream; alerts merged per window."""
    ship_package(spark)
    _await(_run_mysql(spark, tables_dir))
    return detect.merged_alerts(spark, _alerts_path(spark, tables_dir), ["DB"])


def iis_detect_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IIS detector as a restartable stream; request gaps reach across its batches."""
    ship_package(spark)
    _await(_run_iis(spark, tables_dir))
    return detect.merged_alerts(spark, _alerts_path(spark, tables_dir), ["IIS"])


def detect_all_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both detectors as two independent queries feeding one alerts table."""
    ship_package(spark)
    db, web = _run_mysql(spark, tables_dir), _run_iis(spark, tables_dir)
    _await(db, web)
    return detect.merged_alerts(spark, _alerts_path(spark, tables_dir), ["DB", "IIS"])


def stream_request_gaps(spark: SparkSession, tables_dir: str, ttl: str = "2 days") -> DataFrame:
    """Per-client request gaps computed on a stream with state across batches."""
    ship_package(spark)
    checkpoint, out = _paths(spark, tables_dir, "request_gaps")
    _await(detect.start_request_gaps(spark, table_source(tables_dir, "winlogbeat"), out,
                                     checkpoint, trigger=RUN_TO_END, ttl=ttl))
    return gaps.request_gaps(spark, out)


def late_data_alerts(spark: SparkSession, tables_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Watermarked hourly alerts of both families, each window emitted once."""
    ship_package(spark)
    checkpoint, out = _paths(spark, tables_dir, "late_alerts")
    labeled = late.labeled_stream(
        table_source(tables_dir, "filebeat").read(spark, "filebeat"),
        table_source(tables_dir, "winlogbeat").read(spark, "winlogbeat"),
        load_detector(spark, tables_dir, "DB"), load_detector(spark, tables_dir, "IIS"),
        load_featurizer(spark, tables_dir))
    _await(late.start_late_data_alerts(spark, labeled, out, checkpoint, delay=delay,
                                       trigger=RUN_TO_END))
    return late.read_window_alerts(spark, out)
