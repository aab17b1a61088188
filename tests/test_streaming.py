"""Streams equal batch; restarts neither lose nor repeat; state and watermarks behave."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logward.operators.scoring import LinearDetector
from logward.plans import iis, mysql
from logward.plans.common import load_detector
from logward.plans.iis import WebFeaturizer, load_featurizer
from logward.plans.streams import table_source
from logward.session import ship_package
from logward.sources.schemas import WINLOGBEAT_HIT
from logward.sources.tables import table_path
from logward.streaming import detect, gaps, late

ONCE = {"availableNow": True}


def split_table(src: str, out_dir: str, parts: int, sort_by=None) -> list[str]:
    """Write a table as ``parts`` files in arrival (or ``sort_by``) order."""
    table = pq.read_table(src)
    if sort_by is not None:
        table = table.take(sort_by(table))
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _alerts(df):
    return sorted((r["window_start"], r["log_type"], r["attacks"]) for r in df.collect())


def test_db_stream_survives_restart_and_equals_batch(spark, sf0001, tmp_path):
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    files = split_table(table_path(sf0001, "filebeat_hits"), str(staging), 4)
    os.makedirs(landing)
    source = detect.StreamSource(str(landing), options={"maxFilesPerTrigger": "1"})
    det = load_detector(spark, sf0001, "DB")
    alerts_path, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    for batch in (files[:2], files[2:], []):
        for f in batch:
            os.rename(f, landing / os.path.basename(f))
        q = detect.start_mysql_detector(spark, source, det, alerts_path, ckpt, trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None
    merged = detect.merged_alerts(spark, alerts_path, ["DB"])
    assert _alerts(merged) == _alerts(mysql.mysql_alert_rows(spark, sf0001))
    assert spark.read.parquet(alerts_path).select("batch_id").distinct().count() == 4


def test_iis_stream_carries_gaps_and_equals_batch(spark, sf0001, tmp_path):
    ship_package(spark)
    landing = tmp_path / "landing"
    split_table(table_path(sf0001, "winlogbeat_hits"), str(landing), 3)
    source = detect.StreamSource(str(landing), options={"maxFilesPerTrigger": "1"})
    q = detect.start_iis_detector(spark, source, load_detector(spark, sf0001, "IIS"),
                                  load_featurizer(spark, sf0001), str(tmp_path / "alerts"),
                                  str(tmp_path / "ckpt"), trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None
    merged = detect.merged_alerts(spark, str(tmp_path / "alerts"), ["IIS"])
    assert _alerts(merged) == _alerts(iis.iis_alert_rows(spark, sf0001))


def test_stream_gaps_in_order_equal_batch_gaps(spark, sf0001, tmp_path):
    ship_package(spark)
    landing = tmp_path / "landing"

    def by_event_time(table):
        import pyarrow.compute as pc
        ts = pc.struct_field(table["_source"], "@timestamp")
        return pc.sort_indices(ts)

    split_table(table_path(sf0001, "winlogbeat_hits"), str(landing), 4, sort_by=by_event_time)
    source = detect.StreamSource(str(landing), options={"maxFilesPerTrigger": "1"})
    out = str(tmp_path / "gaps")
    q = detect.start_request_gaps(spark, source, out, str(tmp_path / "ckpt"), trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None
    got = {r["record_id"]: r["time_between_requests"] for r in gaps.request_gaps(spark, out).collect()}
    batch = iis.time_between_requests(spark, sf0001).withColumn(
        "time_between_requests",
        F.when(F.col("time_between_requests") > 2 * 86400, -999.0).otherwise(
            F.col("time_between_requests")))
    want = {r["record_id"]: r["time_between_requests"] for r in batch.collect()}
    assert got == want


def _iis_hit(record_id: str, ts: datetime, c_ip: str | None):
    data = {"date": ts.strftime("%Y-%m-%d"), "time": ts.strftime("%H:%M:%S"),
            "cs-method": "GET", "sc-status": "200"}
    if c_ip is not None:
        data["c-ip"] = c_ip
    source = (ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "Microsoft-IIS-Logging/Logs", "IIS", "WEB1",
              6200, "1", None, None, "Information", None, None, ("web1", "web1", "6.2.4"), data)
    return (record_id, "winlogbeat-x", "doc", source)


def test_gap_state_rules_across_batches(spark, tmp_path):
    ship_package(spark)
    t0 = datetime(2024, 5, 6, 10, 0, 0)
    batches = [
        [_iis_hit("a1", t0, "10.0.0.1"), _iis_hit("a2", t0 + timedelta(seconds=100), "10.0.0.1"),
         _iis_hit("n1", t0, None)],
        [_iis_hit("a3", t0 + timedelta(seconds=50), "10.0.0.1"),
         _iis_hit("a4", t0 + timedelta(seconds=160), "10.0.0.1"),
         _iis_hit("a4", t0 + timedelta(seconds=160), "10.0.0.1")],
        [_iis_hit("a5", t0 + timedelta(days=3), "10.0.0.1"),
         _iis_hit("a6", t0 + timedelta(days=3, seconds=9), "10.0.0.1")],
    ]
    landing = tmp_path / "landing"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, WINLOGBEAT_HIT).coalesce(1).write.parquet(
            str(landing / f"batch={i}"))
    # Flatten the per-batch folders into one landing folder, oldest first.
    flat = tmp_path / "flat"
    os.makedirs(flat)
    for i in range(len(batches)):
        folder = landing / f"batch={i}"
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                os.rename(folder / name, flat / f"{i:03d}-{name}")
    source = detect.StreamSource(str(flat), options={"maxFilesPerTrigger": "1"})
    out = str(tmp_path / "gaps")
    q = detect.start_request_gaps(spark, source, out, str(tmp_path / "ckpt"), trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None
    got = {r["record_id"]: r["time_between_requests"] for r in gaps.request_gaps(spark, out).collect()}
    # a3 is older than the state left by batch 1; a5 comes after more than the ttl.
    assert got == {"a1": -999.0, "a2": 100.0, "n1": None, "a3": -999.0, "a4": 60.0,
                   "a5": -999.0, "a6": 9.0}


def test_watermark_emits_each_window_once_and_drops_late_rows(spark, tmp_path):
    t = datetime(2024, 5, 6, 10, 0, 0)
    # Spark drops a row once it is older than the watermark of the previous
    # micro-batch, so the late row arrives two batches after the watermark moved.
    files = [[(t + timedelta(minutes=5), "DB", "sqli_time"), (t + timedelta(minutes=20), "DB", "clean")],
             [(t + timedelta(hours=2), "DB", "sqli_union")],
             [(t + timedelta(hours=3, minutes=30), "DB", "clean")],
             [(t + timedelta(minutes=40), "DB", "sqli_hex")]]
    landing = tmp_path / "labels"
    os.makedirs(landing)
    for i, rows in enumerate(files):
        path = str(tmp_path / f"tmp{i}")
        spark.createDataFrame(rows, "event_ts timestamp, log_type string, label string") \
             .coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), landing / f"{i:03d}.parquet")
    stream = (spark.readStream.schema("event_ts timestamp, log_type string, label string")
                   .option("maxFilesPerTrigger", "1").parquet(str(landing)))
    out = str(tmp_path / "verdicts")
    q = late.start_late_data_alerts(spark, stream, out, str(tmp_path / "ckpt"), trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None
    got = sorted((r["window_start"], r["attacks"]) for r in late.read_window_alerts(spark, out).collect())
    assert got == [(t, "sqli_time"), (t + timedelta(hours=2), "sqli_union")]


def test_old_rows_of_later_batches_are_kept_once(spark, tmp_path):
    ship_package(spark)
    t0 = datetime(2024, 5, 6, 10, 0, 0)
    new, old = _iis_hit("new", t0 + timedelta(days=30), "10.0.0.1"), _iis_hit("old", t0, "10.0.0.1")
    other, after = _iis_hit("other", t0, "10.0.0.2"), _iis_hit("after", t0 + timedelta(days=30, seconds=5), "10.0.0.1")
    source = detect.StreamSource(str(tmp_path / "landing"), options={"maxFilesPerTrigger": "1"})
    for rows in ([new], [new], [old, other], [old, other, after, new]):
        spark.createDataFrame(rows, WINLOGBEAT_HIT).coalesce(1).write.mode("append").parquet(source.path)
        q = detect.start_request_gaps(spark, source, str(tmp_path / "gaps"), str(tmp_path / "ckpt"), trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None
    got = sorted((r.record_id, r.time_between_requests) for r in gaps.request_gaps(spark, str(tmp_path / "gaps")).collect())
    assert got == [("after", 5.0), ("new", -999.0), ("old", -999.0), ("other", -999.0)]


REQUEST = "record_id string, event_ts timestamp, servertime timestamp, c_ip string"
T0 = datetime(2024, 5, 6, 10, 0, 0)


def _batch(spark, store, batch_id, rows, ttl="1 hour"):
    """Gaps by record id of one micro-batch; times are seconds after ``T0``."""
    def at(seconds):
        return None if seconds is None else T0 + timedelta(seconds=seconds)

    requests = spark.createDataFrame([(i, at(event), at(server), ip) for i, event, server, ip in rows], REQUEST)
    with gaps.batch_gaps(requests, batch_id, store, ttl) as logs:
        return {r.record_id: r.time_between_requests for r in logs.collect()}


def _clients(spark, store, batch_id):
    return {r.c_ip for r in gaps.last_requests(spark, store, batch_id).collect()}


def test_equal_server_times_are_ordered_like_in_batch_jobs(spark, tmp_path):
    got = _batch(spark, str(tmp_path), 0, [("b", 0, 5, "x"), ("a", 0, 5, "x"), ("c", None, 5, "x"),
                                           ("d", 0, None, "x"), ("e", 0, 0, "x")])
    assert got == {"e": -999.0, "c": 5.0, "a": 0.0, "b": 0.0, "d": None}


def test_older_requests_leave_the_last_one_alone(spark, tmp_path):
    store = str(tmp_path)
    _batch(spark, store, 0, [("a", 0, 100, "x")])
    assert _batch(spark, store, 1, [("late", 0, 70, "x"), ("next", 0, 107, "x")]) == {"late": -999.0, "next": 7.0}
    assert _batch(spark, store, 2, [("later", 0, 60, "x")]) == {"later": -999.0}
    assert _batch(spark, store, 3, [("end", 0, 110, "x")]) == {"end": 3.0}


def test_idle_clients_leave_the_state_and_late_rows_stay(spark, tmp_path):
    store = str(tmp_path)
    _batch(spark, store, 0, [("a", 0, 0, "idle"), ("b", 0, 0, "busy")])
    _batch(spark, store, 1, [("c", 0, 3000, "busy")])
    assert _clients(spark, store, 1) == {"idle", "busy"}
    _batch(spark, store, 2, [("d", 0, 6000, "busy")])
    assert _clients(spark, store, 2) == {"busy"}
    assert _batch(spark, store, 3, [("e", 0, 10, "idle")]) == {"e": -999.0}
    assert {r.record_id for r in gaps.request_gaps(spark, store).collect()} == set("abcde")


def test_a_clock_that_runs_ahead_expires_nobody(spark, tmp_path):
    store = str(tmp_path)
    _batch(spark, store, 0, [("a", 0, 0, "x")])
    _batch(spark, store, 1, [("b", 0, 10**10, "ahead")])
    assert _batch(spark, store, 2, [("c", 0, 30, "x")]) == {"c": 30.0}


def test_a_repeated_batch_gives_the_same_gaps(spark, tmp_path):
    store = str(tmp_path)
    _batch(spark, store, 0, [("a", 0, 0, "x")])
    rows = [("b", 0, 4, "x"), ("c", 0, 9, "x"), ("a", 0, 0, "x")]
    assert _batch(spark, store, 1, rows) == _batch(spark, store, 1, rows) == {"b": 4.0, "c": 5.0}
    assert gaps.request_gaps(spark, store).count() == 3


def test_table_source_reads_files_and_folders(spark, sf0001, tmp_path):
    hits = spark.read.parquet(f"{sf0001}/filebeat_hits.parquet")
    hits.repartition(3).write.parquet(str(tmp_path / "tables" / "filebeat_hits.parquet"))
    for name, tables in (("file", sf0001), ("folder", str(tmp_path / "tables"))):
        out = str(tmp_path / name)
        stream = table_source(tables, "filebeat").read(spark, "filebeat")
        stream.writeStream.format("parquet").option("checkpointLocation", out + "-state") \
            .trigger(availableNow=True).start(out).awaitTermination()
        assert spark.read.parquet(out).count() == hits.count()
