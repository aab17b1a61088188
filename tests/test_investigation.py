"""Incidents, unusual hours, statement shapes and scorecards on hand-made rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import pstdev

import pytest
from pyspark.sql import functions as F

from logward.functions.mysql import refused_login_address, statement_shape
from logward.operators.sessions import group_sessions
from logward.operators.spikes import hourly_scores
from logward.plans.scorecard import label_quality

T0 = datetime(2024, 5, 6)


def test_sessions_end_after_a_pause_and_have_no_greatest_length(spark):
    minute = lambda m: T0 + timedelta(minutes=m)
    rows = [("a", minute(0), "xss"), ("a", minute(30), "sqli"), ("a", minute(60), "xss"),
            ("a", minute(90) + timedelta(milliseconds=1), "scan"), ("b", minute(29), "xss"), ("b", minute(31), "xss"),
            (None, minute(1), "xss"), ("c", None, "xss")]
    rows += [("busy", T0 + timedelta(minutes=20 * k), "scan") for k in range(3000)]
    got = sorted(tuple(r) for r in group_sessions(
        spark.createDataFrame(rows, "c_ip string, event_ts timestamp, label string").repartition(6), "c_ip").collect())
    last = minute(90) + timedelta(milliseconds=1)
    assert got == [("a", minute(0), minute(60), 3, "sqli xss"), ("a", last, last, 1, "scan"),
                   ("b", minute(29), minute(31), 2, "xss"), ("busy", T0, minute(20 * 2999), 3000, "scan")]


def test_hourly_scores_count_empty_hours(spark):
    rng = random.Random(2)
    hours = {"quiet": [0] * 47 + [5], "even": [3] * 48, "noisy": [rng.randrange(9) for _ in range(48)]}
    rows = [(host, T0 + timedelta(hours=h, seconds=s)) for host, counts in hours.items()
            for h, n in enumerate(counts) for s in range(n)]
    rows.append((None, T0))
    table = spark.createDataFrame(rows, "host string, event_ts timestamp")
    got = hourly_scores(table, ["host"], hours=48).collect()
    assert len(got) == sum(n > 0 for counts in hours.values() for n in counts) + 1
    for host, start, events, expected, score in got:
        counts = hours.get(host, [1] + [0] * 47)
        assert events == counts[(start - T0).seconds // 3600 + 24 * (start - T0).days]
        assert expected == pytest.approx(sum(counts) / 48)
        spread = pstdev(counts)
        assert score == pytest.approx((events - expected) / spread if spread else 0)


SHAPES = {
    "VALUES (1, 'a'), (2, 'b')": "VALUES (?)",
    "id=0x1f OR 1=1": "id=? OR ?=?",
    "SELECT  a1,\n\t_9 FROM t2": "SELECT a1, _9 FROM t2",
    "x = 'it''s' AND y = \"don't\"": "x = ? AND y = ?",
    "x = 'never closed 12 \" ' \"and this": "x = ?",
    "a \\'b' c": "a \\? c",
    "é1 1é 12.5 ٣": "é1 ? ٣",
    "'": "?", "": "", "?": "?", "f(?, g(?))": "f(?, g(?))", "f((1), (2)) ,": "f((?)) ,",
}


def test_statement_shapes(spark):
    table = spark.createDataFrame([(q,) for q in SHAPES] + [("INSERT " + "(1, 'x')," * 40000,)], "q string")
    got = {r.q: r.shape for r in table.select("q", statement_shape(F.col("q")).alias("shape")).collect()}
    assert {q: got[q] for q in SHAPES} == SHAPES
    assert got["INSERT " + "(1, 'x')," * 40000] == "INSERT (?),"


def test_refused_login_address(spark):
    # Made-up error-log lines.
    lines = {"Access denied for user 'root'@'10.0.0.7' (using password: YES)": "10.0.0.7",
             "Access denied for user 'a'@'b'@'fe80::1' to db": "fe80::1",
             "Access denied for user ''@'' (using password: NO)": "",
             "Access denied for user 'x'@'open": None, "access denied for user 'x'@'y'": None,
             "Access denied for user x": None}
    table = spark.createDataFrame([(line,) for line in [*lines, None]], "line string")
    got = {r[0]: r[1] for r in table.select("line", refused_login_address(F.col("line"))).collect()}
    assert got == {**lines, None: None}


def test_classes_without_documents_have_no_precision(spark):
    judged = spark.createDataFrame([("DB", "clean", "clean"), ("DB", "hex", "clean"), ("DB", "hex", "hex")],
                                   "log_type string, truth string, label string")
    classes = spark.createDataFrame([("DB", "clean"), ("DB", "hex"), ("DB", "time"), ("IIS", "clean")],
                                    "log_type string, label string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in label_quality(judged, classes).collect()}
    assert got == {("DB", "clean"): (1, 2, 1, 0.5, 1.0), ("DB", "hex"): (2, 1, 1, 1.0, 0.5),
                   ("DB", "time"): (0, 0, 0, None, None), ("IIS", "clean"): (0, 0, 0, None, None)}
