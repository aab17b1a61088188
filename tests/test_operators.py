"""Operators on small frames built here, checked by hand or by brute force."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from logward.operators.gaps import time_between_requests
from logward.operators.lookups import fit_ports, load_allowlist
from logward.operators.ordering import global_rank
from logward.operators.scoring import LinearDetector

GAP_SCHEMA = "record_id string, c_ip string, servertime timestamp, event_ts timestamp"
T0 = datetime(2024, 1, 1)


def test_request_gaps_golden(spark):
    rows = [("a", "10.0.0.1", T0, T0), ("b", "10.0.0.2", T0 + timedelta(seconds=1), T0),
            ("c", "10.0.0.1", T0 + timedelta(seconds=3), T0),
            ("d", "10.0.0.1", T0 + timedelta(seconds=3), T0 + timedelta(seconds=1)),
            ("e", "10.0.0.1", T0 + timedelta(days=1, seconds=8), T0),
            ("f", None, T0, T0), ("g", "10.0.0.1", None, T0)]
    df = spark.createDataFrame(rows, GAP_SCHEMA)
    got = {r["record_id"]: r["time_between_requests"]
           for r in time_between_requests(df).collect()}
    assert got == {"a": -999.0, "b": -999.0, "c": 3.0, "d": 0.0, "e": 86405.0, "f": None,
                   "g": None}
    literal = {r["record_id"]: r["time_between_requests"]
               for r in time_between_requests(df.withColumn("s", F.lit(0)), slice_col="s",
                                              modulo_day=True).collect()}
    assert literal["e"] == 5.0 and literal["c"] == 3.0


def brute_force_gaps(pdf: pd.DataFrame) -> dict:
    out = {}
    seq = pdf[pdf.c_ip.notna() & pdf.servertime.notna()].sort_values(
        ["c_ip", "servertime", "event_ts", "record_id"])
    prev = {}
    for r in seq.itertuples():
        sec = int(r.servertime.timestamp())
        out[r.record_id] = -999.0 if r.c_ip not in prev else float(sec - prev[r.c_ip])
        prev[r.c_ip] = sec
    for r in pdf.itertuples():
        out.setdefault(r.record_id, None)
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["10.0.0.1", "10.0.0.2", "2001:db8::1", None]),
              st.one_of(st.none(), st.integers(min_value=0, max_value=4 * 86400)),
              st.integers(min_value=0, max_value=3)),
    min_size=1, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.sampled_from([1, 7, 3600, 86400]))
def test_request_gaps_match_brute_force_for_any_bucket(spark, rows, bucket):
    data = [(f"r{i:03d}", ip, None if s is None else T0 + timedelta(seconds=s),
             T0 + timedelta(seconds=e)) for i, (ip, s, e) in enumerate(rows)]
    df = spark.createDataFrame(data, GAP_SCHEMA)
    got = {r["record_id"]: r["time_between_requests"]
           for r in time_between_requests(df, bucket_seconds=bucket).collect()}
    pdf = pd.DataFrame(data, columns=["record_id", "c_ip", "servertime", "event_ts"])
    assert got == brute_force_gaps(pdf)


def test_hot_client_is_split_across_tasks(spark):
    # One client makes most requests; buckets spread it over many window partitions.
    rows = [(f"r{i}", "198.51.100.23", T0 + timedelta(seconds=37 * i), T0) for i in range(400)]
    rows += [(f"s{i}", f"10.0.0.{i}", T0 + timedelta(seconds=i), T0) for i in range(20)]
    df = spark.createDataFrame(rows, GAP_SCHEMA)
    out = time_between_requests(df, bucket_seconds=600)
    got = {r["record_id"]: r["time_between_requests"] for r in out.collect()}
    assert got["r0"] == -999.0 and all(got[f"r{i}"] == 37.0 for i in range(1, 400))
    assert all(got[f"s{i}"] == -999.0 for i in range(20))


def test_linear_detector_ties_go_to_lowest_id(spark):
    det = LinearDetector("DB", {0: "clean", 1: "a", 2: "b"},
                         {0: {"bias": 1.0}, 1: {"x": 1.0}, 2: {"x": 1.0, "y": 1.0}})
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (2, 0), (None, None)], "x int, y int")
    got = [(r["label_id"], r["label"]) for r in det.transform(
        df, {"x": F.col("x"), "y": F.col("y")}).collect()]
    assert got == [(0, "clean"), (0, "clean"), (2, "b"), (1, "a"), (0, "clean")]


def test_fixed_db_model_reproduces_hand_labels(spark):
    # Class scores: clean 3; time 5*sleep; union 2*comment + repeats; hex 2*hex + 2*select.
    det = LinearDetector("DB", {0: "clean", 1: "sqli_time", 2: "sqli_union", 3: "sqli_hex"},
                         {0: {"bias": 3.0}, 1: {"sleep_check": 5.0},
                          2: {"comment_check": 2.0, "repeats": 1.0},
                          3: {"hex_check": 2.0, "is_select": 2.0}})
    rows = [(1, 0, 0, 0, 0, "clean"), (1, 0, 1, 0, 3, "sqli_union"), (1, 1, 0, 0, 2, "sqli_time"),
            (1, 0, 0, 1, 0, "sqli_hex"), (0, 0, 0, 1, 0, "clean")]
    df = spark.createDataFrame(rows, "is_select int, sleep_check int, comment_check int, "
                                     "hex_check int, repeats int, want string")
    feats = {c: F.col(c) for c in df.columns if c != "want"}
    assert all(r["label"] == r["want"] for r in det.transform(df, feats).collect())


def test_global_rank_is_dense_and_ordered(spark):
    rows = [(f"id{i:03d}", None if i % 17 == 0 else T0 + timedelta(minutes=i % 50))
            for i in range(300)]
    df = spark.createDataFrame(rows, "record_id string, event_ts timestamp").repartition(7)
    ranked = global_rank(df, [F.col("event_ts").desc_nulls_last(), F.col("record_id").asc()])
    got = sorted((r["rank"], r["record_id"]) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] - T0).total_seconds()
                                       if r[1] else 0, r[0]))
    assert [g[0] for g in got] == list(range(1, 301))
    assert [g[1] for g in got] == [w[0] for w in want]


def test_allowlist_keeps_untrimmed_distinct_entries(spark):
    raw = spark.createDataFrame([(1, "# comment"), (2, ""), (3, "A/1 (x)"), (4, "A/1 (x)"),
                                 (5, "   "), (6, "A/1 (x) "), (7, "\t")], "line_no long, entry string")
    assert sorted(r[0] for r in load_allowlist(raw).collect()) == ["# comment", "A/1 (x)",
                                                                   "A/1 (x) "]


def test_port_list_orders_numbers_then_text(spark):
    df = spark.createDataFrame([("8080",), ("443",), ("80",), ("x",), (None,), ("80",), ("-",)],
                               "s_port string")
    assert fit_ports(df) == ["80", "443", "8080", "-", "x"]


def test_decode_labels_names_ids_and_marks_unknown(spark):
    from logward.operators.scoring import decode_labels

    labels = spark.createDataFrame([("DB", 0, "clean"), ("DB", 1, "sqli_union"), ("DB", 1, "sqli_union"),
                                    ("IIS", 1, "xss")], "family string, label_id long, label string")
    rows = spark.createDataFrame([("r1", "DB", 1), ("r2", "IIS", 1), ("r3", "DB", 7),
                                  ("r4", "IIS", None), ("r1", "DB", 1)],
                                 "record_id string, log_type string, label_id long")
    for limit in (100, 0):
        got = sorted((r["record_id"], r["label"])
                     for r in decode_labels(rows, labels, broadcast_limit=limit).collect())
        assert got == [("r1", "sqli_union"), ("r1", "sqli_union"), ("r2", "xss"),
                       ("r3", "unknown"), ("r4", "unknown")]


def test_project_columns_skips_absent_names(spark):
    from logward.operators.flatten import fill_missing, project_columns

    df = spark.createDataFrame([("a", None, 1), (None, "y", None)], "p string, q string, n int")
    assert project_columns(df, ["q", "missing", "p"]).columns == ["q", "p"]
    assert project_columns(df, drop=("n", "missing")).columns == ["p", "q"]
    filled = fill_missing(df, "").collect()
    assert [tuple(r) for r in filled] == [("a", "", 1), ("", "y", None)]


def test_agent_flag_is_the_same_inline_and_joined(spark):
    from logward.plans.iis import WebFeaturizer

    rows = spark.createDataFrame([("r1", "Mozilla/5.0+(X11)"), ("r2", " curl/8 "), ("r3", None),
                                  ("r4", "Mozilla/5.0 (X11)"), ("r4", "Mozilla/5.0 (X11)")],
                                 "record_id string, cs_user_agent string")
    featurizer = WebFeaturizer([], [], ["Mozilla/5.0 (X11)", "Opera"])

    def flags(f):
        return sorted((r["record_id"], r["unknown_agent"]) for r in f.with_agent_flag(rows).collect())

    inline = flags(featurizer)
    featurizer.INLINE_ALLOWLIST = 0
    assert flags(featurizer) == inline == [("r1", 0), ("r2", 1), ("r3", 1), ("r4", 0), ("r4", 0)]
