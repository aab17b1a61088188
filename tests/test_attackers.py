"""Guessed logons and attack campaigns on hand-made rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from logward.operators.attempts import successes_after_failures
from logward.operators.components import linked_groups
from logward.plans.attackers import group_attackers, logons_after_failures

T0 = datetime(2024, 5, 6)
ATTEMPT = "record_id string, event_ts timestamp, success boolean, address string, account string, host string"


def test_failures_count_for_the_next_success_alone(spark):
    rng = random.Random(5)
    # Made-up attempts; few distinct seconds, so that many of them tie.
    rows = [(f"r{i}", T0 + timedelta(seconds=rng.randrange(0, 900, 7)), rng.random() < 0.15,
             rng.choice(["hot", "hot", "hot", "a", "b"]), rng.choice(["ann", "bob", None]), "web1") for i in range(600)]
    rows.append(("end", T0 + timedelta(days=90), True, "hot", "ann", "web2"))
    want, open_failures = {}, {}
    for record, at, success, address, account, host in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        failures = open_failures.setdefault(address, [])
        if not success:
            failures.append((at, account))
        elif failures:
            want[record] = (at, account, host, address, len(failures), len({a for _, a in failures if a}), failures[0][0])
            open_failures[address] = []
    found = successes_after_failures(spark.createDataFrame(rows, ATTEMPT), "address", "account", keep=("host",))
    assert {r.record_id: tuple(r)[1:] for r in found.collect()} == want


def test_logon_records_are_read_once(spark, sf001):
    found = logons_after_failures(spark, sf001)
    assert found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_long_chains_and_stars_form_one_group_each(spark, tmp_path):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    star = [("s500", f"s{i}") for i in range(100, 400)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(chain + star + [("x", "x"), ("b", "a"), ("a", "b")], "a string, b string")
    got = {r.node: r["first"] for r in linked_groups(links, str(tmp_path)).collect()}
    assert got == {**{f"c{i:03d}": "c000" for i in range(201)}, "s500": "s100",
                   **{f"s{i}": "s100" for i in range(100, 400)}, "a": "a", "b": "a"}


def test_no_links_give_no_groups(spark, tmp_path):
    assert linked_groups(spark.createDataFrame([], "a string, b string"), str(tmp_path)).count() == 0


def test_campaigns_follow_shared_payloads(spark, tmp_path):
    sent = [("10.0.0.3", "p1", 2, 0), ("10.0.0.2", "p1", 1, 0), ("10.0.0.2", "p2", 1, 0), ("10.0.0.1", "p2", 1, 0),
            ("10.0.0.7", "usual", 1, 0), ("10.0.0.8", "usual", 1, 0), ("10.0.0.9", "usual", 0, 3), (None, "p1", 5, 0),
            ("10.0.0.7", None, 4, 0), ("10.0.0.8", None, 1, 2)]
    got = group_attackers(spark.createDataFrame(sent, "c_ip string, payload string, attacks long, harmless long"), str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("10.0.0.1", "10.0.0.1", 3, 1), ("10.0.0.2", "10.0.0.1", 3, 2), ("10.0.0.3", "10.0.0.1", 3, 2),
        ("10.0.0.7", "10.0.0.7", 1, 5), ("10.0.0.8", "10.0.0.8", 1, 2)]
