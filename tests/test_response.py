"""Replayed blocks and the labelling queue on hand-made rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from logward.operators.blocks import count_moments, replay_blocks
from logward.plans.response import unsure_texts

T0 = datetime(2024, 5, 6)
HOUR = timedelta(hours=1)


def _replayed(rows):
    """The rule applied request by request; requests at an opening's very time aren't stopped."""
    blocks = {}
    for client, at, attack in sorted((r for r in rows if r[0] and r[1]), key=lambda r: (r[1], not r[2])):
        mine = blocks.setdefault(client, [])
        if mine and at < mine[-1][0] + HOUR:
            if at > mine[-1][0]:
                mine[-1][1 if attack else 2] += 1
        elif attack:
            mine.append([at, 0, 0])
    return sorted((client, at, at + HOUR, a, c) for client, mine in blocks.items() for at, a, c in mine)


def test_blocks_equal_a_replay_request_by_request(spark):
    rng = random.Random(3)
    # Made-up requests on whole minutes, so that many fall on the very end of a block.
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), T0 + timedelta(minutes=rng.randrange(6000)), rng.random() < 0.3)
            for _ in range(3000)]
    rows += [("steady", T0 + HOUR * k, True) for k in range(50)] + [("calm", T0, False), ("hot", None, True)]
    requests = spark.createDataFrame(rows, "c_ip string, event_ts timestamp, attack boolean")
    got = replay_blocks(count_moments(requests, "c_ip"), "c_ip")
    assert sorted(tuple(r) for r in got.collect()) == _replayed(rows)


def test_no_requests_give_no_blocks(spark):
    rows = spark.createDataFrame([], "c_ip string, event_ts timestamp, attack boolean")
    assert replay_blocks(count_moments(rows, "c_ip"), "c_ip").count() == 0


def test_a_verdict_settles_every_document_of_its_text(spark):
    documents = spark.createDataFrame(
        [("r1", "settled", 0.0), ("r2", "settled", 0.0), ("r3", "b", 1.0), ("r4", "b", 5.0), ("r4", "b", 5.0),
         ("r5", "a", 1.0), ("r6", "c", 1.0), ("r7", "", 0.5), ("r8", "sure", 9.0)],
        "record_id string, text string, margin double")
    judged = spark.createDataFrame([("r2",), ("r2",), ("other",)], "record_id string")
    got = unsure_texts(documents, judged, size=4).orderBy("position").select("position", "text", "documents", "margin")
    assert [tuple(r) for r in got.collect()] == [(1, "", 1, 0.5), (2, "b", 2, 1.0), (3, "a", 1, 1.0), (4, "c", 1, 1.0)]
