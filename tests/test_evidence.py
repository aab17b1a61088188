"""Slices read from hits stored by day: results, pruning, reruns and adjoining slices."""

from __future__ import annotations

import pytest

from logward.operators.documents import iis_documents, mysql_documents
from logward.plans import evidence
from logward.sources.tables import family_hits
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    hits = {"filebeat": mysql_documents(family_hits(spark, sf001, "filebeat")),
            "winlogbeat": iis_documents(family_hits(spark, sf001, "winlogbeat"))}
    path = str(tmp_path_factory.mktemp("days"))
    return hits, path, evidence.store_by_day(spark, hits, path)


def test_evidence_matches_a_run_over_all_history(spark, sf001, odd, tmp_path):
    for k, tables in enumerate((sf001, odd)):
        assert_same(evidence.attack_evidence(spark, tables, path=str(tmp_path / str(k))), tables, evidence.ATTACK_EVIDENCE_SQL)


def test_a_slice_reads_its_own_days(spark, stored):
    hits = evidence.stored_hits(spark, stored[2], "filebeat", "2024-05-13T06:00:00Z", "2024-05-14T00:00:00Z")
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan.split("PartitionFilters")[1]
    assert hits.selectExpr("min(_source.`@timestamp`) >= '2024-05-13T06'", "max(_source.`@timestamp`) < '2024-05-14'").first() == (True, True)


def test_adjoining_slices_make_the_joint_slice(spark, sf001, stored):
    def rows(start, end):
        return sorted(map(tuple, evidence.evidence(spark, sf001, stored[2], f"2024-05-{start}:00:00Z", f"2024-05-{end}:00:00Z").collect()), key=repr)

    first, second = rows("13T06", "13T15"), rows("13T15", "14T06")
    assert first and second and sorted(first + second, key=repr) == rows("13T06", "14T06")


def test_hits_are_stored_once(spark, stored):
    hits, path, folder = stored
    assert evidence.store_by_day(spark, hits, path) == folder
    fewer = {family: docs.limit(10) for family, docs in hits.items()}
    other = evidence.store_by_day(spark, fewer, path)
    assert other != folder and evidence.stored_hits(spark, other, "filebeat").count() == 10
