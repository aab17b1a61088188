"""Daily alert updates: reruns, resumed series, changed deliveries, and alerts of cleared windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from logward.plans import nightly
from logward.sources.tables import family_hits
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def series(spark, sf0001):
    detectors = nightly.Detectors(nightly.load_detector(spark, sf0001, "DB"), nightly.load_detector(spark, sf0001, "IIS"),
                                  nightly.load_featurizer(spark, sf0001))
    hits = {family: family_hits(spark, sf0001, family) for family in ("filebeat", "winlogbeat")}
    return hits, detectors


def until(hits, day):
    return {family: docs.filter(nightly.delivery_date(F.col("_index"), F.lit(None)) < F.lit(day)) for family, docs in hits.items()}


def rows(table):
    return sorted(map(tuple, table.collect()))


def test_updates_match_the_statement(spark, sf0001, odd, tmp_path):
    for k, tables in enumerate((sf0001, odd)):
        assert_same(nightly.nightly_alert_updates(spark, tables, str(tmp_path / str(k))), tables, nightly.NIGHTLY_ALERT_UPDATES_SQL)


def test_a_stopped_series_resumes_and_a_repeated_one_changes_nothing(spark, series, tmp_path, monkeypatch):
    hits, detectors = series
    fresh = rows(nightly.update_alerts(spark, hits, detectors, str(tmp_path / "fresh")))
    path, judged = str(tmp_path / "series"), []
    run = nightly._run

    def stopping(spark, found, day, *rest):
        if len(judged) == 3:
            raise KeyboardInterrupt
        judged.append(day)
        return run(spark, found, day, *rest)

    monkeypatch.setattr(nightly, "_run", stopping)
    with pytest.raises(KeyboardInterrupt):
        nightly.update_alerts(spark, hits, detectors, path)
    monkeypatch.setattr(nightly, "_run", lambda *args: judged.append(args[2]) or run(*args))
    assert rows(nightly.update_alerts(spark, hits, detectors, path)) == fresh
    assert len(judged) == len(set(judged)) and judged == sorted(judged)
    days = len(judged)
    assert rows(nightly.update_alerts(spark, hits, detectors, path)) == fresh and len(judged) == days


def test_changed_deliveries_are_judged_anew(spark, series, tmp_path):
    hits, detectors = series
    path = str(tmp_path / "series")
    first = rows(nightly.update_alerts(spark, until(hits, "2024-05-09"), detectors, path))
    longer = rows(nightly.update_alerts(spark, until(hits, "2024-05-11"), detectors, path))
    assert set(first) < set(longer)
    assert rows(nightly.update_alerts(spark, until(hits, "2024-05-09"), detectors, path)) == first


def test_delivery_date_falls_back_to_the_event(spark):
    cases = {"a-6.2-2024.05.07": "2024-05-07", "a-2024.13.07": "2024-05-06", "a-12024.05.07": "2024-05-06", "": "2024-05-06", None: "2024-05-06"}
    table = spark.createDataFrame([(name,) for name in cases], "i string")
    got = table.select("i", nightly.delivery_date(F.col("i"), F.lit("2024-05-06 23:59:59").cast("timestamp")).cast("string")).collect()
    assert {r[0]: r[1] for r in got} == cases
