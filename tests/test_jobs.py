"""Laws and plan properties of the end-to-end jobs on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logward.plans import documents, iis, mysql, windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_filter_reaches_the_scan(spark, sf001):
    plan = _plan(mysql.mysql_predictions(spark, sf001))
    assert "StringEndsWith(_source.source,general.log)" in plan
    plan = _plan(iis.iis_predictions(spark, sf001))
    assert "StringContains(_source.log_name,IIS-Logging)" in plan


def test_scan_reads_only_needed_fields(spark, sf001):
    plan = _plan(mysql.sql_complexity(spark, sf001))
    assert "offset" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_adjacent_slices_partition_the_rows(spark, sf001):
    days = [f"2024-05-{d:02d}T00:00:00Z" for d in range(6, 21)]
    total = sum(documents.time_range(spark, sf001, a, b).count() for a, b in zip(days, days[1:]))
    hits = documents.scan_logs(spark, sf001).filter(
        (F.col("family") == "filebeat") & F.col("event_ts").isNotNull()
        & (F.col("event_ts") >= F.lit(days[0][:10])) & (F.col("event_ts") < F.lit(days[-1][:10])))
    assert total == hits.count()


@pytest.mark.parametrize("job", [mysql.mysql_logs, iis.iis_logs, windows.security_event_table,
                                 windows.system_event_table, windows.application_event_table])
def test_a_slice_equals_the_same_hours_of_a_full_run(spark, sf0001, job):
    start, end = "2024-05-09T05:00:00Z", "2024-05-12T17:00:00Z"
    whole = job(spark, sf0001)
    inside = whole.filter((F.col("event_ts") >= F.lit(start).cast("timestamp")) & (F.col("event_ts") < F.lit(end).cast("timestamp")))
    part = job(spark, sf0001, start=start, end=end)
    want = sorted(map(tuple, inside.collect()), key=repr)
    assert 0 < len(want) < whole.count()
    assert sorted(map(tuple, part.collect()), key=repr) == want


def test_document_store_rerun_adds_nothing(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = documents.land_log_documents(spark, sf0001, store).count()
    again = documents.land_log_documents(spark, sf0001, store).count()
    assert first == again
    keys = documents.land_log_documents(spark, sf0001, store).select("index_name", "record_id")
    assert keys.distinct().count() == first


def test_event_table_written_by_date(spark, sf0001, tmp_path):
    path = str(tmp_path / "security")
    table = windows.security_event_table(spark, sf0001, path)
    assert table.count() == spark.read.parquet(path).count()
    assert "event_date" in spark.read.parquet(path).columns


def test_trailing_columns_keeps_lead_and_last_27(spark, sf001):
    df = windows.trailing_columns(spark, sf001)
    assert df.columns[:3] == ["record_id", "event_ts", "process_id"]
    assert len(df.columns) <= 30


@pytest.mark.parametrize("fmt", ["json", "orc"])
def test_hits_read_the_same_from_json_lines_and_orc(spark, sf0001, tmp_path, fmt):
    from logward.plans.mysql import mysql_log_table
    from logward.sources.tables import family_hits, read_hits

    hits = family_hits(spark, sf0001, "filebeat")
    path = str(tmp_path / fmt)
    hits.write.format(fmt).save(path)
    again = read_hits(spark, path, "filebeat", fmt=fmt)
    assert again.schema == hits.schema

    def rows(df):
        return sorted(tuple(r) for r in mysql_log_table(df).collect())

    assert rows(again) == rows(hits)


def test_document_store_lands_overlapping_deliveries_once(spark, sf0001, tmp_path):
    from logward.sources.tables import family_hits

    store = str(tmp_path / "store")
    hits = family_hits(spark, sf0001, "filebeat")
    days = sorted(r[0] for r in hits.select(F.substring("_source.@timestamp", 1, 10))
                  .distinct().collect() if r[0])
    early = hits.filter(F.substring("_source.@timestamp", 1, 10) <= days[len(days) // 2])
    documents.land_documents(spark, [documents.store_rows(early, "filebeat")], store)
    before = spark.read.parquet(store).count()
    # The second delivery repeats the early days and adds the later ones.
    documents.land_documents(spark, [documents.store_rows(hits, "filebeat")], store)
    stored = spark.read.parquet(store)
    want = hits.select("_index", "_id").distinct().count()
    assert before < want
    assert stored.count() == want
    assert stored.select("index_name", "record_id").distinct().count() == want


def test_event_table_of_a_rerun_holds_its_own_input_alone(spark, sf0001, tmp_path):
    hits = spark.read.parquet(f"{sf0001}/winlogbeat_hits.parquet")
    tables, path = str(tmp_path / "tables"), str(tmp_path / "stored")
    assert windows.system_event_table(spark, sf0001, path).count() > 0
    hits.limit(0).write.parquet(f"{tables}/winlogbeat_hits.parquet")
    assert windows.system_event_table(spark, tables, path).count() == 0
