"""Wide channel tables: discovered columns, new fields, clashing names, reruns."""

from __future__ import annotations

from logward.plans import wide_tables
from logward.plans.wide_tables import column_names, field_values, read_wide, store_wide, stored_fields
from tests.oracle import assert_same

SCHEMA = "record_id string, event_ts timestamp, event_data map<string, string>"


def values(spark, path):
    return {(r.record_id, r.key): r.value for r in field_values(read_wide(spark, path), stored_fields(spark, path)).collect()}


def test_new_fields_add_columns_and_change_nothing_else(spark, tmp_path):
    path = str(tmp_path / "store")
    first = [("a", None, {"Status": "-", "status": "", "sta tus": "x"}), ("b", None, None), ("c", None, {}),
             ("a", None, {"Status": "-", "status": "", "sta tus": "x"})]
    store_wide(spark.createDataFrame(first, SCHEMA), path)
    before, columns = values(spark, path), read_wide(spark, path).columns
    assert before == {("a", "Status"): "-", ("a", "status"): "", ("a", "sta tus"): "x"}
    assert read_wide(spark, path).count() == 3

    second = [("d", None, {"STATUS": "1", "record_id": "2", "é`.x": "3", "Status": None}), *first]
    for _ in range(2):
        store_wide(spark.createDataFrame(second, SCHEMA), path)
        assert values(spark, path) == before | {("d", "STATUS"): "1", ("d", "record_id"): "2", ("d", "é`.x"): "3"}
        assert read_wide(spark, path).count() == 4
    assert set(columns) < set(read_wide(spark, path).columns)


def test_named_keys_alone_are_promoted(spark, tmp_path):
    path = str(tmp_path / "store")
    store_wide(spark.createDataFrame([("a", None, {"x": "1", "y": "2"})], SCHEMA), path, keys=["y", "z"])
    assert stored_fields(spark, path) == {"y": "y", "z": "z"} and values(spark, path) == {("a", "y"): "2"}
    store_wide(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert values(spark, str(tmp_path / "none")) == {}


def test_names_are_unique_whatever_their_case():
    names = column_names(["A", "a", "a_2", "", "-", "event_ts"], {"old": "A_3"})
    assert names["A"] == "A" and len({n.lower() for n in [*names.values(), "a_3", "event_ts"]}) == 8


def test_tables_hold_every_field_and_a_rerun_adds_nothing(spark, sf0001, odd, tmp_path):
    for k, tables in enumerate((sf0001, odd)):
        path = str(tmp_path / str(k))
        assert_same(wide_tables.channel_event_tables(spark, tables, path), tables, wide_tables.CHANNEL_EVENT_TABLES_SQL)
    stored = read_wide(spark, f"{path}/Security").count()
    again = wide_tables.channel_event_tables(spark, odd, path)
    assert_same(again, odd, wide_tables.CHANNEL_EVENT_TABLES_SQL)
    assert read_wide(spark, f"{path}/Security").count() == stored
