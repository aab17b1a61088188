"""Windows channels as wide tables, with a column for every event field that occurs.

A channel's store has two parts: ``fields``, which gives each field its column name, and
``rows``.  New input adds the fields it brings and the documents that aren't stored yet.
Older files lack the newer columns, which then read as null, so nothing is rewritten.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.times import utc_date
from logward.operators.documents import (application_documents, event_time, one_per_record,
                                         security_documents, source_field, system_documents)
from logward.operators.flatten import event_field
from logward.operators.lookups import collect_bounded
from logward.plans.common import output_path, read_or_empty
from logward.sources.tables import family_hits, stored_table

CHANNELS = {"System": system_documents, "Security": security_documents, "Application": application_documents}
FIELDS = "key string, column string"
LEAD = {"record_id": "string", "event_ts": "timestamp", "event_date": "date"}


def column_names(keys: list[str], taken: dict[str, str]) -> dict[str, str]:
    """A column name for each new key: its letters, digits and underscores, numbered if already in use.

    Column names don't tell capitals apart, so ``Status`` and ``status`` get different ones.
    """
    used = {name.lower() for name in [*LEAD, *taken.values()]}
    names = {}
    for key in keys:
        base = re.sub(r"\W+", "_", key, flags=re.ASCII) or "_"
        name, n = base, 1
        while name.lower() in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name.lower())
        names[key] = name
    return names


def stored_fields(spark: SparkSession, path: str) -> dict[str, str]:
    """Column names by event field."""
    return {row.key: row.column for row in collect_bounded(read_or_empty(spark, f"{path}/fields", FIELDS))}


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with all its columns."""
    columns = [f"`{name}` {kind}" for name, kind in LEAD.items()]
    columns += [f"`{name}` string" for name in stored_fields(spark, path).values()]
    return read_or_empty(spark, f"{path}/rows", ", ".join(columns))


def store_wide(docs: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Add documents (``record_id``, ``event_ts``, ``event_data``) to the table at ``path``.

    ``keys`` names the event fields to promote; by default all that occur are.  Documents
    that are stored already are left as they are.
    """
    spark = docs.sparkSession
    names = stored_fields(spark, path)
    if keys is None:
        found = docs.select(F.explode(F.map_keys("event_data")).alias("key")).distinct()
        keys = [row.key for row in collect_bounded(found)]
    new = column_names(sorted(set(keys) - set(names)), names)
    if new:
        spark.createDataFrame(list(new.items()), FIELDS).coalesce(1).write.mode("append").parquet(f"{path}/fields")
    fresh = one_per_record(docs)
    stored = stored_table(spark, f"{path}/rows", "record_id string")
    if stored is not None:
        fresh = fresh.join(stored, "record_id", "left_anti")
    fresh.select("record_id", "event_ts", utc_date(F.col("event_ts")).alias("event_date"),
                 *[event_field(F.col("event_data"), key).alias(name) for key, name in (names | new).items()]) \
         .hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(f"{path}/rows")


def field_values(wide: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row per document and field that isn't null: ``record_id``, ``key``, ``value``."""
    fields = [F.struct(F.lit(key).alias("key"), F.col(f"`{name}`").alias("value")) for key, name in names.items()]
    if not fields:
        return wide.select("record_id", F.lit("").alias("key"), F.lit("").alias("value")).limit(0)
    return wide.select("record_id", F.inline(F.filter(F.array(*fields), lambda field: field["value"].isNotNull())))


def channel_event_tables(spark: SparkSession, tables_dir: str, path: str | None = None,
                         keys: list[str] | None = None) -> DataFrame:
    """Store the System, Security and Application logs as wide tables; return their fields, read back."""
    path = path or output_path(spark, tables_dir, "channels")
    out = None
    for channel, pick in CHANNELS.items():
        docs = pick(family_hits(spark, tables_dir, "winlogbeat")).select(
            F.col("_id").alias("record_id"), event_time().alias("event_ts"), source_field("event_data").alias("event_data"))
        store_wide(docs, f"{path}/{channel}", keys)
        # The store may hold documents of earlier inputs too.
        wide = read_wide(spark, f"{path}/{channel}").join(docs.select("record_id"), "record_id", "left_semi")
        values = field_values(wide, stored_fields(spark, f"{path}/{channel}")) \
            .select(F.lit(channel).alias("channel"), "record_id", "key", "value")
        out = values if out is None else out.unionByName(values)
    return out


# ------------------------------------------------- reference SQL (DuckDB)

CHANNEL_EVENT_TABLES_SQL = """
WITH docs AS (
  SELECT DISTINCT ON (_id) _id AS record_id, _source.event_data AS fields,
         CASE WHEN ends_with(_source.log_name, 'System') THEN 'System'
              WHEN ends_with(_source.log_name, 'Security') THEN 'Security'
              WHEN _source.log_name = 'Application' THEN 'Application' END AS channel
  FROM winlogbeat_hits)
SELECT channel, record_id, entry.key AS key, entry.value AS value
FROM (SELECT channel, record_id, unnest(map_entries(fields)) AS entry FROM docs WHERE channel IS NOT NULL)
WHERE entry.value IS NOT NULL"""
