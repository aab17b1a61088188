"""The records behind the alerts of a time slice, from hits stored by day.

Hits are stored once, partitioned by the UTC day of the event.  A slice then reads and
scores its own days.  Other days are read only for the time of each attacker's previous
request, which may lie any time back.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logward.functions.mysql import split_general_log
from logward.functions.times import utc_date
from logward.operators.documents import (event_time, iis_documents, mysql_documents, one_per_record,
                                         source_field, time_range)
from logward.operators.gaps import time_between_requests
from logward.operators.lookups import collect_bounded
from logward.operators.scoring import CLEAN
from logward.plans.common import load_detector, output_path, read_or_empty
from logward.plans.iis import IIS_SCORES_SQL, iis_fields, label_requests, load_featurizer
from logward.plans.mysql import DB_SCORES_SQL, label_mysql_hits
from logward.sources.schemas import HIT_SCHEMAS
from logward.sources.tables import family_hits

LANDED = "digest string, folder string"


def store_by_day(spark: SparkSession, hits: dict[str, DataFrame], path: str) -> str:
    """Store the hits of each family by event day; return their folder.

    Hits that were stored before, in full, are not stored again.
    """
    digest = sha1()
    for family, docs in sorted(hits.items()):
        row = docs.select(F.xxhash64("_index", "_id").alias("id")).agg(
            F.count(F.lit(1)), F.bit_xor("id"), F.sum(F.pmod("id", F.lit((1 << 31) - 1)))).first()
        digest.update(f"{family} {tuple(row)}".encode())
    known = {row.digest: row.folder for row in collect_bounded(read_or_empty(spark, f"{path}/landed", LANDED))}
    if digest.hexdigest() in known:
        return known[digest.hexdigest()]
    folder = f"{path}/days/{uuid.uuid4().hex}"
    for family, docs in hits.items():
        docs.withColumn("event_date", utc_date(event_time())).hint("rebalance", "event_date") \
            .write.partitionBy("event_date").parquet(f"{folder}/{family}")
    spark.createDataFrame([(digest.hexdigest(), folder)], LANDED).coalesce(1).write.mode("append").parquet(f"{path}/landed")
    return folder


def stored_hits(spark: SparkSession, folder: str, family: str, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Stored hits of ``family``, all or those from ``start`` until before ``end``.

    Only the days that the slice touches are read.
    """
    schema = StructType([*HIT_SCHEMAS[family], StructField("event_date", DateType())])
    hits = spark.read.schema(schema).parquet(f"{folder}/{family}")
    if start is None or end is None:
        return hits.drop("event_date")
    first, last = (datetime.fromisoformat(text).astimezone(timezone.utc) for text in (start, end))
    days = F.col("event_date").between(first.date(), (last - timedelta(microseconds=1)).date())
    return time_range(hits.filter(days), start, end, ts=event_time()).drop("event_date")


def _request_gaps(spark: SparkSession, folder: str, attacks: DataFrame) -> DataFrame:
    """``record_id`` and gap of the attackers' requests, over all days; reads ids and times alone."""
    requests = iis_fields(stored_hits(spark, folder, "winlogbeat")).select("record_id", "event_ts", "servertime", "c_ip")
    clients = attacks.select(F.col("client").alias("c_ip")).distinct()
    ordered = time_between_requests(one_per_record(requests.join(clients, "c_ip", "left_semi")))
    return ordered.select("record_id", "time_between_requests")


def evidence(spark: SparkSession, tables_dir: str, folder: str, start: str, end: str) -> DataFrame:
    """What was sent in each attack of the slice, from where, and to which host."""
    db = stored_hits(spark, folder, "filebeat", start, end).withColumns(
        {"host": source_field("beat").getField("name"), "line": source_field("message")})
    db = label_mysql_hits(db, load_detector(spark, tables_dir, "DB"), keep=("host", "line"))
    db = one_per_record(db.filter(F.col("label") != CLEAN)).select(
        F.lit("DB").alias("log_type"), "record_id", "event_ts", F.col("label").alias("attack"), "host",
        F.lit(None).cast("string").alias("client"), split_general_log(F.col("line"))["query"].alias("evidence"),
        F.lit(None).cast("double").alias("time_between_requests"))

    web = iis_fields(stored_hits(spark, folder, "winlogbeat", start, end).withColumn("host", source_field("computer_name")), ("host",))
    web = label_requests(web, load_featurizer(spark, tables_dir), load_detector(spark, tables_dir, "IIS"),
                         keep=("host", "c_ip", "cs_uri_query"))
    web = one_per_record(web.filter(F.col("label") != CLEAN)).select(
        F.lit("IIS").alias("log_type"), "record_id", "event_ts", F.col("label").alias("attack"), "host",
        F.col("c_ip").alias("client"), F.col("cs_uri_query").alias("evidence"))
    return db.unionByName(web.join(_request_gaps(spark, folder, web), "record_id", "left"))


def attack_evidence(spark: SparkSession, tables_dir: str, start: str = "2024-05-13T06:00:00Z",
                    end: str = "2024-05-14T06:00:00Z", path: str | None = None) -> DataFrame:
    """The records behind the alerts of one slice; history is stored by day and not scored again."""
    hits = {"filebeat": mysql_documents(family_hits(spark, tables_dir, "filebeat")),
            "winlogbeat": iis_documents(family_hits(spark, tables_dir, "winlogbeat"))}
    folder = store_by_day(spark, hits, path or output_path(spark, tables_dir, "hits_by_day"))
    return evidence(spark, tables_dir, folder, start, end)


# ------------------------------------------------- reference SQL (DuckDB)

_DB_EVIDENCE_SQL = DB_SCORES_SQL + """
SELECT 'DB' AS log_type, record_id, best.event_ts, label AS attack, h.host, CAST(NULL AS VARCHAR) AS client,
       query AS evidence, CAST(NULL AS DOUBLE) AS time_between_requests
FROM best JOIN feats USING (record_id)
JOIN (SELECT DISTINCT ON (_id) _id AS record_id, _source.beat.name AS host FROM filebeat_hits) h USING (record_id)"""

_IIS_EVIDENCE_SQL = IIS_SCORES_SQL + """
SELECT 'IIS' AS log_type, record_id, best.event_ts, label AS attack, h.host, c_ip AS client,
       cs_uri_query AS evidence, time_between_requests
FROM best JOIN feats USING (record_id)
JOIN (SELECT DISTINCT ON (_id) _id AS record_id, _source.computer_name AS host FROM winlogbeat_hits) h USING (record_id)"""

ATTACK_EVIDENCE_SQL = f"""
SELECT * FROM (SELECT * FROM ({_DB_EVIDENCE_SQL}) UNION ALL SELECT * FROM ({_IIS_EVIDENCE_SQL}))
WHERE attack <> 'clean' AND event_ts >= TIMESTAMP '2024-05-13 06:00:00' AND event_ts < TIMESTAMP '2024-05-14 06:00:00'"""
