"""Hourly alerts kept up to date from each day's deliveries alone.

One run per delivery day labels that day's documents and adds attack names that no
earlier run has given the same alert.  What a run added is stored in a folder of its
own, and a run log lists the finished runs.  A run is known by a digest of its day's
deliveries, of the detectors, and of the run before it.  So repeating a series changes
nothing, a stopped series goes on with the unfinished day, and a day whose deliveries
have changed is judged anew, with all days after it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date
from hashlib import sha1

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logward.functions.times import utc_date
from logward.operators.alerts import attack_names
from logward.operators.documents import event_time, iis_documents, mysql_documents
from logward.operators.lookups import collect_bounded
from logward.operators.scoring import LinearDetector
from logward.plans.common import load_detector, output_path, read_or_empty
from logward.plans.iis import (IIS_PREDICTIONS_SQL, WebFeaturizer, iis_fields, label_requests,
                               load_featurizer)
from logward.plans.mysql import ISO_UTC_SQL, MYSQL_PREDICTIONS_SQL, label_mysql_hits
from logward.session import scratch_folder
from logward.sources.schemas import HIT_SCHEMAS
from logward.sources.tables import family_hits

ADDED = "delivery_date date, window_start timestamp, log_type string, attack string"
RUN_LOG = "delivery_date date, digest string, folder string"
ALERT = ["window_start", "log_type", "attack"]


def delivery_date(index: Column, ts: Column) -> Column:
    """The day that ends an index name (``yyyy.MM.dd``); without a valid one, the day of ``ts``."""
    day = F.regexp_extract(index, r"(?<!\d)(\d{4}\.\d{2}\.\d{2})$", 1)
    return F.coalesce(F.try_to_timestamp(day, F.lit("yyyy.MM.dd")).cast("date"), utc_date(ts))


@dataclass
class Detectors:
    """The fixed detectors of both families."""

    db: LinearDetector
    web: LinearDetector
    featurizer: WebFeaturizer

    def digest(self) -> str:
        parts = [[d.labels, sorted((k, sorted(w.items())) for k, w in d.weights.items())] for d in (self.db, self.web)]
        return sha1(repr([parts, self.featurizer.vocabulary, self.featurizer.allowlist]).encode()).hexdigest()

    def attacks(self, hits: dict[str, DataFrame]) -> DataFrame:
        """The attack names of each ``day``, hour and family among some hits."""
        keep = ("day",)
        db = label_mysql_hits(hits["filebeat"], self.db, keep=keep)
        web = label_requests(iis_fields(hits["winlogbeat"], keep), self.featurizer, self.web, keep)
        return attack_names(db, "DB", by=keep).unionByName(attack_names(web, "IIS", by=keep))


def _deliveries(hits: dict[str, DataFrame]) -> dict[date, str]:
    """A digest of each day's deliveries, by day."""
    ids = None
    for family, docs in hits.items():
        rows = docs.select("day", F.xxhash64(F.lit(family), "_index", "_id").alias("id"))
        ids = rows if ids is None else ids.unionByName(rows)
    days = ids.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)), F.bit_xor("id"), F.sum(F.pmod("id", F.lit((1 << 31) - 1))))
    return {row[0]: repr(tuple(row)[1:]) for row in sorted(collect_bounded(days))}


def update_alerts(spark: SparkSession, hits: dict[str, DataFrame], detectors: Detectors, path: str) -> DataFrame:
    """Run the days of ``hits`` that are not finished yet, in order, and return what every run added.

    ``hits`` has a table per family.  The result has ``delivery_date``, ``window_start``, ``log_type``
    and ``attack``.
    """
    hits = {"filebeat": mysql_documents(hits["filebeat"]), "winlogbeat": iis_documents(hits["winlogbeat"])}
    hits = {family: docs.withColumn("day", delivery_date(F.col("_index"), event_time())) for family, docs in hits.items()}
    log = {row.digest: row.folder for row in collect_bounded(read_or_empty(spark, f"{path}/log", RUN_LOG))}

    digest, runs = detectors.digest(), []
    for day, delivered in _deliveries(hits).items():
        digest = sha1(f"{digest} {day} {delivered}".encode()).hexdigest()
        runs.append((day, digest))
    todo = [day for day, digest in runs if digest not in log]
    folders: list[str] = []
    with scratch_folder(spark) as scratch:
        for family, docs in hits.items() if todo else ():
            # Split once by day, so that each run reads its own day alone.
            docs.filter(F.col("day").isin(todo)).hint("rebalance", "day") \
                .write.partitionBy("day").parquet(f"{scratch}/{family}")
        # Planned once for all days.  A run filters by day, which prunes its read to that day's files.
        found = detectors.attacks({family: _stored_days(spark, f"{scratch}/{family}", family) for family in hits}) if todo else None
        for day, digest in runs:
            if digest not in log:
                log[digest] = _run(spark, found.filter(F.col("day") == day), day, folders, path)
                spark.createDataFrame([(day, digest, log[digest])], RUN_LOG).coalesce(1) \
                     .write.mode("append").parquet(f"{path}/log")
            folders.append(log[digest])
    return _added(spark, folders)


def _stored_days(spark: SparkSession, folder: str, family: str) -> DataFrame:
    return spark.read.schema(StructType([*HIT_SCHEMAS[family], StructField("day", DateType())])).parquet(folder)


def _added(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(ADDED).parquet(*folders) if folders else spark.createDataFrame([], ADDED)


def _run(spark: SparkSession, found: DataFrame, day: date, earlier: list[str], path: str) -> str:
    """Store the names in ``found`` that no earlier run has given; return their folder."""
    folder = f"{path}/runs/{day}-{uuid.uuid4().hex}"
    new = found.join(_added(spark, earlier), ALERT, "left_anti")
    new.select(F.lit(day).alias("delivery_date"), *ALERT).coalesce(1).write.parquet(folder)
    return folder


def nightly_alert_updates(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """What each day's deliveries added to the hourly alerts, late records included."""
    hits = {family: family_hits(spark, tables_dir, family) for family in ("filebeat", "winlogbeat")}
    detectors = Detectors(load_detector(spark, tables_dir, "DB"), load_detector(spark, tables_dir, "IIS"),
                          load_featurizer(spark, tables_dir))
    added = update_alerts(spark, hits, detectors, path or output_path(spark, tables_dir, "nightly_alerts"))
    return added.groupBy("delivery_date", "window_start", "log_type").agg(
        F.array_join(F.array_sort(F.collect_set("attack")), " ").alias("new_attacks"))


# ------------------------------------------------- reference SQL (DuckDB)

NIGHTLY_ALERT_UPDATES_SQL = rf"""
WITH labeled AS (
  SELECT 'DB' AS log_type, * FROM ({MYSQL_PREDICTIONS_SQL})
  UNION ALL
  SELECT 'IIS', * FROM ({IIS_PREDICTIONS_SQL})),
delivered AS (
  SELECT log_type, _id AS record_id,
         min(coalesce(CAST(try_strptime(regexp_extract(_index, '(^|\D)(\d{{4}}\.\d{{2}}\.\d{{2}})$', 2), '%Y.%m.%d') AS DATE),
                      CAST(event_ts AS DATE))) AS delivery_date
  FROM (SELECT 'DB' AS log_type, _id, _index, {ISO_UTC_SQL.format('_source."@timestamp"')} AS event_ts FROM filebeat_hits
        UNION ALL
        SELECT 'IIS', _id, _index, {ISO_UTC_SQL.format('_source."@timestamp"')} FROM winlogbeat_hits)
  GROUP BY ALL),
firsts AS (
  SELECT log_type, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, label, min(delivery_date) AS delivery_date
  FROM labeled JOIN delivered USING (log_type, record_id)
  WHERE label <> 'clean' AND event_ts IS NOT NULL GROUP BY ALL)
SELECT delivery_date, window_start, log_type, array_to_string(list_sort(list(label)), ' ') AS new_attacks
FROM firsts GROUP BY ALL"""
