"""Jobs about who attacks: guessed passwords and addresses that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.operators.attempts import successes_after_failures
from logward.operators.components import linked_groups
from logward.operators.documents import event_time, one_per_record, security_documents, source_field
from logward.operators.flatten import event_field
from logward.operators.scoring import CLEAN
from logward.plans import mysql
from logward.plans.common import load_detector
from logward.plans.iis import IIS_SCORES_SQL, iis_fields, label_requests, load_featurizer
from logward.session import ensure_checkpoint_dir, scratch_folder
from logward.sources.tables import family_hits

LOGON, FAILED_LOGON = 4624, 4625
NO_VALUE = ("", "-")


def logons_after_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows logons that succeeded after failed attempts from the same address."""
    event_id, data = source_field("event_id"), source_field("event_data")
    hits = security_documents(family_hits(spark, tables_dir, "winlogbeat")).where(event_id.isin(LOGON, FAILED_LOGON))
    logons = hits.select(
        F.col("_id").alias("record_id"), event_time().alias("event_ts"), source_field("computer_name").alias("computer_name"),
        event_field(data, "IpAddress").alias("address"), event_field(data, "TargetUserName").alias("account"),
        (event_id == LOGON).alias("success")).where(F.col("event_ts").isNotNull() & ~F.col("address").isin(*NO_VALUE))
    guessed = successes_after_failures(one_per_record(logons), "address", "account", keep=("computer_name",))
    return guessed.select("record_id", "event_ts", "computer_name", "address", "account", "failures",
                          F.col("distinct_tried").alias("accounts_tried"), "first_failure_at")


def group_attackers(sent: DataFrame, folder: str) -> DataFrame:
    """Addresses that share attack payloads, directly or through others, as campaigns.

    ``sent`` has one row per ``c_ip`` and ``payload`` (null: none) with ``attacks`` and
    ``harmless``, its requests of each kind.  A payload of any harmless request links nobody.
    Senders of one payload are linked to the smallest of them, not to each other, so a
    payload that everybody sends gives no more links than senders.
    """
    attacks = sent.where("attacks > 0 AND c_ip IS NOT NULL")
    payloads = sent.where("payload IS NOT NULL").groupBy("payload").agg(
        F.min(F.when(F.col("attacks") > 0, F.col("c_ip"))).alias("b"), F.sum("harmless").alias("_harmless"))
    links = attacks.join(payloads.where("_harmless = 0"), "payload").select(F.col("c_ip").alias("a"), "b")
    requests = attacks.groupBy("c_ip").agg(F.sum("attacks").alias("requests"))
    members = requests.join(linked_groups(links, folder).withColumnRenamed("node", "c_ip"), "c_ip", "left") \
        .withColumn("campaign", F.coalesce("first", "c_ip"))
    sizes = members.groupBy("campaign").agg(F.count(F.lit(1)).alias("addresses"))
    return members.join(sizes, "campaign").select("c_ip", "campaign", "addresses", "requests")


def attack_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacking addresses grouped by shared attack payloads; each log record is scored once."""
    labeled = one_per_record(label_requests(
        iis_fields(family_hits(spark, tables_dir, "winlogbeat")), load_featurizer(spark, tables_dir),
        load_detector(spark, tables_dir, "IIS"), keep=("c_ip", "cs_uri_query")))
    query = F.col("cs_uri_query")
    payload = F.when(~query.isin(*NO_VALUE), F.sha2(query, 256))
    ensure_checkpoint_dir(spark)
    with scratch_folder(spark) as folder:
        labeled.groupBy("c_ip", payload.alias("payload")).agg(
            F.count_if(F.col("label") != CLEAN).alias("attacks"),
            F.count_if(F.col("label") == CLEAN).alias("harmless")).write.parquet(f"{folder}/sent")
        return group_attackers(spark.read.parquet(f"{folder}/sent"), folder).checkpoint()


# ------------------------------------------------- reference SQL (DuckDB)

LOGONS_AFTER_FAILURES_SQL = f"""
WITH logons AS (
  SELECT _id AS record_id, {mysql.ISO_UTC_SQL.format('_source."@timestamp"')} AS event_ts, _source.computer_name AS computer_name,
         _source.event_data['IpAddress'] AS address, _source.event_data['TargetUserName'] AS account,
         _source.event_id = 4624 AS success
  FROM (SELECT DISTINCT ON (_id) * FROM winlogbeat_hits)
  WHERE ends_with(_source.log_name, 'Security') AND _source.event_id IN (4624, 4625)),
numbered AS (
  SELECT *, coalesce(sum(success::INT) OVER (PARTITION BY address ORDER BY event_ts, success, record_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM logons WHERE event_ts IS NOT NULL AND address NOT IN ('', '-'))
SELECT max(record_id) FILTER (WHERE success) AS record_id, max(event_ts) FILTER (WHERE success) AS event_ts,
       max(computer_name) FILTER (WHERE success) AS computer_name, address,
       max(account) FILTER (WHERE success) AS account, count(*) FILTER (WHERE NOT success) AS failures,
       count(DISTINCT account) FILTER (WHERE NOT success) AS accounts_tried,
       min(event_ts) FILTER (WHERE NOT success) AS first_failure_at
FROM numbered GROUP BY address, earlier HAVING bool_or(success) AND NOT bool_and(success)"""

ATTACK_CAMPAIGNS_SQL = "WITH RECURSIVE " + IIS_SCORES_SQL.strip().removeprefix("WITH ") + """,
sent AS (SELECT c_ip, cs_uri_query AS payload, label FROM best JOIN feats USING (record_id)),
attacks AS (SELECT c_ip, payload FROM sent WHERE label <> 'clean' AND c_ip IS NOT NULL),
shared AS (
  SELECT DISTINCT c_ip, min(c_ip) OVER (PARTITION BY payload) AS other FROM attacks
  WHERE payload NOT IN ('', '-')
    AND payload NOT IN (SELECT payload FROM sent WHERE label = 'clean' AND payload IS NOT NULL)),
links AS (SELECT c_ip, other FROM shared UNION SELECT other, c_ip FROM shared),
reached AS (
  SELECT DISTINCT c_ip, c_ip AS other FROM attacks
  UNION SELECT reached.c_ip, links.other FROM reached JOIN links ON reached.other = links.c_ip)
SELECT c_ip, min(other) AS campaign, count(*) AS addresses,
       (SELECT count(*) FROM attacks WHERE attacks.c_ip = reached.c_ip) AS requests
FROM reached GROUP BY c_ip"""
