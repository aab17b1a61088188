"""Jobs that help to act on attacks: what blocking would stop, and what to label next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logward.functions.mysql import SQL_FEATURES
from logward.operators.blocks import count_moments, replay_blocks
from logward.operators.documents import one_per_record
from logward.operators.lookups import collect_bounded
from logward.operators.scoring import CLEAN
from logward.plans import mysql
from logward.plans.common import load_detector
from logward.plans.iis import IIS_SCORES_SQL, WebFeaturizer, iis_fields, label_requests, load_featurizer
from logward.session import ensure_checkpoint_dir, scratch_folder
from logward.sources.tables import family_hits, read_table

QUEUE_SCHEMA = "log_type string, position bigint, text string, documents bigint, margin double"


def block_replay(spark: SparkSession, tables_dir: str, block_seconds: int = 3600) -> DataFrame:
    """What blocking every web attacker for an hour would have stopped, attacks and harmless requests."""
    labeled = one_per_record(label_requests(
        iis_fields(family_hits(spark, tables_dir, "winlogbeat")), load_featurizer(spark, tables_dir),
        load_detector(spark, tables_dir, "IIS"), keep=("c_ip",)))
    ensure_checkpoint_dir(spark)
    with scratch_folder(spark) as folder:
        # Requests are scored once; the replay reads their counts several times.
        count_moments(labeled.withColumn("attack", F.col("label") != CLEAN), "c_ip").write.parquet(f"{folder}/moments")
        return replay_blocks(spark.read.parquet(f"{folder}/moments"), "c_ip", block_seconds).checkpoint()


def unsure_texts(documents: DataFrame, judged: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` texts on which a detector is least sure, without those that have a verdict.

    ``documents`` has ``record_id``, ``text`` and ``margin``, the lead of the best class over the
    second; ``judged`` has the ``record_id`` of every verdict.  A verdict settles all documents of
    the same text.  Smaller margins come first, then texts of more documents, then the text.
    """
    verdicts = judged.select("record_id").distinct().withColumn("_judged", F.lit(True))
    texts = one_per_record(documents).join(verdicts, "record_id", "left").groupBy("text").agg(
        F.count(F.lit(1)).alias("documents"), F.min("margin").alias("margin"), F.count("_judged").alias("_judged"))
    order = [F.asc("margin"), F.desc("documents"), F.asc("text")]
    first = texts.where("_judged = 0").drop("_judged").orderBy(*order).limit(size)
    # Only the chosen rows are numbered in one task.
    return first.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def _sql_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = mysql.mysql_log_table(family_hits(spark, tables_dir, "filebeat"))
    margin = load_detector(spark, tables_dir, "DB").margin({name: F.col(name) for name in SQL_FEATURES})
    return mysql.sql_feature_table(logs, keep=("query",)).select(
        "record_id", F.col("query").alias("text"), margin.alias("margin"))


def _web_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    featurizer = load_featurizer(spark, tables_dir)
    requests = iis_fields(family_hits(spark, tables_dir, "winlogbeat")) \
        .withColumn("time_between_requests", F.lit(None).cast("double"))
    features = featurizer.transform(requests, with_ports=False, keep=("cs_uri_query",))
    margin = load_detector(spark, tables_dir, "IIS").margin(
        WebFeaturizer.detector_inputs(features, featurizer.vocabulary))
    return features.select("record_id", F.coalesce("cs_uri_query", F.lit("")).alias("text"), margin.alias("margin"))


def labelling_queue(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Statements and web queries that analysts should label next, ``size`` of each family.

    A detector with fewer than two classes is never unsure and gives no rows.
    """
    classes = read_table(spark, tables_dir, "model_labels").groupBy("family") \
        .agg(F.count_distinct("label_id").alias("n")).where("n > 1")
    unsure = {row["family"] for row in collect_bounded(classes)}
    judged = read_table(spark, tables_dir, "training_labels")
    queues = [unsure_texts(margins(spark, tables_dir), judged.where(F.col("family") == family), size)
              .select(F.lit(family).alias("log_type"), "position", "text", "documents", "margin")
              for family, margins in (("DB", _sql_margins), ("IIS", _web_margins)) if family in unsure]
    return reduce(DataFrame.unionByName, queues) if queues else spark.createDataFrame([], QUEUE_SCHEMA)


# ------------------------------------------------- reference SQL (DuckDB)

BLOCK_REPLAY_SQL = "WITH RECURSIVE " + IIS_SCORES_SQL.strip().removeprefix("WITH ") + """,
sent AS (
  SELECT c_ip, best.event_ts AS ts, label <> 'clean' AS attack FROM best JOIN feats USING (record_id)
  WHERE c_ip IS NOT NULL AND best.event_ts IS NOT NULL),
blocks AS (
  SELECT c_ip, min(ts) AS blocked_from FROM sent WHERE attack GROUP BY c_ip
  UNION ALL
  SELECT b.c_ip, min(s.ts) FROM blocks b JOIN sent s
    ON s.c_ip = b.c_ip AND s.attack AND s.ts >= b.blocked_from + INTERVAL 1 HOUR
  GROUP BY b.c_ip)
SELECT b.c_ip, blocked_from, blocked_from + INTERVAL 1 HOUR AS blocked_until,
       count(*) FILTER (WHERE attack) AS attacks_stopped, count(*) FILTER (WHERE NOT attack) AS clean_stopped
FROM blocks b LEFT JOIN sent s
  ON s.c_ip = b.c_ip AND s.ts > blocked_from AND s.ts < blocked_from + INTERVAL 1 HOUR
GROUP BY b.c_ip, blocked_from"""

_QUEUE_SQL = """,
margins AS (
  SELECT record_id, max(score) - min(score) AS margin
  FROM (SELECT record_id, score FROM scores
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY score DESC) <= 2)
  GROUP BY record_id HAVING count(*) = 2),
texts AS (
  SELECT {text} AS text, count(*) AS documents, min(margin) AS margin
  FROM margins JOIN feats USING (record_id) GROUP BY 1
  HAVING NOT bool_or(record_id IN (SELECT record_id FROM training_labels WHERE family = '{family}')))
SELECT '{family}' AS log_type, row_number() OVER (ORDER BY margin, documents DESC, text) AS position,
       text, documents, margin
FROM texts QUALIFY position <= 100"""

LABELLING_QUEUE_SQL = (
    f"SELECT * FROM ({mysql.DB_SCORES_SQL}{_QUEUE_SQL.format(text='query', family='DB')})\nUNION ALL\n"
    f"SELECT * FROM ({IIS_SCORES_SQL}{_QUEUE_SQL.format(text="coalesce(cs_uri_query, '')", family='IIS')})")
