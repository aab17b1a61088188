"""Precision and recall of the fixed detectors against analysts' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.plans.iis import IIS_PREDICTIONS_SQL, iis_fields, label_requests, load_featurizer
from logward.plans.common import load_detector
from logward.plans.mysql import MYSQL_PREDICTIONS_SQL, label_mysql_hits
from logward.plans.training import resolved_labels
from logward.sources.tables import family_hits, read_table


def label_quality(judged: DataFrame, classes: DataFrame) -> DataFrame:
    """Counts, precision and recall for every class.

    ``judged`` has a row per document: ``log_type``, ``truth`` and ``label``; ``classes`` lists all
    pairs of ``log_type`` and ``label``, whether or not any document has them.
    """
    # One row per pair of true and predicted label, however many documents there are.
    pairs = judged.groupBy("log_type", "truth", "label").agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select("log_type", F.inline(F.array(
        F.struct(F.col("truth").alias("label"), F.col("n").alias("labelled"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("truth") == F.col("label"), F.col("n")).otherwise(0).alias("correct")),
        F.struct(F.col("label").alias("label"), F.lit(0).cast("long").alias("labelled"), F.col("n").alias("predicted"),
                 F.lit(0).cast("long").alias("correct")))))
    counts = classes.join(sides, ["log_type", "label"], "left").groupBy("log_type", "label").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("labelled", "predicted", "correct")])

    def share(of: str):
        return F.when(F.col(of) > 0, F.col("correct") / F.col(of))

    return counts.withColumns({"precision": share("predicted"), "recall": share("labelled")})


def detector_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well both fixed detectors agree with the analysts' latest verdicts, for every attack class."""
    labels = read_table(spark, tables_dir, "training_labels")
    db = label_mysql_hits(family_hits(spark, tables_dir, "filebeat"), load_detector(spark, tables_dir, "DB"))
    web = label_requests(iis_fields(family_hits(spark, tables_dir, "winlogbeat")),
                         load_featurizer(spark, tables_dir), load_detector(spark, tables_dir, "IIS"))
    judged = []
    for family, predicted in (("DB", db), ("IIS", web)):
        truth = resolved_labels(labels, family).withColumnRenamed("resolved_label", "truth")
        judged.append(predicted.select("record_id", "label").join(truth, "record_id")
                               .dropDuplicates(["record_id"]).withColumn("log_type", F.lit(family)))
    classes = read_table(spark, tables_dir, "model_labels").filter(F.col("family").isin("DB", "IIS")) \
        .select(F.col("family").alias("log_type"), "label").distinct()
    return label_quality(judged[0].unionByName(judged[1]), classes)


# ------------------------------------------------- reference SQL (DuckDB)

DETECTOR_SCORECARD_SQL = f"""
WITH predicted AS (
  SELECT 'DB' AS log_type, record_id, label FROM ({MYSQL_PREDICTIONS_SQL})
  UNION ALL
  SELECT 'IIS', record_id, label FROM ({IIS_PREDICTIONS_SQL})),
truth AS (
  SELECT family AS log_type, record_id, label AS truth FROM training_labels
  QUALIFY row_number() OVER (PARTITION BY family, record_id ORDER BY labeled_at DESC, label) = 1),
judged AS (SELECT * FROM predicted JOIN truth USING (log_type, record_id)),
counts AS (
  SELECT c.log_type, c.label, count(*) FILTER (WHERE j.truth = c.label) AS labelled,
         count(*) FILTER (WHERE j.label = c.label) AS predicted,
         count(*) FILTER (WHERE j.label = c.label AND j.truth = c.label) AS correct
  FROM (SELECT DISTINCT family AS log_type, label FROM model_labels WHERE family IN ('DB', 'IIS')) c
  LEFT JOIN judged j ON j.log_type = c.log_type AND (j.truth = c.label OR j.label = c.label)
  GROUP BY ALL)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(labelled, 0) AS recall FROM counts"""
