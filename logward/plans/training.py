"""Training MLlib detectors on analyst labels, saving and reloading them.

A detector is a ``PipelineModel`` (feature assembler, decision tree and
id-to-name stage) saved together with the metadata that fixes its input
layout: the class names in id order, the feature order and, for IIS, the
fitted port list, vocabulary and allowlist.  Scoring with a reloaded
model therefore sees exactly the vector it was trained on, in batch or
on a stream.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logward.functions.mysql import SQL_FEATURES
from logward.functions.web import STATUS_FEATURES
from logward.operators.alerts import window_alerts, write_alerts
from logward.operators.documents import one_per_record, time_range
from logward.operators.lookups import collect_bounded
from logward.operators.scoring import CLEAN
from logward.plans.common import output_path, read_or_empty
from logward.plans.iis import WebFeaturizer, iis_log_table, load_featurizer
from logward.plans.mysql import mysql_log_table, sql_feature_table
from logward.session import scratch_folder, work_path
from logward.sources.tables import family_hits, read_table

PREDICTED = "predicted_label"


def resolved_labels(labels: DataFrame, family: str) -> DataFrame:
    """One label per record: the latest verdict, ties to the smaller label.

    Exact repeats collapse first; the window is per record, whose
    verdicts are few, so no partition grows with the data.
    """
    rows = labels.filter(F.col("family") == family).select(
        "record_id", "label", "labeled_at").distinct()
    latest = Window.partitionBy("record_id").orderBy(F.col("labeled_at").desc(),
                                                     F.col("label").asc())
    return (rows.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1)
                .select("record_id", F.col("label").alias("resolved_label")))


def class_names(model_labels: DataFrame, family: str) -> list[str]:
    """Class names of ``family`` in id order."""
    rows = collect_bounded(model_labels.filter(F.col("family") == family).select(
        "label_id", "label").distinct())
    return [r["label"] for r in sorted(rows, key=lambda r: r["label_id"])]


def web_vector_columns(featurizer: WebFeaturizer) -> dict[str, Column]:
    """Web features as scalar columns in model order."""
    cols: dict[str, Column] = {}
    for i in range(len(featurizer.ports)):
        cols[f"port_{i}"] = F.get(F.col("port_flags"), i).cast("double")
    for name in STATUS_FEATURES:
        cols[name] = F.col(name).cast("double")
    for i in range(len(featurizer.vocabulary)):
        cols[f"vocab_{i}"] = F.get(F.col("vocab_flags"), i).cast("double")
    for name in ("time_between_requests", "cs_bytes", "sc_bytes", "unknown_agent"):
        cols[name] = F.col(name).cast("double")
    return cols


@dataclass
class TrainedDetector:
    """A fitted pipeline with the metadata that fixes its input layout."""

    family: str
    model: PipelineModel
    features: list[str]
    classes: list[str]
    featurizer: WebFeaturizer | None = None

    def vectors(self, feature_rows: DataFrame) -> DataFrame:
        if self.featurizer is None:
            return feature_rows.select("record_id", "event_ts",
                                       *[F.col(c).cast("double").alias(c) for c in self.features])
        cols = web_vector_columns(self.featurizer)
        return feature_rows.select("record_id", "event_ts",
                                   *[cols[c].alias(c) for c in self.features])

    def predict(self, feature_rows: DataFrame) -> DataFrame:
        """``record_id, event_ts, label`` for feature rows (batch or stream)."""
        out = self.model.transform(self.vectors(feature_rows))
        return out.select("record_id", "event_ts", F.col(PREDICTED).alias("label"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(path + "/pipeline")
        meta = {"family": self.family, "features": self.features, "classes": self.classes}
        if self.featurizer is not None:
            meta.update(ports=self.featurizer.ports, vocabulary=self.featurizer.vocabulary,
                        allowlist=self.featurizer.allowlist, literal=self.featurizer.literal)
        (spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1)
              .write.mode("overwrite").text(path + "/meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedDetector":
        meta = json.loads(spark.read.text(path + "/meta").first()[0])
        featurizer = None
        if "ports" in meta:
            featurizer = WebFeaturizer(meta["ports"], meta["vocabulary"], meta["allowlist"],
                                       meta.get("literal", False))
        return cls(meta["family"], PipelineModel.load(path + "/pipeline"), meta["features"],
                   meta["classes"], featurizer)


def fit_detector(family: str, train: DataFrame, features: list[str], classes: list[str],
                 max_depth: int = 12, seed: int = 7) -> PipelineModel:
    """Fit assembler + decision tree + id-to-name on ``train`` (has ``resolved_label``)."""
    # Labels are indexed against the family's class list before fitting, so
    # ids follow the class table and the saved model needs no label column.
    indexer = StringIndexerModel.from_labels(classes, inputCol="resolved_label",
                                             outputCol="label_index", handleInvalid="skip")
    stages = [VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
              DecisionTreeClassifier(featuresCol="features", labelCol="label_index",
                                     predictionCol="prediction", maxDepth=max_depth,
                                     maxBins=64, seed=seed),
              IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=classes)]
    return Pipeline(stages=stages).fit(indexer.transform(train))


def train_on(spark: SparkSession, family: str, feature_rows: DataFrame, labels: DataFrame,
             model_labels: DataFrame, featurizer: WebFeaturizer | None = None) -> TrainedDetector:
    """Join resolved labels to feature rows and fit the family's detector."""
    classes = class_names(model_labels, family)
    draft = TrainedDetector(family, None, [], classes, featurizer)
    if featurizer is None:
        draft.features = list(SQL_FEATURES)
    else:
        draft.features = list(web_vector_columns(featurizer))
    vectors = draft.vectors(feature_rows)
    train = vectors.join(resolved_labels(labels, family), "record_id", "inner")
    draft.model = fit_detector(family, train, draft.features, classes)
    return draft


# ---------------------------------------------------------------- jobs


def _db_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = family_hits(spark, tables_dir, "filebeat")
    return one_per_record(sql_feature_table(mysql_log_table(hits)))


def _materialized(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder of this run, and read back.

    Training reads its input several times (fitting lookups, fitting the
    tree, labelling every document).  Reading the written table cuts the
    lineage, so no pass redoes the scan, de-duplication or window shuffles
    upstream; the folder lives in the shared work area, so losing an
    executor loses nothing.
    """
    folder = work_path(spark, "runs", uuid.uuid4().hex, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def train_mysql_detector(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Train the DB classifier on labelled statements, save it, label every DB document."""
    path = path or output_path(spark, tables_dir, "models/db")
    feats = _materialized(spark, _db_features(spark, tables_dir), "db_features")
    trained = train_on(spark, "DB", feats, read_table(spark, tables_dir, "training_labels"),
                       read_table(spark, tables_dir, "model_labels"))
    trained.save(spark, path)
    return TrainedDetector.load(spark, path).predict(feats).select("record_id", "label")


def train_iis_detector(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Train the IIS classifier on labelled requests, save it, label every IIS document."""
    path = path or output_path(spark, tables_dir, "models/iis")
    logs = _materialized(spark, iis_log_table(family_hits(spark, tables_dir, "winlogbeat")),
                         "iis_logs")
    featurizer = load_featurizer(spark, tables_dir, logs)
    feats = featurizer.transform(logs)
    trained = train_on(spark, "IIS", feats, read_table(spark, tables_dir, "training_labels"),
                       read_table(spark, tables_dir, "model_labels"), featurizer)
    trained.save(spark, path)
    reloaded = TrainedDetector.load(spark, path)
    return reloaded.predict(reloaded.featurizer.transform(logs)).select("record_id", "label")


def _labelled_before(rows: DataFrame, truth: DataFrame, start: str, folder: str) -> DataFrame:
    """The rows before ``start`` that have a verdict, each once, stored for several passes."""
    known = rows.filter(F.col("event_ts") < F.lit(start).cast("timestamp")) \
                .join(truth.select("record_id"), "record_id", "left_semi")
    one_per_record(known).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def train_until(spark: SparkSession, tables_dir: str, start: str, path: str) -> dict[str, TrainedDetector]:
    """Detectors trained on what analysts had judged by ``start``, saved below ``path`` and reloaded.

    Only labelled rows are stored while training.  A family without any has no detector.
    """
    labels = read_table(spark, tables_dir, "training_labels").filter(F.col("labeled_at") < F.lit(start).cast("timestamp"))
    classes = read_table(spark, tables_dir, "model_labels")
    rows = {"DB": sql_feature_table(mysql_log_table(family_hits(spark, tables_dir, "filebeat"))),
            "IIS": iis_log_table(family_hits(spark, tables_dir, "winlogbeat"))}
    detectors = {}
    with scratch_folder(spark) as scratch:
        for family, table in rows.items():
            known = _labelled_before(table, resolved_labels(labels, family), start, f"{scratch}/{family}")
            if known.isEmpty():
                continue
            featurizer = load_featurizer(spark, tables_dir, known) if family == "IIS" else None
            trained = train_on(spark, family, featurizer.transform(known) if featurizer else known, labels, classes, featurizer)
            trained.save(spark, f"{path}/{family}")
            detectors[family] = TrainedDetector.load(spark, f"{path}/{family}")
    return detectors


def trained_model_alerts(spark: SparkSession, tables_dir: str, start: str = "2024-05-13T00:00:00Z",
                         end: str = "2024-05-20T00:00:00Z", path: str | None = None) -> DataFrame:
    """Train both detectors on the time before ``start`` and alert on the slice from there to ``end``.

    Returns the attacks of the slice.  The models, and an alerts table in which a rerun
    replaces the slice, are kept below ``path``.  Request gaps reach back before the slice.
    """
    path = path or output_path(spark, tables_dir, "trained_alerts")
    detectors = train_until(spark, tables_dir, start, f"{path}/models")
    found = f"{path}/attacks/{uuid.uuid4().hex}"
    schema = "log_type string, record_id string, event_ts timestamp, label string"
    for family, detector in detectors.items():
        if family == "DB":
            rows = time_range(sql_feature_table(mysql_log_table(family_hits(spark, tables_dir, "filebeat"))), start, end)
        else:
            rows = detector.featurizer.transform(time_range(iis_log_table(family_hits(spark, tables_dir, "winlogbeat")), start, end))
        attacks = one_per_record(detector.predict(rows)).filter(F.col("label") != CLEAN)
        attacks.select(F.lit(family).alias("log_type"), "record_id", "event_ts", "label").write.mode("append").parquet(found)
    attacks = read_or_empty(spark, found, schema)
    alerts = [window_alerts(attacks.filter(F.col("log_type") == family), family) for family in ("DB", "IIS")]
    write_alerts(alerts[0].unionByName(alerts[1]), f"{path}/alerts", judged=("DB", "IIS"), start=start, end=end)
    return attacks.select("log_type", "record_id", F.date_trunc("hour", "event_ts").alias("window_start"),
                          F.col("label").alias("attack"))
