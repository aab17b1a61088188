"""Extension points: custom feature steps and externally supplied models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logward.functions.mysql import SQL_FEATURES
from logward.functions.web import STATUS_FEATURES
from logward.operators.documents import one_per_record, union_logs
from logward.operators.scoring import BIAS, LinearDetector, decode_labels
from logward.plans.common import load_detector
from logward.plans.iis import (IIS_PREDICTIONS_SQL, WebFeaturizer, iis_log_table, label_iis_logs,
                               load_featurizer)
from logward.plans.mysql import (MYSQL_PREDICTIONS_SQL, label_mysql_hits, mysql_log_table,
                                 sql_feature_table)
from logward.session import ship_package
from logward.sources.tables import family_hits, read_table

# ---------------------------------------------------------------- custom features


def benchmark_delay(features: DataFrame) -> DataFrame:
    """DB feature step: MySQL's ``BENCHMARK(`` also counts as a delay call."""
    bench = F.upper(F.col("query")).contains("BENCHMARK(").cast("int")
    return features.withColumn("sleep_check", F.greatest(F.col("sleep_check"), bench))


def encoded_script_tags(vocabulary: list[str]) -> Callable[[DataFrame], DataFrame]:
    """IIS feature step: a URL-encoded ``<script`` also sets the ``script`` word flag."""
    if "script" not in vocabulary:
        return lambda features: features
    pos = vocabulary.index("script")
    hit = F.lower(F.coalesce(F.col("cs_uri_query"), F.lit(""))).contains("%3cscript")

    def step(features: DataFrame) -> DataFrame:
        flags = F.transform(F.col("vocab_flags"),
                            lambda v, i: F.when((i == pos) & hit, F.lit(1)).otherwise(v))
        return features.withColumn("vocab_flags", flags)

    return step


def custom_features(spark: SparkSession, tables_dir: str, db_fn=None, iis_fn=None) -> DataFrame:
    """Both detectors with a family-specific feature step plugged in before scoring.

    By default DB statements calling ``BENCHMARK(`` count as delay calls
    and URL-encoded script tags count as the ``script`` word.  Output: one
    row per document with the label from the plain and the extended
    features.
    """
    hits_db = family_hits(spark, tables_dir, "filebeat")
    hits_web = family_hits(spark, tables_dir, "winlogbeat")
    db, web = load_detector(spark, tables_dir, "DB"), load_detector(spark, tables_dir, "IIS")
    featurizer = load_featurizer(spark, tables_dir)
    db_fn = db_fn or benchmark_delay
    iis_fn = iis_fn or encoded_script_tags(featurizer.vocabulary)

    def both(plain: DataFrame, custom: DataFrame, family: str) -> DataFrame:
        # Copies collapse on each side first, so the join is one-to-one even
        # when one document id is delivered many times.
        base = one_per_record(plain.select("record_id", "event_ts",
                                           F.col("label").alias("base_label")))
        extended = one_per_record(custom.select("record_id", "label"))
        return base.join(extended, "record_id").withColumn("log_type", F.lit(family))

    logs = iis_log_table(hits_web)
    out = union_logs(
        both(label_mysql_hits(hits_db, db), label_mysql_hits(hits_db, db, db_fn), "DB"),
        both(label_iis_logs(logs, featurizer, web), label_iis_logs(logs, featurizer, web, iis_fn),
             "IIS"))
    return out.select("record_id", "log_type", "event_ts", "base_label", "label")


# ---------------------------------------------------------------- external models


class MatrixModel:
    """A stand-alone model object: class ``argmax(W x + b)``, ties to the lowest id.

    It stands for any object with ``predict(matrix) -> ids`` that a team
    trains elsewhere and ships as a file.
    """

    def __init__(self, ids: list[int], weights: np.ndarray, bias: np.ndarray):
        order = np.argsort(ids)
        self.ids = np.asarray(ids)[order]
        self.weights = weights[order]
        self.bias = bias[order]

    def predict(self, x: np.ndarray) -> np.ndarray:
        scores = x @ self.weights.T + self.bias
        return self.ids[np.argmax(scores, axis=1)]


def matrix_model_factory(detector: LinearDetector, features: list[str]):
    """``make_predict_fn`` building a :class:`MatrixModel` once per Python worker."""
    ids = sorted(detector.labels)
    weights = np.array([[detector.weights.get(i, {}).get(f, 0.0) for f in features] for i in ids])
    bias = np.array([detector.weights.get(i, {}).get(BIAS, 0.0) for i in ids])

    def make_predict_fn():
        model = MatrixModel(ids, weights, bias)

        def predict(x: np.ndarray) -> np.ndarray:
            return model.predict(x.astype(np.float64)).astype(np.int64)

        return predict

    return make_predict_fn


def predict_external(features: DataFrame, feature_cols: list, make_predict_fn,
                     batch_size: int = 4096) -> DataFrame:
    """Append ``label_id`` from an external model, Arrow-batched, loaded once per worker."""
    udf = predict_batch_udf(make_predict_fn, return_type=T.LongType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(feature_cols)]])
    vector = F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in feature_cols])
    return features.withColumn("label_id", udf(vector))


def _web_columns(vocabulary: list[str]) -> tuple[list[str], list]:
    names = list(STATUS_FEATURES) + ["unknown_agent"]
    cols = [F.col(n) for n in names]
    for pos in range(len(vocabulary)):
        names.append(f"vocab_{pos}")
        cols.append(F.get(F.col("vocab_flags"), pos))
    return names, cols


def predict_external_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score DB and IIS feature rows with an external model object per family."""
    ship_package(spark)
    db = load_detector(spark, tables_dir, "DB")
    db_feats = one_per_record(sql_feature_table(mysql_log_table(family_hits(spark, tables_dir,
                                                                             "filebeat"))))
    db_out = predict_external(db_feats, [F.col(n) for n in SQL_FEATURES],
                              matrix_model_factory(db, list(SQL_FEATURES)))
    web = load_detector(spark, tables_dir, "IIS")
    featurizer: WebFeaturizer = load_featurizer(spark, tables_dir)
    logs = iis_log_table(family_hits(spark, tables_dir, "winlogbeat"))
    names, cols = _web_columns(featurizer.vocabulary)
    web_out = predict_external(featurizer.transform(logs, with_ports=False), cols,
                               matrix_model_factory(web, names))

    def tagged(df: DataFrame, family: str) -> DataFrame:
        return df.select("record_id", F.lit(family).alias("log_type"), "event_ts", "label_id")

    ids = union_logs(tagged(db_out, "DB"), tagged(web_out, "IIS"))
    return decode_labels(ids, read_table(spark, tables_dir, "model_labels")).select(
        "record_id", "log_type", "event_ts", "label_id", "label")


# ------------------------------------------------- reference SQL (DuckDB)
# The external model scores exactly as the linear detectors do.

PREDICT_EXTERNAL_SQL = (
    "SELECT record_id, 'DB' AS log_type, event_ts, label_id, label FROM ("
    + MYSQL_PREDICTIONS_SQL + ")\nUNION ALL\n"
    "SELECT record_id, 'IIS', event_ts, label_id, label FROM (" + IIS_PREDICTIONS_SQL + ")")
