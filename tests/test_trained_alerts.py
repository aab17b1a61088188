"""Alerts from detectors trained on the past: quality, reruns, and the same labels on a stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from logward.plans import training
from logward.sources.tables import read_table
from logward.streaming.detect import StreamSource, merged_alerts, start_mysql_detector

START, END = "2024-05-13T00:00:00Z", "2024-05-20T00:00:00Z"


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("trained"))
    return path, training.trained_model_alerts(spark, sf001, START, END, path).cache()


def test_attacks_of_the_slice_agree_with_analysts(spark, sf001, run):
    found = run[1]
    assert found.filter((F.col("window_start") < START) | (F.col("window_start") >= END) | (F.col("attack") == "clean")).count() == 0
    assert found.groupBy("log_type", "record_id").count().filter("count > 1").count() == 0
    labels = read_table(spark, sf001, "training_labels")
    for family, table in (("DB", "filebeat_hits"), ("IIS", "winlogbeat_hits")):
        slice_ids = spark.read.parquet(f"{sf001}/{table}.parquet").filter(
            (F.col("_source.@timestamp") >= START) & (F.col("_source.@timestamp") < END)).select(F.col("_id").alias("record_id")).distinct()
        judged = training.resolved_labels(labels, family).join(slice_ids, "record_id") \
            .join(found.filter(F.col("log_type") == family).select("record_id", "attack"), "record_id", "left")
        right = judged.filter((F.col("resolved_label") != "clean") == F.col("attack").isNotNull())
        assert right.count() >= 0.7 * judged.count() > 0


def test_nothing_to_learn_from_gives_no_rows(spark, sf0001, tmp_path):
    assert training.trained_model_alerts(spark, sf0001, "2024-01-01T00:00:00Z", END, str(tmp_path)).count() == 0
