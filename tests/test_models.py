"""Trained detectors, custom feature steps: quality, round trips and laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from logward.plans import extensions, iis, training
from logward.plans.iis import iis_log_table, load_featurizer
from logward.sources.tables import family_hits, read_table, table_path
from logward.streaming import detect

ONCE = {"availableNow": True}


def _accuracy(spark, tables, out, family):
    truth = training.resolved_labels(read_table(spark, tables, "training_labels"), family)
    scored = out.join(truth, "record_id")
    n = scored.count()
    hits = scored.filter(F.col("label") == F.col("resolved_label")).count()
    return n, hits / n


def _labels(df):
    return sorted((r["record_id"], r["label"]) for r in df.select("record_id", "label").collect())


def test_db_detector_learns_labels_and_reloads(spark, sf001, tmp_path):
    path = str(tmp_path / "db")
    out = training.train_mysql_detector(spark, sf001, path)
    assert out.count() == out.select("record_id").distinct().count()
    classes = training.class_names(read_table(spark, sf001, "model_labels"), "DB")
    assert {r["label"] for r in out.select("label").distinct().collect()} <= set(classes)
    n, acc = _accuracy(spark, sf001, out, "DB")
    assert n > 50 and acc >= 0.75, (n, acc)

    feats = training._db_features(spark, sf001)
    fitted = training.train_on(spark, "DB", feats, read_table(spark, sf001, "training_labels"),
                               read_table(spark, sf001, "model_labels"))
    fitted.save(spark, str(tmp_path / "again"))
    reloaded = training.TrainedDetector.load(spark, str(tmp_path / "again"))
    assert reloaded.features == fitted.features and reloaded.classes == classes
    assert _labels(reloaded.predict(feats)) == _labels(fitted.predict(feats))


def test_reloaded_db_detector_scores_a_stream(spark, sf0001, tmp_path):
    path = str(tmp_path / "db")
    batch = training.train_mysql_detector(spark, sf0001, path)
    model = training.TrainedDetector.load(spark, path)
    source = detect.StreamSource(sf0001, options={"pathGlobFilter": "filebeat_hits.parquet"})
    from logward.plans.mysql import mysql_log_table, sql_feature_table
    stream = sql_feature_table(mysql_log_table(source.read(spark, "filebeat")))
    out_dir, ckpt = str(tmp_path / "scored"), str(tmp_path / "ckpt")
    q = (model.predict(stream).writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", ckpt).trigger(**ONCE).start())
    q.awaitTermination()
    assert q.exception() is None
    streamed = spark.read.parquet(out_dir).dropDuplicates(["record_id"])
    assert _labels(streamed) == _labels(batch)


def test_iis_detector_learns_labels_reloads_and_zeroes_unseen_ports(spark, sf001, tmp_path):
    path = str(tmp_path / "iis")
    out = training.train_iis_detector(spark, sf001, path)
    assert out.count() == out.select("record_id").distinct().count()
    n, acc = _accuracy(spark, sf001, out, "IIS")
    assert n > 50 and acc >= 0.75, (n, acc)

    reloaded = training.TrainedDetector.load(spark, path)
    logs = iis_log_table(family_hits(spark, sf001, "winlogbeat"))
    assert reloaded.featurizer.ports == load_featurizer(spark, sf001, logs).ports
    moved = logs.withColumn("s_port", F.lit("65001"))
    flags = reloaded.featurizer.transform(moved).select("port_flags").distinct().collect()
    assert [list(r["port_flags"]) for r in flags] == [[0] * len(reloaded.featurizer.ports)]
    again = reloaded.predict(reloaded.featurizer.transform(logs)).dropDuplicates(["record_id"])
    assert _labels(again) == _labels(out)


def test_identity_feature_steps_change_no_label(spark, sf001):
    out = extensions.custom_features(spark, sf001, db_fn=lambda df: df, iis_fn=lambda df: df)
    assert out.filter(F.col("label") != F.col("base_label")).count() == 0
    docs = (iis.iis_log_table(family_hits(spark, sf001, "winlogbeat"))
            .select("record_id").distinct().count())
    assert out.filter(F.col("log_type") == "IIS").count() == docs
    assert out.count() == out.select("record_id", "log_type").distinct().count()


def test_default_feature_steps_touch_only_their_rows(spark, sf001):
    out = extensions.custom_features(spark, sf001)
    changed = out.filter(F.col("label") != F.col("base_label"))
    db_hits = spark.read.parquet(table_path(sf001, "filebeat_hits")).select(
        F.col("_id").alias("record_id"),
        F.upper(F.col("_source.message")).contains("BENCHMARK(").alias("marked")).distinct()
    web_hits = spark.read.parquet(table_path(sf001, "winlogbeat_hits")).select(
        F.col("_id").alias("record_id"),
        F.lower(F.coalesce(F.col("_source.event_data")["cs-uri-query"], F.lit("")))
         .contains("%3cscript").alias("marked")).distinct()
    marks = db_hits.unionByName(web_hits)
    unmarked = changed.join(marks.filter("marked"), "record_id", "left_anti")
    assert unmarked.count() == 0


def test_db_detector_generalises_to_held_out_records(spark, sf001):
    feats = training._db_features(spark, sf001)
    labels = read_table(spark, sf001, "training_labels")
    fold = F.pmod(F.xxhash64("record_id"), F.lit(5))
    train_labels = labels.filter(fold != 0)
    held_out = training.resolved_labels(labels.filter(fold == 0), "DB")
    fitted = training.train_on(spark, "DB", feats, train_labels,
                               read_table(spark, sf001, "model_labels"))
    scored = fitted.predict(feats).join(held_out, "record_id")
    n = scored.count()
    acc = scored.filter(F.col("label") == F.col("resolved_label")).count() / n
    assert n > 20 and acc >= 0.75, (n, acc)
