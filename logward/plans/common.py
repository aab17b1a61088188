"""Shared pieces of the jobs: detectors and output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logward.operators.scoring import LinearDetector
from logward.session import input_tag, work_path
from logward.sources.tables import read_table, stored_table


def load_detector(spark: SparkSession, tables_dir: str, family: str) -> LinearDetector:
    """The fixed linear detector of ``family`` (``DB`` or ``IIS``)."""
    return LinearDetector.from_tables(read_table(spark, tables_dir, "detector_weights"),
                                      read_table(spark, tables_dir, "model_labels"), family)


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Default folder of a job's persistent output for one input folder."""
    return work_path(spark, "out", input_tag(tables_dir), name)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if none was written."""
    table = stored_table(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table
