"""Reading the hit tables and lookups from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logward.sources.schemas import HIT_SCHEMAS, TABLE_SCHEMAS

FAMILY_TABLES = {"filebeat": "filebeat_hits", "winlogbeat": "winlogbeat_hits"}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stored_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table that a job stored at ``path``, or None if none was ever written.

    Only a missing path counts as no table; every other failure is raised.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_hits(spark: SparkSession, path: str, family: str, fmt: str = "parquet",
              stream: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Read search hits of one family (``filebeat`` or ``winlogbeat``).

    The schema is declared, so the same call serves a batch read and a
    stream read (``stream=True``) of Parquet, JSON lines or ORC files.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(HIT_SCHEMAS[family]).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def family_hits(spark: SparkSession, tables_dir: str, family: str,
                stream: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """The hit table of ``family`` inside ``tables_dir``."""
    return read_hits(spark, table_path(tables_dir, FAMILY_TABLES[family]), family,
                     stream=stream, options=options)
