"""Session helpers: a tuned builder and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every logward job relies on: UTC session time, AQE for
# runtime re-planning (partition coalescing, skew-join splitting) and
# Arrow for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Per-client stream state grows with the number of clients; RocksDB keeps
    # it off the executor heap and checkpoints only changed files.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "logward",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with logward's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stores and lineage cuts live below it, so they
    survive the loss of any executor.  Raises if the cluster names none.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running logward jobs")
    return conf.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, reserved for logward."""
    return "/".join([shared_dir(spark), "logward", *parts])


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared work area, removed again at the end of the block."""
    folder = work_path(spark, "scratch", uuid.uuid4().hex)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def input_tag(*paths: str) -> str:
    """Short stable tag naming a set of inputs, for per-input work folders."""
    digest = hashlib.sha1("|".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder for ``Dataset.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_path(spark, "lineage"))


def ship_package(spark: SparkSession) -> None:
    """Make ``logward`` importable in Python workers (``--py-files`` at runtime).

    Operators that run Python per batch (stateful gaps, external models)
    pickle functions by module, so executors need the package.  Clusters
    that install ``logward`` on every node do not need this.
    """
    import os
    import tempfile
    import zipfile

    if id(spark.sparkContext) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="logward-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(id(spark.sparkContext))


_SHIPPED: set[int] = set()
