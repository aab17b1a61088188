"""logward: security-log attack detection on Apache Spark.

Turns shipped log documents (MySQL general logs, IIS request records and
Windows event logs, as a search index returns them) into clean tables,
derives SQL-injection and web-request features with native Spark
expressions, scores them with linear or MLlib detectors, and writes
per-window alerts.  The same functions serve batch DataFrames and
Structured Streaming.

Layout:

* ``logward.sources``   -- declared schemas, hit readers, lookups, stores.
* ``logward.functions`` -- Column -> Column building blocks.
* ``logward.operators`` -- DataFrame -> DataFrame operators.
* ``logward.plans``     -- end-to-end jobs taking ``(spark, tables_dir)``.
* ``logward.streaming`` -- continuous detectors and stateful gaps.
"""

__version__ = "0.1.0"
