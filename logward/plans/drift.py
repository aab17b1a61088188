"""Whether new logs still look like those that the detectors were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.functions.mysql import SQL_FEATURES
from logward.functions.web import STATUS_FEATURES
from logward.operators.drift import distribution_shifts
from logward.plans import iis, mysql
from logward.sources.tables import family_hits

WEB_NUMBERS = [*STATUS_FEATURES, "time_between_requests", "cs_bytes", "sc_bytes", "unknown_agent"]


def _numbers(features: DataFrame, log_type: str, columns: list[str], flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per document and feature; ``position`` counts ``columns``, then the arrays ``flags``."""
    values = F.concat(F.array(*[F.col(c).cast("double") for c in columns]),
                      *[F.col(f).cast("array<double>") for f in flags])
    return features.where("event_ts IS NOT NULL").select(
        "event_ts", F.lit(log_type).alias("log_type"), F.posexplode(values).alias("position", "value"))


def feature_drift(spark: SparkSession, tables_dir: str, cut: str = "2024-05-13T00:00:00Z") -> DataFrame:
    """How far every model feature has shifted since ``cut``, with its mean before and after."""
    logs = iis.iis_log_table(family_hits(spark, tables_dir, "winlogbeat"))
    featurizer = iis.load_featurizer(spark, tables_dir, logs)
    web_names = WEB_NUMBERS + [f"vocab_{i}" for i in range(len(featurizer.vocabulary))] \
        + [f"port_{port}" for port in featurizer.ports]
    names = spark.createDataFrame(
        [("DB", i, name) for i, name in enumerate(SQL_FEATURES)] + [("IIS", i, name) for i, name in enumerate(web_names)],
        "log_type string, position int, feature string")
    values = _numbers(mysql.sql_features(spark, tables_dir), "DB", list(SQL_FEATURES)).unionByName(
        _numbers(featurizer.transform(logs), "IIS", WEB_NUMBERS, ("vocab_flags", "port_flags")))
    after = F.col("event_ts") >= F.lit(cut).cast("timestamp")
    shifts = distribution_shifts(values.withColumn("after", after), ["log_type", "position"])
    # Features of a family without documents keep their row.
    return names.join(shifts, ["log_type", "position"], "left").drop("position")


# ------------------------------------------------- reference SQL (DuckDB)

_LONG_SQL = """SELECT '{}' AS log_type, feature, event_ts, CAST(value AS DOUBLE) AS value FROM (
  UNPIVOT ({}) ON COLUMNS(* EXCLUDE (record_id, event_ts)) INTO NAME feature VALUE value)"""

FEATURE_DRIFT_SQL = f"""
WITH web AS ({iis.WEB_FEATURES_SQL}),
ports AS (SELECT record_id, s_port FROM ({iis.ONE_HOT_PORTS_SQL})),
listed AS (SELECT DISTINCT s_port FROM ports WHERE s_port IS NOT NULL),
numbers AS (
  {_LONG_SQL.format("DB", f"SELECT * FROM ({mysql.SQL_FEATURES_SQL})")}
  UNION ALL
  {_LONG_SQL.format("IIS", "SELECT record_id, event_ts, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in WEB_NUMBERS)
                    + " FROM web")}
  UNION ALL
  SELECT 'IIS', 'vocab_' || position, event_ts, vocab_flags[position + 1] FROM web, uri_vocabulary
  UNION ALL
  SELECT 'IIS', 'port_' || listed.s_port, event_ts, CASE WHEN ports.s_port = listed.s_port THEN 1 ELSE 0 END
  FROM web JOIN ports USING (record_id), listed),
counts AS (
  SELECT log_type, feature, value, count(*) FILTER (WHERE event_ts < TIMESTAMP '2024-05-13') AS n0,
         count(*) FILTER (WHERE event_ts >= TIMESTAMP '2024-05-13') AS n1
  FROM numbers WHERE event_ts IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT *, nullif(sum(n0) OVER f, 0) AS total0, nullif(sum(n1) OVER f, 0) AS total1,
         sum(n0) OVER (f ORDER BY value) AS up_to0, sum(n1) OVER (f ORDER BY value) AS up_to1
  FROM counts WINDOW f AS (PARTITION BY log_type, feature))
SELECT log_type, feature, sum(value * n0) / max(total0) AS mean_before, sum(value * n1) / max(total1) AS mean_after,
       max(abs(up_to0 / total0 - up_to1 / total1)) AS shift
FROM shares GROUP BY log_type, feature"""
