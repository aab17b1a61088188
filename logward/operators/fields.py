"""Inventories of the open ``event_data`` map: keys, sparsity and hex fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.functions.hexids import PREFIXED_HEX_ID, hex_to_decimal
from logward.operators.lookups import collect_bounded

# Fields kept whatever their sparsity.
ALWAYS_KEEP = ["Service", "ProcessName", "PrivilegeList", "HandleId"]


def event_data_keys(docs: DataFrame, by: str = "log_name", event_data: str = "event_data") -> DataFrame:
    """``(by, key, docs)``: documents of each ``by`` value whose map holds ``key``.

    ``docs`` must hold one row per document.  Keys are exploded per
    document and counted with a partial aggregate, so a key present in
    most documents does not skew the count.
    """
    keys = docs.select(F.col(by), F.explode(F.map_keys(F.col(event_data))).alias("key"))
    return keys.groupBy(by, "key").agg(F.count(F.lit(1)).alias("docs"))


def prune_sparse_fields(docs: DataFrame, max_null: float = 0.9,
                        keep: list[str] | None = None, event_data: str = "event_data") -> DataFrame:
    """``(key, null_share, kept)`` for every key present in some document.

    ``null_share`` is the share of documents whose map lacks the key;
    ``kept`` holds for shares below ``max_null`` and for the ``keep`` list.
    """
    keep = ALWAYS_KEEP if keep is None else keep
    total = docs.count()
    counts = (docs.select(F.explode(F.map_keys(F.col(event_data))).alias("key"))
                  .groupBy("key").agg(F.count(F.lit(1)).alias("present")))
    share = (F.lit(total) - F.col("present")) / F.lit(max(total, 1))
    return counts.select("key", share.cast("double").alias("null_share"),
                         ((share < F.lit(max_null)) | F.col("key").isin(*keep)).alias("kept"))


def hex_keys(pairs: DataFrame) -> list[str]:
    """Keys whose non-empty values are all prefixed hex ids (at least one value).

    ``pairs`` is ``(key, value)`` with placeholders already blanked.  The
    verdict table has one row per distinct key and is collected bounded.
    """
    nonempty = F.col("value").isNotNull() & (F.col("value") != "")
    verdict = (pairs.groupBy("key")
                    .agg(F.max(nonempty.cast("int")).alias("any_value"),
                         F.min(F.when(nonempty, F.col("value").rlike(PREFIXED_HEX_ID).cast("int"))
                              ).alias("all_hex"))
                    .filter((F.col("any_value") == 1) & (F.col("all_hex") == 1)))
    return sorted(r["key"] for r in collect_bounded(verdict.select("key")))


def decode_hex_fields(docs: DataFrame, event_data: str = "event_data") -> DataFrame:
    """``(record_id, key, raw, decoded)`` for every value of a detected hex field."""
    pairs = docs.select("record_id", F.explode(F.col(event_data)).alias("key", "value"))
    pairs = pairs.withColumn("value", F.when(F.col("value") == "-", F.lit("")).otherwise(
        F.col("value")))
    keys = hex_keys(pairs.select("key", "value"))
    chosen = pairs.filter(F.col("key").isin(*keys) if keys else F.lit(False))
    return chosen.select("record_id", "key", F.col("value").alias("raw"),
                         hex_to_decimal(F.col("value")).alias("decoded"))
