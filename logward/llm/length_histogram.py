"""Exact token totals for every context limit, from a histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logward.llm.token_cache import encoded, share_tokenizer

#: Lengths summed together in the first of two steps.
SPAN = 1024


def _lengths(definition: Broadcast, end_id: int):
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, counts in encoded(batch.column("text"), definition.value, end_id):
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["length"])
    return lengths


def length_histogram(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``length`` and ``documents``: how many texts encode to so many ids.

    The end id counts.  A null text is empty, so its length is 1.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    return docs.select("text").mapInArrow(_lengths(shared, end_id), "length long") \
        .groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs.

    * ``documents``, ``tokens`` -- documents of exactly this length, and their ids;
    * ``longer_documents`` -- documents that this limit would cut;
    * ``kept_tokens`` -- ids left if every document is cut to this limit;
    * ``lost_tokens`` -- ids cut off;
    * ``quantile`` -- the share of documents that fit whole.

    A limit between two lengths loses what the next lower row loses, less
    ``longer_documents`` for each id of difference.  All figures are exact.
    An empty histogram gives no rows.
    """
    # Suffix sums in two steps, so that no task orders all lengths: first over
    # spans of lengths, then within each span.
    rows = histogram.withColumn("tokens", F.col("length") * F.col("documents")) \
        .withColumn("_span", F.floor(F.col("length") / SPAN))
    spans = rows.groupBy("_span").agg(F.sum("documents").alias("_d"), F.sum("tokens").alias("_t"))
    every = Window.partitionBy(F.lit(1))
    later = every.orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_span", F.sum("_d").over(every).alias("_all_d"), F.sum("_t").over(every).alias("_all_t"),
        F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_after_d"),
        F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_after_t"))
    above = Window.partitionBy("_span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(above), F.lit(0)) + F.col("_after_d")
    longer_tokens = F.coalesce(F.sum("tokens").over(above), F.lit(0)) + F.col("_after_t")
    return rows.join(spans, "_span").select(
        "length", "documents", "tokens", longer.alias("longer_documents"),
        (longer_tokens - longer * F.col("length")).alias("lost_tokens"), "_all_d", "_all_t") \
        .select("length", "documents", "tokens", "longer_documents",
                (F.col("_all_t") - F.col("lost_tokens")).alias("kept_tokens"), "lost_tokens",
                (1 - F.col("longer_documents") / F.col("_all_d")).alias("quantile"))
