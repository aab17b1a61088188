"""Token files: all documents as ids, in order, in Simple-8b pages.

A token file set is a Parquet folder with one row per page.  A page holds
whole documents:

* ``shard``, ``page_start`` -- the part of the id range, and the ids before the page in it;
* ``doc_ids``, ``doc_tokens`` -- the documents and their numbers of ids, end id included;
* ``words``, ``block_words``, ``escapes`` -- the ids (see ``simple8b``), little-endian.

Spark's writer commits the parts, so a lost executor's part is written again
and never twice.  Pages can be read alone, in any order, by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logward.llm import simple8b
from logward.llm.token_cache import encoded, share_tokenizer

PAGES = ("shard int, page_start long, doc_ids array<long>, doc_tokens array<int>, "
         "words binary, block_words binary, escapes binary")


def _write_pages(definition: Broadcast, end_id: int):
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop, ids, counts in encoded(batch.column("text"), definition.value, end_id):
                words, block_words, escapes = simple8b.encode(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([done], pa.int64()),
                    pa.array([batch.column("doc_id").slice(start, stop - start).to_pylist()],
                             pa.list_(pa.int64())),
                    pa.array([counts], pa.list_(pa.int32())),
                    *(pa.array([x.astype(x.dtype.newbyteorder("<")).tobytes()], pa.binary())
                      for x in (words, block_words, escapes)),
                ], ["shard", "page_start", "doc_ids", "doc_tokens", "words", "block_words", "escapes"])
                done += len(ids)
    return pages


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a definition of the tokenizers library.  A
    null text is empty and gives the end id alone; a null ``doc_id`` comes
    first; rows that share a ``doc_id`` all stay, ordered by their text.  An
    empty table gives an empty file set.  Other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(_write_pages(shared, end_id), PAGES).write.parquet(path))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages with ``start``, the number of ids before each in the whole set."""
    pages = spark.read.schema(PAGES).parquet(path)
    sizes = pages.groupBy("shard").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("_size"))
    # One row per shard, so the running total is a small single window, and pages needn't be shuffled to meet it.
    before = sizes.select("shard", (F.sum("_size").over(Window.orderBy("shard")) - F.col("_size")).alias("_before"))
    return pages.join(F.broadcast(before), "shard").withColumn("start", F.col("_before") + F.col("page_start"))


def page_ids(page: dict) -> np.ndarray:
    """The ids of one page, decoded."""
    return simple8b.decode(
        np.frombuffer(page["words"], "<u8"), np.frombuffer(page["block_words"], "<i4"),
        np.frombuffer(page["escapes"], "<u8"), sum(page["doc_tokens"]))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            page = batch.slice(k, 1).to_pylist()[0]
            ids = page_ids(page).astype("<u4")
            counts = np.array(page["doc_tokens"], np.int64)
            stops = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array(page["doc_ids"], pa.int64()),
                pa.array(page["start"] + stops - counts), pa.array(counts),
                pa.array([crc32(ids[a:b].tobytes()) for a, b in zip(stops - counts, stops)], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: ``doc_id``, ``start``, ``n_tokens`` and the ids' ``ids_crc32``."""
    return read_pages(spark, path).select("start", "doc_ids", "doc_tokens", "words", "block_words", "escapes") \
        .mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
