"""Repeated passages: runs of whole lines that an earlier document holds too.

Every common run of enough words is covered by its shortest runs of enough words, one
starting and one ending at each of its lines.  So it suffices to know the
first holder of each shortest run.  Their number grows with the lines, however many
documents share one and however often a document repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.llm.components import stored
from logward.llm.text import END, chunks, span_hashes, word_spans

#: Words of a passage that is worth deleting.
BLOCK_WORDS = 50
#: Code points of scripts without spaces between words: Thai, Lao and Tibetan, Burmese,
#: Khmer, Japanese syllables, Han characters, and their compatibility and narrow forms.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3041, 0x30FF), (0x31F0, 0x31FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where words start; in scripts without spaces every character is one."""
    at = np.flatnonzero((data >= 0xE0) & (data < 0xF8))
    tail = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 0x3F for k in (1, 2, 3)]
    code = (data[at].astype(np.int64) & 0x0F) << 12 | tail[0] << 6 | tail[1]
    code = np.where(data[at] < 0xF0, code, (code & 0x7FFF) << 6 | tail[2])
    unspaced = np.zeros(len(at), bool)
    for first, last in UNSPACED:
        unspaced |= (code >= first) & (code <= last)
    starts = word_spans(data)[0]
    return np.union1d(starts, at[unspaced]) if unspaced.any() else starts


def _shortest_runs(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, hash, first line, line after the last)`` of the shortest runs of ``least`` words."""
    breaks = np.flatnonzero((data == 0x0A) | (data == END))
    starts = np.concatenate([[0], breaks[:-1] + 1])
    words = np.searchsorted(_word_starts(data), np.append(starts, len(data)))
    bounds = np.concatenate([[0], np.flatnonzero(data[breaks] == END) + 1])
    line = np.arange(len(starts))
    first = np.concatenate([line, np.searchsorted(words, words[1:] - least, side="right") - 1])
    stop = np.concatenate([np.searchsorted(words, words[:-1] + least), line + 1])
    text = np.searchsorted(bounds, np.concatenate([line, line]), side="right") - 1
    whole = (first >= bounds[text]) & (stop <= bounds[text + 1])
    whole[len(line):] &= stop[np.maximum(first[len(line):], 0)] != line + 1  # found from its first line already
    text, first, stop = text[whole], first[whole], stop[whole]
    return text, span_hashes(data, starts[first], breaks[stop - 1]), first - bounds[text], stop - bounds[text]


def _runs(least: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data in chunks(batch.column("text")):
                text, run, first, stop = _shortest_runs(data, least)
                row = pa.array(start + text)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(row), batch.column("key").take(row), pa.array(run.view(np.int64)),
                    pa.array(first, pa.int32()), pa.array(stop, pa.int32())], ["doc_id", "key", "run", "first", "stop"])
    return runs


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_runs(docs: DataFrame, least: int = BLOCK_WORDS) -> DataFrame:
    """``key`` (a hash of ``doc_id`` and ``text``) and ``runs``, the ``first`` and ``stop`` of lines to delete."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _key().alias("key"), "text").where("text != ''")
    runs = stored(rows.mapInArrow(_runs(least), "doc_id long, key long, run long, first int, stop int"), "runs")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    holders = runs.groupBy("run").agg(F.min(place).alias("holder"), F.max(place).alias("end")) \
        .where("holder != end").select("run", F.col("holder.key").alias("holder"))
    return runs.select("run", "key", "first", "stop").join(holders, "run").where("key != holder") \
        .groupBy("key").agg(F.collect_set(F.struct("first", "stop")).alias("runs"))


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the lines of its runs, and how many these are."""
    kept = []
    for text, cut in zip(texts.to_pylist(), runs.to_pylist()):
        if text is None:
            kept.append(None)
            continue
        lines = text.split(b"\n")
        depth = np.zeros(len(lines) + 1, np.int64)
        np.add.at(depth, [run["first"] for run in cut], 1)
        np.add.at(depth, [run["stop"] for run in cut], -1)
        stays = np.cumsum(depth[:-1]) == 0
        kept.append({"text": b"\n".join(compress(lines, stays)), "removed": len(lines) - int(stays.sum())})
    return pa.array(kept, pa.struct([("text", pa.binary()), ("removed", pa.int32())]))


def delete_repeated_lines(docs: DataFrame, least: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier document holds, and ``removed_lines``.

    A passage is a run of whole lines of at least ``least`` words that stands in
    both documents; all its places in the later one are deleted.  Words are split at white
    space, and in scripts without spaces, such as Chinese, Japanese and Thai, each character
    counts as a word.  Earlier is the smaller ``doc_id``; a null id is the latest, and
    rows that share an id are ordered by a hash.  Rows equal in ``doc_id`` and ``text``
    are one document and keep the same text.  A copy of an earlier document of
    ``least`` words ends up empty.  Null and empty texts stay as they are.  ``removed_lines``
    counts the deleted lines and replaces a column of that name.
    """
    # A filter on the result would otherwise cut every text again, in a second Python process for each task.
    without = F.arrow_udf(_without, "text binary, removed int").asNondeterministic()
    found = repeated_runs(docs, least).select(F.col("key").alias("_key"), F.col("runs").alias("_runs"))
    # Only the texts that lose lines are sent to Python.
    cut = without(F.when(F.col("_runs").isNotNull(), F.col("text").cast("binary")), F.col("_runs"))
    return docs.drop("removed_lines").withColumn("_key", _key()).join(found, "_key", "left").withColumn("_cut", cut) \
        .withColumns({"text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.col("_cut.text").cast("string")),
                      "removed_lines": F.coalesce("_cut.removed", F.lit(0))}) \
        .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
