"""Benchmark items that occur in documents, found by their rarest shingles.

An item counts as held if enough of its five-word shingles, weighted by how few items
hold each, stand together in a document.  So little may be missing that one of
the item's rarest shingles is always there.  An index of these finds every candidate,
whatever was changed, inserted or left out, and each candidate is then measured.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logward.llm.text import END, chunks, shingle_hashes, words

SHINGLE = 5
#: Items matched in one pass over the documents.
ITEMS = 20_000
#: Most bits of a shingle's hash that are looked up before the hash itself.
FILTER_BITS = 24


def _ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges ``first:stop``, and the range that each belongs to."""
    count = stop - first
    owner = np.repeat(np.arange(len(first)), count)
    return np.arange(len(owner)) + np.repeat(first - np.cumsum(count) + count, count), owner


class ItemIndex:
    """The weighted shingles of a block of items, and the items by their rarest ones."""

    def __init__(self, items: list[tuple[object, str]], percent: int) -> None:
        self.ids, self.lengths = [], []
        texts, shingles, firsts = [], [], []
        for item, text in items:
            hashes = words(np.frombuffer(text.encode("utf-8") + bytes([END]), np.uint8))[0]
            if len(hashes):
                self.ids.append(item)
                self.lengths.append(len(hashes))
                found, first = np.unique(shingle_hashes(hashes, min(SHINGLE, len(hashes))), return_index=True)
                texts.append(hashes)
                shingles.append(found)
                firsts.append(first)
        none = [np.zeros(0, np.uint64)]
        self.known, holders = np.unique(np.concatenate(shingles or none), return_counts=True)
        vocabulary, uses = np.unique(np.concatenate(texts or none), return_counts=True)
        self.bits = np.uint64(64 - min(FILTER_BITS, max(16, len(self.known).bit_length() + 4)))
        self.maybe = np.zeros(1 << (64 - int(self.bits)), bool)
        self.maybe[(self.known >> self.bits).astype(np.int64)] = True
        self.shingles = [np.searchsorted(self.known, found) for found in shingles]
        self.weights = [1 / holders[found] for found in self.shingles]
        keys, owners = [], []
        for item, (hashes, first) in enumerate(zip(texts, firsts)):
            found, weights = self.shingles[item], self.weights[item]
            use = uses[np.searchsorted(vocabulary, hashes)]
            rarest = np.min([use[np.minimum(first + k, len(use) - 1)] for k in range(SHINGLE)], axis=0)
            order = np.lexsort((rarest, -weights))
            # More weight than may be missing, so a held item has one of these.
            enough = np.cumsum(weights[order]) > (1 - percent / 100 + 1e-9) * weights.sum()
            order = order[:int(np.argmax(enough)) + 1] if enough.any() else order
            keys.append(found[order])
            owners.append(np.full(len(order), item))
        key, owner = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (keys, owners))
        order = np.argsort(key, kind="stable")
        self.owners = owner[order]
        self.bounds = np.searchsorted(key[order], np.arange(len(self.known) + 1))

    def _places(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``text * len(known) + shingle`` and first word of all known shingles, in this order."""
        found, places = [], []
        for size in {min(SHINGLE, length) for length in self.lengths}:
            there = shingle_hashes(hashes, size)
            at = np.flatnonzero(self.maybe[(there >> self.bits).astype(np.int64)])
            shingle = np.minimum(np.searchsorted(self.known, there[at]), len(self.known) - 1)
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = (self.known[shingle] == there[at]) & (at + size <= bounds[text + 1])
            found.append(text[whole] * len(self.known) + shingle[whole])
            places.append(at[whole])
        found, places = np.concatenate(found), np.concatenate(places)
        order = np.lexsort((places, found))
        return found[order], places[order]

    def matches(self, hashes: np.ndarray, bounds: np.ndarray, percent: int) -> Iterator[tuple[int, int, float, int]]:
        """``(text, item, similarity, first word)``, the best place for each text and item."""
        if not self.ids:
            return
        found, places = self._places(hashes, bounds)
        text, shingle = np.divmod(np.unique(found), len(self.known))
        at, owner = _ranges(self.bounds[shingle], self.bounds[shingle + 1])
        for pair in np.unique(text[owner] * len(self.ids) + self.owners[at]).tolist():
            text, item = divmod(pair, len(self.ids))
            wanted = text * len(self.known) + self.shingles[item]
            first, stop = np.searchsorted(found, wanted), np.searchsorted(found, wanted, side="right")
            weights = self.weights[item]
            least = (percent - 1e-9) / 100 * weights.sum()
            if weights[stop > first].sum() >= least:
                at, shingle = _ranges(first, stop)
                length = self.lengths[item]
                span = length + 2 * (length // 8) - min(SHINGLE, length)
                held, place = _densest(places[at], shingle, weights, span)
                if held >= least:
                    yield text, item, float(held / weights.sum()), place - int(bounds[text])


def _densest(places: np.ndarray, shingles: np.ndarray, weights: np.ndarray, span: int) -> tuple[float, int]:
    """The most weight of different shingles that start within ``span`` words, and the first one's place.

    ``places`` rise for each shingle, and equal shingles stand together.
    """
    order = np.argsort(places, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    again = np.zeros(len(order), np.int64)
    again[1:] = np.where(shingles[1:] == shingles[:-1], rank[:-1] + 1, 0)
    places, shingles, again = places[order], shingles[order], again[order]
    # A shingle counts for each start from which it is in reach and not yet seen.
    gain = np.zeros(len(order) + 1)
    np.add.at(gain, np.maximum(again, np.searchsorted(places, places - span)), weights[shingles])
    gain[1:] -= weights[shingles]
    held = np.cumsum(gain[:-1])
    best = int(np.argmax(held >= held.max() - 1e-9))
    stop = np.searchsorted(places, places[best] + span, side="right")
    return weights[np.unique(shingles[best:stop])].sum(), int(places[best])


def _blocks_of(rows: Iterable, size: int) -> Iterator[list]:
    rows = iter(rows)
    while block := list(islice(rows, size)):
        yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``first_word`` for each item that a document holds.

    ``similarity`` is the largest weighted share of the item's shingles that stand
    together in the document, within a quarter more words than the item has; ``first_word``
    is where the first of them starts.  Words are split at ASCII white space, and A-Z
    are lower-cased.  An item of fewer than five words is one shingle.

    Null or empty texts match nothing.  Rows that repeat a ``doc_id`` or an
    ``item_id`` give rows of their own.  Other columns are ignored.  A benchmark of
    any size is matched in blocks of ``ITEMS``, one pass over ``docs`` for each.
    """
    spark = docs.sparkSession
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("item_id", benchmark.schema["item_id"].dataType),
        T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType())])
    found = []
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator()
    for block in _blocks_of(items, ITEMS):
        shared = spark.sparkContext.broadcast(ItemIndex([(row.item_id, row.text) for row in block], percent))
        found.append(docs.select("doc_id", "text").mapInArrow(_matcher(shared, percent), schema))
    # Rows made on the driver are read by Python processes of their own, which stay in memory.
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _matcher(shared, percent: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for start, _, data in chunks(batch.column("text")):
                hashes, _, _, bounds = words(data)
                rows += [(start + text, index.ids[item], share, first)
                         for text, item, share, first in index.matches(hashes, bounds, percent)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                pa.array([r[1] for r in rows]) if rows else pa.array([], pa.int64()),
                pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.int64()),
            ], ["doc_id", "item_id", "similarity", "first_word"])
    return match


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    held = find_benchmark_text(docs, benchmark).select("doc_id").distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["doc_id"]), "left_anti")
