"""Exact top-k search by BM25 with block-max pruning.

The documents are searched in shards, each with an inverted index in memory.  For
every block of documents, the largest weight of each term gives a ceiling of the
query's score; blocks below the k-th best score so far are skipped.  Document
frequencies and lengths are counted over all documents first, so the shards'
results merge into those of one index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logward.llm.text import chunks, words

K1, B = 1.2, 0.75
#: Queries answered in one pass over the documents.
QUERIES = 20_000
#: Postings of a shard.
SHARD = 4_000_000
BLOCK = 64
FIRST_BLOCKS = 4
#: A shard's terms that one in so many documents holds are common, up to a number.
COMMON_SHARE = 24
COMMON_TERMS = 512
#: Queries whose common terms are scored together.
TOGETHER = 128
#: Scores are rounded to six places; closer ones are ties.
CLOSE = 1e-5


@dataclass
class Queries:
    """A block of queries: query ``i`` has the terms ``bounds[i]:bounds[i + 1]``."""

    ids: list[int | None]
    known: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def term_counts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term hash, times)`` of a joined buffer, and the number of words of each text."""
    hashes, _, _, bounds = words(data)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    return texts[at], hashes[at], np.diff(np.append(at, len(hashes))), np.diff(bounds)


def _read_queries(rows: list) -> Queries:
    found = [(texts + start, terms, times)
             for start, _, data in chunks(pa.array([row.text for row in rows], pa.string()))
             for texts, terms, times, _ in [term_counts(data)]]
    texts, terms, times = (np.concatenate(part) for part in zip(*found))
    known, places = np.unique(terms, return_inverse=True)
    return Queries([row.doc_id for row in rows], known, np.searchsorted(texts, np.arange(len(rows) + 1)),
                   places, times.astype(float))


def _known(terms: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms the queries use, and their places."""
    unique, inverse = np.unique(terms, return_inverse=True)
    place = np.minimum(np.searchsorted(known, unique), max(len(known) - 1, 0))
    hit = known[place] == unique if len(known) else np.zeros(len(unique), bool)
    used = np.flatnonzero(hit[inverse])
    return used, place[inverse[used]]


def _frequencies(shared):
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each query term; term -1 and -2: all documents, and their words."""
        known = shared.value.known
        total, docs, size = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for start, stop, data in chunks(batch.column("text")):
                _, terms, _, lengths = term_counts(data)
                total += np.bincount(_known(terms, known)[1], minlength=len(known))
                docs, size = docs + stop - start, size + int(lengths.sum())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(used, [-1, -2])), pa.array(np.append(total[used], [docs, size]))], ["term", "held"])
    return frequencies


class Shard:
    """An inverted index of some documents for the terms of a block of queries.

    Terms that many of the documents hold are rows of a matrix instead of
    postings, so one product scores them for many queries.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, weights: np.ndarray, size: int, known: int) -> None:
        self.size, self.blocks_at = size, np.arange(0, size, BLOCK)
        held = np.bincount(terms, minlength=known)
        common = np.argsort(-held, kind="stable")[:COMMON_TERMS]
        common = common[held[common] * COMMON_SHARE > size]
        self.column = np.full(known, -1)
        self.column[common] = np.arange(len(common))
        dense = self.column[terms] >= 0
        self.common = np.zeros((len(common), size))
        self.common[self.column[terms[dense]], docs[dense]] = weights[dense]
        terms, docs, weights = terms[~dense], docs[~dense], weights[~dense]
        order = np.lexsort((docs, terms))
        self.docs, self.weights = docs[order], weights[order]
        # Runs of one term in one block, with the largest weight of each.
        blocks = len(self.blocks_at)
        cells = terms[order] * blocks + self.docs // BLOCK
        self.starts = np.flatnonzero(np.diff(cells, prepend=-1))
        self.blocks = cells[self.starts] % blocks
        self.terms = cells[self.starts] // blocks
        self.highest = np.maximum.reduceat(self.weights, self.starts) if len(cells) else self.weights
        self.starts = np.append(self.starts, len(cells))

    def common_scores(self, queries: Queries, start: int, stop: int) -> np.ndarray:
        """What common terms add to the score of every document, for some queries."""
        mine = slice(queries.bounds[start], queries.bounds[stop])
        rows = np.repeat(np.arange(stop - start), np.diff(queries.bounds[start:stop + 1]))
        columns = self.column[queries.terms[mine]]
        own = np.zeros((stop - start, len(self.common)))
        own[rows[columns >= 0], columns[columns >= 0]] = queries.weights[mine][columns >= 0]
        return own @ self.common

    def _add(self, scores: np.ndarray, runs: np.ndarray, own: np.ndarray) -> None:
        first = self.starts[runs]
        count = self.starts[runs + 1] - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        scores += np.bincount(self.docs[at], np.repeat(own, count) * self.weights[at], self.size)

    def best(self, scores: np.ndarray, terms: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the ``k`` highest scores, ties included, and the scores.

        ``scores`` holds what the common terms add.  Until a block is evaluated, it
        is a lower bound, so the k-th highest is a safe floor at any time.
        """
        low, high = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")
        count = high - low
        runs = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        own = np.repeat(own, count)
        blocks = self.blocks[runs]
        ceiling = np.bincount(blocks, own * self.highest[runs], len(self.blocks_at)) \
            + np.maximum.reduceat(scores, self.blocks_at)
        picked = np.zeros(len(ceiling), bool)
        picked[np.argsort(-ceiling)[:FIRST_BLOCKS]] = True
        now = picked[blocks]
        self._add(scores, runs[now], own[now])
        if self.size > k:
            picked |= ceiling < np.partition(scores, -k)[-k] - CLOSE
        now = ~picked[blocks]
        self._add(scores, runs[now], own[now])
        floor = np.partition(scores, -k)[-k] - CLOSE if self.size > k else 0.0
        docs = np.flatnonzero((scores >= floor) & (scores > 0))
        return docs, np.round(scores[docs], 6)


def _search(shared, mean: float, k: int):
    def answers(queries: Queries, parts: list[tuple], doc_ids: list[int | None]) -> pa.RecordBatch:
        shard = Shard(*(np.concatenate(x) for x in zip(*parts)), len(doc_ids), len(queries.known))
        out: tuple[list, list, list] = ([], [], [])
        for row, query in enumerate(queries.ids):
            if row % TOGETHER == 0:
                common = shard.common_scores(queries, row, min(row + TOGETHER, len(queries.ids)))
            mine = slice(queries.bounds[row], queries.bounds[row + 1])
            docs, scores = shard.best(common[row % TOGETHER], queries.terms[mine], queries.weights[mine], k)
            found = sorted(zip((-scores).tolist(), (doc_ids[d] is None for d in docs), (doc_ids[d] or 0 for d in docs)))
            for score, missing, doc in found[:k]:
                out[0].append(query)
                out[1].append(None if missing else doc)
                out[2].append(-score)
        return pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
            ["query_id", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        parts, doc_ids, held = [], [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for start, stop, data in chunks(batch.column("text")):
                texts, terms, times, lengths = term_counts(data)
                used, places = _known(terms, queries.known)
                texts, times = texts[used], times[used]
                weight = times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[texts] / mean))
                parts.append((places, texts + len(doc_ids), weight))
                doc_ids += ids[start:stop]
                held += len(used)
                if held >= SHARD:
                    yield answers(queries, parts, doc_ids)
                    parts, doc_ids, held = [], [], 0
        if doc_ids:
            yield answers(queries, parts, doc_ids)
    return search


def search(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Both tables have ``doc_id`` and ``text``; a query is its whole text, with every word
    counted as often as it occurs.  Words are split at ASCII white space, with A-Z in
    lower case.  Documents that share no word with a query are no results, so a
    null or empty query has none.  Ties go to the smaller ``doc_id``, a null last.
    Repeated rows are documents of their own; ``doc_id`` must be unique among queries.
    Queries are answered in blocks of ``QUERIES``, one pass over ``docs`` for each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], "query_id long, doc_id long, score double")
    rows = queries.select("doc_id", "text").where("text IS NOT NULL").toLocalIterator()
    while block := list(islice(rows, QUERIES)):
        asked = _read_queries(block)
        shared = spark.sparkContext.broadcast(asked)
        counts = {row.term: row.held for row in docs.select("text").mapInArrow(
            _frequencies(shared), "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect()}
        total = counts.get(-1, 0)
        held = np.zeros(len(asked.known))
        for term, value in counts.items():
            if term >= 0:
                held[term] = value
        asked.weights = asked.weights * np.log(1 + (total - held + 0.5) / (held + 0.5))[asked.terms]
        mean = counts.get(-2, 0) / max(total, 1) or 1.0
        found = found.union(docs.mapInArrow(
            _search(spark.sparkContext.broadcast(asked), mean, k), "query_id long, doc_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
