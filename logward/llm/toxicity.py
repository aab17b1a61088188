"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all words of the examples.  Words and
word beginnings that toxic examples hold more often than chance weigh more than others
(``PLAIN``).  A block-max inverted index finds the ``NEIGHBOURS`` examples of highest
cosine exactly, and their labels vote, close ones far more than others (``CLOSENESS``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logward.llm.text import SpanHasher, chunks, lower, word_spans

#: Bytes of the word beginnings; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6, 8)
#: So many features at most are telling, and chi-squared must reach this value for them.
TELLING = 4096
LEAST_EVIDENCE = 30.0
#: Weight of a word that isn't telling, where a telling one weighs 1.
PLAIN = 0.06
NEIGHBOURS = 15
BLOCK = 256
FIRST_BLOCKS = 2
#: An example votes with this power of its cosine, so that close ones decide.
CLOSENESS = 4
#: Weight of the overall toxic share in a vote.
PRIOR = 0.5


def _folded(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for accented Latin letters."""
    data = lower(data)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    data[accented] += 32
    return data


def features(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text, feature hash)`` of all words of a joined buffer, for each kind of beginning."""
    data = _folded(data)
    starts, ends, bounds = word_spans(data)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    hasher = SpanHasher(data)
    for size in BEGINNINGS:
        long = ends - starts >= size
        stops = starts[long] + size if size else ends
        yield texts[long], hasher(starts[long], stops) ^ np.uint64(size)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other examples of the batch hold each feature."""
    for batch in batches:
        toxic = np.array(batch.column("toxic").to_pylist(), bool)
        for start, _, data in chunks(batch.column("text")):
            for texts, hashes in features(data):
                order = np.lexsort((texts, hashes))
                texts, hashes = texts[order], hashes[order]
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
                keys, at = np.unique(hashes[first], return_inverse=True)
                bad = np.bincount(at, toxic[start + texts[first]], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(keys)) - bad)],
                    ["feature", "bad", "good"])


def _filter(known: np.ndarray) -> np.ndarray:
    """Marks the last 22 bits of the known features, to sort out most others at once."""
    marks = np.zeros(1 << 22, bool)
    marks[(known & np.uint64(len(marks) - 1)).astype(np.int64)] = True
    return marks


def _counted(data: np.ndarray, known: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, feature place, times)`` of the known features in a joined buffer."""
    keys = []
    for texts, hashes in features(data):
        some = np.flatnonzero(marks[(hashes & np.uint64(len(marks) - 1)).astype(np.int64)])
        place = np.minimum(np.searchsorted(known, hashes[some]), len(known) - 1)
        hit = known[place] == hashes[some]
        keys.append(texts[some[hit]] * len(known) + place[hit])
    found, times = np.unique(np.concatenate(keys), return_counts=True)
    return found // len(known), found % len(known), times


def _vectors(batches: Iterator[pa.RecordBatch], telling: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Features of each example with their counts: all words, and the telling beginnings."""
    for batch in batches:
        for start, stop, data in chunks(batch.column("text")):
            found = []
            for kind, (texts, hashes) in enumerate(features(data)):
                keep = np.isin(hashes, telling) if kind else slice(None)
                found.append(np.stack([texts[keep].astype(np.uint64), hashes[keep]]))
            texts, hashes = np.concatenate(found, axis=1)
            order = np.lexsort((hashes, texts))
            texts, hashes = texts[order], hashes[order]
            first = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1]))[:len(texts)])
            bounds = np.searchsorted(texts[first], np.arange(stop - start + 1).astype(np.uint64))
            times = np.diff(np.append(first, len(texts)))
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic").slice(start, stop - start),
                *(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int64()))
                  for x in (hashes[first].view(np.int64), times))], ["toxic", "features", "times"])


@dataclass
class Examples:
    """Labelled examples as a block-max inverted index.

    Postings are sorted by feature, then example; ``bounds[f, b]`` is where those of
    feature ``f`` in block ``b`` start, and ``highest[f, b]`` is their largest weight.
    """

    known: np.ndarray
    idf: np.ndarray
    toxic: np.ndarray
    share: float
    example: np.ndarray
    weight: np.ndarray
    bounds: np.ndarray
    highest: np.ndarray

    def weights(self, places: np.ndarray, times: np.ndarray) -> np.ndarray:
        """A unit vector's weights."""
        weight = (1 + np.log(times)) * self.idf[places]
        return weight / np.sqrt((weight ** 2).sum())

    def _scores(self, places: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines with the examples of some blocks; 0 for all others."""
        first = self.bounds[places[:, None], blocks].ravel()
        count = self.bounds[places[:, None], blocks + 1].ravel() - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        own = np.repeat(np.repeat(weight, len(blocks)), count)
        return np.bincount(self.example[at], own * self.weight[at], len(self.toxic))

    def nearest(self, places: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine and their cosines, exactly; the first example wins a tie."""
        ceiling = weight @ self.highest[places]
        order = np.argsort(-ceiling)
        # The most promising blocks set a floor, and blocks that cannot reach it are skipped.
        scores = self._scores(places, weight, order[:FIRST_BLOCKS])
        floor = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] if len(scores) > NEIGHBOURS else 0.0
        rest = order[FIRST_BLOCKS:]
        scores += self._scores(places, weight, rest[ceiling[rest] >= max(floor - 1e-9, 1e-12)])
        some = np.flatnonzero(scores)
        cosine = np.round(scores[some], 12)
        if len(some) > NEIGHBOURS:
            close = cosine >= np.partition(cosine, -NEIGHBOURS)[-NEIGHBOURS]
            some, cosine = some[close], cosine[close]
        best = np.argsort(-cosine, kind="stable")[:NEIGHBOURS]
        return some[best], cosine[best]

    def vote(self, places: np.ndarray, times: np.ndarray) -> tuple[float, list[int], list[float]]:
        """Score, nearest examples and their cosines."""
        if not len(places):
            return self.share, [], []
        best, cosine = self.nearest(places, self.weights(places, times))
        power = cosine ** CLOSENESS
        score = (power @ self.toxic[best] + PRIOR * self.share) / (power.sum() + PRIOR)
        return float(score), best.tolist(), cosine.tolist()


def sample_labels(labels: DataFrame, examples: int = 20_000) -> DataFrame:
    """About ``examples`` rows of ``labels`` (``doc_id``, ``toxic``), chosen by a hash of the id.

    Choosing before any text is read keeps the join with the texts small.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    total = labels.count()
    if total <= examples:
        return labels
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < examples * (1 << 20) // total)


def _telling(labelled: DataFrame, bad: int, good: int) -> np.ndarray:
    """The features that tell toxic examples from others, sorted."""
    a, b = F.col("bad"), F.col("good")
    n = bad + good
    evidence = n * F.pow(a * (good - b) - b * (bad - a), F.lit(2)) / (
        F.greatest(a + b, F.lit(1)) * F.greatest(n - a - b, F.lit(1)).cast("double") * max(bad, 1) * max(good, 1))
    chosen = labelled.mapInArrow(_tally, "feature long, bad long, good long") \
        .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")) \
        .where((a * good > b * bad) & (a > 1)).withColumn("evidence", evidence) \
        .where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "feature").limit(TELLING).collect()
    return np.sort(np.array([row.feature for row in chosen], np.int64).view(np.uint64))


def train_toxicity(labelled: DataFrame, indexed: int = 4_000) -> Examples:
    """Build the index from ``labelled`` rows with ``text`` and ``toxic`` (0 or 1).

    All rows decide which features are telling; about ``indexed`` of them, chosen by a
    hash of label and text, become the examples that texts are compared with.  This
    bounds the size of the model.  Equal rows are one example.  Rows with a null are
    ignored.  Without any row, every text later scores 0.
    """
    labelled = labelled.select(F.col("toxic").cast("boolean").alias("toxic"), "text").dropna()
    size = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    bad, total = size.get(True, 0), sum(size.values())
    telling = _telling(labelled, bad, total - bad)
    examples = labelled
    if total > indexed:
        examples = labelled.where(F.pmod(F.xxhash64("toxic", "text"), F.lit(1 << 20)) < indexed * (1 << 20) // total)
    rows = examples.dropDuplicates().mapInArrow(lambda batches: _vectors(batches, telling),
                                                "toxic boolean, features array<long>, times array<long>").toArrow().combine_chunks()
    return _index(rows, telling, bad / total if total else 0.0)


def _index(rows: pa.Table, telling: np.ndarray, share: float) -> Examples:
    lists = [rows.column(name).combine_chunks() for name in ("features", "times")]
    hashes, times = (np.asarray(column.flatten()) for column in lists)
    toxic = np.array(rows.column("toxic").to_pylist(), float)
    known, place, count = np.unique(hashes.view(np.uint64), return_inverse=True, return_counts=True)
    lengths = np.asarray(lists[0].value_lengths()).astype(np.int64)
    # Toxic examples share blocks, so that a block's ceiling is close to its best score.
    rank = np.empty(len(toxic), np.int64)
    rank[np.argsort(-toxic, kind="stable")] = np.arange(len(toxic))
    example = np.repeat(rank, lengths)
    idf = np.log((len(toxic) + 1) / count) * np.where(np.isin(known, telling), 1.0, PLAIN)
    weight = (1 + np.log(times)) * idf[place]
    norm = np.sqrt(np.bincount(example, weight ** 2, len(toxic)))
    weight = weight / np.maximum(norm[example], 1e-300)

    order = np.lexsort((example, place))
    blocks = len(toxic) // BLOCK + 1
    cell = place[order] * blocks + example[order] // BLOCK
    starts = np.searchsorted(cell, np.arange(len(known) * blocks + 1))
    highest = np.zeros(len(known) * blocks)
    np.maximum.at(highest, cell, weight[order])
    return Examples(known, idf, -np.sort(-toxic), share, example[order].astype(np.int32), weight[order],
                    starts[np.arange(len(known))[:, None] * blocks + np.arange(blocks + 1)].astype(np.int32),
                    highest.reshape(len(known), blocks))


def score_toxicity(docs: DataFrame, model: Examples) -> DataFrame:
    """Add ``score`` (0 to 1) and ``neighbours`` to every row of ``docs``.

    ``neighbours`` holds the cosine and label of each nearest example, as evidence.  A
    text without any known word, null and empty ones too, has none, and its
    score is the toxic share of the examples.  Columns of ``docs`` that have one
    of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "neighbours")
    kind = pa.list_(pa.struct([("cosine", pa.float64()), ("toxic", pa.bool_())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        marks = _filter(model.known)
        for batch in batches:
            scores = np.full(batch.num_rows, model.share)
            near: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for start, stop, data in chunks(batch.column("text")):
                if not len(model.known):
                    break
                texts, places, times = _counted(data, model.known, marks)
                some, first = np.unique(texts, return_index=True)
                for text, a, b in zip((some + start).tolist(), first, np.append(first[1:], len(texts))):
                    scores[text], best, cosines = model.vote(places[a:b], times[a:b])
                    near[text] = [{"cosine": c, "toxic": bool(model.toxic[k])} for k, c in zip(best, cosines)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(near, kind)],
                                             [*batch.schema.names, "score", "neighbours"])

    evidence = T.ArrayType(T.StructType([T.StructField("cosine", T.DoubleType()), T.StructField("toxic", T.BooleanType())]))
    return docs.mapInArrow(score, T.StructType([
        *docs.schema, T.StructField("score", T.DoubleType()), T.StructField("neighbours", evidence)]))
