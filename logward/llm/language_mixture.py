"""Language identification as a mixture of languages.

Letter trigrams give each word a likelihood under every language.
Expectation-maximisation finds the shares of the languages that best explain a
document's words, and a penalised likelihood (BIC) decides how many languages
it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logward.llm.text import END, chunks, mix

#: Hash buckets of letter trigrams.
BUCKETS = 1 << 16
#: Steps of expectation-maximisation.
STEPS = 8
#: Bytes of text judged at once: each letter takes a number per language.
MIXTURE_BYTES = 1 << 18
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter; 0 for other characters."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a joined buffer: a bucket per letter, where words start, word bounds per text."""
    ends = data == END
    stops = np.cumsum((data & 0xC0) != 0x80)[ends] - 1  # in characters
    text = np.where(ends, np.uint8(10), data).tobytes().decode("utf-8")
    codes = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)].astype(np.uint64)
    at = np.flatnonzero(codes)
    if not len(at):
        return np.zeros(0, np.int64), at, np.zeros(len(stops) + 1, np.int64)
    before = np.where(at > 0, codes[at - 1], 0)  # the last character is never a letter
    buckets = mix((before << np.uint64(42)) | (codes[at] << np.uint64(21)) | codes[at + 1]) & np.uint64(BUCKETS - 1)
    first = np.flatnonzero(before == 0)
    bounds = np.concatenate([[0], np.searchsorted(at[first], stops)])
    return buckets.astype(np.int64), first, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for start, _, data in chunks(batch.column("text")):
            buckets, first, bounds = trigrams(data)
            edges = np.append(first, len(buckets))[bounds]
            for k in range(len(bounds) - 1):
                part = buckets[edges[k]:edges[k + 1]]
                total = totals.setdefault(langs[start + k], np.zeros(BUCKETS, np.int64))
                np.add.at(total, part, 1)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
            ["lang", "bucket", "seen"])


def train_languages(labelled: DataFrame, per_language: int = 4000) -> tuple[list[str], np.ndarray]:
    """Language names, and the log-likelihood of each trigram bucket under each.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are
    ignored.  About ``per_language`` rows of each language are used, chosen by a
    hash of the text; the model's size depends on the number of languages alone.
    Repeated rows count as often as they stand there.  Without any row, no language is
    known and every text is ``und``.
    """
    labelled = labelled.select("text", "lang").dropna()
    # One count per language comes to the driver, so that no text is shuffled before it is chosen.
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    below = {lang: min(1 << 20, per_language * (1 << 20) // count + 1) for lang, count in sizes.items()}
    if not below:
        return [], np.zeros((BUCKETS, 0), np.float32)
    limit = F.create_map(*[F.lit(x) for pair in below.items() for x in pair])
    rows = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limit[F.col("lang")]) \
        .mapInArrow(_count, "lang string, bucket long, seen long") \
        .groupBy("lang", "bucket").agg(F.sum("seen").alias("seen")).collect()
    names = sorted({row.lang for row in rows})
    seen = np.full((BUCKETS, len(names)), 0.1)
    place = {name: k for k, name in enumerate(names)}
    for row in rows:
        seen[row.bucket, place[row.lang]] += row.seen
    return names, np.log(seen / seen.sum(axis=0)).astype(np.float32)


def fit_mixture(likelihood: np.ndarray, bounds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood they reach.

    ``likelihood`` has a row per word and a column per language; text ``i`` owns
    the words ``bounds[i]:bounds[i + 1]``, at least one.  ``allowed`` has a row per text.
    """
    counts = np.diff(bounds)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = likelihood * np.repeat(shares.astype(np.float32), counts, axis=0)
        part /= part.sum(axis=1, keepdims=True) + np.float32(1e-30)
        shares = np.add.reduceat(part, bounds[:-1], axis=0, dtype=np.float64) / counts[:, None]
    total = (likelihood * np.repeat(shares.astype(np.float32), counts, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(total + np.float32(1e-30)), bounds[:-1], dtype=np.float64)


def mixtures(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a joined buffer, language shares (zero: not needed) and the number of words."""
    buckets, first, bounds = trigrams(data)
    words = np.diff(bounds)
    out = np.zeros((len(words), table.shape[1]))
    some = np.flatnonzero(words)
    if not len(some) or not table.shape[1]:
        return out, words
    log = np.add.reduceat(table[buckets], first, axis=0)
    likelihood = np.exp(np.maximum(log - log.max(axis=1, keepdims=True), -40))
    bounds = np.append(bounds[some], len(first))
    shares, _ = fit_mixture(likelihood, bounds, np.ones((len(some), table.shape[1])))
    order = np.argsort(-shares, axis=1, kind="stable")
    best = np.full(len(some), -np.inf)
    rows = np.arange(len(some))
    # One language, then two, and so on, while the likelihood gained outweighs the penalty.
    for size in range(1, table.shape[1] + 1):
        counts = words[some[rows]]
        mine = np.concatenate([np.arange(a, b) for a, b in zip(bounds[rows], bounds[rows + 1])]) \
            if size > 2 else slice(None)
        allowed = np.zeros((len(rows), table.shape[1]))
        np.put_along_axis(allowed, order[rows, :size], 1, axis=1)
        fitted, reached = fit_mixture(likelihood[mine], np.concatenate([[0], np.cumsum(counts)]), allowed)
        score = reached - 0.5 * (size - 1) * np.log(counts + 1) - 2 * (size - 1)
        better = score > best[rows]
        out[some[rows[better]]] = fitted[better]
        best[rows[better]] = score[better]
        if size > 1:
            rows = rows[better]
        if not len(rows):
            break
    return out, words


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to every row of ``docs``.

    ``languages`` maps the languages that the text needs to their shares, and
    ``lang_pred`` is the largest (the first by name on a tie).  ``score``, from 0
    to 1, is its share, drawn towards an even split in texts of few words.  A text
    that is null or has no letter is ``und``, with score 0 and no languages.
    Columns of ``docs`` that have one of these names are replaced.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)
    docs = docs.drop("lang_pred", "score", "languages")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked, scores, found = [], [], []
            for _, _, data in chunks(batch.column("text"), MIXTURE_BYTES):
                shares, words = mixtures(data, shared.value)
                for row, count in zip(shares, words.tolist()):
                    if not row.any():
                        picked.append(UNKNOWN)
                        scores.append(0.0)
                        found.append([])
                        continue
                    top = int(row.argmax())
                    picked.append(names[top])
                    scores.append(min(1.0, (row[top] * count + 1 / len(names)) / (count + 1)))
                    found.append([(names[k], float(row[k])) for k in np.flatnonzero(row > 1e-3)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(picked, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(found, pa.map_(pa.string(), pa.float64()))],
                [*batch.schema.names, "lang_pred", "score", "languages"])

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()),
                           T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))])
    return docs.mapInArrow(identify, schema)
