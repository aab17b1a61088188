"""Packing documents into training sequences along a Hilbert curve.

Each document becomes a hashed bag-of-words vector, projected to a few
dimensions.  Documents are range-sorted by the Hilbert key of that point, so
similar ones are neighbours, and are packed in this order: sequences are
filled to the brim, and a document may continue in the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.llm.text import chunks, words
from logward.llm.token_cache import encoded, share_tokenizer

DIMENSIONS = 4
BITS = 12
#: Bytes of text encoded at once.  A task's texts lie in memory too, and long ones are packed together.
ENCODED_BYTES = 1 << 18
#: Sequence ids of a task start at its number times this.
TASK_IDS = 1 << 40

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of integers below ``2 ** bits``) on the Hilbert curve.

    Skilling's transform turns the coordinates into the bits of the key,
    which are then interleaved.
    """
    axes = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for k in range(len(axes)):
            high = (axes[k] & bit) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[k]) & low)
            axes[0] ^= np.where(high, low, swap)
            axes[k] ^= swap
        bit >>= 1
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flip = np.zeros(axes.shape[1], np.int64)
    bit = top
    while bit > 1:
        flip ^= np.where((axes[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    axes ^= flip
    key = np.zeros(axes.shape[1], np.int64)
    for k in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> k) & 1)
    return key


def text_points(data: np.ndarray) -> np.ndarray:
    """Each text's place in a few dimensions, from 0 to ``2 ** BITS - 1``.

    Every word votes by 16 bits of its hash for each dimension.  The mean vote
    is stretched, for means of many words lie close together.
    """
    hashes, _, _, bounds = words(data)
    count = np.maximum(np.diff(bounds), 1)
    points = np.zeros((len(count), DIMENSIONS), np.int64)
    for k in range(DIMENSIONS):
        votes = ((hashes >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(votes)])
        mean = (total[bounds[1:]] - total[bounds[:-1]]) / count / 0xFFFF - 0.5
        mean[np.diff(bounds) == 0] = 0
        points[:, k] = np.clip((mean * 2.5 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    return points


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [hilbert_keys(text_points(data)) for _, _, data in chunks(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"),
             pa.array(np.concatenate(keys) if keys else [], pa.int64())], ["doc_id", "text", "curve"])


def tail_lengths(rest: int) -> list[int]:
    """Powers of two, largest first, that add up to ``rest``."""
    return [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def _pack(definition: Broadcast, end_id: int, limit: int):
    def cut(doc_ids, doc_starts, ids, sequence, lengths):
        """Pieces of documents in sequences of the given lengths, which cover ``ids``."""
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        edges = np.union1d(bounds, doc_starts[1])
        starts, ends = edges[:-1], edges[1:]
        doc = np.searchsorted(doc_starts[1], starts, side="right") - 1
        held = np.searchsorted(bounds, starts, side="right") - 1
        raw = ids.astype("<u4").tobytes()
        return pa.RecordBatch.from_arrays([
            pc.take(doc_ids, pa.array(doc)),
            pa.array(starts - doc_starts[1][doc] + doc_starts[0][doc]), pa.array(ends - starts),
            pa.array([crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
            pa.array(doc_starts[2][doc]), pa.array(sequence + held), pa.array(starts - bounds[held]),
        ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() * TASK_IDS
        # The documents, or rests of them, that wait for a full sequence:
        # ids before the rest, place in the waiting ids, ids of the document.
        waiting, owners, places = np.zeros(0, np.uint32), pa.array([], pa.int64()), np.zeros((3, 0), np.int64)
        for batch in batches:
            for start, stop, ids, counts in encoded(batch.column("text"), definition.value, end_id, ENCODED_BYTES):
                new = np.stack([np.zeros(len(counts), np.int64), len(waiting) + np.cumsum(counts) - counts, counts])
                waiting, places = np.concatenate([waiting, ids]), np.concatenate([places, new], axis=1)
                owners = pa.concat_arrays([owners, batch.column("doc_id").slice(start, stop - start)])
                full = len(waiting) // limit
                if not full:
                    continue
                end = full * limit
                yield cut(owners, places[:, places[1] < end], waiting[:end], sequence, [limit] * full)
                sequence += full
                first = int(np.searchsorted(places[1] + places[2] - places[0], end, side="right"))
                waiting, owners, places = waiting[end:], owners.slice(first), places[:, first:].copy()
                places[1] -= end
                cuts = np.minimum(places[1], 0)
                places[0] -= cuts
                places[1] -= cuts
        if len(waiting):
            yield cut(owners, places, waiting, sequence, tail_lengths(len(waiting)))
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limit: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``limit`` ids; one row per piece.

    ``start`` and ``length`` place the piece in its document, ``sequence_id``
    and ``offset`` in its sequence, and ``ids_crc32`` is taken of its ids.
    Each task fills its sequences whole and ends with sequences of powers of
    two, so that none needs padding (``limit`` must be a power of two).

    A null text is empty: its document is the end id alone.  Copies have one
    key, but are dealt to tasks by ``doc_id`` too.  Rows that share a
    ``doc_id`` are packed as documents of their own.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = rows.mapInArrow(_with_keys, "doc_id long, text string, curve long")
    return keyed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "text") \
        .mapInArrow(_pack(shared, end_id, limit), PIECES)
