"""Texts as byte arrays: hashing of words and other spans with NumPy.

Arrow hands a batch of texts to Python as one buffer.  These helpers work
on that buffer, so a task never builds a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands after each text in a joined buffer; never occurs in UTF-8.
END = 0xFF

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E), END]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of whole texts as ``(first row, end row, bytes)``.

    Every text is followed by ``END``; a null counts as an empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    start = 0
    if not len(texts):
        return
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        part = pc.binary_join_element_wise(
            texts.slice(start, stop - start), pa.scalar(bytes([END]), pa.large_binary()),
            pa.scalar(b"", pa.large_binary()))
        size = int(bounds[stop] - bounds[start]) + stop - start
        offsets = np.frombuffer(part.buffers()[1], np.int64)
        first = int(offsets[part.offset])
        yield start, stop, np.frombuffer(part.buffers()[2], np.uint8)[first:first + size]
        start = stop
    # Python workers stay alive between tasks; Arrow would keep what it freed.
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_for(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


class SpanHasher:
    """Gives 64-bit hashes of spans of ``data``, all from one prefix sum."""

    def __init__(self, data: np.ndarray) -> None:
        power, self._inverse = _powers_for(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self._prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``."""
    return SpanHasher(data)(starts, ends)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a joined buffer, and word bounds per text."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.concatenate([[0], np.searchsorted(starts, np.flatnonzero(data == END))])


def lower(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a joined buffer: hashes, starts, ends, and word bounds per text.

    A-Z are lower-cased; words are runs of anything but ASCII white space.
    Text ``i`` owns the words ``bounds[i]:bounds[i + 1]``.
    """
    data = lower(data)
    starts, ends, bounds = word_spans(data)
    return span_hashes(data, starts, ends), starts, ends, bounds


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, by position of the first word."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total + word_hashes[k:k + count]) * np.uint64(_BASE)
    return mix(total)
