"""Simple-8b coding of integer ids in 64-bit words, vectorised over blocks.

The top four bits of a word are its selector, the other 60 hold equally wide
ids.  Ids are coded in blocks of ``BLOCK``; each block starts a word, and the
offsets of the blocks let a reader decode all of them at once.  An id of more
than 60 bits is an escape: selector 0, and its place in a list of raw values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Ids in a word, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
#: Bits of each id, by selector.
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _bits(ids: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(ids), np.uint8)
    for width in [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64]:
        low = bits == 0
        if not low.any():
            break
        bits[low & (ids >> np.uint64(width) == 0 if width < 64 else low)] = width
    return bits


def _selectors(bits: np.ndarray) -> np.ndarray:
    """The selector of a word that would start at each id."""
    size = len(bits)
    padded = np.concatenate([bits, np.zeros(64, np.uint8)])
    best = np.zeros(size, np.uint8)
    widest, reach = padded.copy(), 1
    for selector in range(len(COUNTS) - 1, 0, -1):
        count, width = int(COUNTS[selector]), WIDTHS[selector]
        while reach < count:
            step = min(reach, count - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        np.putmask(best, widest[:size] <= width, selector)
    return best


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the escaped values."""
    ids = ids.astype(np.uint64)
    size = len(ids)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    bits = _bits(ids)
    selectors = _selectors(bits)
    at = np.arange(0, size, BLOCK)
    stops = np.minimum(at + BLOCK, size)
    taken = []
    while len(at):
        taken.append(at)
        at = at + COUNTS[selectors[at]]
        left = at < stops
        at, stops = at[left], stops[left]
    starts = np.sort(np.concatenate(taken))
    chosen = selectors[starts]
    escaped = ids[starts[chosen == 0]]
    out = chosen.astype(np.uint64) << np.uint64(60)
    out[chosen == 0] |= np.arange(len(escaped), dtype=np.uint64)
    ends = np.minimum((starts // BLOCK + 1) * BLOCK, size)
    for selector in np.unique(chosen[chosen > 0]):
        mine = np.flatnonzero(chosen == selector)
        word = np.zeros(len(mine), np.uint64)
        for k in range(COUNTS[selector]):
            place = starts[mine] + k
            value = np.where(place < ends[mine], ids[np.minimum(place, size - 1)], np.uint64(0))
            word |= value << np.uint64(k * WIDTHS[selector])
        out[mine] |= word
    return out, np.searchsorted(starts, np.arange(0, size, BLOCK)).astype(np.int32), escaped


def decode(words: np.ndarray, block_words: np.ndarray, escaped: np.ndarray, size: int) -> np.ndarray:
    """The ids that :func:`encode` was given."""
    out = np.zeros(size, np.uint64)
    if not size:
        return out
    chosen = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    block = np.repeat(np.arange(len(block_words)), np.diff(np.append(block_words, len(words))))
    starts = block * BLOCK + before - before[block_words][block]
    ends = np.minimum((block + 1) * BLOCK, size)
    raw = chosen == 0
    out[starts[raw]] = escaped[(words[raw] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    for selector in np.unique(chosen[~raw]):
        mine = np.flatnonzero(chosen == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            place = starts[mine] + k
            kept = place < ends[mine]
            out[place[kept]] = (words[mine[kept]] >> np.uint64(k * WIDTHS[selector])) & mask
    return out
