"""Similar sets through signature trees.

A node of the tree holds the OR of its sets' token bitmaps and the range of
their sizes.  Two trees are walked together; a pair of nodes whose largest
possible overlap is too small for any pair of their sets is dropped whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAN_OUT = 8
#: Pairs of nodes compared at once.
STEP = 1 << 15
#: Pairs of nodes whose children are looked at together.
OPENED = 1 << 12


@dataclass
class Level:
    """The nodes of one level: bitmaps, size ranges, and most tokens that share a bit in one set."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray

    def parents(self) -> Level:
        at = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(np.bitwise_or.reduceat(self.bitmaps, at, axis=0), np.minimum.reduceat(self.smallest, at),
                     np.maximum.reduceat(self.largest, at), np.maximum.reduceat(self.shared, at))


def build(sets: list[np.ndarray]) -> list[Level]:
    """Levels from the single sets up to one root."""
    sizes = np.array([len(s) for s in sets])
    width = max(64, 1 << int(2 * sizes.max() - 1).bit_length())
    bits = np.zeros((len(sets), width // 8), np.uint8)
    for row, tokens in zip(bits, sets):
        place = (tokens & np.uint64(width - 1)).astype(np.int64)
        np.bitwise_or.at(row, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
    maps = bits.view(np.uint64)
    levels = [Level(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    return levels


def _possible(level: Level, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether node pairs may hold two sets of at least this Jaccard similarity."""
    overlap = np.minimum(level.largest[left], level.largest[right])
    fits = (100 + percent) * overlap >= percent * (level.smallest[left] + level.smallest[right])
    out = np.zeros(len(left), bool)
    at = np.flatnonzero(fits)
    step = max(1, STEP * 16 // level.bitmaps.shape[1])
    for k in range(0, len(at), step):
        a, b = left[at[k:k + step]], right[at[k:k + step]]
        common = np.bitwise_count(level.bitmaps[a] & level.bitmaps[b]).sum(axis=1, dtype=np.int64)
        most = np.minimum(overlap[at[k:k + step]], common + np.minimum(level.shared[a], level.shared[b]))
        out[at[k:k + step]] = (100 + percent) * most >= percent * (level.smallest[a] + level.smallest[b])
    return out


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether ``100 * intersection >= percent * union`` for two sorted sets."""
    short, long = (left, right) if len(left) < len(right) else (right, left)
    at = np.minimum(np.searchsorted(long, short), len(long) - 1)
    common = int((long[at] == short).sum())
    return 100 * common >= percent * (len(left) + len(right) - common)


def join(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by chains of similar pairs.

    ``sides`` limits the pairs: with two values in it, only sets of different
    sides are compared.  Links within a group that is connected already are left
    out, so the result has fewer links than sets.
    """
    order = np.lexsort((np.array([s[0] for s in sets]), np.array([len(s) for s in sets]), sides))
    sets, sides = [sets[k] for k in order], sides[order]
    both = sides[0] != sides[-1]
    levels = build(sets)
    group = np.arange(len(sets))
    grid = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1)
    links = []
    # Pairs of nodes still to open; a bounded number is opened at once.
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, left, right = waiting.pop()
        if len(left) > OPENED:
            waiting.append((depth, left[OPENED:], right[OPENED:]))
            left, right = left[:OPENED], right[:OPENED]
        if depth:
            # Children of every pair, each pair of children once.
            a = (left[:, None] * FAN_OUT + grid[0]).ravel()
            b = (right[:, None] * FAN_OUT + grid[1]).ravel()
            kept = (a <= b) & (b < len(levels[depth - 1].bitmaps))
            a, b = a[kept], b[kept]
            kept = _possible(levels[depth - 1], a, b, percent)
            waiting.append((depth - 1, a[kept], b[kept]))
            continue
        # Pairs that are connected by now need no look at their tokens.
        kept = group[left] != group[right]
        if both:
            kept &= sides[left] != sides[right]
        for a, b in zip(left[kept].tolist(), right[kept].tolist()):
            if group[a] != group[b] and similar(sets[a], sets[b], percent):
                group[group == group[b]] = group[a]
                links.append((int(order[a]), int(order[b])))
    return links
