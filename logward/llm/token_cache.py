"""Fast exact tokenisation: each distinct piece of text is encoded once.

Byte-pair encoding never merges across the borders that a tokenizer's
pre-tokenizer draws.  Texts are cut at such borders (beside white space, and
between a letter and following punctuation) and around special tokens, and a piece seen before takes its
ids from a table.  The ids are those of encoding each whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from logward.llm.text import CHUNK_BYTES, END, chunks, span_hashes

#: Distinct pieces kept per Python worker; beyond it the table starts anew.
MAX_PIECES = 500_000
#: Pieces given to the tokenizer at once; each takes about a kilobyte until its ids are read.
PIECES_AT_ONCE = 10_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in ".,;:!?#$%&*()\""]] = True
_WIDE_SPACE = re.compile(
    b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's definition (a few MB, fixed) for all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def piece_starts(data: np.ndarray, added: re.Pattern[bytes] | None = None) -> np.ndarray:
    """Where pieces start in a joined buffer; every ``END`` and every ``added`` token is a piece.

    A tokenizer encodes the text on either side of an added token as if it were alone.
    """
    space = _SPACE[data]
    end = data == END
    solid = ~space & ~end
    spans = [match.span() for match in added.finditer(data.tobytes())] if added else []
    for start, stop in spans:
        solid[start:stop] = space[start:stop] = False
    if _WIDE_SPACE.search(data.tobytes()):
        solid &= data < 0x80  # other bytes may be white space
    cut = np.zeros(len(data), bool)
    cut[0] = True
    cut[1:] |= space[1:] & solid[:-1]
    cut[:-1] |= space[:-1] & solid[1:]
    cut[1:] |= solid[1:] & space[:-1] & (data[:-1] != 0x20)
    cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    for start, stop in spans:
        cut[start + 1:stop] = False
        cut[[start, stop]] = True
    cut |= end
    cut[1:] |= end[:-1]
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        tokens = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        # At one place the longest token counts.
        longest = sorted(map(re.escape, tokens), key=len, reverse=True)
        self._added = re.compile(b"|".join(longest)) if tokens else None
        self._end_id = end_id
        self._clear()

    def _clear(self) -> None:
        mark = np.array([END], np.uint8)
        self._keys = span_hashes(mark, np.array([0]), np.array([1]))
        self._rows = np.zeros(1, np.int64)
        self._first = np.zeros(1, np.int64)
        self._count = np.ones(1, np.int64)
        self._ids = np.array([self._end_id], np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for k in range(0, len(pieces), PIECES_AT_ONCE) for e in self._tokenizer.encode_batch_fast(
            pieces[k:k + PIECES_AT_ONCE], add_special_tokens=False)]
        count = np.array([len(ids) for ids in found], np.int64)
        flat = np.array([i for ids in found for i in ids], np.uint32)
        first = len(self._ids) + np.cumsum(count) - count
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._rows = np.insert(self._rows, at, len(self._first) + np.arange(len(keys)))
        self._first = np.concatenate([self._first, first])
        self._count = np.concatenate([self._count, count])
        self._ids = np.concatenate([self._ids, flat])

    def encode(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a joined buffer, and the number of ids of each text."""
        if len(self._keys) > MAX_PIECES:
            self._clear()
        starts = piece_starts(data, self._added)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        order = np.argsort(hashes)
        ordered = hashes[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        keys, sample = ordered[new], order[new]
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        missing = self._keys[at] != keys
        if missing.any():
            raw = data.tobytes()
            self._learn(keys[missing], [raw[s:e].decode("utf-8") for s, e in zip(
                starts[sample[missing]].tolist(), ends[sample[missing]].tolist())])
            at = np.searchsorted(self._keys, keys)
        rows = np.empty(len(starts), np.int64)
        rows[order] = self._rows[at][np.cumsum(new) - 1]
        count = self._count[rows]
        stop = np.cumsum(count)
        ids = self._ids[np.repeat(self._first[rows] - stop + count, count) + np.arange(stop[-1])]
        return ids, np.diff(stop[data[starts] == END], prepend=0)


_encoders: dict[tuple[int, int], PieceEncoder] = {}


def encoder(definition: str, end_id: int) -> PieceEncoder:
    """This Python worker's encoder; its table serves all tasks of the worker."""
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition, end_id)
    return _encoders[key]


def encoded(texts: pa.Array, definition: str, end_id: int, limit: int = CHUNK_BYTES):
    """``(first row, end row, ids, ids per text)`` for runs of whole texts of about ``limit`` bytes."""
    coder = encoder(definition, end_id)
    for start, stop, data in chunks(texts, limit):
        yield start, stop, *coder.encode(data)
