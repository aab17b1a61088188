"""The cheapest way to turn a faulty conversation into alternating turns.

A conversation is a sequence of codes, one per turn, for its role and fault.  Many
conversations share long runs of codes.  So a batch of sequences is compressed to a
grammar first: the most frequent pair of neighbours becomes a new symbol, again and
again.  Each symbol has one transfer matrix, which holds the least cost and the edits
between any two states of the target form.  A rule's matrix is the min-plus product of
its two parts, worked out once for all conversations that use it.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np

ROLES = "sua"
GOOD, BLANK, DUPLICATE, TRUNCATED = range(4)
CODES = 4 * (len(ROLES) + 1)

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: A pair becomes a rule if it stands at so many places of a batch at least.
MIN_USES = 4

#: States of the form ``(s?(ua)+)?``: nothing yet, then after which role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
_NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_ASSISTANT, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT}

# A rope is a text, or a pair of ropes.  An entry is (cost, rope); None marks no way.


def text_of(rope) -> str:
    """The whole text of a rope."""
    parts, todo = [], [rope]
    while todo:
        rope = todo.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            todo += (rope[1], rope[0])
    return "".join(parts)


def _better(old, new):
    """The cheaper entry; of equally cheap ones, that whose edits come first in ASCII order."""
    if old is None or new is None:
        return old or new
    if old[0] != new[0]:
        return min(old, new, key=lambda entry: entry[0])
    return old if text_of(old[1]) <= text_of(new[1]) else new


def _step(row, matrix):
    """A row of entries times a matrix."""
    out = [None] * len(STATES)
    for entry, ways in zip(row, matrix):
        if entry:
            for state, way in enumerate(ways):
                if way:
                    out[state] = _better(out[state], (entry[0] + way[0], (entry[1], way[1])))
    return out


def _inserts():
    """Matrix of inserted turns: the shortest chain between any two states."""
    matrix = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for _ in STATES:
        for i in STATES:
            for (before, _role), after in _NEXT.items():
                if _role != "s" and matrix[i][before]:
                    cost, edits = matrix[i][before]
                    matrix[i][after] = _better(matrix[i][after], (cost + INSERT_COST, text_of(edits) + "I"))
    return matrix


INSERTS = _inserts()


def turn_matrix(code: int):
    """Matrix of one turn, with any inserts before it."""
    role, fault = (ROLES + "?")[code // 4], code % 4
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    ways = [[None] * len(STATES) for _ in STATES]
    for state in STATES:
        ways[state][state] = (DELETE_COST, "D")
        for new in ROLES if fault in (GOOD, TRUNCATED) else "":
            after = _NEXT.get((state, new))
            if after is not None and (new == role or new != "s"):
                way = (extra, "K") if new == role else (extra + REROLE_COST, "R")
                ways[state][after] = _better(ways[state][after], way)
    return [_step(row, ways) for row in INSERTS]


TURNS = [turn_matrix(code) for code in range(CODES)]


def compress(sequences: list[np.ndarray]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Replace frequent pairs with new symbols; rule ``k`` is symbol ``CODES + k``."""
    data = np.concatenate([np.append(s, -1) for s in sequences]).astype(np.int64) if sequences else np.zeros(0, np.int64)
    rules: list[tuple[int, int]] = []
    while len(data) > 1:
        inside = (data[:-1] >= 0) & (data[1:] >= 0)
        pairs, uses = np.unique((data[:-1] << 32 | data[1:])[inside], return_counts=True)
        if not len(pairs) or uses.max() < MIN_USES:
            break
        left, right = divmod(int(pairs[uses.argmax()]), 1 << 32)
        at = np.flatnonzero((data[:-1] == left) & (data[1:] == right))
        if left == right:  # in a run of equal symbols, take every other place
            first = np.append(True, np.diff(at) > 1)
            at = at[(at - at[first][np.cumsum(first) - 1]) % 2 == 0]
        data[at] = CODES + len(rules)
        data = np.delete(data, at + 1)
        rules.append((left, right))
    ends = np.flatnonzero(data == -1)
    return [part[:-1] for part in np.split(data, ends + 1)[:-1]], rules


def rule_matrices(rules: list[tuple[int, int]]) -> list:
    """Matrices of all symbols: the codes, then the rules bottom-up."""
    matrices = list(TURNS)
    for left, right in rules:
        matrices.append([_step(row, matrices[right]) for row in matrices[left]])
    return matrices


class Repair:
    """The cheapest edits of one conversation, fed with its turns part by part."""

    def __init__(self) -> None:
        self._settled: list[str] = []
        self._row = [(0, ""), None, None, None]

    def feed(self, symbols: np.ndarray, matrices: list) -> None:
        for symbol in symbols.tolist():
            self._row = _step(self._row, matrices[symbol])
        # What all open ways have in common is settled; only their ends are kept apart.
        texts = [entry and text_of(entry[1]) for entry in self._row]
        shared = len(commonprefix([text for text in texts if text is not None]))
        self._settled.append(next(text for text in texts if text is not None)[:shared])
        self._row = [entry and (entry[0], text[shared:]) for entry, text in zip(self._row, texts)]

    def result(self) -> tuple[int, str]:
        """Least cost, and the edits in order: Keep, Rerole, Delete, Insert."""
        last = _step(self._row, INSERTS)
        cost, edits = _better(last[START], last[AFTER_ASSISTANT])
        return cost, "".join(self._settled) + text_of(edits)


def next_role(state: int) -> tuple[str, int]:
    """Role of a turn that is inserted or gets a new role in ``state``, and the state after it."""
    return ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)


def after_kept(state: int, initial: str) -> int:
    return _NEXT[state, initial]
