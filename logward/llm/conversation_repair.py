"""Finds structural faults in conversations and repairs them at the least cost.

A repaired conversation is empty, or has user and assistant turns in alternation, after
at most one system turn.  Turns may be kept, given another role, deleted or inserted.
Blank turns and repetitions must go, and keeping a truncated turn costs extra.

Turns are ordered by ``turn``, nulls first, then by role and text digest.  A null role or
text counts as one space, and all turns without ``conv_id`` form one conversation.  A
table without rows gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.llm import transfer_grammar as grammar
from logward.llm.positions import store_sorted
from logward.session import work_path

#: Turns whose codes travel in one row; longer conversations take several rows.
PART_TURNS = 256

SPACE = " \t\n\x0b\x0c\r"

_FOUND = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
RESULT = "conv_id long, gaps long, " + _FOUND.removeprefix("conv_id long, ") + ", repaired_sha256 string"

_LEGAL = {"su", "ua", "au"}


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = [pa.string() if field.endswith(" string") else pa.int64() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _names(schema))


class _Faults:
    """Faults and cheapest edits of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.repair = conv_id, grammar.Repair()
        self.counts, self.illegal, self.last = np.zeros(4, int), 0, ""

    def feed(self, codes: np.ndarray, symbols: np.ndarray, matrices: list) -> None:
        self.counts += np.bincount(codes % 4, minlength=4)
        roles = self.last + "".join((grammar.ROLES + "?")[role] for role in (codes // 4).tolist())
        self.illegal += sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))
        self.last = roles[-1]
        self.repair.feed(symbols, matrices)

    def row(self) -> tuple:
        cost, audit = self.repair.result()
        return (self.conv_id, *self.counts[1:].tolist(), self.illegal, cost, audit)


def _find_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve conversations whose parts arrive in order."""
    current = None
    for batch in batches:
        texts = batch.column("codes").to_pylist()
        known = {text: np.frombuffer(text.encode(), np.uint8) - ord("A") for text in dict.fromkeys(texts)}
        symbols, rules = grammar.compress(list(known.values()))
        matrices, packed, done = grammar.rule_matrices(rules), dict(zip(known, symbols)), []
        for conv_id, text in zip(batch.column("conv_id").to_pylist(), texts):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = _Faults(conv_id)
            current.feed(known[text], packed[text], matrices)
        if done:
            yield _table(done, _FOUND)
    if current:
        yield _table([current.row()], _FOUND)


class _Rewriting:
    """Applies the edits of one conversation to its turns, which arrive in order."""

    def __init__(self, found: tuple) -> None:
        self.found, self.audit = found, found[-1]
        self.at, self.state, self.digest, self.empty = 0, grammar.START, sha256(), True
        self.turns, self.first, self.last = 0, None, None

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            role, self.state = grammar.next_role(self.state)
            self._write(role, "")
            self.at += 1

    def turn(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "R":
            role, self.state = grammar.next_role(self.state)
        elif edit == "K":
            self.state = grammar.after_kept(self.state, role[0])
        if edit != "D":
            self._write(role, text)

    def row(self) -> tuple:
        self._insert()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.found[0], gaps, *self.found[1:], self.digest.hexdigest())


def _rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations: first the row with the edits, then the turns."""
    current = None
    for batch in batches:
        done = []
        found = zip(*[batch.column(name).to_pylist() for name in _names(_FOUND)])
        turns = zip(*[batch.column(name).to_pylist() for name in ("turn", "role", "text")])
        for edits, turn in zip(found, turns):
            if edits[-1] is not None:
                if current:
                    done.append(current.row())
                current = _Rewriting(edits)
            else:
                current.turn(*turn)
        if done:
            yield _table(done, RESULT)
    if current:
        yield _table([current.row()], RESULT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault, ``illegal`` neighbours whose roles don't follow each other.
    ``audit`` lists the cheapest edits by their initials, ``cost`` is their price, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  Memory doesn't
    grow with the texts of a conversation, only with its edits.
    """
    text = F.coalesce("text", F.lit(" "))
    seen = F.rtrim(text, F.lit(SPACE))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.sha2(text, 256).alias("digest"), (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(*".!?")).alias("cut"))
    folder = work_path(turns.sparkSession, "conversations", uuid.uuid4().hex)
    stored = store_sorted(rows, "conv_id", ["turn", "role", "digest"], folder)

    # Row numbers are unique and follow the order of turns, in every conversation.
    first = stored.groupBy("conv_id", "role", "digest").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("new"))
    role = F.coalesce(F.nullif(F.instr(F.lit(grammar.ROLES), F.left("role", F.lit(1))), F.lit(0)) - 1, F.lit(len(grammar.ROLES)))
    fault = F.when(F.col("blank"), grammar.BLANK).when(F.col("new").isNull(), grammar.DUPLICATE) \
        .when(F.col("cut"), grammar.TRUNCATED).otherwise(grammar.GOOD)
    coded = stored.select("conv_id", "_row", "role", "blank", "cut").join(first, "_row", "left") \
        .select("conv_id", "_row", F.char(ord("A") + 4 * role + fault).alias("code"))
    parts = coded.groupBy("conv_id", F.expr(f"_row div {PART_TURNS}").alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("_row", "code")))["code"], "").alias("codes"))
    found = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "codes") \
        .mapInArrow(_find_edits, _FOUND)

    both = found.withColumn("_row", F.lit(-1).cast("long")).unionByName(
        stored.select("conv_id", "_row", "turn", "role", "text"), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "_row").mapInArrow(_rewrite, RESULT)
