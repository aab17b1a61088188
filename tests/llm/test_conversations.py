"""Conversation repair against a search over all edits."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from logward.llm import transfer_grammar as grammar
from logward.llm.conversation_repair import RESULT, repair_conversations

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits of ``(role initial, fault)`` turns, by trying all of them turn by turn."""
    def inserted(ways):
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                for role in "ua":
                    if (last, role) in AFTER:
                        ways[role] = min(ways.get(role, (999999, "")), (cost + 5, edits + "I"))
        return ways

    ways = inserted({"": (0, "")})
    for role, fault in turns:
        found = [(last, cost + 2, edits + "D") for last, (cost, edits) in ways.items()]
        for last, (cost, edits) in ways.items() if fault not in ("blank", "duplicate") else ():
            cost += 5 * (fault == "truncated")
            found += [(new, cost, edits + "K") for new in "sua" if new == role and (last, new) in AFTER]
            found += [(new, cost + 1, edits + "R") for new in "ua" if (last, new) in AFTER]
        ways = {}
        for new, *way in found:
            ways[new] = min(ways.get(new, (999999, "")), tuple(way))
        ways = inserted(ways)
    return min(ways[last] for last in ("", "a") if last in ways)


FAULTS = ["", "blank", "duplicate", "truncated"]


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 9, 40, 300])
def test_grammar_finds_the_cheapest_edits(length):
    rng = random.Random(length)
    cases = [[rng.choice([0, 4, 4, 8, 8, 12]) + rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(length)] for _ in range(60)]
    cases += [[4] * length, [4, 8] * (length // 2)] * 3
    symbols, rules = grammar.compress([np.array(case, int) for case in cases])
    assert length < 3 or rules
    matrices = grammar.rule_matrices(rules)
    for case, packed in zip(cases, symbols):
        repair = grammar.Repair()
        for part in np.array_split(packed, 3):
            repair.feed(part, matrices)
        assert repair.result() == plain_repair([("sua?"[code // 4], FAULTS[code % 4]) for code in case])


def test_conversations_are_repaired_across_parts(spark):
    # Made-up chat turns.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (4, "user", "Hi!"), (5, "assistant", " \n"), (9, "assistant", "Well.  ")],
        3: [(None, None, "Who?"), (1, "assistant", "Me")],
        4: [(0, "tool", None)],
        None: [(k, "user" if k % 2 == 0 else "assistant", f"Line {k}.") for k in range(1200)],
    }
    rows = [(conv, *turn, "x", 1) for conv, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, code string, _part int").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table).collect()}

    def hashed(*lines: str) -> str:
        return sha256("\n".join(lines).encode()).hexdigest()

    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", hashed("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert got[2] == (6, 1, 1, 0, 2, 4, "KDDK", hashed("user:Hi!", "assistant:Well.  "))
    assert got[3][:6] == (0, 0, 0, 1, 1, 4) and got[3][6:] == ("DD", hashed())
    assert got[4] == (0, 1, 0, 0, 0, 2, "D", hashed())
    assert got[None] == (0, 0, 0, 0, 0, 0, "K" * 1200, hashed(*[f"{r}:{t}" for _, r, t in chats[None]]))
    empty = repair_conversations(table.limit(0))
    assert empty.count() == 0 and ", ".join(f"{n} {t}".replace("bigint", "long") for n, t in empty.dtypes) == RESULT
