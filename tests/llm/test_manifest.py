"""The hash tree against one built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from logward.llm.merkle import exchange, levels, prove_rows, row_digest

SCHEMA = "doc_id long, source string, leaf string, received string, tree int, place int, path string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the hashes left and right of its way, level by level."""
    ways, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for way, place in zip(ways, at):
            first = place // 16 * 16
            way.append(("".join(hashes[first:place]), "".join(hashes[place + 1:first + 16])))
        at = [place // 16 for place in at]
        hashes = [digest(*hashes[k:k + 16]) for k in range(0, len(hashes), 16)]
    return hashes[0], ways


def plain_proofs(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in sources]
    trees = [plain_tree([r[2] for r in group]) for group in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    for group, (subroot, ways), upper in zip(groups, trees, above):
        for (doc_id, _, leaf, received), way in zip(group, ways):
            folded = received
            for left, right in way + upper:
                folded = digest(left, folded, right)
            yield doc_id, leaf, subroot, root, digest(*[x + y for x, y in way + upper]), folded, folded == root


def test_proofs_equal_a_plain_tree(spark):
    rng = random.Random(5)
    sizes = {"one": 1, "full": 256, "more": 257, None: 17, "": 16, "é": 2, "hot": 5000, **{f"s{k}": 1 for k in range(20)}}
    rows = [(i if i % 97 else None, source, digest(str(source), str(i))) for source, size in sizes.items() for i in range(size)]
    rows += [(7, "hot", "equal id"), (7, "hot", "equal id"), (7, "full", digest("full", "7"))]
    rows = [(*row, row[2] if rng.random() < 0.8 else digest("changed")) for row in rows]
    table = spark.createDataFrame([(*row, 1, 2, "clash") for row in rows], SCHEMA).repartition(7)
    got = [tuple(row) for row in prove_rows(table).collect()]
    assert sorted(got, key=repr) == sorted(plain_proofs(rows), key=repr)
    assert prove_rows(table.limit(0)).collect() == []


def test_exchange_reaches_every_node_of_deep_trees(spark):
    sizes = [1, 16, 17, 4097]
    nodes = spark.createDataFrame([(tree, place, size, digest(str(place))) for tree, size in enumerate(sizes) for place in range(size)],
                                  "tree int, place long, places long, hash string")
    got = {(r.tree, r.place): (r.hash, [tuple(step) for step in r.path]) for r in exchange(nodes, levels(4097)).collect()}
    assert len(got) == sum(sizes)
    for tree, size in enumerate(sizes):
        root, ways = plain_tree([digest(str(place)) for place in range(size)])
        assert all(got[tree, place] == (root, way) for place, way in enumerate(ways))


def test_row_digest_tells_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (None, "-"), (None, None), (11, "")], "a long, b string")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest(x) for x in ("1:12:é", "-1:-", "--", "2:110:")]
