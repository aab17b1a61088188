"""A hash tree over a table: one root for all rows, and a proof for each.

The rows of a source, in the order of their ids, are the leaves of its tree; the
sources' roots are the leaves of the tree above.  Blocks of 256 leaves find their
proofs in a butterfly exchange: in each round, the blocks at the same place of 16
neighbouring subtrees swap the hashes of these subtrees, and every block then hashes
the parent by itself.  So each block gathers the upper part of its proofs on the way
up, and nothing is sent down the tree again.

Any column may hold nulls.  Rows with equal ids are ordered by their digests, and
equal rows have equal digests.  A table without rows gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logward.llm.positions import group_runs, store_sorted, with_places
from logward.session import work_path

FANOUT = 16

#: Leaves of a block: two levels of the tree.
BLOCK = FANOUT ** 2

RESULT = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
          "folded_root string, verified boolean")


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def levels(nodes: int) -> int:
    """Levels above ``nodes`` nodes, up to their root."""
    count = 0
    while nodes > FANOUT ** count:
        count += 1
    return count


def exchange(nodes: DataFrame, rounds: int) -> DataFrame:
    """Give every node the root of its tree as ``hash`` and the way there as ``path``.

    ``nodes`` has ``tree``, ``place`` (from 0), ``places`` (nodes of the tree) and
    ``hash``.  ``path`` lists, level by level, the hashes left and right of the node's own.
    """
    state = nodes.withColumn("path", F.expr("CAST(array() AS array<struct<left: string, right: string>>)"))
    for round_ in range(rounds):
        width = FANOUT ** round_
        # A subtree spans ``width`` places, the last one of a tree fewer.  Its members then
        # serve several partners each, so that every block still hears of all siblings.
        told = state.selectExpr(
            "tree", "places", f"place div {width * FANOUT} AS parent", f"place div {width} AS slot", "hash", "place", "path",
            f"""explode(sequence(place % {width},
                least({width}, places - place div {width * FANOUT} * {width * FANOUT}) - 1,
                least({width}, places - place div {width} * {width}))) AS lane""")
        own = F.col("lane") == F.col("place") % width
        met = told.groupBy("tree", "places", "parent", "lane").agg(F.array_sort(F.collect_list(F.struct(
            "slot", "hash", F.when(own, F.col("place")).alias("place"), F.when(own, F.col("path")).alias("path")))).alias("met"))
        met = met.withColumn("parent_hash", F.sha2(F.array_join("met.hash", ""), 256))
        rose = met.select("tree", "places", "parent_hash", F.col("met.hash").alias("hashes"), F.posexplode("met").alias("i", "me")) \
            .where("me.place IS NOT NULL")
        state = rose.selectExpr(
            "tree", "me.place AS place", "places", f"IF(places > {width}, parent_hash, me.hash) AS hash",
            f"""IF(places > {width}, array_append(me.path, named_struct(
                'left', array_join(slice(hashes, 1, i), ''), 'right', array_join(slice(hashes, i + 2, {FANOUT}), ''))),
                me.path) AS path""")
    return state


def _parents(hashes: Column) -> Column:
    """The digests of all runs of ``FANOUT`` hashes."""
    return F.transform(F.sequence(F.lit(1), F.size(hashes), F.lit(FANOUT)),
                       lambda start: F.sha2(F.array_join(F.slice(hashes, start, FANOUT), ""), 256))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _runs(hashes: list[str]) -> list[list[str]]:
    return [hashes[k:k + FANOUT] for k in range(0, len(hashes), FANOUT)]


def _prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proofs of the leaves of whole blocks."""
    fields = [field.split() for field in RESULT.split(", ")]
    schema = pa.schema([(name, {"long": pa.int64(), "boolean": pa.bool_()}.get(kind, pa.string())) for name, kind in fields])
    for batch in batches:
        for block in range(batch.num_rows):
            row = batch.slice(block, 1).to_pylist()[0]
            above = [(step["left"], step["right"]) for step in row["path"] + row["source_path"]]
            inside, hashes = [], [leaf["leaf"] for leaf in row["leaves"]]
            for _ in range(min(levels(row["size"]), levels(BLOCK))):
                inside.append(_runs(hashes))
                hashes = [_digest("".join(run)) for run in inside[-1]]
            out = []
            for i, leaf in enumerate(row["leaves"]):
                steps, at = [], i
                for runs in inside:
                    run, at = runs[at // FANOUT], at % FANOUT
                    steps.append(("".join(run[:at]), "".join(run[at + 1:])))
                    at = i // FANOUT
                steps += above
                folded = leaf["received"]
                for left, right in steps:
                    folded = _digest(left + folded + right)
                proof = _digest("".join(left + right for left, right in steps))
                out.append((leaf["doc_id"], leaf["leaf"], row["subroot"], row["root"], proof, folded, folded == row["root"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _source_numbers(runs: DataFrame) -> DataFrame:
    """``runs`` with ``tree``, the number of the source in the order of sources.

    Sources are counted per partition first, so the only window over everything has
    one row per partition.
    """
    opens = (F.col("_before") == 0).cast("long")
    per_part = runs.groupBy("_part").agg(F.sum(opens).alias("_opened"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select("_part", F.coalesce(F.sum("_opened").over(earlier), F.lit(0)).alias("_earlier"))
    # A run that goes on with an earlier partition's source comes first in its partition.
    upto = Window.partitionBy("_part").orderBy("_first")
    return runs.join(per_part, "_part").withColumn("tree", F.col("_earlier") + F.sum(opens).over(upto) - 1)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the tree of ``rows`` and check what was received against its root.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the row's digest) and ``received`` (the
    digest of the row as it arrived elsewhere).  Returns for each row the root of its
    source (``subroot``) and of the table (``root``), the digest of its proof,
    ``folded_root`` (what ``received`` and the proof lead to) and ``verified``.
    """
    spark = rows.sparkSession
    folder = work_path(spark, "manifest", uuid.uuid4().hex)
    stored = store_sorted(rows.select("doc_id", "source", "leaf", "received"), "source", ["doc_id", "leaf"], f"{folder}/rows")
    runs = _source_numbers(group_runs(stored, "source"))
    leaves = with_places(stored, runs, "source")
    block_path = f"{folder}/blocks"
    leaves.groupBy("tree", (F.col("place") / BLOCK).cast("long").alias("place")).agg(
        F.first("_size").alias("size"),
        F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "doc_id", "leaf", "received"))).alias("leaves")) \
        .write.parquet(block_path)
    blocks = spark.read.parquet(block_path)
    size, sources = blocks.agg(F.max("size"), F.max("tree") + 1).first()

    hashes = F.col("leaves.leaf")
    for level in range(levels(BLOCK)):
        hashes = F.when(F.col("size") > FANOUT ** level, _parents(hashes)).otherwise(hashes)
    nodes = blocks.select("tree", "place", F.ceil(F.col("size") / BLOCK).alias("places"), hashes[0].alias("hash"))
    in_source = exchange(nodes, levels(-(-(size or 0) // BLOCK)))
    roots = in_source.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(sources or 0).alias("places"), "hash")
    in_table = exchange(roots, levels(sources or 0))

    proven = blocks.join(in_source.select("tree", "place", F.col("hash").alias("subroot"), "path"), ["tree", "place"]) \
        .join(in_table.select(F.col("place").alias("tree"), F.col("hash").alias("root"), F.col("path").alias("source_path")), "tree")
    return proven.mapInArrow(_prove, RESULT)
