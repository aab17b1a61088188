"""Small lookup lists fitted from data or loaded from tables.

Lists that end up inside expressions (ports, vocabulary, label names,
allowlist entries) pass through the Spark driver, so every collect here
is bounded: it fails loudly instead of pulling an unbounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logward.functions.text import strip, tokens

MAX_LOOKUP_ROWS = 100_000


class LookupTooLarge(ValueError):
    """A lookup list exceeded the bound for values inlined into a plan."""


def collect_bounded(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list:
    """Collect at most ``limit`` rows; raise if there are more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"lookup has more than {limit} rows")
    return rows


def load_allowlist(raw: DataFrame, entry: str = "entry") -> DataFrame:
    """Distinct allowlist entries from raw lines.

    Lines that are empty after trimming are skipped; the rest are kept
    untrimmed (a trailing space stays) and compared exactly.
    """
    col = F.col(entry)
    return (raw.filter(col.isNotNull() & (strip(col) != ""))
               .select(col.alias("entry")).distinct())


def allowlist_entries(raw: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list[str]:
    """The allowlist as a sorted Python list (bounded)."""
    return sorted(r["entry"] for r in collect_bounded(load_allowlist(raw), limit))


def vocabulary_words(vocab: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list[str]:
    """Words of a ``(position, word)`` table in ascending position (bounded)."""
    rows = collect_bounded(vocab.select("position", "word"), limit)
    return [r["word"] for r in sorted(rows, key=lambda r: r["position"])]


def fit_ports(df: DataFrame, column: str = "s_port", limit: int = 65_536) -> list[str]:
    """Distinct non-null port values: numeric ones by value, then others by code point."""
    col = F.col(column)
    distinct = df.filter(col.isNotNull()).select(col.alias("v")).distinct()
    ordered = distinct.select("v", F.col("v").try_cast("decimal(38,0)").alias("n"),
                              F.col("v").rlike(r"^\d+$").alias("numeric"))
    rows = collect_bounded(ordered, limit)
    numeric = sorted((r for r in rows if r["numeric"]), key=lambda r: (r["n"], r["v"]))
    other = sorted(r["v"] for r in rows if not r["numeric"])
    return [r["v"] for r in numeric] + other


def fit_vocabulary(df: DataFrame, column: str = "cs_uri_query", k: int = 50) -> DataFrame:
    """The ``k`` most frequent tokens of ``column`` as ``(position, word, occurrences)``.

    Ties go to the smaller word in code-point order.  Counting is a
    partial-then-final aggregate, so frequent words do not skew tasks, and
    the top-k is a per-partition top-k merged once.
    """
    words = df.select(F.explode(tokens(F.col(column))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
    # ``top`` holds at most k rows, so ranking them in one partition is free.
    rank = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = top.withColumn("position", F.row_number().over(rank) - 1)
    return ranked.select(F.col("position").cast("int"), "word",
                         F.col("occurrences").cast("long"))
