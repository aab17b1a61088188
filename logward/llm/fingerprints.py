"""Fingerprints of texts: the smallest hashes of their word shingles.

Two such sketches tell how much their texts have in common, and the sketch of
several parts follows from the sketches of the parts.  All functions build plain
Spark expressions.

A shingle is five words in a row, in lower case; a text of fewer words is one
shingle as a whole.  Null, empty and blank texts have no shingles and an empty
sketch.  Equal texts have equal sketches; up to ``size`` shingles, all figures are
exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

#: Hashes in a sketch; resemblance is off by about 0.04 at most two times out of three.
SKETCH_SIZE = 128

_SPACE = "[ \\t-\\r]+"


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once even where a lambda uses it."""
    return F.transform(F.array(value), then)[0]


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest hashes of the distinct shingles of ``text``, ascending."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), "")

    def shingles(hashes: Column) -> Column:
        # Of a text with fewer words, the places past its end are null and don't count.
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        return F.when(F.size(hashes) > 0, F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]))) \
            .otherwise(F.array().cast("array<bigint>"))

    return _smallest(_bound(F.transform(found, lambda word: F.xxhash64(word)), shingles), size)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch_text(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def union(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts taken together."""
    return _smallest(F.concat(left, right), size)


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = sketch[size - 1].cast("double") / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both texts, from 0 to 1.

    Two texts without shingles resemble each other fully.
    """
    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(both, left), right))
        return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))

    return _bound(union(left, right, size), share)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too, from 0 to 1."""
    common = resemblance(part, whole, size) * distinct_shingles(union(part, whole, size), size)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(part, size)))


def merge_sketches(sketches: DataFrame, key: str, column: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """The sketch of all rows of each ``key``, for texts stored in parts or for whole sources.

    Each task keeps only the smallest hashes of a key before any are sent on, so a key
    may hold any share of the rows.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy("_hash"))
    hashes = sketches.select(key, F.explode_outer(column).alias("_hash")).distinct()
    lowest = hashes.withColumn("_place", place).where(F.col("_place") <= size + 1)
    return lowest.groupBy(key).agg(F.slice(F.sort_array(F.collect_list("_hash")), 1, size).alias(column))
