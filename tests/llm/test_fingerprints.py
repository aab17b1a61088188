"""Sketches against the shingle sets they stand for."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logward.llm.fingerprints import (containment, distinct_shingles, merge_sketches, resemblance,
                                      sketch, sketch_text, union)
from tests.llm.texts import ODD, documents, sentence, split


def shingles(text: str | None) -> set:
    words = split(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_follow_the_shingle_sets(spark):
    rng, pairs = random.Random(3), []
    for cut in (0, 20, 60, 400, 1200, 2000):
        text = sentence(rng, 2000)
        pairs.append((text, " ".join(text.split()[:2000 - cut] + sentence(rng, cut // 2).split())))
    small = sentence(rng, 40)
    pairs += [(small, small + " more"), ("one", "ONE "), ("one", "two"), ("", None), ("a b", ""), ("a b c d e", "a b c d f")]
    table = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "id int, a string, b string") \
        .select("id", sketch(F.col("a")).alias("x"), sketch(F.col("b")).alias("y"))
    rows = table.select("id", resemblance(F.col("x"), F.col("y")), containment(F.col("x"), F.col("y")),
                        distinct_shingles(F.col("x")), distinct_shingles(union(F.col("x"), F.col("y")))).collect()
    for k, like, inside, count, both in rows:
        a, b = shingles(pairs[k][0]), shingles(pairs[k][1])
        exact = len(a | b) < 128
        assert like == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=1e-9 if exact else 0.15)
        assert inside == pytest.approx(len(a & b) / len(a) if a else 1, abs=1e-9 if exact else 0.25)
        assert count == pytest.approx(len(a), rel=1e-9 if exact else 0.3)
        assert both == pytest.approx(len(a | b), rel=1e-9 if exact else 0.3)


def test_sketches_of_parts_make_the_sketch_of_the_whole(spark):
    rng = random.Random(8)
    words = sentence(rng, 1500).split()
    # Each part repeats the last four words of the one before, so that no shingle is lost.
    parts = [(k // 500 % 2, " ".join(words[k:k + 504])) for k in range(0, 1500, 500)]
    table = spark.createDataFrame([*parts, (None, None), (2, "")] * 3, "key int, text string").withColumn("sketch", sketch(F.col("text")))
    merged = {r.key: r.sketch for r in merge_sketches(table, "key").collect()}
    assert merged[None] == merged[2] == [] and len(merged) == 4
    both = spark.createDataFrame([(merged[0], merged[1], " ".join(words))], "a array<long>, b array<long>, text string")
    assert both.where(union(F.col("a"), F.col("b")) == sketch(F.col("text"))).count() == 1


def test_equal_texts_have_equal_fingerprints(spark):
    table = documents(spark, ODD).withColumn("print", sketch_text(sketch(F.col("text"))))
    assert table.select("text", "print").distinct().count() == len({text for _, text in ODD})
    assert table.where("text IS NULL OR trim(BOTH ' \t\n' FROM text) = ''").where("print != ''").count() == 0
    assert table.limit(0).count() == 0
