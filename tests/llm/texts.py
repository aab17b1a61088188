"""Made-up documents for the tests, and plain versions of shared definitions."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, score int, cluster string, line string, row string"


def sentence(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, rows):
    """A table of ``(doc_id, text)`` rows with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, 7, "c", "l", "r") for i, text in rows], SCHEMA).repartition(3)


def split(text: str | None) -> list[str]:
    """Words between ASCII white space, with A-Z in lower case."""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


ODD = [(None, "a text without an id"), (None, None), (900, None), (901, ""), (902, " \n\t "), (903, "one"),
       (903, "one"), (903, "Another text"), (904, "é 漢字 🙂 \x00 end"), (905, "long " * 30000)]
