"""IIS request features as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logward.functions.text import strip, tokens

# HTTP methods an ordinary client sends, compared exactly.
ORDINARY_METHODS = ["GET", "POST", "PUT", "PATCH", "DELETE"]
# Status codes flagged by substring test, in feature order.
STATUS_CODES = ["200", "206", "302", "304", "404", "500"]
STATUS_FEATURES = [f"status_{code}" for code in STATUS_CODES]


def unusual_method(method: Column) -> Column:
    """0 for exactly GET, POST, PUT, PATCH or DELETE; 1 otherwise (null too)."""
    return F.when(method.isin(*ORDINARY_METHODS), F.lit(0)).otherwise(F.lit(1))


def normalize_agent(agent: Column) -> Column:
    """Strip outer whitespace, then turn each ``+`` into a space."""
    return F.translate(strip(agent), "+", " ")


def status_flags(status: Column) -> dict[str, Column]:
    """``status_<code>`` -> 1 if ``status`` contains that code, else 0."""
    return {f"status_{code}": F.coalesce(status.contains(code).cast("int"), F.lit(0))
            for code in STATUS_CODES}


def vocabulary_flags(text: Column, vocabulary: list[str]) -> Column:
    """Array with 1 where a vocabulary word is one of the tokens of ``text``.

    Comparison is exact (case matters, no URL decoding).  The token array
    is one shared sub-expression, evaluated once per row.
    """
    words = tokens(text)
    if not vocabulary:
        return F.array().cast("array<int>")
    return F.array(*[F.array_contains(words, F.lit(w)).cast("int") for w in vocabulary])


def one_hot(value: Column, categories: list[str]) -> Column:
    """Array with 1 where ``value`` equals a category exactly; all 0 for null or unseen."""
    if not categories:
        return F.array().cast("array<int>")
    cats = F.array(*[F.lit(c) for c in categories])
    return F.transform(cats, lambda c: F.coalesce((value == c).cast("int"), F.lit(0)))


def extract_referer(custom_fields: Column) -> Column:
    """Stripped text between the first ``referer`` and the next one (or the end)."""
    piece = F.get(F.split(custom_fields, "referer", -1), 1)
    return F.coalesce(strip(piece), F.lit(""))
