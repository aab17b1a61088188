"""Text helpers shared by the SQL and web features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode digits and underscore
# (Java's \w is ASCII-only, so the classes are spelled out).
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Whitespace as Python's str.strip() sees it: Unicode white space plus the
# ASCII information separators.
_STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def tokens(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def strip(text: Column) -> Column:
    """``text`` without leading and trailing whitespace."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def count_substring(text: Column, needle: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``needle`` in ``text``."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("int")


def contains_any(text: Column, needles: list[str]) -> Column:
    """1 if ``text`` contains any of ``needles`` (case-sensitive), else 0."""
    hit = F.lit(False)
    for needle in needles:
        hit = hit | text.contains(needle)
    return F.coalesce(hit.cast("int"), F.lit(0))
