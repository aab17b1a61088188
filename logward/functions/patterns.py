"""Search-style wildcard patterns as SQL LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIKE_ESCAPE = "\\"


def wildcard_to_like(pattern: str) -> str:
    """Translate a wildcard pattern to LIKE with ``\\`` as escape character.

    ``*`` matches any sequence, ``?`` one character, a backslash makes the
    next character literal, and every other character is literal.
    """
    out = []
    chars = iter(pattern)
    for ch in chars:
        if ch == "\\":
            nxt = next(chars, None)
            if nxt is not None:
                out.append(_literal(nxt))
        elif ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        else:
            out.append(_literal(ch))
    return "".join(out)


def _literal(ch: str) -> str:
    return LIKE_ESCAPE + ch if ch in ("%", "_", LIKE_ESCAPE) else ch


def wildcard_match(value: Column, pattern: str) -> Column:
    """True where the whole of ``value`` matches the wildcard ``pattern``.

    Simple shapes (``*suffix``, ``prefix*``, ``*infix*``) become
    ends-with / starts-with / contains, which Parquet scans accept as
    pushed filters.
    """
    like = wildcard_to_like(pattern)
    body = like.strip("%")
    plain = not any(c in body for c in "%_\\")
    if plain and like == "%" + body and body:
        return value.endswith(body)
    if plain and like == body + "%" and body:
        return value.startswith(body)
    if plain and like == "%" + body + "%" and body:
        return value.contains(body)
    if plain and like == body:
        return value == body
    return F.like(value, F.lit(like), F.lit(LIKE_ESCAPE))
