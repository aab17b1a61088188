"""MySQL general-log parsing and SQL-injection features as Column expressions.

Every function has a default (the evident intent) and, where the legacy
feature code behaves differently, a ``literal=True`` form that reproduces
that behaviour for parity with models trained on legacy features.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logward.functions.text import contains_any, count_substring

# SQL verbs tested as substrings of the lower-cased command.
COMMAND_WORDS = ["select", "update", "create", "delete", "insert", "alter", "drop"]
# The same list as the legacy feature code spells it (``selete`` for ``delete``).
COMMAND_WORDS_LITERAL = ["select", "update", "create", "selete", "insert", "alter", "drop"]

# Delay functions that mark time-based injection, case-sensitive.
SLEEP_WORDS = ["SLEEP", "WAITFOR", "DELAY", "pg_sleep", "sleep"]
# SQL comment markers.
COMMENT_MARKERS = ["--", "*/", "/*"]
# Upper-case keywords whose occurrences make up the complexity score.
COMPLEXITY_WORDS = ["FROM", "SELECT", "INSERT", "UPDATE", "MERGE", "JOIN", "WHERE",
                    "GROUP BY", "ORDER BY", "WHEN", "UNION"]

# The eleven model features, in model order.
SQL_FEATURES = ["is_select", "is_create", "is_insert", "is_alter", "is_drop",
                "cleaned_query_length", "sleep_check", "complexity", "comment_check",
                "hex_check", "repeats"]

# Token characters: Unicode letters, Unicode digits and underscore.
_W = r"\p{L}\p{N}_"
# A whole token that is hex digits after an optional 0x/0X and holds both an
# ASCII digit and an ASCII letter.
_HEX_WORD = (rf"(?<![{_W}])(?=[xX0-9A-Fa-f]*[0-9])(?=[xX0-9A-Fa-f]*[A-Za-z])"
             rf"(?:0[xX])?[0-9A-Fa-f]++(?![{_W}])")
# A whole token directly followed (after separators) by an equal token.
_REPEATED_WORD = rf"(?<![{_W}])([{_W}]++)(?=[^{_W}]++\1(?![{_W}]))"


def split_general_log(message: Column) -> Column:
    """Split a general-log line into ``servertime_text``, ``entry_type_raw``, ``query``.

    Exactly three tab-separated fields give the three fields unchanged;
    anything else gives ``''``, ``''`` and the line with tabs turned into
    spaces.  Empty fields are kept when splitting.
    """
    parts = F.split(message, "\t", -1)
    three = F.coalesce(F.size(parts) == 3, F.lit(False))
    return F.struct(
        F.when(three, F.get(parts, 0)).otherwise(F.lit("")).alias("servertime_text"),
        F.when(three, F.get(parts, 1)).otherwise(F.lit("")).alias("entry_type_raw"),
        F.when(three, F.get(parts, 2))
         .otherwise(F.coalesce(F.translate(message, "\t", " "), F.lit(""))).alias("query"),
    )


def entry_type(raw: Column, literal: bool = False) -> Column:
    """The command name of a general-log entry (``   12 Query`` -> ``Query``).

    ``literal=True``: text from the first space on, that space included, or
    the last character when there is no space.
    """
    if not literal:
        return F.regexp_replace(raw, r"^\s*\d+\s+", "")
    space = F.instr(raw, " ")
    return (F.when(raw == "", F.lit(""))
             .when(space > 0, raw.substr(space, F.length(raw)))
             .otherwise(F.right(raw, F.lit(1))))


def sql_command(query: Column, literal: bool = False) -> Column:
    """Text before the first space (the whole query if none).

    ``literal=True``: a query with no space loses its last character
    (``COMMIT`` -> ``COMMI``).
    """
    if not literal:
        return F.substring_index(query, " ", 1)
    return (F.when(F.instr(query, " ") > 0, F.substring_index(query, " ", 1))
             .when(query == "", F.lit(""))
             .otherwise(F.left(query, F.length(query) - 1)))


def where_clause(query: Column) -> Column:
    """Everything from six characters after the first ``WHERE``; '' if absent."""
    at = F.instr(query, "WHERE")
    return F.when(at > 0, query.substr(at + 6, F.length(query) + 1)).otherwise(F.lit(""))


def command_flags(command: Column, literal: bool = False) -> dict[str, Column]:
    """Seven 0/1 substring tests on the lower-cased command.

    Keys are ``is_select``, ``is_update``, ``is_create``, ``is_delete``,
    ``is_insert``, ``is_alter``, ``is_drop``; ``literal=True`` tests the
    misspelt ``selete`` for the delete flag.
    """
    words = COMMAND_WORDS_LITERAL if literal else COMMAND_WORDS
    lowered = F.lower(F.coalesce(command, F.lit("")))
    return {f"is_{name}": lowered.contains(word).cast("int")
            for name, word in zip(COMMAND_WORDS, words)}


def strip_punctuation(query: Column) -> Column:
    """``query`` without the 32 ASCII punctuation characters (``\\p{Punct}``)."""
    return F.regexp_replace(query, r"\p{Punct}", "")


def cleaned_query_length(query: Column) -> Column:
    """Characters left after ``strip_punctuation``."""
    return F.coalesce(F.length(strip_punctuation(query)), F.lit(0))


def statement_shape(query: Column) -> Column:
    """``query`` without its literals, so that statements of one kind become equal.

    Quoted texts and tokens that begin with a digit become ``?``, white space becomes
    single spaces, and a list of ``?`` becomes one.  A quote ends at the next equal quote
    or with the statement; backslashes are ordinary characters.
    """
    shape = F.regexp_replace(query, r"""'[^']*+'?|"[^"]*+"?""", "?")
    shape = F.regexp_replace(shape, rf"(?<![{_W}])[0-9][{_W}]*+", "?")
    shape = F.regexp_replace(shape, r"[ \t\r\n]++", " ")
    return F.regexp_replace(shape, r"\?[?,.() ]*\?", "?")


def refused_login_address(message: Column) -> Column:
    """Client address of an error-log line about a refused login (``'user'@'address'``); else null."""
    rest = F.substring_index(message, "'@'", -1)
    named = message.contains("Access denied for user") & message.contains("'@'") & rest.contains("'")
    return F.when(named, F.substring_index(rest, "'", 1))


def sleep_check(query: Column, literal: bool = False) -> Column:
    """1 if the query calls a delay function; ``literal=True`` tests ``SLEEP`` only."""
    return contains_any(query, SLEEP_WORDS[:1] if literal else SLEEP_WORDS)


def comment_check(query: Column, literal: bool = False) -> Column:
    """1 if the query holds a comment marker; ``literal=True`` tests ``--`` only."""
    return contains_any(query, COMMENT_MARKERS[:1] if literal else COMMENT_MARKERS)


def sql_complexity(query: Column) -> Column:
    """Sum of the case-sensitive counts of the complexity keywords."""
    q = F.coalesce(query, F.lit(""))
    total = F.lit(0)
    for word in COMPLEXITY_WORDS:
        total = total + count_substring(q, word)
    return total


def hex_check(query: Column) -> Column:
    """1 if some token is hex (optional ``0x``) holding an ASCII digit and letter.

    One regular expression finds such a token directly: it starts at a
    token boundary, consists of hex digits after an optional prefix, ends
    at a token boundary, and look-aheads confined to hex characters
    require a digit and a letter (the ``x`` counts) inside it.
    """
    return F.coalesce(query.rlike(_HEX_WORD).cast("int"), F.lit(0))


def adjacent_repeats(query: Column) -> Column:
    """Largest number of places one token follows itself, plus 1; 0 if none.

    Pairs are counted per token over the whole statement (``x x y x x``
    gives 3).  A look-ahead with a back-reference extracts just the tokens
    that are followed by an equal token, so statements without repeats
    cost one regex scan; the extracted tokens are sorted and folded once.
    """
    followers = F.regexp_extract_all(F.coalesce(query, F.lit("")), F.lit(_REPEATED_WORD), F.lit(1))
    start = F.struct(F.lit(None).cast("string").alias("prev"),
                     F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc: Column, word: Column) -> Column:
        run = F.when(word == acc["prev"], acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(word.alias("prev"), run.alias("run"),
                        F.greatest(acc["best"], run).alias("best"))

    best = F.aggregate(F.array_sort(followers), start, step, lambda acc: acc["best"])
    return F.when(F.size(followers) == 0, F.lit(0)).otherwise(best + 1)
