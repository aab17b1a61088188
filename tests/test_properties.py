"""Properties of the statement and web features on generated text, against plain Python.

Each SQL-injection feature is restated here in a few lines of Python and
compared with the Spark expression on generated statements: SQL words in
mixed case, hex-looking and repeated tokens, comment markers, tabs,
punctuation and non-ASCII letters.  The same rows are also checked to keep
their count and values when the frame is repartitioned.
"""

from __future__ import annotations

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logward.functions import mysql as sqlf
from logward.functions import web as webf

WORDS = ["SELECT", "select", "FROM", "WHERE", "UNION", "GROUP BY", "ORDER BY", "MERGE", "JOIN",
         "SLEEP(5)", "sleep", "WAITFOR", "DELAY", "pg_sleep", "DROP", "drop", "insert", "ALTER",
         "create", "delete", "0x1F", "a1", "1e5", "dead", "123", "0x", "x", "NULL", "--", "/*",
         "*/", "é", "中文", "_", "t_1", "FROMERGE", "WHEN"]
SEPARATORS = [" ", "  ", ",", "\t", "(", ")", "=", "'", ";", " -- "]

statement = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)),
                     max_size=12).map(lambda parts: "".join(w + s for w, s in parts))
free_text = st.text(alphabet=string.ascii_letters + string.digits + string.punctuation
                    + " \téß中", max_size=30)
statements = st.lists(st.one_of(statement, free_text), min_size=1, max_size=25)

PUNCT = set(string.punctuation)


def _tokens(q: str) -> list[str]:
    return re.findall(r"\w+", q)


def expected(q: str) -> tuple:
    command = q.split(" ")[0]
    flags = tuple(int(w in command.lower()) for w in ("select", "create", "insert", "alter", "drop"))
    length = len([c for c in q if c not in PUNCT])
    sleep = int(any(w in q for w in sqlf.SLEEP_WORDS))
    complexity = sum(q.count(w) for w in sqlf.COMPLEXITY_WORDS)
    comment = int(any(m in q for m in sqlf.COMMENT_MARKERS))
    tokens = _tokens(q)
    hex_flag = int(any(re.fullmatch(r"(?:0[xX])?[0-9A-Fa-f]+", t)
                       and re.search(r"[0-9]", t) and re.search(r"[A-Za-z]", t) for t in tokens))
    counts: dict[str, int] = {}
    for a, b in zip(tokens, tokens[1:]):
        if a == b:
            counts[a] = counts.get(a, 0) + 1
    repeats = max(counts.values()) + 1 if counts else 0
    i = q.find("WHERE")
    where = "" if i < 0 else q[i + 6:]
    return (*flags, length, sleep, complexity, comment, hex_flag, repeats, command, where)


def features(df):
    q = F.col("query")
    flags = sqlf.command_flags(sqlf.sql_command(q))
    return df.select(
        "query", *[flags[n].cast("int") for n in ("is_select", "is_create", "is_insert",
                                                  "is_alter", "is_drop")],
        sqlf.cleaned_query_length(q), sqlf.sleep_check(q).cast("int"),
        sqlf.sql_complexity(q), sqlf.comment_check(q).cast("int"),
        sqlf.hex_check(q).cast("int"), sqlf.adjacent_repeats(q), sqlf.sql_command(q),
        sqlf.where_clause(q))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=statements)
def test_statement_features_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "query string")
    got = sorted((r[0], tuple(r[1:])) for r in features(df).collect())
    want = sorted((t, expected(t)) for t in texts)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=statements)
def test_statement_features_survive_repartitioning(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "query string")
    once = sorted(tuple(r) for r in features(df).collect())
    spread = sorted(tuple(r) for r in features(df.repartition(5)).collect())
    assert len(once) == len(texts)
    assert spread == once


VOCAB = ["UNION", "union", "select", "script", "alert", "etc", "passwd", "1"]
agent_text = st.text(alphabet="ab+ /.();\t  Mozilla5", max_size=25)
query_text = st.lists(st.sampled_from(VOCAB + ["%3C", "x", "Union", "=", "&", "+", "../"]),
                      max_size=10).map("".join)
method = st.sampled_from(["GET", "POST", "PUT", "PATCH", "DELETE", "HEAD", "get", "PROPFIND", ""])
status = st.sampled_from(["200", "206", "302", "304", "404", "500", "2000", "1404", "", "x"])


def web_expected(agent, query, verb, code):
    return (agent.strip().replace("+", " "),
            tuple(int(w in _tokens(query)) for w in VOCAB),
            0 if verb in webf.ORDINARY_METHODS else 1,
            tuple(int(c in code) for c in webf.STATUS_CODES))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(agent_text, query_text, method, status), min_size=1, max_size=20))
def test_web_flags_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "agent string, query string, verb string, code string")
    flags = webf.status_flags(F.col("code"))
    out = df.select("agent", "query", "verb", "code",
                    webf.normalize_agent(F.col("agent")),
                    webf.vocabulary_flags(F.col("query"), VOCAB),
                    webf.unusual_method(F.col("verb")),
                    F.array(*[flags[n] for n in webf.STATUS_FEATURES]))
    got = sorted((tuple(r[:4]), (r[4], tuple(r[5]), r[6], tuple(r[7]))) for r in out.collect())
    want = sorted((r, web_expected(*r)) for r in rows)
    assert got == want
