"""Golden rows for the column functions, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logward.functions import mysql as sqlf
from logward.functions import web as webf
from logward.functions.hexids import hex_to_decimal
from logward.functions.patterns import wildcard_match, wildcard_to_like
from logward.functions.times import parse_log_time, server_time

# (statement, command, literal command, where, length, sleep, sleep literal, complexity,
#  comment, comment literal, hex, repeats)
STATEMENTS = [
    ("SELECT name FROM users WHERE id = 7", "SELECT", "SELECT", "id = 7", 34, 0, 0, 3, 0, 0, 0, 0),
    ("INSERT INTO t1 VALUES (1,2)", "INSERT", "INSERT", "", 24, 0, 0, 1, 0, 0, 0, 0),
    ("UPDATE t SET a1 = 5 WHERE b = 2", "UPDATE", "UPDATE", "b = 2", 29, 0, 0, 2, 0, 0, 1, 0),
    ("COMMIT", "COMMIT", "COMMI", "", 6, 0, 0, 0, 0, 0, 0, 0),
    ("select * from t where x = 1", "select", "select", "", 25, 0, 0, 0, 0, 0, 0, 0),
    ("SELECT 1 UNION SELECT NULL,NULL,NULL -- x", "SELECT", "SELECT", "", 37, 0, 0, 3, 1, 1, 0, 3),
    ("SELECT a FROM t WHERE 1=1 AND SLEEP(5)", "SELECT", "SELECT", "1=1 AND SLEEP(5)", 35, 1, 1, 3,
     0, 0, 0, 2),
    ("SELECT pg_sleep(5) /* c */", "SELECT", "SELECT", "", 19, 1, 0, 1, 1, 0, 0, 0),
    ("SELECT 0x61646d FROM t", "SELECT", "SELECT", "", 22, 0, 0, 2, 0, 0, 1, 0),
    ("DROP TABLE users", "DROP", "DROP", "", 16, 0, 0, 0, 0, 0, 0, 0),
    ("DELETE FROM t WHERE(a)", "DELETE", "DELETE", "a)", 20, 0, 0, 2, 0, 0, 0, 0),
    ("CREATE TABLE x x y x x", "CREATE", "CREATE", "", 22, 0, 0, 0, 0, 0, 0, 3),
    ("ALTER TABLE éa1 ADD b", "ALTER", "ALTER", "", 21, 0, 0, 0, 0, 0, 0, 0),
    ("", "", "", "", 0, 0, 0, 0, 0, 0, 0, 0),
    # odd rows: overlapping keywords, doubled space, CJK repeats, lone prefix, comment forms
    ("FROMERGE", "FROMERGE", "FROMERG", "", 8, 0, 0, 2, 0, 0, 0, 0),
    ("GROUP  BY a", "GROUP", "GROUP", "", 11, 0, 0, 0, 0, 0, 0, 0),
    ("中文 中文 0x", "中文", "中文", "", 8, 0, 0, 0, 0, 0, 0, 2),
    ("/*!50000UNION*/ SELECT 1e5", "/*!50000UNION*/", "/*!50000UNION*/", "", 21, 0, 0, 2, 1, 0,
     1, 0),
    ("x\tWAITFOR DELAY '0:0:5'", "x\tWAITFOR", "x\tWAITFOR", "", 19, 1, 0, 0, 0, 0, 0, 2),
]


@pytest.fixture(scope="module")
def statements(spark):
    rows = [(s[0],) for s in STATEMENTS]
    q = F.col("query")
    df = spark.createDataFrame(rows, "query string")
    return {r["query"]: r for r in df.select(
        "query", sqlf.sql_command(q).alias("cmd"), sqlf.sql_command(q, True).alias("cmd_lit"),
        sqlf.where_clause(q).alias("where"), sqlf.cleaned_query_length(q).alias("len"),
        sqlf.sleep_check(q).alias("sleep"), sqlf.sleep_check(q, True).alias("sleep_lit"),
        sqlf.sql_complexity(q).alias("cx"), sqlf.comment_check(q).alias("cc"),
        sqlf.comment_check(q, True).alias("cc_lit"), sqlf.hex_check(q).alias("hex"),
        sqlf.adjacent_repeats(q).alias("rep")).collect()}


@pytest.mark.parametrize("row", STATEMENTS, ids=[s[0][:24] or "empty" for s in STATEMENTS])
def test_statement_features(statements, row):
    got = statements[row[0]]
    assert tuple(got)[1:] == row[1:]


def test_command_flags_use_substrings(spark):
    df = spark.createDataFrame([("SELECTED",), ("commit",), ("DeLeTe",), (None,)], "c string")
    flags = sqlf.command_flags(F.col("c"))
    literal = sqlf.command_flags(F.col("c"), literal=True)
    rows = df.select("c", flags["is_select"].alias("s"), flags["is_delete"].alias("d"),
                     literal["is_delete"].alias("d_lit"),
                     sum(flags.values()).alias("n")).collect()
    got = {r["c"]: (r["s"], r["d"], r["d_lit"], r["n"]) for r in rows}
    assert got["SELECTED"] == (1, 0, 0, 1)
    assert got["commit"] == (0, 0, 0, 0)
    assert got["DeLeTe"] == (0, 1, 0, 1)
    assert got[None] == (0, 0, 0, 0)


LINES = [
    ("2024-01-01T00:00:07.179575Z\t   12 Query\tCOMMIT", "2024-01-01 00:00:07.179575", "Query",
     "   12 Query", "COMMIT"),
    ("2024-01-01T00:00:08Z\t12345 Quit\t", "2024-01-01 00:00:08", "Quit", " Quit", ""),
    ("\tQuery\tCOMMIT", None, "Query", "y", "COMMIT"),
    ("FROM t\tWHERE a", None, "", "", "FROM t WHERE a"),
    ("a\tb\tc\td", None, "", "", "a b c d"),
    ("\t\t9 Quit\t", None, "", "", "  9 Quit "),
    ("240506  9:05:03\t7 Query\tSELECT 1", "2024-05-06 09:05:03", "Query", " Query", "SELECT 1"),
    ("240506 13:45:12\t7 Init DB\tshop", "2024-05-06 13:45:12", "Init DB", " Init DB", "shop"),
    ("2024-13-01T00:00:00Z\t1 Query\tx", None, "Query", " Query", "x"),
]


@pytest.mark.parametrize("line", LINES, ids=[str(i) for i in range(len(LINES))])
def test_general_log_lines(spark, line):
    df = spark.createDataFrame([(line[0],)], "message string")
    parts = sqlf.split_general_log(F.col("message"))
    row = df.select(parts.alias("p")).select(
        F.date_format(parse_log_time(F.col("p.servertime_text")),
                      "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("st"),
        sqlf.entry_type(F.col("p.entry_type_raw")).alias("et"),
        sqlf.entry_type(F.col("p.entry_type_raw"), literal=True).alias("et_lit"),
        F.col("p.query").alias("q")).first()
    st = row["st"].rstrip("0").rstrip(".") if row["st"] and "." in row["st"] else row["st"]
    want = line[1].rstrip("0").rstrip(".") if line[1] and "." in line[1] else line[1]
    assert (st, row["et"], row["et_lit"], row["q"]) == (want, *line[2:])


def test_server_time_rejects_impossible_times(spark):
    df = spark.createDataFrame([("2024-05-06", "24:00:01"), ("2024-05-06", "23:59:59"),
                                (None, "10:00:00"), ("2024-05-06", None)], "d string, t string")
    got = [r[0] for r in df.select(server_time(F.col("d"), F.col("t")).isNotNull()).collect()]
    assert got == [False, True, False, False]


def test_hex_to_decimal(spark):
    values = ["0x3e7", "1f4", "0xffffffffffffffff", "", "0xZZ", "0X1F4", "0x0", "-", "%%1833",
              "0x" + "1" * 17, "0x3e7\n", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(hex_to_decimal(F.col("v"))).collect()]
    assert got == ["999", "500", "18446744073709551615", "", None, "500", "0", None, None, None,
                   None, None]


def test_web_flags(spark):
    df = spark.createDataFrame(
        [("GET", "404", "id=1+UNION+SELECT+2", " DemoBrowser/1.0+(Linux)"),
         ("get", "403", "%3Cscript%3E", "DemoBrowser/1.0+(Linux)+"),
         ("HEAD", None, None, None)], "m string, s string, q string, ua string")
    vocab = ["id", "UNION", "SELECT", "script", "3Cscript", "GET"]
    status = webf.status_flags(F.col("s"))
    rows = df.select(webf.unusual_method(F.col("m")).alias("u"),
                     status["status_404"].alias("s404"), sum(status.values()).alias("ns"),
                     webf.vocabulary_flags(F.col("q"), vocab).alias("v"),
                     webf.vocabulary_flags(F.col("m"), vocab).alias("v_lit"),
                     webf.normalize_agent(F.col("ua")).alias("agent")).collect()
    assert [r["u"] for r in rows] == [0, 1, 1]
    assert [(r["s404"], r["ns"]) for r in rows] == [(1, 1), (0, 0), (0, 0)]
    assert rows[0]["v"] == [1, 1, 1, 0, 0, 0] and rows[0]["v_lit"] == [0, 0, 0, 0, 0, 1]
    assert rows[1]["v"] == [0, 0, 0, 0, 1, 0] and rows[2]["v"] == [0] * 6
    assert [r["agent"] for r in rows] == ["DemoBrowser/1.0 (Linux)", "DemoBrowser/1.0 (Linux) ",
                                          None]


def test_one_hot_unseen_and_null(spark):
    df = spark.createDataFrame([("80",), ("8080",), (None,)], "p string")
    got = [r[0] for r in df.select(webf.one_hot(F.col("p"), ["80", "443"])).collect()]
    assert got == [[1, 0], [0, 0], [0, 0]]


def test_extract_referer(spark):
    df = spark.createDataFrame([("X-Forwarded-For 1.2.3.4 referer  https://a/1 ",),
                                ("referer x referer y",), ("Referer https://b",), (None,)],
                               "c string")
    got = [r[0] for r in df.select(webf.extract_referer(F.col("c"))).collect()]
    assert got == ["https://a/1", "x", "", ""]


@pytest.mark.parametrize("pattern,like", [("*\\general.log", "%general.log"),
                                          ("*IIS-Logging*", "%IIS-Logging%"),
                                          ("a?b_c%", "a_b\\_c\\%"), ("x\\*y", "x*y")])
def test_wildcard_to_like(pattern, like):
    assert wildcard_to_like(pattern) == like


def test_wildcard_match(spark):
    values = ["C:\\x\\general.log", "/var/general.log.1", "general.log", "Xgeneral_log",
              "a%b", "aXb", "line\nbreak"]
    df = spark.createDataFrame([(v,) for v in values], "v string")

    def hits(pattern):
        return sorted(r[0] for r in df.filter(wildcard_match(F.col("v"), pattern)).collect())

    assert hits("*\\general.log") == ["C:\\x\\general.log", "general.log"]
    assert hits("a%b") == ["a%b"]
    assert hits("a?b") == ["a%b", "aXb"]
    assert hits("line*") == ["line\nbreak"]
