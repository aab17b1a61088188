"""Allow and block rules for URLs, matched through hashed expressions.

A URL stands for the expressions made of each suffix of its host and each
folder prefix of its path.  They meet the rules in an equi-join on the first
four bytes of their SHA-256 digests; the full digest and the rule's whole path
then confirm the match.  The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The host after the first ``://``, lower-cased; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, URL_PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def path_prefixes(path: Column, depth: int) -> Column:
    """``/a/b`` gives the empty prefix, ``/`` and ``/a/``, with at most ``depth`` slashes."""
    parts = F.split(path, "/", depth + 1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.when(
        k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))))


def _keyed(rows: DataFrame) -> DataFrame:
    digest = F.sha2(F.concat_ws("\n", "_host", "_folder"), 256)
    return rows.withColumn("_digest", digest).withColumn("_key", F.substring("_digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's.  The longest rule wins, then the one with the longer host, then
    ``block``.  A URL that no rule fits has a null ``rule`` and the verdict
    ``default``; a null URL, or one without ``://``, has an empty host and path.
    Rules with a null are ignored.  Repeated rows are all kept, a table without rows
    gives none, and columns of ``pages`` that have one of the four names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict") \
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    # A verdict depends on host and path alone, so each pair is judged once.
    urls = pages.select("host", "path").distinct()
    hashed = _keyed(rules.dropna(subset=["host", "path", "action"]).select(
        ascii_lower(F.col("host")).alias("_host"), F.regexp_extract("path", "(?s)^(.*/)?", 0).alias("_folder"),
        F.col("path").alias("_path"), F.col("action").alias("_action")))
    # Expressions deeper than the deepest rule could not meet any.
    depth = hashed.agg(F.max(F.size(F.split("_folder", "/")) - 1)).first()[0] or 0
    expressions = _keyed(
        urls.withColumn("_host", F.explode(host_suffixes(F.col("host"))))
            .withColumn("_folder", F.explode(path_prefixes(F.col("path"), depth))))
    rule = F.concat("_host", "_path")
    found = expressions.drop("_host", "_folder").join(hashed.withColumnRenamed("_digest", "_full"), "_key") \
        .where((F.col("_digest") == F.col("_full")) & F.col("path").startswith(F.col("_path")))
    best = found.groupBy("host", "path").agg(F.max(F.struct(
        F.length(rule), F.length("_host"), F.col("_action") == "block", rule.alias("rule"),
        F.col("_action").alias("verdict"))).alias("_best"))
    return pages.join(best, ["host", "path"], "left") \
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}) \
        .drop("_best")
