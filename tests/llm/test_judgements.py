"""URL verdicts, language, toxicity and search against plain rules, held-out rows and brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from logward.llm.language_mixture import identify_languages, train_languages
from logward.llm.search import search
from logward.llm import toxicity
from logward.llm.text import END
from logward.llm.toxicity import sample_labels, score_toxicity, train_toxicity
from logward.llm.url_rules import judge_urls
from tests.llm.texts import ODD, documents, sentence, split

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/x", "block"), ("org", None, "block")]


def test_longest_fitting_url_rule_wins(spark):
    cases = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://notexample.com/de/a": ("notexample.com", "/de/a", None, "allow"),
        "ftp://b.org/fr/xyz#f": ("b.org", "/fr/xyz", "org/fr/x", "block"),
        "x://net?a=://b/": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://net/" + "a/" * 500: ("net", "/" + "a/" * 500, "net/", "block"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in [*cases, None]], "url string, rule string")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, action string"))
    got = judged.select("url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(cases) + 1
    assert all(tuple(r)[1:] == cases[r.url] for r in got)


def test_deep_paths_and_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    deep = [("http://example.net/en/" + "a/" * 20000,), ("http://org" + "/fr/x" * 20000,), ("http://a.b/" + "/" * 20000,)]
    pages = spark.createDataFrame(deep * 2, "url string")
    assert sorted(r.rule or "" for r in judge_urls(pages, rules).collect()) == ["", ""] + ["example.net/en/"] * 2 + ["org/fr/x"] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_languages_without_labels_are_unknown(spark):
    model = train_languages(spark.createDataFrame([(None, "aa"), ("x", None)], "text string, lang string"))
    rows = identify_languages(documents(spark, ODD), model).collect()
    assert len(rows) == len(ODD) and {r.lang_pred for r in rows} == {"und"}


def invented(rng: random.Random, letters: str, words: int) -> str:
    """Text of a made-up language: words of a few letters."""
    return " ".join("".join(rng.choices(letters, k=rng.randrange(3, 8))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng, letters = random.Random(4), {"aa": "abcdeio", "bb": "uvwxyzo", "cc": "klmnoprs"}
    labelled = spark.createDataFrame(
        [(invented(rng, letters[k], 30), k) for k in letters for _ in range(80)] + [(None, "aa"), ("x", None)],
        "text string, lang string")
    model = train_languages(labelled)
    rows = [(k, invented(rng, letters[["aa", "bb", "cc"][k % 3]], 20)) for k in range(60)]
    rows += [(100, f"{invented(rng, letters['aa'], 60)} {invented(rng, letters['bb'], 30)}"),
             (101, None), (102, ""), (103, "12 34 !")]
    got = {r.doc_id: r for r in identify_languages(documents(spark, rows), model).collect()}
    assert sum(got[k].lang_pred == ["aa", "bb", "cc"][k % 3] for k in range(60)) >= 58
    assert got[100].lang_pred == "aa" and set(got[100].languages) == {"aa", "bb"}
    assert got[100].languages["bb"] == pytest.approx(1 / 3, abs=0.1)
    assert [(got[k].lang_pred, got[k].score) for k in (101, 102, 103)] == [("und", 0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(documents(spark, ODD), model).count() == len(ODD)


def test_nearest_examples_equal_a_brute_force_search(spark):
    rng = random.Random(9)

    def text(toxic: bool) -> str:
        return f"{sentence(rng, 12, 80)} {'vile' + str(rng.randrange(5)) if toxic else ''} {sentence(rng, rng.randrange(9), 900)}"

    labelled = [(text(k % 5 == 0), int(k % 5 == 0)) for k in range(900)]
    model = train_toxicity(spark.createDataFrame([*labelled, *labelled[:50], (None, 1), ("x", None)], "text string, toxic int"))
    weights = dict(zip(model.known.tolist(), model.idf.tolist()))
    assert len({round(w, 6) for w in weights.values()}) > 10 and len(model.toxic) > 2 * toxicity.BLOCK

    def vector(text: str) -> dict[int, float]:
        data = np.frombuffer(text.encode() + bytes([END]), np.uint8)
        counts = Counter(h for _, hashes in toxicity.features(data) for h in hashes.tolist() if h in weights)
        raw = {h: (1 + math.log(n)) * weights[h] for h, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in raw.values())) or 1
        return {h: w / norm for h, w in raw.items()}

    known = {row: vector(row[0]) for row in set(labelled)}
    # Every word of the examples counts, not only the telling ones.
    assert all({w for w in vector(t)} for t, _ in known)
    queries = [(k, text(k % 2 == 0)) for k in range(40)] + [(40, labelled[0][0]), (41, "unheard of")]
    got = {r.doc_id: r.neighbours for r in score_toxicity(documents(spark, queries), model).collect()}
    for k, query in queries:
        own = vector(query)
        cosines = sorted((sum(w * other.get(h, 0) for h, w in own.items()) for other in known.values()), reverse=True)
        want = [c for c in cosines[:toxicity.NEIGHBOURS] if c > 0]
        assert [n.cosine for n in got[k]] == pytest.approx(want, abs=1e-9)
    assert got[40][0].cosine == pytest.approx(1) and got[40][0].toxic and got[41] == []


def test_label_samples_are_bounded(spark):
    labels = spark.range(60_000).selectExpr("id AS doc_id", "id % 2 AS toxic", "1 AS text").unionByName(
        spark.createDataFrame([(None, 1, 1), (1, None, 1)], "doc_id long, toxic long, text int"))
    assert sample_labels(labels, 100_000).count() == 60_000
    assert 4_500 < sample_labels(labels, 5_000).count() < 5_500
    empty = train_toxicity(labels.limit(0).selectExpr("CAST(text AS string) AS text", "toxic"))
    scored = score_toxicity(documents(spark, ODD), empty).collect()
    assert len(scored) == len(ODD) and {r.score for r in scored} == {0.0}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)

    def text(toxic: bool) -> str:
        return f"{sentence(rng, 20, 300)} {'vile' + str(rng.randrange(5)) + ' ' if toxic else ''}{sentence(rng, 10, 300)}"

    labelled = spark.createDataFrame([(text(k % 5 == 0), int(k % 5 == 0)) for k in range(600)] + [(None, 1), ("a", None)],
                                     "text string, toxic int")
    model = train_toxicity(labelled)
    rows = [(k, text(k % 5 == 0)) for k in range(200)]
    got = {r.doc_id: r.score for r in score_toxicity(documents(spark, rows), model).collect()}
    assert sum((got[k] >= 0.3) == (k % 5 == 0) for k in range(200)) >= 180
    odd = score_toxicity(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_search_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(k, sentence(rng, rng.randrange(1, 80), 60)) for k in range(150)] + [r for r in ODD if r[0] != 903]
    terms = [(i, Counter(split(text))) for i, text in rows]
    held = Counter(word for _, counts in terms for word in counts)
    mean = sum(sum(counts.values()) for _, counts in terms) / len(terms)
    queries = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    got = defaultdict(list)
    docs = documents(spark, rows)
    for row in sorted(search(docs.where("doc_id % 10 = 0"), docs, k=5).collect(), key=lambda r: (r.query_id, r["rank"])):
        got[row.query_id].append(row)
    for query, text in queries:
        scores = []
        for doc_id, counts in terms:
            norm = 1.2 * (0.25 + 0.75 * sum(counts.values()) / mean)
            score = sum(n * math.log(1 + (len(terms) - held[w] + 0.5) / (held[w] + 0.5)) * counts[w] * 2.2 / (counts[w] + norm)
                        for w, n in Counter(split(text)).items() if w in counts)
            if score:
                scores.append((-round(score, 8), doc_id))
        best = sorted(scores, key=lambda s: (s[0], s[1] is None, s[1] or 0))[:5]
        assert [r.doc_id for r in got[query]] == [doc_id for _, doc_id in best]
        assert [r.score for r in got[query]] == pytest.approx([-score for score, _ in best])
    assert search(docs.limit(0), docs).count() == search(docs.where("doc_id = 0"), docs.limit(0)).count() == 0
