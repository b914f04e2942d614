"""Phrases, address rules and hard negatives against brute-force versions, on small rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import hard_negatives, phrases, url_filter


def firm_phrases(rows, longest, least, top, covered):
    f, n, out = Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i:i + size])] += 1
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, p[i:j]) for (lang, p), b in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and 100 * b >= covered * f[lang, p[i:j]]}
    for lang, p in candidates.keys() - inside:
        a = f[lang, p]
        score, k = min((10 ** 6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
        out[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, n[lang], -score) for lang, found in out.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("longest, top, bits", [(3, 2000, 27), (4, 7, 27), (3, 2000, 15)])
def test_phrases_are_those_of_a_plain_count(spark, monkeypatch, longest, top, bits):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    rng = np.random.default_rng(1)
    words = ["New", "york", "the", "of", "\u00c9lan", "a", "b-c", "x,", "y.", "end\nof", "tab\tbed", "\r", "  "]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 60), p=[.2, .2] + [.6 / 11] * 11)), lang) for lang in ("en", "de", None, "und", "") for _ in range(30)]
    rows += [(None, "en"), ("", None), ("one", "xx"), ("red green blue " * 20, "en"), ("same words here\n" * 30, "fr")] + [rows[0]] * 3
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit(1)).repartition(4)
    found = phrases.find_phrases(docs, longest=longest, top=top, bits=bits).collect()
    assert found and {tuple(r) for r in found} == firm_phrases(rows, longest, 10, top, 50)


def test_phrases_do_not_depend_on_how_documents_are_dealt(spark):
    rng = np.random.default_rng(3)
    words = ["new", "york"] + [f"w{i}" for i in range(40)]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 40), p=[.2, .2] + [.6 / 40] * 40)), "en") for _ in range(150)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for parts in (1, 15):
        assert {tuple(r) for r in phrases.find_phrases(docs.repartition(parts)).collect()} == firm_phrases(rows, 3, 10, 2000, 50)


def test_words_count_where_they_form_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    rows = [("red apple", "en")] * 12 + [(f"red\napple\nx{i} red", "en") for i in range(200)]
    counts = spark.createDataFrame(rows, "text string, lang string").coalesce(1).mapInArrow(
        phrases._count_phrases(2, 15, [spark.sparkContext.broadcast(np.zeros(2 ** 12, np.uint8))]), "lang string, phrase string, f long")
    found = {r["phrase"]: r["f"] for r in counts.groupBy("phrase").agg(F.sum("f").alias("f")).collect()}
    assert found == {None: 824, "red": 412, "apple": 212} | {f"x{i}": 1 for i in range(200)}


def test_no_text_has_no_phrases(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert phrases.find_phrases(spark.createDataFrame([(None, None), (" ", "en")], "text string, lang string")).collect() == []


URLS = [None, "", "no address", "://", "http://org", "http://org/", "https://A.example.ORG/es/x?y#z", "http://example.org/en/1234", "http://notexample.org/en/1",
        "http://example.org/en/2", "ftp://x.com/fr/", "ftp://x.com/fr", "http://x.com/de/1", "http://free-bets.example.com/en/1", "http://ads-track.example.net/en/",
        "http://example.net/cgi-bin/x", "http://example.net/my/login", "http://example.net/a?u=http://example.org/es/", "http://x.org?/", "http://x.org#/es/",
        "http://\u00c9t\u00c9.org/\u00e9", "http://a.net/" + "x/" * 5000 + "cart/1", "a://b://c.org/", "http://x.org:80/"]


def verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fit = []
    for rules in (url_filter.SITES, url_filter.COMMON):
        fits = []
        for glob, says in rules:
            own, _, start = glob.partition("/")
            form = lambda x, star: star.join(map(re.escape, x.split("*")))
            if re.fullmatch(r"(.*\.)?" + form(own, ".*"), host, re.S) and re.match("/" + form(start, ".*"), path, re.S):
                fits.append((len(glob), glob, says))
        fit.append(max(fits, default=(0, None, None)))
    return host, path, fit[0][1], fit[0][2] or fit[1][2] or "allow"


def test_rules_judge_addresses_as_regular_expressions_do(spark):
    rows = [(i, url, "z") for i, url in enumerate(URLS + URLS[5:8])] + [(None, URLS[5], None)]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(((i, *verdict(url)) for i, url, _ in rows), key=str)
    assert {r["verdict"] for r in found} == {"allow", "block"}


def test_many_rules_need_several_words(spark):
    hosts = [f"site{i}.example" for i in range(100)]
    rules = [url_filter.Rule(f"{host}/a*c/", "block") for host in hosts]
    pages = spark.createDataFrame([(i, f"http://{host}/{path}/") for i, host in enumerate(hosts) for path in ("abbc", "abb")], "page_id long, url string")
    found = url_filter.judge_pages(pages, rules, ())
    assert {(r["page_id"], r["rule"]) for r in found.where("verdict = 'block'").collect()} == {(i, r.glob) for i, r in enumerate(rules)}
    assert found.where("verdict = 'allow'").count() == 100
    assert url_filter.judge_pages(pages.limit(0)).collect() == []


def test_residues_give_exact_products():
    rng = np.random.default_rng(2)
    for width, size in ((1, 2 ** 31), (64, 300), (64, 2 ** 27), (3000, 1000)):
        a, b = (rng.integers(-size, size, (n, width)) for n in (7, 5))
        a[0] = b[0] = -size
        primes = hard_negatives.small_primes(width, width * size ** 2)
        found = hard_negatives.Residues(a, primes).products(hard_negatives.Residues(b, primes), slice(0, 5))
        assert (found.astype(object) == a.astype(object) @ b.astype(object).T).all()


def hardest(rows):
    usable = {i: (np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
              if i is not None and label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    found = set()
    for q, (v, label) in usable.items():
        if q % 5 == 0:
            order = sorted((-int(v @ w), i, other) for i, (w, other) in usable.items() if i != q)
            for p, positive, _ in [x for x in order if x[2] == label][:5]:
                inside = [x for x in order if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
                found |= {(q, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("block", [16_384, 40])
def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 4)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(1)], int(rng.integers(0, 4))) for i in range(300)]
    rows += [(300, None, 1), (305, [1.0, None] + [0.0] * 6, 1), (310, [float("nan")] * 8, 1), (315, [float("-inf")] * 8, 1), (320, rows[0][1], None),
             (325, rows[0][1], rows[0][2]), (326, rows[0][1], rows[0][2]), (330, [0.0] * 8, 2), (335, rows[1][1], 9), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, block int")
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert found and {tuple(r) for r in found} == hardest(rows) and len(found) == len(set(found))
    assert hard_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
