"""Resampling, URL filter and vector codes against brute force on small rows built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest

from contrail.llm import resampling, url_filter, vector_codes

DOCS = "doc_id long, text string, score long, words string"


def features(text: str | None, longest: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_brute_force(spark, monkeypatch, longest):
    rng = random.Random(7)
    words = ["alpha", "Beta", "GAMMA", "déjà", "Ünder", "x2", "42", "日本", "it's", "a_b"]
    texts = [" ".join(rng.choice(words[k % 4 :]) for _ in range(rng.randrange(60))) for k in range(200)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "... !"), (None, texts[0]), (None, texts[0]), (3, texts[3]), (503, "long " * 3000)]
    target = ["alpha alpha beta", None, "gamma déjà alpha"]

    def total(all_texts):
        return Counter(crc32(f.encode()) % 100 for t in all_texts for f in features(t, longest))

    s, t = total(r[1] for r in rows), total(target)
    s_all, t_all = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 100) / ((s[b] + 1) * (t_all + 100)))) for b in range(100)]
    expected = []
    for doc_id, text in rows:
        own = features(text, longest)
        weight = sum(gain[crc32(f.encode()) % 100] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([doc_id, len(own), weight, score, len(features(text, 1)) >= 20])
    expected.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    able = [r for r in expected if r[4]]
    rank = {id(r): k + 1 for k, r in enumerate(able[: 30 * len(able) // 100])}

    monkeypatch.setattr(resampling, "PIECE", 50)
    docs = spark.createDataFrame([(*r, None, "mine") for r in rows], DOCS).repartition(4)
    found = resampling.resampling_scores(
        docs, spark.createDataFrame([(x,) for x in target], "text string"), run_words=longest, buckets=100, percent=30
    )
    assert Counter(map(tuple, found.collect())) == Counter((*r[:4], rank.get(id(r))) for r in expected)
    drawn = resampling.draw_documents(docs, found)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {r[0] for r in able if id(r) in rank}


def test_resampling_of_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "one two " * 20, None, None)], DOCS)
    assert resampling.resampling_scores(empty, some).count() == 0
    assert [r["rank"] for r in resampling.resampling_scores(some, empty, percent=100).collect()] == [1]


RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/es/": "block"}


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("https://A.Shop.com/en/1?x=/es/", "a.shop.com", "/en/1", "shop.com/en/"),
    ("http://www.shop.com/en/", "www.shop.com", "/en/", "www.shop.com/en/"),
    ("http://notshop.com/en/", "notshop.com", "/en/", "com/"),
    ("http://shop.com", "shop.com", "", None),
    ("http://shop.net/es/?q", "shop.net", "/es/", "net/es/"),
    ("http://shop.net#/es/", "shop.net", "", None),
    ("http://É.com/É://x", "É.com", "/É://x", "com/"),
    ("shop.com/en/", "", "", None), ("", "", "", None), (None, "", "", None),
])
def test_url_parts_and_rules(spark, url, host, path, rule):
    frame = spark.createDataFrame([(1, url)], "page_id long, url string")
    parts = frame.select(url_filter.url_host(frame.url).alias("h"), url_filter.url_path(frame.url).alias("p"))
    found = parts.select("h", "p", url_filter.fitting_rule(parts.h, parts.p, RULES)).first()
    assert tuple(found) == (host, path, rule)


def test_character_weights_match_brute_force(spark):
    """Likelihoods by the recursive formula, in exact fractions."""
    urls = [("x://ab/a", True), ("ab", False), ("x://abba", True), ("caé", False), ("ca", False)]
    kinds = url_filter.KINDS
    counts = {True: Counter(), False: Counter()}
    for url, blocked in urls:
        codes = [0, 0] + [url_filter.SYMBOLS.find(c) + 1 for c in url.split("://")[-1]]
        counts[blocked].update(tuple(codes[k - 2 : k + 1]) for k in range(2, len(codes)))

    def likelihood(side, run):
        if not run:
            return Fraction(1, kinds)
        own = Counter()
        for r, n in counts[side].items():
            own[r[3 - len(run) :]] += n
        after = [n for r, n in own.items() if r[:-1] == run[:-1]]
        shorter = likelihood(side, run[1:])
        return (own[run] + len(after) * shorter) / (sum(after) + len(after)) if after else shorter

    weights = url_filter.markov_weights(spark.createDataFrame(urls, "url string, blocked boolean"), 3).first().weights
    assert len(weights) == kinds**3
    for run in [(0, 0, 1), (0, 1, 2), (1, 2, 2), (2, 2, 2), (3, 1, 0), (9, 9, 9), (0, 0, 0), (9, 1, 2)]:
        expected = math.log(likelihood(False, run) / likelihood(True, run))
        assert weights[(run[0] * kinds + run[1]) * kinds + run[2]] == pytest.approx(expected, abs=1e-5)


def test_url_models_separate_unseen_addresses(spark):
    rng = random.Random(2)
    good, bad = ["garden", "history", "science", "museum"], ["casino", "jackpot", "betting", "poker"]
    rows = []
    for k in range(600):
        words, end = (good, "org") if k % 2 else (bad, "biz")
        end = "info" if k % 3 == 0 else end
        rows.append((k, f"http://{rng.choice(words)}-{rng.choice(words)}{rng.randrange(99)}.{end}/p/{rng.randrange(999)}", None))
    pages = spark.createDataFrame([*rows, (600, None, None), (601, "", None), (None, rows[0][1], None)], "page_id long, url string, host string")
    judged = url_filter.judge_urls(pages, {"org/": "allow", "biz/": "block"}).collect()
    assert len(judged) == 603 and {r.verdict for r in judged if r.page_id in (600, 601)} == {"allow"}
    unruled = [r for r in judged if r.rule is None and r.score is not None]
    assert len(unruled) == 201
    assert np.mean([(r.verdict == "allow") == ("-" in r.host and r.host.split("-")[0] in good) for r in unruled]) > 0.95
    assert {r.verdict for r in url_filter.judge_urls(pages, {"nowhere/": "block"}).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def plain_codes(vectors: dict, parts: int, entries: int, rounds: int):
    """Lloyd's rounds that compare every part with every entry, on Python integers."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = {i: best(p, c[p])[1] for i, c in cut.items()}
            for k in range(len(books[p])):
                if members := [cut[i][p] for i, e in own.items() if e == k]:
                    books[p][k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = {i: [best(p, c[p]) for p in range(parts)] for i, c in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, b in found.items()}, books


@pytest.mark.parametrize("rounds", [1, 6, 40])
def test_vector_codes_match_plain_rounds(spark, rounds):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(150, 8)) * 2) / 4  # coarse steps give ties
    rows = [(k, v.astype(np.float32).tolist(), k % 3 or None) for k, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    frame = spark.createDataFrame(rows + [(k + 900, v, 1) for k, v in enumerate(odd)], "vec_id long, embedding array<float>, label int")
    expected, books = plain_codes({k: v for k, v, _ in rows}, 4, 5, rounds)
    codes, found = vector_codes.compress_vectors(frame.repartition(3), parts=4, entries=5, rounds=rounds)
    assert found.tolist() == books
    by_label = Counter()
    for k, _, label in rows:
        by_label[label] += expected[k][1]
    result = vector_codes.with_label_errors(codes).collect()
    assert {r.vec_id: (r.code, r.error) for r in result} == expected and len(result) == len(rows)
    assert all(r.label_error == by_label[int(r.label) if r.label else None] for r in result)
    decoded = vector_codes.decode(result[0].code, found)
    assert ((np.floor(vectors[result[0].vec_id] * 4096) - decoded * 4096) ** 2).sum() == result[0].error


def test_vector_codes_of_few_and_odd_vectors(spark):
    kind = "vec_id long, embedding array<double>, label string"
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0], None), (2, [1.0, 2.0, 3.0], None), (5, [1e30, 0.0, -1e30], "a"), (6, [1.0], "a")], kind)
    codes, books = vector_codes.compress_vectors(few, parts=2)
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == {(2, "0000", 0), (5, "0202", 0)} and codes.count() == 3
    codes, books = vector_codes.compress_vectors(few.limit(0))
    assert codes.count() == 0 and books.size == 0


def test_reassigning_equals_comparing_with_all_entries():
    rng = np.random.default_rng(1)
    for _ in range(200):
        points, old = rng.integers(-3, 4, size=(40, 2)), rng.integers(-3, 4, size=(6, 2))
        moved = rng.random(6) < 0.4
        new = np.where(moved[:, None], rng.integers(-3, 4, size=(6, 2)), old)
        index, distance = vector_codes.reassign(points, new, moved, *vector_codes.nearest(points, old))
        assert (index == vector_codes.nearest(points, new)[0]).all() and (distance == vector_codes.nearest(points, new)[1]).all()
