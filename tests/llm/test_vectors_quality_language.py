"""Vector search, quality rules and language identification on small built inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from driftwood.llm import language_id, quality_rules, top_k_search


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=12) * 2.0 ** draw.integers(-3, 6)).tolist()) for i in range(400)]
    rows += [(i, rows[i - 400][1]) for i in range(400, 440)] + [(500, [0.0] * 12), (501, [1.0, 2.0])]
    odd = [(600, None), (601, [None] * 12), (602, [float("nan")] * 12), (603, [float("inf")] * 12), (None, [1.0] * 12),
           (604, [1e30] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    vectors = top_k_search.whole_vectors(table, scale=64)
    found = top_k_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    twice = top_k_search.top_k(vectors, vectors.where("vec_id % 20 = 0").union(vectors.where("vec_id = 40")), k=7)
    assert sorted(map(tuple, twice.collect())) == sorted(expected)
    nothing = vectors.where("vec_id < 0")
    assert top_k_search.top_k(nothing, nothing, k=3).count() == 0


def test_top_k_over_several_waves(spark, monkeypatch):
    """Small blocks of vectors of very different lengths, many of them equal."""
    monkeypatch.setattr(top_k_search, "BLOCK", 50)
    draw = np.random.default_rng(8)
    rows = [(i, (draw.integers(-3, 4, size=6) * 2.0 ** int(draw.integers(-4, 3))).tolist()) for i in range(900)]
    vectors = top_k_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=64)
    found = top_k_search.top_k(vectors, vectors.where("vec_id % 9 = 0"), k=5)
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    expected = set()
    for q in range(0, 900, 9):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def slow_repeats(words: list[str]) -> int:
    spans = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, s in enumerate(spans) if spans.count(s) > 1 for j in range(8)}
    return len(inside)


def test_text_counts():
    pick = random.Random(2)
    for _ in range(300):
        words = pick.choices(["a", "b", "éé"], k=pick.randint(0, 40))
        assert quality_rules.repeat_words([w.encode() for w in words]) == slow_repeats(words)
    assert quality_rules.text_counts(None) == quality_rules.text_counts("") == (0, 0, 0, 0, 0)
    assert quality_rules.text_counts("é# b\n \n \nx|\té\nx|\té\nx|") == (7, 11, 4, 1, 0)


def test_binomial_tail_is_exact():
    for n, k, p in ((10, 0, 0.1), (50, 3, 0.05), (7, 7, 0.3)):
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(exact)


def test_quality_rules_reject_bad_and_keep_good(spark):
    pick = random.Random(1)
    words = [f"w{i}" for i in range(2000)]
    text = lambda bad: " ".join(w + "#$" * bad for w in pick.choices(words, k=40))
    rows = [(i, text(i % 10 == 0), None if i % 2 else "en") for i in range(8000)] + [(9000, None, "en"), (None, "", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(8000)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_rules.judge(docs, labels).collect()}
    assert len(found) == len(rows) and found[9000]["base_failed"] and not found[9000]["kept"]
    good = [found[i]["kept"] for i in range(8000) if i % 10]
    assert good.count(False) <= 0.02 * len(good)
    assert not any(found[i]["kept"] for i in range(0, 8000, 10))
    unlabelled = quality_rules.judge(docs, labels.where("doc_id < 0"))
    assert unlabelled.where("kept").count() == 8000
    assert quality_rules.judge(docs.where("false"), labels).count() == 0


def test_a_few_hundred_labels_are_enough_for_a_cutoff(spark):
    """400 good documents in a small language; the rules that reject nobody's junk don't use up its error level."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    rows = [(i, " ".join(w + "#$" * (i % 9 == 0) for w in pick.choices(words, k=40)), "de") for i in range(450)]
    rows += [(i, " ".join(pick.choices(words, k=40)), "en") for i in range(1000, 1040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 9 != 0)) for i in range(450)], "doc_id long, quality int")
    found = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, labels).collect()}
    assert {i for i, kept in found.items() if not kept} == set(range(0, 450, 9))


def test_languages(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    judged = found.where("held_out").join(docs, "doc_id").select((docs.lang == found.lang_pred).cast("int").alias("ok"))
    assert judged.agg({"ok": "avg"}).first()[0] > 0.95
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 ½ !?", None), (4, "the cat and the hat " * 9, "en"),
            (4, "the cat and the hat " * 9, "en"), (5, "le chat et la souris " * 90000, "fr"), (None, "x", "fr")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = [(r["doc_id"], r["lang_pred"]) for r in language_id.identify_languages(odd, odd).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "fr"), got[-1]]
    assert language_id.identify_languages(odd.where("false"), odd.where("false")).count() == 0
