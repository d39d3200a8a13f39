"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from driftwood.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(UPPER)))


def slow_ranking(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counted = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in counted), sum(t.total() for _, t in counted)
    held = Counter(term for _, t in counted for term in t)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, have in counted:
            m = 100 - 25 + (25 * have.total() * n_docs) // n_terms if n_terms else 0
            score = sum(often * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                        * (1_000_000_000 * have[term] // (1000 * have[term] + 12 * m))
                        for term, often in terms(text).items() if term in have)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture()
def corpus():
    pick = random.Random(3)
    words = ["the", "The", "of", *(f"w{i}" for i in range(300)), "é", "É", "x1", "日本"]
    weights = [400, 50, 300, *(300 / (i + 1) for i in range(300)), 5, 5, 5, 5]
    docs = [(i, pick.choice([" ", ", ", "\n"]).join(pick.choices(words, weights, k=pick.choice([3, 20, 200]))))
            for i in range(3000)]
    docs += [(i, docs[7][1]) for i in range(5000, 5200)] + [(6000, "w5 " * 300_000), (6001, None), (6002, " ,"), (6003, "the")]
    items = {i: " ".join(pick.choices(words, weights, k=30)) for i in range(40)}
    items |= {100: docs[7][1], 101: "unheard", 102: "", 103: "w5 W5 w5"}
    return docs, items


def test_ranking_equals_brute_force(spark, corpus, monkeypatch):
    docs, items = corpus
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(6)
    asked = spark.createDataFrame([*items.items(), (103, items[103]), (104, None)], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "TEXTS_AT_ONCE", 25)
    found = lexical_search.rank_documents(table, asked, k=7).collect()
    assert {tuple(r) for r in found} == slow_ranking(docs, items, 7) and len(found) == len({tuple(r) for r in found})


def test_blocks_are_skipped(corpus):
    """A block of unlike documents isn't scored once enough better ones are known."""
    import numpy as np

    ids = np.arange(256)
    offsets = np.arange(0, 2 * 256 + 1, 2)
    pair = np.where(ids[:, None] < 64, [[0, 1]], [[0, 2]]).ravel()
    part = lexical_search.Part(ids, offsets, pair, np.tile([1, 50], 256), 3)
    scored = []
    part.scores = lambda rows, wanted: scored.append(len(rows)) or lexical_search.Part.scores(part, rows, wanted)
    found, scores = part.search(np.array([0, 1]), np.array([1, 1]), 51, 5, opening=False)
    assert found.tolist() == [0, 1, 2, 3, 4] and set(scores) == {51} and sum(scored) == 64


def test_odd_rows(spark):
    docs = [(None, "a b"), (1, "a b"), (1, "a b c"), (2, "zz")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a"), ("q", "b"), (None, "c")], "item_id string, text string")
    found = {tuple(r) for r in lexical_search.rank_documents(table, asked, k=3).collect()}
    assert found == slow_ranking(docs, {"q": "a b", None: "c"}, 3)
    nothing = table.where("false")
    assert lexical_search.rank_documents(nothing, asked, k=3).count() == 0
    assert lexical_search.rank_documents(table, asked.where("false"), k=3).count() == 0
