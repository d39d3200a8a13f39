"""Operators on documents against plain-Python versions, on small rows built here.

The texts are made up for the tests, deliberately odd ones included: null and
empty texts, repeated rows, rows without an id, and extra columns.
"""

from __future__ import annotations

import random
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from driftwood.llm import license_scan, line_dedup, packing, passage_dedup, simhash_dedup, token_files
from driftwood.llm.encoding import default_tokenizer
from driftwood.session import work_dir

SCHEMA = "doc_id long, text string, source string, lang string, score string, line string"
BLANKS = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["Émile", "ÜBER", "x\ty", "a  b"]
    lines = [" ".join(pick.choices(words, k=12)) for _ in range(12)]
    out = []
    for i in range(60):
        parts = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(pick.randint(1, 6))]
        parts.insert(pick.randint(0, len(parts)), pick.choice(lines))
        out.append((i, "\n".join(parts)))
    out += [(70, None), (71, ""), (72, " \n\t"), (73, out[5][1]), (74, out[5][1].upper()), (75, "w " * 3000),
            (76, out[9][1] + " tail"), (None, out[9][1])]
    out += [out[3], out[3]]
    return [(i, t, None if n % 7 == 0 else f"s{n % 3}", "en", "own", "extra") for n, (i, t) in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def lower(text: str) -> str:
    return text.encode().lower().decode()


def test_line_dedup(docs, empty, rows):
    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            key = lower(line.strip(BLANKS))
            if len(key) >= 10:
                first[key] = min(first.get(key, order(doc_id)), order(doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if first.get(lower(x.strip(BLANKS)), order(doc_id)) == order(doc_id)]
        expected.append((order(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(docs)
    assert set(docs.columns) < set(found.columns)
    got = [(order(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()]
    assert sorted(got) == sorted(expected)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def simhash(text: str | None) -> int:
    words = lower(text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, empty, rows):
    prints = [(order(r[0]), simhash(r[1])) for r in rows]
    group = {d: d for d, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a, x in prints for b, y in prints if (x ^ y).bit_count() <= 2):
            break
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    got = sorted((order(r["doc_id"]), r["print"] % 2**64, r["component_id"]) for r in found)
    assert got == sorted((d, p, group[d]) for d, p in prints)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(order(r["doc_id"]) for r in kept.collect()) == sorted(set(group.values()))
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def test_rows_without_an_own_id_are_told_apart(spark):
    """Rows without an id, or with one id, are documents of their own."""
    pick = random.Random(17)
    texts = [" ".join(f"u{pick.randrange(10**6)}" for _ in range(40)) for _ in range(6)]
    ids = [None, None, None, 4, 4, 5]
    docs = spark.createDataFrame(list(zip(ids, texts)) + [(None, texts[0]), (None, texts[5])], "doc_id long, text string")
    kept = [tuple(r) for r in simhash_dedup.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted(zip(ids, texts), key=str)
    common = "a line that all of them have"
    docs = spark.createDataFrame([(i, f"{common}\n{t}") for i, t in zip(ids[:3], texts)], "doc_id long, text string")
    left = [r["text"].split("\n") for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(x[-1] for x in left) == sorted(texts[:3]) and sum(common in x for x in left) == 1


def ids_of(rows, end: int) -> list[tuple]:
    whole = Tokenizer.from_file(default_tokenizer())
    return [(order(r[0]), whole.encode(r[1] or "", add_special_tokens=False).ids + [end]) for r in rows]


def as_ids(data: bytes) -> list[int]:
    return [int.from_bytes(data[i:i + 4], "little") for i in range(0, len(data), 4)]


def test_packing(docs, empty, rows):
    pieces = packing.pack_documents(docs, capacity=256).collect()
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 256
    parts = sorted((order(p["doc_id"]), p["start"], as_ids(p["ids"])) for p in pieces)
    expected = {}
    for doc_id, ids in ids_of(rows, 1):
        expected[doc_id] = expected.get(doc_id, 0) + len(ids)
    for doc_id, n in expected.items():
        assert sum(len(ids) for d, _, ids in parts if d == doc_id) == n
    single = [d for d, _ in ids_of(rows, 1) if [order(r[0]) for r in rows].count(d) == 1]
    whole = dict(ids_of(rows, 1))
    for doc_id in single:
        assert sum((ids for d, _, ids in parts if d == doc_id), []) == whole[doc_id]
    assert packing.pack_documents(empty).count() == 0


def test_token_files(spark, docs, empty, rows):
    files = token_files.write_token_files(docs, work_dir(spark, "tokens"))
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    expected = sorted(ids_of(rows, 2))
    assert [(order(r["doc_id"]), as_ids(r["ids"])) for r in found] == expected
    starts = [sum(len(ids) for _, ids in expected[:i]) for i in range(len(expected))]
    assert [r["start"] for r in found] == starts
    assert zlib.crc32(found[0]["ids"]) and found[0]["n_tokens"] == len(expected[0][1])
    assert token_files.read_token_files(token_files.write_token_files(empty, work_dir(spark, "tokens"))).count() == 0


def test_repeated_passages(spark, empty):
    pick = random.Random(3)
    words = [f"v{i}" for i in range(5000)]
    make = lambda n: pick.choices(words, k=n)
    shared, brief, looped = make(80), make(50), ["la", "li"] * 60
    texts = {1: make(90) + shared + make(70), 2: make(10) + shared + make(200), 3: make(300), 4: make(60) + brief + make(60),
             5: make(20) + brief + make(60), 6: make(40) + looped + make(9), 7: make(80) + looped, 8: shared + shared,
             9: make(30)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(10, None), (11, "")], "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 6, 7, 8}
    spans = {r["doc_id"]: (r["first_word"], r["n_words"]) for r in found}
    assert spans[1] == (90, 80) and spans[2] == (10, 80) and spans[8][0] == 0
    left = {r["doc_id"]: r["text"] for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert left[1] == " ".join(texts[1]) and left[2].split() == texts[2][:10] + texts[2][90:]
    assert left[10] is None and passage_dedup.repeated_passages(empty).count() == 0


def test_passages_around_a_common_phrase_are_found(spark):
    """Many documents have the phrase, and only two have the words before (or after) it in common too."""
    pick = random.Random(11)
    words = [f"v{i}" for i in range(5000)]
    make = lambda n: pick.choices(words, k=n)
    phrase = make(40)
    texts = [make(50) + phrase + make(50) for _ in range(200)]
    before, after = make(14), make(14)
    for i in (20, 120):
        texts[i] = make(50) + before + phrase + make(50)
        texts[i + 1] = make(50) + phrase + after + make(50)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["first_word"], r["n_words"]) for r in passage_dedup.repeated_passages(docs).collect()}
    assert found == {20: (50, 54), 120: (50, 54), 21: (50, 54), 121: (50, 54)}


def test_every_copy_of_a_short_passage_names_the_first_document(spark):
    pick = random.Random(5)
    words = [f"v{i}" for i in range(50000)]
    passage = pick.choices(words, k=60)
    texts = [" ".join(pick.choices(words, k=40) + passage + pick.choices(words, k=40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).where("n_words >= 60").collect()
    assert {r["doc_id"]: r["other_doc_id"] for r in found} == {i: 0 if i else 1 for i in range(300)}
    left = passage_dedup.drop_repeated_passages(docs).collect()
    assert [r["doc_id"] for r in left if " ".join(passage) in r["text"]] == [0]


def test_passages_side_by_side_stay_apart(spark):
    """One document has two passages in a row that others have singly; two rows have no id."""
    pick = random.Random(13)
    words = [f"v{i}" for i in range(50000)]
    make = lambda n: pick.choices(words, k=n)
    x, y, z, own = make(70), make(60), make(55), [make(9) for _ in range(5)]
    texts = [(1, own[0] + x), (5, x + y), (9, y + own[1]), (None, own[2] + z), (None, z + own[3] + own[4])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = {tuple(r) for r in passage_dedup.repeated_passages(docs).where("doc_id IS NOT NULL").collect()}
    assert found == {(1, 9, 70, 5), (5, 0, 70, 1), (5, 70, 60, 9), (9, 0, 60, 5)}
    left = [(r["doc_id"], r["text"].split()) for r in passage_dedup.drop_repeated_passages(docs).collect()]
    assert (1, texts[0][1]) in left and (5, y) in left and (9, own[1]) in left
    without_id = [t for i, t in left if i is None]
    assert without_id in ([own[2] + z, own[3] + own[4]], [own[3] + own[4], own[2] + z],
                          [own[2], texts[4][1]], [texts[4][1], own[2]])


def test_licenses(spark, empty):
    texts = [
        "Released under the MIT License. Also: UNDER the  mit-license!", "under the K mit license", None, "", "mit",
        "apache license, Version 2.0", "CC BY-NC 4.0 and under the MIT license",
        "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    brief = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
             for i, r in found.items()}
    assert brief[0] == (10, 2, 1, 6, "mit", "mit")
    assert brief[1][1:] == (0, None, None, "", "")
    assert brief[2] == brief[3] == (0, 0, None, None, "", "")
    assert brief[5] == (5, 1, 0, 0, "apache-2", "apache-2")
    assert brief[6] == (10, 2, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit")
    assert brief[7][1] == 0 and brief[7][5] == "mit" and 0 < found[7]["score"] < 1
    assert license_scan.scan_licenses(empty).count() == 0


def test_similar_notices_get_their_own_license(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation.": "gfdl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation": "lgpl",
        "This program is free software: you may redistribute it and/or change it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, version 3": "gpl",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
