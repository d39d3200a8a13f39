"""The whole pipeline on small documents with columns named like those the stages use."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

EXTRA = ["_doc", "score", "n_lines", "_share", "others", "lang_pred"]


def documents(spark):
    pick = random.Random(4)
    words = {"en": "the house and water of green hill with small river under bright morning sky".split(),
             "de": "das haus und wasser von dem hügel mit kleinem fluss unter hellem morgen himmel".split()}
    rows = []
    for i in range(120):
        lang = pick.choice(["en", "de"])
        text = "\n".join(" ".join(pick.choices(words[lang], k=30)) for _ in range(4))
        rows.append((i, text, lang, f"s{i % 3}"))
    shared = "one line that many documents of this table have"
    rows += [(200 + i, f"{rows[i][1]} {i}\n{shared}", rows[i][2], "s1") for i in range(10, 20)]
    rows += [(300, rows[5][1], "en", "s0"), (304, rows[6][1], "en", "s0"), (301, "A.", "en", None), (302, "...", None, "s0"), (303, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame([(*r, *[f"{c}{r[0]}" for c in EXTRA]) for r in rows], columns)


def test_every_stage_keeps_the_documents_columns(spark, tmp_path):
    given = documents(spark)
    docs, seen = given, {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialise(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == given.columns
        rows = docs.collect()
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in EXTRA)
        seen[name] = {r["doc_id"]: r["text"] for r in rows}
    assert 301 in seen["language_id"] and not {302, 303} & set(seen["language_id"])
    assert sum("one line that many" in t for t in seen["line_dedup"].values()) == 1
    # Copies have lost all their lines by then; one of the empty documents stays.
    assert sum(not t.strip() for t in seen["line_dedup"].values()) == 2
    assert sum(not t.strip() for t in seen["near_dedup"].values()) == 1


def test_the_run_packs_what_the_stages_keep(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and max(r["offset"] + r["length"] for r in pieces) <= 2048
