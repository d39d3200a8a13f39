"""JSON-reading jobs agree with plain-Python versions of the same rules."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from driftwood.plans import ingest_jobs, merge_jobs, schema_jobs
from tests import bruteforce as bf

FOLDERS = ["sf0.01", "odd"]


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_file_schema_and_fingerprint(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    fields, prints = Counter(), Counter()
    for f in bf.data_files(d):
        recs, found, reason = bf.parse_file(f["content"])
        if reason in ("unparsable", "not_object"):
            continue
        for p, t in found:
            fields[(f["path"], f["modification_time"], bf.path_text(p), bf.leaf_type(t))] += 1
        if recs:
            prints[(f["path"], f["modification_time"], bf.fingerprint(found))] += 1
    assert _bag(schema_jobs.per_file_schema_discovery(spark, d)) == fields
    assert _bag(schema_jobs.schema_fingerprint(spark, d)) == prints


def _pending_valid(d):
    out = []
    for f in bf.pending_files(d):
        recs, found, reason = bf.parse_file(f["content"])
        if not reason:
            out.append((f, recs, found))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_accounting(spark, data_root, folder):
    """Per-file and per-key accounting equals replaying the files one by one."""
    d = f"{data_root}/{folder}"
    table = bf.stored_tuples(bf.read(d, "hr_employees"))
    reconcile, history, load = Counter(), Counter(), []
    files = _pending_valid(d)
    for seq, (f, recs, found) in enumerate(files, 1):
        rows = bf.flat_rows(recs, found)
        ids = Counter(r.get("id") for r in rows if r.get("id") is not None)
        before = Counter(t[0] for t in table if t[0] is not None)
        for i, n in ids.items():
            history[(i, seq, f["path"], f["modification_time"], n, before.get(i, 0))] += 1
        replaced = sum(before.get(i, 0) for i in ids)
        table = [t for t in table if t[0] is None or t[0] not in ids]
        table += [(r.get("id"), f["path"]) for r in rows]
        load.append((seq, f["path"], f["modification_time"], len(rows), replaced, len(table),
                     len({t[0] for t in table if t[0] is not None})))
    surviving = Counter(t[1] for t in table if len(t) == 2)
    for f, recs, found in files:
        n = len(bf.flat_rows(recs, found))
        s = surviving.get(f["path"], 0)
        reconcile[(f["path"], f["modification_time"], n, s, n - s)] += 1
    assert _bag(merge_jobs.key_replacement_history(spark, d)) == history
    got_load = Counter(tuple(r[:3]) + (r["batch_rows"], r["rows_replaced"], r["table_rows"], r["table_keys"])
                       for r in merge_jobs.per_file_load_report(spark, d).collect())
    assert got_load == Counter(load)
    if len({f["path"] for f, _, _ in files}) == len(files):
        assert _bag(merge_jobs.landing_vs_table_reconcile(spark, d)) == reconcile


def test_status_events_name_failed_stage(spark, data_root):
    d = f"{data_root}/sf0.01"
    want = Counter()
    for f in bf.pending_files(d):
        _, _, reason = bf.parse_file(f["content"])
        stage = {"unparsable": "schema_version", "not_object": "schema_version",
                 "leaf_clash": "persist_data"}.get(reason)
        want[(f["path"], f["modification_time"], bf.base_name(f["path"]),
              "Fail" if stage else "Success", stage,
              f"Task {stage} failed." if stage else "Pipeline processed with success")] += 1
    assert _bag(ingest_jobs.ingest_status_events(spark, d)) == want
