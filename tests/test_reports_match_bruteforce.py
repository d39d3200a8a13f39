"""Report jobs agree with plain-Python versions of their rules."""

from __future__ import annotations

import json
from collections import Counter
import pytest

from driftwood.plans import merge_jobs, schema_jobs
from driftwood.plans.common import DEFAULT_AS_OF
from tests import bruteforce as bf

FOLDERS = ["sf0.01", "odd"]


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _records(content):
    try:
        v = json.loads(content)
    except ValueError:
        return None
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list):
        return [r for r in v if isinstance(r, dict)]
    return None


def _canon(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return (type(v).__name__, v)
    return ("num", float(v))


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_type_conflict_resolution(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    emp = bf.read(d, "hr_employees")
    spark_types = {f.name: f.dataType.simpleString() for f in spark.read.parquet(f"{d}/hr_employees.parquet").schema}
    groups = {}
    for name in emp.columns:
        groups.setdefault(name.lower(), {"names": set(), "stored": name, "types": set()})
        groups[name.lower()]["types"].add(spark_types[name])
    for f in bf.data_files(d):
        _, found, reason = bf.parse_file(f["content"])
        if reason in ("unparsable", "not_object"):
            continue
        for p, t in found:
            name = [k for k in p if k != "[]"][-1]
            g = groups.setdefault(name.lower(), {"names": set(), "stored": None, "types": set()})
            g["names"].add(name)
            if t != "null":
                g["types"].add(t)
    want = Counter()
    for g in groups.values():
        types = sorted(g["types"])
        resolved = (types[0] if len(types) == 1 else "double" if types == ["bigint", "double"]
                    else "string")
        want[(g["stored"] or min(g["names"]), resolved, tuple(types))] += 1
    got = Counter((r[0], r[1], tuple(r[2])) for r in schema_jobs.type_conflict_resolution(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cumulative_schema_and_coverage(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    emp = bf.read(d, "hr_employees")
    cols = {c.lower(): c for c in emp.columns}
    steps = []
    files = [(f, *bf.parse_file(f["content"])) for f in bf.pending_files(d)]
    files = [(f, recs, found) for f, recs, found, reason in files if not reason]
    for seq, (f, recs, found) in enumerate(files, 1):
        added = []
        for p, _ in found:
            name = [k for k in p if k != "[]"][-1]
            if name.lower() not in cols:
                cols[name.lower()] = name
                added.append(name)
        steps.append((seq, f["path"], f["modification_time"], len(cols), tuple(sorted(added))))
    got = Counter((r[0], r[1], r[2], r[3], tuple(r[4])) for r in schema_jobs.cumulative_table_schema(spark, d).collect())
    assert got == Counter(steps)
    coverage = {r["column_name"]: r for r in merge_jobs.column_coverage(spark, d).collect()}
    assert {c.lower() for c in coverage} == set(cols)
    total = {r["total_rows"] for r in coverage.values()}
    assert len(total) == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_records_dropped_by_flatten(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = Counter()
    for f in bf.pending_files(d):
        recs, found, reason = bf.parse_file(f["content"])
        if reason:
            continue
        arrays = sorted({p[0] for p, _ in found if len(p) > 1 and p[1] == "[]"})
        dropped = [r for r in recs if any(not isinstance(r.get(a), list) or not r.get(a) for a in arrays)]
        kept_ids = {bf.text(r.get("id")) for r in recs if r not in dropped} - {None}
        stale = {bf.text(r.get("id")) for r in dropped} - {None} - kept_ids
        want[(f["path"], f["modification_time"], len(recs), len(dropped), len(stale))] += 1
    assert _bag(merge_jobs.records_dropped_by_flatten(spark, d)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_keys_stored_survivors_and_as_of(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    keys = set()
    for f in bf.pending_files(d):
        recs, found, reason = bf.parse_file(f["content"])
        if not reason:
            keys |= {r.get("id") for r in bf.flat_rows(recs, found)} - {None}
    assert Counter(r["id"] for r in merge_jobs.batch_distinct_keys(spark, d).collect()) == Counter(keys)
    emp = bf.read(d, "hr_employees")
    survivors = sum(1 for i in emp["id"] if i is None or i not in keys)
    assert merge_jobs.stored_rows_not_in_batch(spark, d).count() == survivors
    aligned = merge_jobs.align_union_job(spark, d)
    flat = sum(len(bf.flat_rows(*bf.parse_file(f["content"])[:2])) for f in bf.pending_files(d)
               if not bf.parse_file(f["content"])[2])
    assert aligned.count() == len(emp) + flat
    table = bf.stored_tuples(emp)
    for f in bf.pending_files(d):
        day = bf.file_date(bf.base_name(f["path"]))
        if day is None or day > DEFAULT_AS_OF:
            continue
        recs, found, reason = bf.parse_file(f["content"])
        if reason:
            continue
        rows = bf.flat_rows(recs, found)
        ids = {r.get("id") for r in rows if r.get("id") is not None}
        table = [t for t in table if t[0] is None or t[0] not in ids]
        table += [(r.get("id"),) for r in rows]
    assert merge_jobs.employee_table_as_of(spark, d).count() == len(table)


def _unit(path):
    if "/landing/hr/new/" not in path:
        return None
    rest = path.split("/landing/hr/new/", 1)[1]
    return rest.split("/", 1)[0] if "/" in rest else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_between_files(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    by_unit = {}
    for f in bf.data_files(d):
        _, found, reason = bf.parse_file(f["content"])
        if reason in ("unparsable", "not_object"):
            continue
        by_unit.setdefault(_unit(f["path"]), []).append(
            (bf.order_key(f), f, {bf.path_text(p): bf.leaf_type(t) for p, t in found}))
    want = Counter()
    for unit, files in by_unit.items():
        files.sort(key=lambda x: x[0])
        for (_, prev, old), (_, cur, new) in zip(files, files[1:]):
            for field in set(old) | set(new):
                o, n = old.get(field), new.get(field)
                change = "added" if o is None else "removed" if n is None else "retyped" if o != n else None
                if change:
                    want[(unit, cur["path"], cur["modification_time"], prev["path"], field, change, o, n)] += 1
    assert _bag(schema_jobs.schema_drift_between_files(spark, d)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_diff_table_vs_file(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    table = {f.name.lower(): (f.name, f.dataType.simpleString())
             for f in spark.read.parquet(f"{d}/hr_employees.parquet").schema}
    want = Counter()
    for f in bf.pending_files(d):
        _, found, reason = bf.parse_file(f["content"])
        if reason in ("unparsable", "not_object"):
            continue
        cols = {}
        for p, t in found:
            name = [k for k in p if k != "[]"][-1]
            cols.setdefault(name.lower(), set()).add((name, bf.leaf_type(t)))
        cols.setdefault("file_name", set()).add(("file_name", "string"))
        cols.setdefault("load_timestamp", set()).add(("load_timestamp", "timestamp"))
        rows = set()
        for key, spelled in cols.items():
            for name, t in spelled:
                if key not in table:
                    rows.add((name, "added", None, t))
                elif table[key][1] != t:
                    rows.add((table[key][0], "retyped", table[key][1], t))
        for key, (name, t) in table.items():
            if key not in cols:
                rows.add((name, "missing", t, None))
        for r in rows:
            want[(f["path"], f["modification_time"], r[0], r[1], r[2], r[3])] += 1
    assert _bag(schema_jobs.schema_diff_table_vs_file(spark, d)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_employee_compensation_summary(spark, data_root, folder):
    from driftwood.plans import analytics_jobs
    from driftwood.plans.common import DEFAULT_LOAD_TS

    d = f"{data_root}/{folder}"
    table = bf.replay(d, DEFAULT_LOAD_TS.replace(tzinfo=None))
    groups = {}
    for t in table:
        g = groups.setdefault((t[0], t[5]), {"base": None, "bonus": None, "benefits": None,
                                             "other": None, "total": None, "n": 0})
        g["n"] += 1
        if t[6] is None:
            continue
        slot = {"Base": "base", "Bonus": "bonus", "Benefits": "benefits"}.get(t[4], "other")
        g[slot] = (g[slot] or 0.0) + t[6]
        g["total"] = (g["total"] or 0.0) + t[6]
    want = Counter(
        (k[0], k[1], *[None if g[s] is None else round(g[s], 6) for s in ("base", "bonus", "benefits", "other", "total")], g["n"])
        for k, g in groups.items())
    got = Counter(
        (r["id"], r["currency"], *[None if r[s] is None else round(r[s], 6) for s in ("base", "bonus", "benefits", "other", "total")], r["components"])
        for r in analytics_jobs.employee_compensation_summary(spark, d).collect())
    assert got == want
