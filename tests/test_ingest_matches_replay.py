"""The Spark ingest jobs equal a file-by-file replay in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from driftwood.plans import ingest_jobs, merge_jobs
from driftwood.plans.common import DEFAULT_LOAD_TS
from tests import bruteforce

LOAD_TS = DEFAULT_LOAD_TS.replace(tzinfo=None)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _norm(rows) -> Counter:
    out = []
    for t in rows:
        t = list(t)
        t[0] = t[0] if t[0] is None or isinstance(t[0], str) else str(t[0])
        out.append(tuple(t))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_pending_equals_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = _rows(ingest_jobs.hr_ingest_all_pending(spark, d))
    want = _norm(bruteforce.replay(d, LOAD_TS))
    assert sum(got.values()) == sum(want.values())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_equals_replay_from_nothing(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = _rows(ingest_jobs.hr_rebuild_from_landing(spark, d))
    want = _norm(bruteforce.replay(d, LOAD_TS, start_empty=True, ignore_ledger=True))
    assert got == want


def test_single_run_loads_only_the_first_file(spark, sf001):
    got = _rows(ingest_jobs.hr_ingest_run(spark, sf001))
    want = _norm(bruteforce.replay(sf001, LOAD_TS, only_first=True))
    assert got == want


@pytest.mark.parametrize("stage", ["schema_version", "staging", "publish"])
def test_rerun_after_failure_equals_clean_run(spark, sf001, stage):
    got = _rows(ingest_jobs.hr_ingest_rerun_after_failure(spark, sf001, stop_after=stage))
    want = _norm(bruteforce.replay(sf001, LOAD_TS))
    assert got == want


def test_last_file_wins_equals_replay_of_pending_from_empty(spark, sf001):
    got = _rows(merge_jobs.last_file_wins(spark, sf001))
    table = []
    for f in bruteforce.pending_files(sf001):
        recs, found, reason = bruteforce.parse_file(f["content"])
        if reason:
            continue
        rows = bruteforce.flat_rows(recs, found)
        ids = {r.get("id") for r in rows if r.get("id") is not None}
        table = [t for t in table if t[0] is None or t[0] not in ids]
        table += [bruteforce.employee_tuple(r, bruteforce.base_name(f["path"]), LOAD_TS) for r in rows]
    assert got == _norm(table)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_file_guard_keeps_latest_dated_source(spark, data_root, folder):
    from datetime import date, datetime

    d = f"{data_root}/{folder}"

    def when(name):
        return bruteforce.file_date(name) or date(1, 1, 1)

    sourced = []
    for t in bruteforce.stored_tuples(bruteforce.read(d, "hr_employees")):
        sourced.append(((when(t[9]), 0, "", datetime.min), t))
    for f in bruteforce.pending_files(d):
        recs, found, reason = bruteforce.parse_file(f["content"])
        if reason:
            continue
        name = bruteforce.base_name(f["path"])
        key = (when(name), 1, f["path"], f["modification_time"])
        for r in bruteforce.flat_rows(recs, found):
            sourced.append((key, bruteforce.employee_tuple(r, name, LOAD_TS)))
    best = {}
    for key, t in sourced:
        if t[0] is not None and (t[0] not in best or key > best[t[0]]):
            best[t[0]] = key
    want = [t for key, t in sourced if t[0] is None or key == best[t[0]]]
    assert _rows(merge_jobs.late_file_guard(spark, d)) == _norm(want)
