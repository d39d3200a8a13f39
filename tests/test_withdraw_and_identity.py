"""Withdrawn files against a replay without them; identity groups against a plain search."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from driftwood.plans.identity_jobs import employee_identity_groups, identity_groups
from tests import bruteforce as bf
from tests.test_ingest_runs import person


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def groups_by_search(seen: set[tuple]) -> set[tuple]:
    """The same by visiting neighbours, one person at a time."""
    by_key, keys_of = defaultdict(set), defaultdict(set)
    for key, email in seen:
        if key is not None and key.replace(" ", "").strip("0"):
            for k in (("id", key.strip().lower()), ("email", (email or "").strip().lower())):
                if k[1]:
                    by_key[k].add(key)
                    keys_of[key].add(k)
    out, done = set(), set()
    for start in keys_of:
        if start not in done:
            group, todo = {start}, [start]
            while todo:
                new = set().union(*(by_key[k] for k in keys_of[todo.pop()])) - group
                group |= new
                todo += new
            done |= group
            out |= {(i, min(group), len(group)) for i in group if len(group) > 1}
    return out


def test_identity_groups_equal_a_search(spark, folder):
    seen = {(r["id"], r["email"]) for r in bf.read(folder, "hr_employees").to_dict("records")}
    for f in bf.data_files(folder):
        for r in bf.parse_file(f["content"])[0] or []:
            email = r.get("email")
            seen.add((r.get("id"), r.get("Email") if email is None else email))
    got = [tuple(r) for r in employee_identity_groups(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == groups_by_search(seen) and got


def test_identity_groups_of_made_up_people(spark):
    """A chain of links, an address that many share, placeholders and blanks; all made up."""
    rows = [("a", "x@e"), ("b", " X@E "), ("b", "y@e"), ("c", "y@e"), ("C ", None), ("d", " "), ("e", ""), ("f", None),
            ("000", "x@e"), (" 0 0", "z@e"), ("g", "z@e"), (None, "z@e"), ("a", "x@e")]
    rows += [(f"m{i}", "all@e") for i in range(500)]
    seen = spark.createDataFrame(rows, "id string, email string")
    got = {tuple(r) for r in identity_groups(seen).collect()}
    assert got == groups_by_search(set(rows)) and ("C ", "C ", 4) in got and ("m7", "m0", 500) in got
    assert identity_groups(seen.where(F.lit(False))).count() == 0
