"""The strict ingest agrees with a file-by-file replay that rejects files of other types."""

from __future__ import annotations

from collections import Counter

import pytest

from driftwood.plans.common import DEFAULT_LOAD_TS, valid
from driftwood.plans.strict_ingest import column_types, hr_ingest_strict, type_conflicts
from tests import bruteforce as bf
from tests.test_edge_cases import doc, parsed


def accepts(types: dict, found: list) -> bool:
    """Whether a file's columns fit; if so, new ones are added to ``types``."""
    own = {[k for k in p if k != "[]"][-1].lower(): t for p, t in found if t != "null"}
    if any(types.get(n, t) != t and (t, types[n]) != ("bigint", "double") for n, t in own.items()):
        return False
    for name, kind in own.items():
        types.setdefault(name, kind)
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_ingest_equals_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    stored = spark.read.parquet(f"{d}/hr_employees.parquet")
    types = {f.name.lower(): f.dataType.simpleString() for f in stored.schema.fields}
    load_ts = DEFAULT_LOAD_TS.replace(tzinfo=None)
    table = [t for t in bf.stored_tuples(bf.read(d, "hr_employees")) if t[0] is not None]
    for f in bf.pending_files(d):
        recs, found, reason = bf.parse_file(f["content"])
        if reason or not accepts(types, found):
            continue
        rows = [r for r in bf.flat_rows(recs, found) if r.get("id") is not None]
        ids = {r["id"] for r in rows}
        table = [t for t in table if t[0] not in ids]
        table += [bf.employee_tuple(r, bf.base_name(f["path"]), load_ts) for r in rows]
    got = hr_ingest_strict(spark, d)
    assert dict(got.dtypes)["value"] == dict(got.dtypes)["teamSize"] == "bigint"
    order = ["id", "name", "position", "joinedOn", "type", "currency", "value", "isDeleted", "email", "file_name",
             "load_timestamp"]
    assert Counter(tuple(r) for r in got.select(order).collect()) == Counter(table)


def test_new_columns_take_the_type_of_the_first_accepted_file(spark):
    stored = spark.createDataFrame([("a", 1, 1.0)], "id string, n long, x double")
    files = {
        "/u/20250101_a_employees_details.json": doc({"id": "a", "n": 1.5, "new": True}),
        "/u/20250102_b_employees_details.json": doc({"id": "a", "new": None}),
        "/u/20250103_c_employees_details.json": doc({"id": "a", "New": 5.0, "X": 3}),
        "/u/20250104_d_employees_details.json": doc({"id": "a", "new": 7, "other": "t", "file_name": 3}),
        "/u/20250105_e_employees_details.json": doc({"id": "a", "new": "text", "later": 1}),
        "/u/20250106_f_employees_details.json": doc({"id": "a", "later": "text"}),
    }
    good = valid(parsed(spark, files))
    types = column_types(good, stored)
    assert (types["new"], types["other"], types["later"], types["document_file_name"]) == (
        "double", "string", "string", "bigint")
    found = {r["path"].split("_")[1]: [tuple(c) for c in r["c"]]
             for r in good.select("path", type_conflicts(types).alias("c")).collect()}
    assert found == {"a": [("n", "bigint", "double"), ("new", "double", "boolean")], "b": [], "c": [], "d": [],
                     "e": [("later", "string", "bigint"), ("new", "double", "string")], "f": []}
