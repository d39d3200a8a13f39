"""Edge cases of parsing, flattening, aligning and merging, on small built rows.

The documents below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from driftwood.functions import paths
from driftwood.functions.documents import parse_files
from driftwood.operators.align import align_union
from driftwood.operators.flatten import Layout, flatten
from driftwood.operators.merge import last_source_wins, replace_by_key
from driftwood.operators.versions import assign_versions
from driftwood.sources import landing as landing_src

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def listing(spark, files: dict[str, str]):
    rows = [(p, T0, len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content string")


def parsed(spark, files):
    return parse_files(landing_src.data_files(listing(spark, files)))


def flat(spark, files, **kw):
    p = parsed(spark, files).where(F.col("reason").isNull())
    return flatten(p, Layout.of(p), ["path"], **kw)


def doc(*records) -> str:
    return json.dumps(list(records), indent=2)


def test_nested_structs_arrays_in_structs_and_scalar_arrays_flatten_fully(spark):
    d = doc({"id": "a", "org": {"unit": {"code": "X"}, "tags": ["t1", "t2"]}, "skills": ["s1", "s2", "s3"]})
    out = flat(spark, {"/n/u/20250101_u_employees_details.json": d})
    assert {"code", "tags", "skills"} <= set(out.columns)
    assert out.count() == 6
    assert {r["code"] for r in out.collect()} == {"X"}


def test_leaf_clash_rejects_file_and_path_naming_accepts_it(spark):
    d = doc({"id": "a", "home": {"city": "P"}, "work": {"city": "Q"}})
    files = {"/n/u/20250101_u_employees_details.json": d}
    reasons = [r["reason"] for r in parsed(spark, files).collect()]
    assert reasons == ["leaf_clash"]
    p = parsed(spark, files)
    out = flatten(p, Layout.of(p), ["path"], naming="path")
    assert {"home_city", "work_city"} <= set(out.columns)
    assert [(r["home_city"], r["work_city"]) for r in out.collect()] == [("P", "Q")]


@pytest.mark.parametrize("keep_empty, expected", [(False, 6), (True, 8)])
def test_empty_and_null_arrays(spark, keep_empty, expected):
    d = doc({"id": "e", "xs": []}, {"id": "n", "xs": None}, {"id": "two", "xs": [1, 2]},
            {"id": "three", "xs": [1, 2, 3]}, {"id": "one", "xs": [7]})
    out = flat(spark, {"/n/u/20250101_u_employees_details.json": d}, keep_empty=keep_empty)
    assert out.count() == expected


def test_type_conflicts_widen_without_losing_values(spark):
    a = spark.createDataFrame([(1, 10, 5)], "id int, v long, w long")
    b = spark.createDataFrame([("2", 2.5, "text")], "id string, v double, w string")
    c = spark.createDataFrame([(3, None)], "id long, w string")
    out = align_union([a, b, c])
    types = dict(out.dtypes)
    assert types["v"] == "double" and types["w"] == "string" and types["id"] == "string"
    got = sorted((r["id"], r["v"], r["w"]) for r in out.collect())
    assert got == [("1", 10.0, "5"), ("2", 2.5, "text"), ("3", None, None)]


def test_keys_with_quotes_nulls_and_empty_batches(spark):
    stored = spark.createDataFrame(
        [("o'k", "old"), (None, "keep"), (" pad", "keep2"), ("x", "keep3")], "id string, v string")
    batch = spark.createDataFrame([("o'k", "new"), (None, "nullnew"), ("pad", "new2")], "id string, v string")
    got = sorted((r["id"] or "", r["v"]) for r in replace_by_key(stored, batch).collect())
    assert got == sorted([("o'k", "new"), ("", "keep"), ("", "nullnew"), (" pad", "keep2"),
                          ("pad", "new2"), ("x", "keep3")])
    empty = batch.limit(0)
    assert sorted(map(tuple, replace_by_key(stored, empty).collect()), key=str) == \
        sorted(map(tuple, stored.collect()), key=str)


def test_replacing_twice_equals_once(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, v long")
    batch = spark.createDataFrame([("a", 10), ("a", 10), (None, 30)], "id string, v long")
    once = replace_by_key(stored, batch)
    twice = replace_by_key(once.where(~(F.col("id").isNull() & (F.col("v") == 30))), batch)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_last_source_wins_keeps_duplicates_of_the_last_file(spark):
    rows = spark.createDataFrame(
        [("k", 1, "a"), ("k", 2, "b"), ("k", 2, "b"), (None, 1, "n"), ("j", 1, "c")],
        "id string, seq int, v string")
    got = sorted((r["id"] or "", r["v"]) for r in last_source_wins(rows, "seq").collect())
    assert got == [("", "n"), ("j", "c"), ("k", "b"), ("k", "b")]


def test_stray_names_are_not_data_files(spark):
    names = ["/n/u/20250101_u_employees_details.json", "/n/u/20250101_u_employees_details.json.bak",
             "/n/u/README.md", "/n/u/_SUCCESS", "/n/u/20250101_u_employees_details.json.tmp"]
    df = spark.createDataFrame([(n,) for n in names], "path string")
    kept = [r["path"] for r in df.where(paths.is_data_file("path")).collect()]
    assert kept == names[:1]


def test_file_dates_and_archive_paths(spark):
    df = spark.createDataFrame(
        [("/landing/hr/new/newco/20250230_newco_employees_details.json",),
         ("/landing/hr/new/unit/20250131_unit_employees_details.json",)], "path string")
    out = df.select(paths.file_date(paths.base_name("path")).alias("d"),
                    paths.archive_path("path").alias("a")).collect()
    assert out[0]["d"] is None
    assert out[0]["a"] == "/landing/hr/processed/newco/20250230_newco_employees_details.json"
    assert str(out[1]["d"]) == "2025-01-31"


def test_truncated_empty_and_scalar_files_are_rejected(spark):
    files = {
        "/n/u/20250101_a_employees_details.json": '[{"id": "a"',
        "/n/u/20250102_b_employees_details.json": "",
        "/n/u/20250103_c_employees_details.json": "[1, 2]",
        "/n/u/20250104_d_employees_details.json": '{"id": "d"} trailing',
        "/n/u/20250105_e_employees_details.json": "[]",
        "/n/u/20250106_f_employees_details.json": '{"id": "f"}',
    }
    got = {r["path"].split("_")[1]: (r["reason"], r["failed_stage"]) for r in parsed(spark, files).collect()}
    assert got["a"] == ("unparsable", "schema_version")
    assert got["b"] == ("unparsable", "schema_version")
    assert got["c"] == ("not_object", "schema_version")
    assert got["d"] == ("unparsable", "schema_version")
    assert got["e"] == (None, None)
    assert got["f"] == (None, None)


def test_schema_inference_rules(spark):
    d = doc({"a": 1, "b": 1.0, "c": 1, "d": None, "e": "5", "f": True, "g": {"x": 1}},
            {"a": 2, "b": 2, "c": 2.5, "d": None, "e": 5, "f": False, "g": "text"})
    p = parsed(spark, {"/n/u/20250101_u_employees_details.json": d}).collect()[0]
    types = {l["path"]: l["type"] for l in p["leaves"]}
    assert types == {"a": "bigint", "b": "double", "c": "double", "d": "null", "e": "string",
                     "f": "boolean", "g": "string"}


def test_versions_open_on_every_change(spark):
    files = {
        f"/n/u/2025010{i}_u_employees_details.json": doc(shape)
        for i, shape in enumerate([{"a": 1}, {"a": 2}, {"a": "x"}, {"a": 3}], start=1)
    }
    p = parsed(spark, files)
    v = assign_versions(p, [landing_src.file_order()], None).orderBy("file_seq").collect()
    assert [r["version_id"] for r in v] == [1, 1, 2, 3]
    assert [r["is_new"] for r in v] == [True, False, True, True]


def test_one_dominant_key_and_many_rows_without_a_key(spark):
    from driftwood.operators.merge import rows_not_in_batch

    rows = spark.createDataFrame(
        [("hot", i % 3, f"v{i}") for i in range(60)] + [("cold", 1, "c")] + [(None, 5, "n")] * 30,
        "id string, seq int, v string")
    last = sorted(map(tuple, last_source_wins(rows, "seq").collect()), key=repr)
    expected = [("hot", 2, f"v{i}") for i in range(2, 60, 3)] + [("cold", 1, "c")] + [(None, 5, "n")] * 30
    assert last == sorted(expected, key=repr)
    stored = spark.createDataFrame([("hot", 1), ("cold", 2), ("other", 3), (None, 4), (None, 4)], "id string, x int")
    kept = rows_not_in_batch(stored, rows.where("id <> 'cold'")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([("cold", 2), ("other", 3), (None, 4), (None, 4)], key=repr)


def test_a_file_is_exactly_one_json_value(spark):
    good = {"a": '{"x": 1}', "b": ' [{"x": 1}, {"x": 2}]\n', "c": "[]"}
    bad = {"d": '{"x": 1}\n{"x": 2}', "e": '{"x": 1} tail', "f": '{"x": 1},{"x": 2}', "g": "", "h": '{"x": 1}]', "i": "{",
           "j": '{"x": 1}],["y"', "k": "  "}
    scalar = {"l": "12", "m": "null", "n": '"text"'}
    files = {f"/n/u/20250101_{k}_employees_details.json": v for k, v in (good | bad | scalar).items()}
    reasons = {r["path"].split("_")[1]: r["reason"] for r in parsed(spark, files).collect()}
    assert reasons == dict.fromkeys(good) | dict.fromkeys(bad, "unparsable") | dict.fromkeys(scalar, "not_object")


def test_a_second_run_leaves_every_table_as_it_was(spark, sf001):
    from driftwood.plans.common import HrTables
    from driftwood.plans.ingest_jobs import STOP_AFTER_PUBLISH, IngestInterrupted, IngestJob
    from driftwood.sources.warehouse import Warehouse

    store = Warehouse.fresh(spark, "twice")
    hr = HrTables(spark, sf001)
    with pytest.raises(IngestInterrupted):
        IngestJob(spark, hr, store).run(stop_after=STOP_AFTER_PUBLISH)

    def state():
        tables = {name: store.appended(name) for name in ("ledger", "schema_log", "archive")}
        tables["employees"] = store.published("employees")
        return {name: (t.count(), t.agg(F.bit_xor(F.xxhash64(*t.columns))).first()[0]) for name, t in tables.items()}

    IngestJob(spark, hr, store).run()
    once = state()
    assert once["ledger"][0] and once["schema_log"][0]
    IngestJob(spark, hr, store).run()
    assert state() == once
