"""Runs that follow each other in one warehouse, on files the tests make up."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from driftwood.plans.common import HrTables
from driftwood.plans.ingest_jobs import IngestInterrupted, IngestJob, persist_file_job
from driftwood.plans.landing_jobs import compact_ledger
from driftwood.plans.schema_jobs import schema_version_job
from driftwood.sources.warehouse import Warehouse

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
LOG = "id bigint, schema string, version string, file_name string, load_timestamp timestamp"


def tables(spark, root, files: list[tuple[str, list]]) -> str:
    """A folder of tables with these landing files, an empty ledger and log, and no employee table."""
    rows = [(f"/landing/hr/new/{path}", T0, 1, json.dumps(records)) for path, records in files]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content string").write.parquet(
        f"{root}/hr_landing.parquet")
    spark.createDataFrame([], "path string, modification_time timestamp, length bigint, processed_at timestamp").write.parquet(
        f"{root}/hr_ledger.parquet")
    spark.createDataFrame([], LOG).write.parquet(f"{root}/hr_schema_log.parquet")
    return root


def person(key, **more):
    return {"id": key, "name": f"n{key}", **more}


def names(table) -> list:
    return sorted(str(r["id"]) for r in table.collect())


def test_runs_with_equal_names_and_times_keep_each_others_rows(spark, tmp_path):
    """Two units' files share a base name; a compaction between the runs loses no ledger row."""
    name = "20250101_employees_details.json"
    root = tables(spark, str(tmp_path), [(f"{unit}/{name}", [person(unit), person(None)]) for unit in "abc"])
    hr, store = HrTables(spark, root), Warehouse(spark, f"{root}/store")
    for n in range(1, 4):
        job = IngestJob(spark, hr, store, T0)
        table = job.run(first_only=True)
        assert names(table) == sorted(["None"] * n + list("abc")[:n])
        store.compact("ledger", compact_ledger, hr.ledger)
        assert IngestJob(spark, hr, store, T0).ledger().count() == n
    assert names(IngestJob(spark, hr, store, T0).run()) == ["None"] * 3 + ["a", "b", "c"]


def test_a_run_stopped_after_its_publish_is_not_merged_twice(spark, tmp_path):
    root = tables(spark, str(tmp_path), [("a/20250101_employees_details.json", [person("a"), person(None)])])
    hr, store = HrTables(spark, root), Warehouse(spark, f"{root}/store")
    with pytest.raises(IngestInterrupted):
        IngestJob(spark, hr, store, T0).run(stop_after="publish")
    assert names(IngestJob(spark, hr, store, T0).run()) == ["None", "a"]


def test_an_absent_table_is_created(spark, tmp_path):
    root = tables(spark, str(tmp_path), [("a/20250101_employees_details.json", [person("a")])])
    assert names(persist_file_job(spark, root)) == ["a"]
    assert names(persist_file_job(spark, root, "/landing/hr/new/a/20250101_employees_details.json")) == ["a"]


def test_equal_leaf_fields_have_equal_versions(spark, tmp_path):
    """An object without fields adds no leaf, so it opens no version of its own text."""
    root = tables(spark, str(tmp_path), [
        ("a/20250101_employees_details.json", [person("a", extra={})]),
        ("a/20250102_employees_details.json", [person("a", more=1)]),
        ("a/20250103_employees_details.json", [person("a", list=[{}])])])
    found = schema_version_job(spark, root).orderBy("id").collect()
    assert [r["id"] for r in found] == [1, 2, 3] and found[0]["version"] == found[2]["version"] != found[1]["version"]
