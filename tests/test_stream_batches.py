"""Micro-batch processing of the landing stream, on built files.

The documents below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone
from driftwood.sources.warehouse import Warehouse
from driftwood.streaming.landing_stream import LandingStreamIngest

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
LISTING = "path string, modification_time timestamp, length bigint, content string"


def _job(spark, store):
    employees = spark.createDataFrame([("k1", "old", "20240101_a_employees_details.json", T0)],
                                      "id string, name string, file_name string, load_timestamp timestamp")
    ledger = spark.createDataFrame([], "path string, modification_time timestamp, length bigint, processed_at timestamp")
    log = spark.createDataFrame([], "id bigint, schema string, version string, file_name string, load_timestamp timestamp")
    return LandingStreamIngest(spark, store, employees, ledger, log)


def _batch(spark, name, records):
    text = json.dumps(records)
    return spark.createDataFrame([(f"/landing/hr/new/u/{name}", T0, len(text), text)], LISTING)


def test_replaying_a_committed_micro_batch_changes_nothing(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="stream-"))
    b0 = _batch(spark, "20250101_u_employees_details.json",
                [{"id": "k1", "name": "new", "salaryValues": [{"type": "Base", "value": 1}]}])
    b1 = _batch(spark, "20250102_u_employees_details.json", [{"id": "k2", "name": "x", "extra": True,
                                                             "salaryValues": [{"type": "Base", "value": 2}]}])
    first = _job(spark, store)
    first.process(b0, 0)
    first.process(b1, 1)
    log_before = sorted(map(tuple, first.schema_log().select("id", "file_name").collect()))
    table_before = sorted(map(tuple, first.final_table().select("id", "name", "file_name").collect()))
    # A restart replays the last micro-batch, whose earlier try had committed.
    again = _job(spark, store)
    again.process(b1, 1)
    assert sorted(map(tuple, again.schema_log().select("id", "file_name").collect())) == log_before
    assert sorted(map(tuple, again.final_table().select("id", "name", "file_name").collect())) == table_before
    assert log_before == [(1, "20250101_u_employees_details.json"), (2, "20250102_u_employees_details.json")]
    assert table_before == [("k1", "new", "20250101_u_employees_details.json"),
                            ("k2", "x", "20250102_u_employees_details.json")]
    assert again.new_ledger_rows().count() == 2
