"""Listing, ledger, stored-table and scheduler jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from driftwood.plans import landing_jobs, merge_jobs, scheduler_jobs, schema_jobs
from driftwood.plans.landing_sql import REFERENCE_SQL
from tests.sqlcheck import bag, duck

JOBS = {
    "landing_manifest": landing_jobs.landing_manifest,
    "pending_files": landing_jobs.pending_files,
    "pick_next_file": landing_jobs.pick_next_file,
    "stray_landing_files": landing_jobs.stray_landing_files,
    "redelivered_files": landing_jobs.redelivered_files,
    "landing_backlog_by_unit": landing_jobs.landing_backlog_by_unit,
    "ledger_compaction": landing_jobs.ledger_compaction,
    "stored_table_profile": merge_jobs.stored_table_profile,
    "latest_schema_version": schema_jobs.latest_schema_version,
    "schema_log_integrity": schema_jobs.schema_log_integrity,
    "run_status_messages": scheduler_jobs.run_status_messages,
    "failed_run_summary": scheduler_jobs.failed_run_summary,
    "run_timeline": scheduler_jobs.run_timeline,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    got = bag(JOBS[name](spark, d).collect())
    want = bag(duck(d, REFERENCE_SQL[name]))
    assert got == want
