"""Merges by key never broadcast keys, whose number grows with the feed."""

from __future__ import annotations

import re

import pytest

from driftwood.operators.merge import last_source_wins, merge_newer_sources, rows_not_in_batch
from driftwood.plans import merge_jobs
from driftwood.plans.common import DEFAULT_LOAD_TS, HrTables, parsed, valid
from driftwood.plans.ingest_jobs import IngestJob
from driftwood.plans.merge_jobs import merged_table
from driftwood.plans.strict_ingest import StrictIngestJob
from driftwood.sources.warehouse import Warehouse

QUERIES = [
    merge_jobs.landing_vs_table_reconcile,
    merge_jobs.last_file_wins,
    merge_jobs.column_coverage,
    merge_jobs.stored_rows_not_in_batch,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcasts_ids(df) -> bool:
    plan = plan_of(df)
    assert "Join" in plan
    return bool(re.search(r"BroadcastHashJoin \[(id|_newest)#", plan))


def test_merges_shuffle_both_sides_of_their_joins(spark):
    # Of known, small size, which a join would broadcast.
    stored = spark.sql("SELECT * FROM VALUES ('a', 1), (NULL, 2) AS t(id, at)")
    batch = spark.sql("SELECT * FROM VALUES ('a', 3), ('b', 3), (NULL, 3) AS t(id, at)")
    assert not broadcasts_ids(rows_not_in_batch(stored, batch))
    assert not broadcasts_ids(last_source_wins(batch, "at"))
    assert not broadcasts_ids(merge_newer_sources(stored, batch, "at"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_merging_queries_broadcast_no_ids(spark, data_root, query):
    assert not broadcasts_ids(query(spark, f"{data_root}/sf0.001"))


def sorts_rows_by_id(df) -> bool:
    return bool(re.search(r"SortMergeJoin(\(skew=true\))? \[id#", plan_of(df)))


def ingest_merge(job):
    """The merge of an ingest, before it is written."""
    def rows(spark, tables_dir):
        ingest = job(spark, HrTables(spark, tables_dir), Warehouse.fresh(spark, "plan"), DEFAULT_LOAD_TS)
        table = ingest.employees()
        return merged_table(table, ingest.batch(valid(parsed(ingest.pending())), table))
    rows.__name__ = job.__name__
    return rows


UNSORTED = [
    merge_jobs.last_file_wins,
    merge_jobs.landing_vs_table_reconcile,
    merge_jobs.column_coverage,
    merge_jobs.stored_rows_not_in_batch,
    ingest_merge(IngestJob),
    ingest_merge(StrictIngestJob),
]


@pytest.mark.parametrize("query", UNSORTED, ids=lambda q: q.__name__)
def test_merges_sort_no_rows_of_a_frequent_id(spark, data_root, query):
    assert not sorts_rows_by_id(query(spark, f"{data_root}/sf0.001"))
