"""Plan shape: merges are joins, no row-at-a-time Python, no all-pairs joins."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from driftwood.functions.documents import parse_files
from driftwood.operators.flatten import Layout, flatten
from driftwood.plans import landing_jobs, merge_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replace_by_key_uses_an_anti_join_and_no_row_python(spark, data_root):
    plan = _plan(merge_jobs.replace_by_key(spark, f"{data_root}/sf0.001"))
    assert "LeftAnti" in plan
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_listing_jobs_do_not_read_file_contents(spark, data_root):
    plan = _plan(landing_jobs.landing_manifest(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("content" not in line for line in scan)


def test_reading_many_columns_compiles_to_short_functions(spark, capsys):
    record = {f"c{i}": i for i in range(60)} | {"a": [{"x": 1}]}
    files = parse_files(spark.createDataFrame([(json.dumps(record),)], "content string").withColumn("path", F.lit("p")))
    rows = flatten(files, Layout.of(files), ["path"])
    assert rows.select("c7", "c59", "x").first() == (7, 59, 1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        flatten(files, Layout.of(files), ["path"]).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM never compiles functions of more than 8000 bytes.
    assert sizes and max(sizes) <= 8000
