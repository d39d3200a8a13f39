"""Jobs over scheduler task outcomes: status messages, failures, timelines.

A task key reads ``<dag>__<task>__<yyyyMMdd>``; one run handles one file and
has five tasks: wait_for_file, pick_file, schema_version, persist_data,
archive_file. Attempt rows recorded twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import paths
from driftwood.plans.common import HrTables
from driftwood.sources.warehouse import Warehouse

# Task ids of one run, in execution order.
TASK_ORDER = ["wait_for_file", "pick_file", "schema_version", "persist_data", "archive_file"]

SUCCESS_MESSAGE = "Pipeline processed with success"


def _task_id(task_key: str = "task_key") -> F.Column:
    return F.substring_index(F.substring_index(F.col(task_key), "__", 2), "__", -1)


def distinct_attempts(task_runs: DataFrame) -> DataFrame:
    return task_runs.distinct()


def status_messages(task_runs: DataFrame) -> DataFrame:
    """One Fail event per failed attempt and one Success event per finished run."""
    runs = distinct_attempts(task_runs)
    # The local date and time exactly as written, rearranged as text: no time
    # zone is applied, so no daylight-saving rule can shift it.
    ts = F.col("ts")
    local_time = F.when(
        ts.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"),
        F.concat(F.substring(ts, 6, 2), F.lit("-"), F.substring(ts, 9, 2), F.lit("-"),
                 F.substring(ts, 1, 4), F.lit(" "), F.substring(ts, 12, 8)),
    )
    fails = runs.where(F.col("state") == "failed").select(
        "run_id",
        F.substring_index("task_key", "__", 1).alias("dag_name"),
        _task_id().alias("task_id"),
        F.lit("Fail").alias("status"),
        local_time.alias("event_time"),
        paths.base_name("file_path").alias("file_name"),
        F.concat(F.lit("Task "), _task_id(), F.lit(" failed.")).alias("message"),
    )
    done = runs.where((_task_id() == "archive_file") & (F.col("state") == "success"))
    first_done = done.groupBy("run_id").agg(
        F.min_by("task_key", "ts").alias("task_key"), F.min("ts").alias("ts")
    )
    successes = first_done.select(
        "run_id",
        F.substring_index("task_key", "__", 1).alias("dag_name"),
        F.lit(None).cast("string").alias("task_id"),
        F.lit("Success").alias("status"),
        local_time.alias("event_time"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(SUCCESS_MESSAGE).alias("message"),
    )
    return fails.unionByName(successes)


def run_status_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status messages the ingest sends, derived from task outcomes and appended to the status table."""
    store = Warehouse.fresh(spark, "status")
    store.append("status", status_messages(HrTables(spark, tables_dir).task_runs), "messages")
    return store.appended("status")


def failed_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with a failure: first failing task, attempts, recovery, file, blocked tasks."""
    runs = distinct_attempts(HrTables(spark, tables_dir).task_runs).withColumn("task_id", _task_id())
    rank = F.array_position(F.array(*[F.lit(t) for t in TASK_ORDER]), F.col("task_id"))
    runs = runs.withColumn("task_rank", F.when(rank > 0, rank).otherwise(F.lit(len(TASK_ORDER) + 1)))
    per_run = runs.groupBy("run_id").agg(
        F.min(F.when(F.col("state") == "failed", F.struct("task_rank", "task_id"))).alias("ff"),
        F.sum((F.col("state") == "upstream_failed").cast("long")).alias("downstream_blocked"),
        F.max(paths.base_name("file_path")).alias("file_name"),
    ).where(F.col("ff").isNotNull())
    per_task = runs.groupBy("run_id", "task_id").agg(
        F.count("*").alias("attempts"),
        F.max((F.col("state") == "success").cast("int")).alias("_ok"),
    )
    return per_run.join(
        per_task, (per_run.run_id == per_task.run_id) & (F.col("ff.task_id") == per_task.task_id)
    ).select(
        per_run.run_id,
        F.col("ff.task_id").alias("failed_task"),
        "attempts",
        (F.col("_ok") == 1).alias("recovered"),
        "file_name",
        F.col("downstream_blocked").cast("long").alias("downstream_blocked"),
    )


def instant(ts: str = "ts") -> F.Column:
    """UTC instant of ISO-8601 text with fraction and offset."""
    c = F.col(ts)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX")),
    )


def run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: start, end and duration in UTC, and how it ended."""
    runs = distinct_attempts(HrTables(spark, tables_dir).task_runs).withColumn("at", instant())
    archive = _task_id() == "archive_file"
    agg = runs.groupBy("run_id").agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.max((archive & (F.col("state") == "success")).cast("int")).alias("_ok"),
        F.sum(archive.cast("int")).alias("_archive"),
        F.sum((archive & (F.col("state") == "skipped")).cast("int")).alias("_skipped"),
    )
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    final = (
        F.when(F.col("_ok") == 1, F.lit("success"))
        .when((F.col("_archive") > 0) & (F.col("_archive") == F.col("_skipped")), F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )
    return agg.select("run_id", "started_at", "ended_at", seconds.cast("double").alias("seconds"),
                      final.alias("final_state"))
