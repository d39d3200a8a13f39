"""The ingest: version schemas, flatten, align, replace by key, record and report.

One :class:`IngestJob` run takes pending landing files and

1. quarantines files that cannot be loaded, with the reason;
2. appends a version-log row for each file parsing as objects whose leaf set
   differs from the previous one;
3. merges the loadable files, in order, into the employee table: staged
   first, then published from the staged copy;
4. appends the loaded files to the ledger (last, so a failed run leaves them
   pending) and archives their content under the archive path;
5. appends one status event per file and stage.

Every append is keyed by the run id, so a rerun after a failure at any stage
replaces the earlier attempt's rows instead of adding to them. A merge that the
stopped run had published already is not done again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import paths
from driftwood.functions.documents import STAGE_PERSIST_DATA, STAGE_SCHEMA_VERSION
from driftwood.operators.merge import shuffled
from driftwood.operators.versions import assign_versions, new_log_rows
from driftwood.plans.common import (
    DEFAULT_LOAD_TS, HrTables, employee_view, parsable, parsed, ts_literal, valid,
)
from driftwood.plans.landing_jobs import archive_rows
from driftwood.plans.merge_jobs import Batch, batch_of, merged_table
from driftwood.plans.scheduler_jobs import SUCCESS_MESSAGE
from driftwood.sources import landing as landing_src
from driftwood.sources.warehouse import Warehouse

# Points at which a run can be told to stop, in pipeline order.
STOP_AFTER_SCHEMA_LOG = "schema_version"
STOP_AFTER_STAGING = "staging"
STOP_AFTER_PUBLISH = "publish"

LEDGER_COLUMNS = ["path", "modification_time", "length", "processed_at"]
LOG_COLUMNS = ["id", "schema", "version", "file_name", "load_timestamp"]
STATUS_COLUMNS = ["path", "modification_time", "file_name", "status", "failed_stage", "message"]


class IngestInterrupted(RuntimeError):
    """Raised when a run stops at a requested stage."""

    def __init__(self, stage: str):
        super().__init__(f"ingest stopped after {stage}")
        self.stage = stage


def status_events(parsed_files: DataFrame) -> DataFrame:
    """One event per file: loaded, or the stage at which it fails."""
    failed = F.col("failed_stage").isNotNull()
    return parsed_files.select(
        "path", "modification_time", "file_name",
        F.when(failed, F.lit("Fail")).otherwise(F.lit("Success")).alias("status"),
        "failed_stage",
        F.when(failed, F.concat(F.lit("Task "), F.col("failed_stage"), F.lit(" failed.")))
        .otherwise(F.lit(SUCCESS_MESSAGE)).alias("message"),
    )


def stage_events(parsed_files: DataFrame) -> DataFrame:
    """One event per file and stage it reached: the schema check, then the merge."""
    both = F.array(F.lit(STAGE_SCHEMA_VERSION), F.lit(STAGE_PERSIST_DATA))
    reached = F.when(F.col("failed_stage") == STAGE_SCHEMA_VERSION, F.slice(both, 1, 1)).otherwise(both)
    failed = F.col("stage").eqNullSafe(F.col("failed_stage"))
    return parsed_files.select(
        "path", "modification_time", "file_name", "failed_stage", F.explode(reached).alias("stage"),
    ).select(
        "path", "modification_time", "file_name", "stage",
        F.when(failed, F.lit("Fail")).otherwise(F.lit("Success")).alias("status"),
        F.when(failed, F.col("failed_stage")).alias("failed_stage"),
        F.when(failed, F.concat(F.lit("Task "), F.col("stage"), F.lit(" failed.")))
        .when(F.col("stage") == STAGE_PERSIST_DATA, F.lit(SUCCESS_MESSAGE))
        .otherwise(F.concat(F.lit("Task "), F.col("stage"), F.lit(" succeeded."))).alias("message"),
    )


class IngestJob:
    """A batch ingest of a landing listing into a warehouse.

    ``hr`` supplies the feed's tables: the landing listing, and the ledger,
    employee table and version log the warehouse starts from. A run that stopped
    is taken up by the next one, with its load time (by default the current
    second); a finished run is never repeated.
    """

    def __init__(self, spark: SparkSession, hr: HrTables, store: Warehouse,
                 load_ts: datetime | None = None, ignore_ledger: bool = False,
                 start_empty: bool = False):
        self.spark = spark
        self.hr = hr
        self.store = store
        self.load_ts = load_ts or datetime.now(timezone.utc).replace(microsecond=0)
        self.ignore_ledger = ignore_ledger
        self.start_empty = start_empty
        self.run_id: str | None = None

    # State ------------------------------------------------------------------

    def ledger(self) -> DataFrame:
        base = None if self.start_empty else self.hr.ledger.select(*LEDGER_COLUMNS)
        current = self.store.current("ledger", base, exclude_run=self.run_id)
        if current is None:
            return self.spark.createDataFrame(
                [], "path string, modification_time timestamp, length bigint, processed_at timestamp")
        return current

    def schema_log(self) -> DataFrame:
        base = None if self.start_empty else self.hr.schema_log.select(*LOG_COLUMNS)
        current = self.store.current("schema_log", base, exclude_run=self.run_id)
        if current is None:
            return self.spark.createDataFrame(
                [], "id bigint, schema string, version string, file_name string, load_timestamp timestamp")
        return current

    def published_log(self) -> DataFrame:
        """The version log including this run's rows."""
        base = None if self.start_empty else self.hr.schema_log.select(*LOG_COLUMNS)
        current = self.store.current("schema_log", base)
        return current if current is not None else self.schema_log()

    def employees(self) -> DataFrame | None:
        published = self.store.published("employees")
        if published is not None:
            return published
        return None if self.start_empty else self.hr.stored_employees()

    def pending(self, first_only: bool = False) -> DataFrame:
        files = self.hr.data_files()
        if not self.ignore_ledger:
            files = landing_src.pending(files, self.ledger())
        if first_only:
            first = files.select(F.min(landing_src.file_order()).alias("o"))
            files = files.join(first, landing_src.file_order() == F.col("o"), "left_semi")
        return files

    # Steps -------------------------------------------------------------------

    def checked(self, files: DataFrame) -> DataFrame:
        """Parsed files with the reason to reject them, if any; a stricter ingest adds its own."""
        return files

    def batch(self, good: DataFrame, table: DataFrame | None) -> Batch:
        """The flat rows to merge."""
        return batch_of(good, table, self.load_ts)

    def log_versions(self, good: DataFrame) -> DataFrame:
        versioned = assign_versions(good, [landing_src.file_order()], self.schema_log())
        rows = new_log_rows(versioned, self.load_ts)
        self.store.append("schema_log", rows, self.run_id)
        return rows

    def run(self, first_only: bool = False, stop_after: str | None = None) -> DataFrame:
        """Run the ingest; returns the published employee table."""
        self.run_id, self.load_ts = self.store.begin_run(self.load_ts)
        listing = self.pending(first_only)
        cached = parsed(listing)
        files = self.checked(cached)
        rejected = files.where(F.col("reason").isNotNull()).select(
            "path", "modification_time", "length", "file_name", "reason", "failed_stage")
        self.store.append("quarantine", rejected, self.run_id)
        good = valid(files)
        has_good = not good.isEmpty()
        # The schema step runs before the merge, so a file whose leaves clash
        # is still versioned; only files that do not parse as objects are not.
        # A single scheduled run changes nothing for a rejected file.
        # A rejected file stays pending; its schema is logged by the first run only.
        self.log_versions(good if first_only else self.not_rejected_before(parsable(files)))
        if stop_after == STOP_AFTER_SCHEMA_LOG:
            raise IngestInterrupted(stop_after)

        table = self.employees()
        if has_good and not self.store.published_by("employees", self.run_id):
            staged = self.store.stage("employees", merged_table(table, self.batch(good, table)), self.run_id)
            if stop_after == STOP_AFTER_STAGING:
                raise IngestInterrupted(stop_after)
            table = self.store.publish("employees", staged)
        elif stop_after == STOP_AFTER_STAGING:
            raise IngestInterrupted(stop_after)
        if stop_after == STOP_AFTER_PUBLISH:
            raise IngestInterrupted(stop_after)

        self.archive(good, listing)
        self.store.append("status", stage_events(files), f"{self.run_id}-{uuid.uuid4().hex[:8]}")
        cached.unpersist()
        self.store.finish_run(self.run_id, self.load_ts)
        if table is None:
            return employee_view(self.spark.createDataFrame([], "id string"))
        return employee_view(table)

    def not_rejected_before(self, files: DataFrame) -> DataFrame:
        rejected = self.store.appended("quarantine", exclude_run=self.run_id)
        if rejected is None:
            return files
        return files.join(rejected.select("path", "modification_time"), ["path", "modification_time"], "left_anti")

    def archive(self, good: DataFrame, listing: DataFrame) -> DataFrame:
        """Append loaded files to the ledger and copy their content to the archive path."""
        rows = archive_rows(good, self.load_ts)
        loaded = listing.join(shuffled(good.select("path", "modification_time")), ["path", "modification_time"],
                              "left_semi")
        self.store.append(
            "archive",
            loaded.select(paths.archive_path("path").alias("path"), "modification_time", "length", "content"),
            self.run_id,
        )
        self.store.append("ledger", rows.select(*LEDGER_COLUMNS), self.run_id)
        return rows

    def run_archive_only(self) -> DataFrame:
        """Record and archive every loadable pending file without merging it."""
        self.run_id, self.load_ts = self.store.begin_run(self.load_ts)
        listing = self.pending()
        good = valid(parsed(listing))
        self.archive(good, listing)
        self.store.finish_run(self.run_id, self.load_ts)
        out = self.store.appended("ledger").select("path", "modification_time")
        return archive_rows(good, self.load_ts).join(out, ["path", "modification_time"], "left_semi")

    def record_failure(self, stage: str) -> None:
        """One status event for an attempt that stopped at ``stage``, naming no file."""
        event = self.spark.createDataFrame(
            [(None, None, None, stage, "Fail", stage, f"Task {stage} failed.")],
            "path string, modification_time timestamp, file_name string, stage string, status string, "
            "failed_stage string, message string",
        )
        self.store.append("status", event, f"{self.run_id}-{uuid.uuid4().hex[:8]}")


def hr_ingest_all_pending(spark: SparkSession, tables_dir: str,
                          load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load every pending landing file, in file order, into the employee table."""
    job = IngestJob(spark, HrTables(spark, tables_dir), Warehouse.fresh(spark, "ingest"), load_ts)
    return job.run()


def hr_ingest_run(spark: SparkSession, tables_dir: str,
                  load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """One scheduled run: load only the first pending file."""
    job = IngestJob(spark, HrTables(spark, tables_dir), Warehouse.fresh(spark, "run"), load_ts)
    return job.run(first_only=True)


def hr_rebuild_from_landing(spark: SparkSession, tables_dir: str,
                            load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Rebuild the table from nothing by replaying every landing data file."""
    job = IngestJob(spark, HrTables(spark, tables_dir), Warehouse.fresh(spark, "rebuild"), load_ts,
                    ignore_ledger=True, start_empty=True)
    return job.run()


def hr_ingest_rerun_after_failure(spark: SparkSession, tables_dir: str,
                                  load_ts: datetime = DEFAULT_LOAD_TS,
                                  stop_after: str = STOP_AFTER_STAGING) -> DataFrame:
    """Stop a first attempt at ``stop_after``, then rerun it to completion."""
    hr = HrTables(spark, tables_dir)
    store = Warehouse.fresh(spark, "rerun")
    first = IngestJob(spark, hr, store, load_ts)
    try:
        first.run(stop_after=stop_after)
    except IngestInterrupted as stopped:
        first.record_failure(stopped.stage)
    return IngestJob(spark, hr, store, load_ts).run()


def persist_file_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                     modification_time: datetime | None = None,
                     load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge one landing file into the employee table (create it if absent).

    Without a path, the first loadable pending file in file order is taken.
    """
    hr = HrTables(spark, tables_dir)
    if path is not None:
        wanted = hr.data_files().where(F.col("path") == path)
        if modification_time is not None:
            wanted = wanted.where(F.col("modification_time") == ts_literal(modification_time))
        chosen = parsed(wanted)
        if chosen.isEmpty():
            raise ValueError(f"there is no landing file {path}")
        bad = chosen.where(F.col("reason").isNotNull()).select("reason").limit(1).collect()
        if bad:
            raise ValueError(f"{path} cannot be loaded: {bad[0]['reason']}")
    else:
        pending = valid(parsed(hr.pending_files()))
        first = pending.select(F.min(landing_src.file_order()).alias("o"))
        chosen = pending.join(first, landing_src.file_order() == F.col("o"), "left_semi")
    store = Warehouse.fresh(spark, "persist")
    table = hr.stored_employees()
    merged = merged_table(table, batch_of(valid(chosen), table, load_ts))
    return employee_view(store.replace("employees", merged))


def ingest_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status event per pending file, appended to a status table."""
    hr = HrTables(spark, tables_dir)
    store = Warehouse.fresh(spark, "status")
    events = status_events(parsed(hr.pending_files()))
    store.append("status", events, "events")
    return store.appended("status").select(*STATUS_COLUMNS)


def jdbc_publish_employees(spark: SparkSession, tables_dir: str,
                           load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Ingest, publish table and log to an embedded database over JDBC, read back."""
    from driftwood.sources.jdbc import embedded_url, publish, read_table

    hr = HrTables(spark, tables_dir)
    store = Warehouse.fresh(spark, "jdbc")
    job = IngestJob(spark, hr, store, load_ts)
    job.run()
    url = embedded_url()
    employees = store.published("employees")
    if employees is None:
        employees = hr.employees
    publish(employees, url, "employees")
    publish(job.published_log(), url, "schema_history")
    back = read_table(spark, url, "employees")
    return employee_view(back)
