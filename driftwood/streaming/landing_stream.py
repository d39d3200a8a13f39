"""Ingest landing files as a stream: one new file per micro-batch.

Sources
  :func:`landing_file_stream` streams a landing folder with the binary-file
  source (name glob, ``maxFilesPerTrigger``), giving listing rows
  ``path, modification_time, length, content``. Any other streaming DataFrame
  with those columns works too, for example a stream over a listing table.

Processing (``foreachBatch``)
  Each micro-batch runs the batch ingest's steps on its files: quarantine
  rejects, log new schema versions, merge into the table, archive, record the
  ledger and emit status events. The table is a :class:`KeyedTable`, so a merge
  writes the batch's own rows and no others. The last write is one journal
  record with the ledger and status rows, which commits the micro-batch; a file
  is in the table before it is in the ledger.
  A micro-batch cut short is replayed by Structured Streaming with the same
  id after a restart and takes the place of its own earlier writes, so no file is
  loaded twice or skipped.

A key's rows are those of the file that arrived last or, with
``late_files_lose``, of the file dated last. Every stored row carries that order,
so neither way reads what earlier micro-batches brought.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.functions import paths
from driftwood.functions.documents import REASON_LEAF_CLASH, leaf_set_fingerprint, parse_files
from driftwood.functions.schema_text import struct_text
from driftwood.operators.flatten import Layout
from driftwood.operators.versions import charsort_digest, latest_logged
from driftwood.plans.common import DEFAULT_LOAD_TS, employee_view, ts_literal, valid
from driftwood.plans.ingest_jobs import LEDGER_COLUMNS, LOG_COLUMNS
from driftwood.plans.merge_jobs import Batch, batch_of
from driftwood.plans.scheduler_jobs import SUCCESS_MESSAGE
from driftwood.sources import landing as landing_src
from driftwood.sources.keyed_table import SOURCE, KeyedTable, source
from driftwood.sources.records import RecordFolder
from driftwood.sources.warehouse import Warehouse

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content string"

# One journal record per micro-batch holds all of its bookkeeping rows, told
# apart by ``kind``; writing it is the micro-batch's commit.
JOURNAL_SCHEMA = (
    "kind string, batch_id long, path string, modification_time timestamp, "
    "length bigint, file_name string, status string, failed_stage string, message string, "
    "reason string, processed_at timestamp, id bigint, schema string, version string, "
    "load_timestamp timestamp"
)
JOURNAL_VIEWS = {
    "status": ["batch_id", "path", "modification_time", "file_name", "status", "failed_stage",
               "message", "processed_at"],
    "ledger": ["path", "modification_time", "length", "processed_at"],
    "log": ["id", "schema", "version", "file_name", "load_timestamp"],
    "quarantine": ["path", "modification_time", "length", "file_name", "reason", "failed_stage"],
}


def landing_file_stream(spark: SparkSession, landing_dir: str,
                        glob: str = paths.DATA_FILE_GLOB, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the data files of a landing folder, oldest first, as listing rows."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # A file may be moved between a stop and the replay of its micro-batch.
        .option("ignoreMissingFiles", "true")
        .load(landing_dir)
        .select(
            F.col("path"), F.col("modificationTime").alias("modification_time"),
            F.col("length"), F.col("content").cast("string").alias("content"),
        )
    )


# How a stream keeps its checkpoint. With one file in a micro-batch, most of its time would go there.
CHECKPOINT_SETTINGS = {
    # Create each small file and rename it, without looking up links and permissions first.
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    # The list of all files taken so far is written anew after this many micro-batches.
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    # Looking for old parts of that list reads the names of all parts in each micro-batch. They are small, and stay.
    "spark.sql.streaming.fileSource.log.deletion": "false",
}


@contextmanager
def quick_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Keep checkpoints by these settings meanwhile; one that the session was given is left as it is."""
    added = {name: value for name, value in CHECKPOINT_SETTINGS.items() if name not in spark.conf.getAll}
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def _utc_text(time: datetime) -> str:
    return time.astimezone(timezone.utc).isoformat(timespec="microseconds")


class StreamInterrupted(RuntimeError):
    """Raised inside a micro-batch when a stop was requested there."""


class LandingStreamIngest:
    """Merge each micro-batch of landing files into a warehouse.

    ``employees``, ``ledger`` and ``schema_log`` are the tables the warehouse
    starts from; without ``employees`` the first loaded file creates the table.
    ``late_files_lose`` turns on the file-date guard. Without a ``load_ts`` each
    micro-batch is stamped with the second it is loaded. ``stop_in_batch`` stops
    the stream inside that micro-batch, right after its table write (used to
    exercise recovery). A warehouse belongs to one stream checkpoint.
    """

    def __init__(self, spark: SparkSession, store: Warehouse, employees: DataFrame | None,
                 ledger: DataFrame, schema_log: DataFrame, load_ts: datetime | None = DEFAULT_LOAD_TS,
                 late_files_lose: bool = False, stop_in_batch: int | None = None):
        self.spark = spark
        self.store = store
        self.rows = KeyedTable(spark, f"{store.root}/employee_rows")
        self.journal = RecordFolder(spark, f"{store.root}/journal")
        self.base_employees = employees
        self.base_ledger = ledger.select(*LEDGER_COLUMNS)
        self.base_log = schema_log.select(*LOG_COLUMNS)
        self.load_ts = load_ts
        self.late_files_lose = late_files_lose
        self.stop_in_batch = stop_in_batch
        self._cached: dict | None = None

    # State -------------------------------------------------------------------

    def _journal(self, kind: str) -> DataFrame | None:
        if not self.journal.names():
            return None
        journal = self.spark.read.schema(JOURNAL_SCHEMA).json(self.journal.root)
        return journal.where(F.col("kind") == kind).select(*JOURNAL_VIEWS[kind])

    def schema_log(self) -> DataFrame:
        """The version log: the base rows plus those logged by committed micro-batches."""
        added = self._journal("log")
        return self.base_log if added is None else self.base_log.unionByName(added)

    def ledger(self) -> DataFrame:
        added = self._journal("ledger")
        return self.base_ledger if added is None else self.base_ledger.unionByName(added)

    def _log_state(self, batch_id: int) -> dict:
        # Micro-batches of one run are sequential: the newest logged version is
        # read once, then carried on the driver.
        if self._cached is None or self._cached["next"] != batch_id:
            top, digest = latest_logged(self.schema_log())
            return {"log_id": top, "digest": digest}
        return dict(self._cached)

    def table(self) -> DataFrame | None:
        """The employee table as the last micro-batch left it."""
        found = self.rows.read()
        return self.base_employees if found is None else found

    # Table -----------------------------------------------------------------------

    def _stored_rows(self) -> DataFrame:
        """The rows the table starts from, older than every file or as old as their files' dates."""
        stored = self.base_employees
        if not self.late_files_lose:
            return stored.withColumn(SOURCE, source(F.lit(-2**63), F.lit("")))
        # A key's stored rows are one source, as old as the newest of them.
        day = F.unix_date(paths.source_order_date(F.col("file_name")))
        newest = stored.where("id IS NOT NULL").groupBy("id").agg(F.max(day).alias("_day"))
        return stored.join(newest, "id", "left").withColumn(SOURCE, source(F.col("_day"), F.lit(""))).drop("_day")

    def _file_rows(self, files: DataFrame, layout: Layout, load_ts: datetime) -> DataFrame:
        """Flat rows of parsed files with the order in which files replace each other's rows."""
        arrived = F.unix_micros("modification_time")
        if self.late_files_lose:
            day = F.unix_date(paths.source_order_date(F.col("file_name")))
            order = source(day, F.concat(F.format_string("%020d", arrived), F.col("path")))
        else:
            order = source(arrived, F.col("path"))
        batch = batch_of(files, None, load_ts, layout=layout)
        return Batch(batch.files, batch.rows.withColumn(SOURCE, order)).table_rows()

    def merge(self, rows: DataFrame, run: str) -> None:
        """Put a micro-batch's rows into the table."""
        if self.base_employees is not None and self.rows.version() is None:
            self.rows.create(self._stored_rows())
        self.rows.merge(rows, run)

    def keep_copies(self, files: DataFrame, batch_id: int, run: str) -> None:
        """Archive the loaded files; the copies count only once the journal commits the batch."""
        self.store.append("archive", files.select(
            F.lit(batch_id).cast("long").alias("batch_id"), paths.archive_path("path").alias("path"),
            "modification_time", "length", F.col("text").alias("content")), run)

    # One micro-batch -----------------------------------------------------------

    def run_name(self, batch_id: int) -> str:
        return f"b{batch_id:09d}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run = self.run_name(batch_id)
        if self._cached is None and f"{run}.json" in self.journal.names():
            return  # it was committed just before a stop
        load_ts = self.load_ts or datetime.now(timezone.utc).replace(microsecond=0)
        files = landing_src.data_files(batch.select("path", "modification_time", "length", "content"))
        checked = parse_files(files.withColumn("text", F.col("content"))).persist()
        # One row per file of this micro-batch: bounded by maxFilesPerTrigger.
        meta = sorted(
            checked.select(
                "path", "modification_time", "length", "file_name", "reason", "failed_stage",
                "record_schema", "leaves", leaf_set_fingerprint("leaves").alias("fingerprint"),
            ).collect(),
            key=lambda r: (r["modification_time"], r["path"]),
        )
        state = self._log_state(batch_id)
        good_meta = [r for r in meta if r["reason"] is None]
        # Files whose leaves clash still parse, and are versioned before the merge rejects them.
        versioned = [r for r in meta if r["reason"] in (None, REASON_LEAF_CLASH)]
        log_rows = []
        for r in versioned:
            if state["digest"] is None or r["fingerprint"] != state["digest"]:
                state["log_id"] += 1
                text = struct_text(r["record_schema"])
                log_rows.append((state["log_id"], text, charsort_digest(text), r["file_name"], load_ts))
            state["digest"] = r["fingerprint"]
        if good_meta:
            good = valid(checked)
            layout = Layout.of_leaves(leaf for r in good_meta for leaf in r["leaves"])
            self.merge(self._file_rows(good, layout, load_ts), run)
            self.keep_copies(good, batch_id, run)
        if self.stop_in_batch is not None and batch_id == self.stop_in_batch:
            raise StreamInterrupted(f"stopped inside micro-batch {batch_id}")
        journal = [
            {"kind": "quarantine", "path": r["path"], "modification_time": r["modification_time"],
             "length": r["length"], "file_name": r["file_name"], "reason": r["reason"],
             "failed_stage": r["failed_stage"]}
            for r in meta if r["reason"] is not None
        ]
        journal += [
            {"kind": "log", "id": i, "schema": text, "version": version, "file_name": name,
             "load_timestamp": ts}
            for i, text, version, name, ts in log_rows
        ]
        journal += [
            {"kind": "ledger", "path": r["path"], "modification_time": r["modification_time"],
             "length": r["length"], "processed_at": load_ts}
            for r in good_meta
        ]
        journal += [
            {"kind": "status", "path": r["path"], "modification_time": r["modification_time"],
             "file_name": r["file_name"], "status": "Fail" if r["failed_stage"] else "Success",
             "failed_stage": r["failed_stage"],
             "message": f"Task {r['failed_stage']} failed." if r["failed_stage"] else SUCCESS_MESSAGE,
             "batch_id": batch_id, "processed_at": None if r["failed_stage"] else load_ts}
            for r in meta
        ]
        # Written last: the journal record is the micro-batch's commit.
        self.journal.add(f"{run}.json", "".join(json.dumps(j, default=_utc_text) + "\n" for j in journal))
        checked.unpersist()
        state["next"] = batch_id + 1
        self._cached = state

    def start(self, source: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run the stream until every available file is processed, one per trigger."""
        return (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Start the stream and wait for it to drain (re-raising a failure)."""
        with quick_checkpoints(self.spark):
            query = self.start(source, checkpoint)
            query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # Results ------------------------------------------------------------------

    def final_table(self) -> DataFrame:
        return employee_view(self.table())

    def backlog_lag(self) -> DataFrame:
        """How long each micro-batch's file had waited when it was loaded; nulls if it never was.

        The wait is negative for a file dated after its load.
        """
        waited = F.unix_micros("processed_at") - F.unix_micros("modification_time")
        return self._journal("status").select(
            "batch_id", "path", "modification_time", F.col("processed_at").alias("load_timestamp"),
            (waited / 1_000_000).alias("lag_seconds"))

    def status(self) -> DataFrame:
        return self._journal("status")

    def new_ledger_rows(self) -> DataFrame:
        return self._journal("ledger")

    def quarantine(self) -> DataFrame | None:
        return self._journal("quarantine")

    def archive(self) -> DataFrame | None:
        """Archived copies of the committed micro-batches' loaded files."""
        copies, status = self.store.appended("archive"), self._journal("status")
        if copies is None or status is None:
            return None
        return copies.join(status.select("batch_id").distinct(), "batch_id", "left_semi").drop("batch_id")


def record_arrivals(source: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Run a stream of listing rows to its end and return which micro-batch took each file.

    Only ``path`` and ``modification_time`` are read. A micro-batch adds one record
    to ``folder``, named for its id, so a replay doesn't add to it. The folder
    belongs to one checkpoint.
    """
    spark = source.sparkSession
    records = RecordFolder(spark, folder)

    def note(batch: DataFrame, batch_id: int) -> None:
        # One row per file of this micro-batch: bounded by maxFilesPerTrigger.
        taken = [{"batch_id": batch_id, "path": r["path"], "arrived": r["arrived"]} for r in batch.collect()]
        try:
            records.add(f"{batch_id:012d}.json", "".join(json.dumps(t) + "\n" for t in taken))
        except FileExistsError:
            pass  # it was noted just before a stop, and a replay has the same files

    files = source.select("path", F.unix_micros("modification_time").alias("arrived"))
    with quick_checkpoints(spark):
        (files.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    schema = "batch_id long, path string, arrived long"
    noted = spark.read.schema(schema).json(folder) if records.names() else spark.createDataFrame([], schema)
    return noted.select("batch_id", "path", F.timestamp_micros("arrived").alias("modification_time"))
