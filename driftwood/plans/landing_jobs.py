"""Jobs over the landing listing and the ledger: what is there, what is pending.

None of these read file contents, so they scan only the listing columns
(the Parquet reader prunes ``content``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import paths
from driftwood.operators.sequence import number_rows
from driftwood.plans.common import DEFAULT_LOAD_TS, HrTables, ts_literal
from driftwood.sources import landing as landing_src
from driftwood.sources.warehouse import Warehouse

LISTING = ["path", "modification_time", "length"]


def manifest(landing: DataFrame) -> DataFrame:
    """Data files with base name, name date, modification time and size."""
    files = landing_src.data_files(landing.select(*LISTING))
    return files.select("path", "file_name", "file_date", "modification_time", "length")


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List landing data files with their name, name date, time and size."""
    return manifest(HrTables(spark, tables_dir).landing)


def numbered_pending(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending data files numbered 1, 2, ... in file order."""
    files = landing_src.pending(landing_src.data_files(landing.select(*LISTING)), ledger)
    return number_rows(files, [landing_src.file_order()], "file_seq")


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing data files not yet in the ledger, numbered in processing order."""
    hr = HrTables(spark, tables_dir)
    return numbered_pending(hr.landing, hr.ledger).select("path", "modification_time", "file_seq")


def first_pending(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """The first pending data file in file order, as zero or one row."""
    files = landing_src.pending(landing_src.data_files(landing.select(*LISTING)), ledger)
    first = files.select(F.min(landing_src.file_order()).alias("o"))
    return files.join(first, landing_src.file_order() == F.col("o"), "left_semi")


def pick_next_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file the next scheduled run would pick, or no row."""
    hr = HrTables(spark, tables_dir)
    return first_pending(hr.landing, hr.ledger).select("path", "modification_time")


def stray_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that are not data files, with their extension."""
    landing = HrTables(spark, tables_dir).landing.select(*LISTING)
    return landing_src.stray_files(landing).select(
        "path", "modification_time", "length", paths.extension("path").alias("extension")
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-file paths delivered more than once, and whether the content changed."""
    files = HrTables(spark, tables_dir).data_files()
    return (
        files.groupBy("path")
        .agg(
            F.count("*").alias("copies"),
            F.min("modification_time").alias("first_modification_time"),
            F.max("modification_time").alias("last_modification_time"),
            F.countDistinct(F.sha2(F.col("content"), 256)).alias("_versions"),
        )
        .where(F.col("copies") >= 2)
        .select("path", "copies", "first_modification_time", "last_modification_time",
                (F.col("_versions") > 1).alias("content_changed"))
    )


def landing_backlog_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files and bytes per sending unit and name date."""
    hr = HrTables(spark, tables_dir)
    files = landing_src.pending(landing_src.data_files(hr.landing.select(*LISTING)), hr.ledger)
    return (
        files.groupBy(paths.unit("path").alias("unit"), F.col("file_date"))
        .agg(F.count("*").alias("files"), F.sum("length").cast("long").alias("bytes"))
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One entry per consumed copy: earliest processing, smallest length then."""
    first = ledger.groupBy("path", "modification_time").agg(
        F.min("processed_at").alias("processed_at"), F.count("*").alias("records")
    )
    length = (
        ledger.join(first.select("path", "modification_time", "processed_at"),
                    ["path", "modification_time", "processed_at"], "left_semi")
        .groupBy("path", "modification_time").agg(F.min("length").alias("length"))
    )
    return first.join(length, ["path", "modification_time"]).select(
        "path", "modification_time", "length", "processed_at", "records"
    )


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the ledger and replace it with the compacted copy."""
    hr = HrTables(spark, tables_dir)
    store = Warehouse.fresh(spark, "ledger_compaction")
    return store.compact("ledger", compact_ledger, hr.ledger)


def archive_rows(files: DataFrame, processed_at: datetime) -> DataFrame:
    """Ledger rows for consumed files, with the archive location of each."""
    return files.select(
        "path", "modification_time", "length",
        paths.archive_path("path").alias("archive_path"),
        ts_literal(processed_at).alias("processed_at"),
    )


def archive_processed_files(spark: SparkSession, tables_dir: str,
                            load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Record every loadable pending file in the ledger and archive its content."""
    from driftwood.plans.ingest_jobs import IngestJob

    hr = HrTables(spark, tables_dir)
    job = IngestJob(spark, hr, Warehouse.fresh(spark, "archive"), load_ts)
    return job.run_archive_only()
