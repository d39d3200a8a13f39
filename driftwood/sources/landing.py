"""Landing folder listings, the processed-file ledger and file order.

A landing listing has one row per file copy seen in the landing folders:
``path, modification_time, length, content`` (the shape a binary-file
listing gives once its bytes are read as text). The ledger records consumed
copies as ``path, modification_time, length, processed_at``.

A copy is *pending* when the ledger holds no row with the same path and
modification time, so a redelivered file (same path, later time) is pending
again. Pending files are processed in *file order*: the date in the base name
(invalid dates last), then path, then modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions import paths
from driftwood.operators.merge import shuffled

COPY_KEY = ["path", "modification_time"]


def data_files(landing: DataFrame) -> DataFrame:
    """Data-file rows of a listing, with ``file_name`` and ``file_date`` added."""
    return (
        landing.filter(paths.is_data_file("path"))
        .withColumn("file_name", paths.base_name("path"))
        .withColumn("file_date", paths.file_date(F.col("file_name")))
    )


def stray_files(landing: DataFrame) -> DataFrame:
    """Listing rows an ingest must ignore: names not matching the data-file glob."""
    return landing.filter(~paths.is_data_file("path"))


def pending(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Copies whose (path, modification_time) the ledger does not hold.

    A left anti join: ledger duplicates change nothing, and the planner is free
    to broadcast whichever side is small at run time. File contents stay out of
    it; only those of pending copies are read further, without sorting them.
    """
    consumed = ledger.select(*COPY_KEY)
    if "content" not in files.columns:
        return files.join(consumed, COPY_KEY, "left_anti")
    return files.join(shuffled(files.select(*COPY_KEY).join(consumed, COPY_KEY, "left_anti")), COPY_KEY, "left_semi")


def file_order(name: str = "file_name") -> F.Column:
    """Orderable struct giving file order: name date (invalid last), path, time."""
    return F.struct(
        paths.file_order_date(F.col(name)).alias("d"),
        F.col("path").alias("p"),
        F.col("modification_time").alias("t"),
    )


def arrival_order() -> F.Column:
    """Orderable struct giving arrival order: modification time, then path."""
    return F.struct(F.col("modification_time").alias("t"), F.col("path").alias("p"))
