"""Schema-version assignment over files in order.

A file's schema is its set of ``(leaf path, type)``; a field null in every
record counts as text. Walking the files in order, a file opens a new version
when its set differs from the previous file's; the first file is compared with
the schema text at the highest id of the stored log. Ids continue from that
id by one per new version, so A, B, A opens two versions.

"Differs from the previous file" is a lag and "ids so far" a running count,
both over a global order. They are computed with range-partitioned numbering
(see :mod:`driftwood.operators.sequence`), never in one task.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.documents import charsort_fingerprint, leaf_set_fingerprint
from driftwood.functions.schema_text import logged_schema_leaves, struct_text_udf
from driftwood.operators.sequence import ranged_partitions


def leaf_set_digest(leaves) -> str:
    """Python twin of :func:`leaf_set_fingerprint` for leaves parsed on the driver."""
    items = sorted(f"{l['path']}:{'string' if l['type'] == 'null' else l['type']}" for l in leaves)
    return hashlib.sha256(",".join(items).encode("utf-8")).hexdigest()


def charsort_digest(text: str) -> str:
    """Python twin of :func:`charsort_fingerprint` for one schema text."""
    return hashlib.sha256("".join(sorted(text.replace(" ", ""))).encode("utf-8")).hexdigest()


def latest_logged(log: DataFrame):
    """(highest id, leaf-set digest of its schema text); (0, None) for an empty log."""
    row = log.agg(F.max_by("schema", "id").alias("schema"), F.max("id").alias("id")).collect()[0]
    if row["id"] is None:
        return 0, None
    return int(row["id"]), leaf_set_digest(logged_schema_leaves(row["schema"]))


def assign_versions(files: DataFrame, order: list[Column], log: DataFrame | None,
                    seq: str = "file_seq") -> DataFrame:
    """Add ``file_seq``, ``fingerprint``, ``is_new`` and ``version_id`` to parsed files.

    ``files`` must be parsable (records are objects) and carry ``leaves``.
    One range-partitioned pass: inside a partition the previous file is a lag;
    across partitions only each partition's count, first and last fingerprint
    and number of changes reach the driver, which turns them into offsets.
    """
    base_id, base_digest = latest_logged(log) if log is not None else (0, None)
    spark = files.sparkSession
    ranged, keys = ranged_partitions(
        files.withColumn("fingerprint", leaf_set_fingerprint("leaves")), order)
    w = Window.partitionBy("_pid").orderBy("_mono")
    local = (
        ranged.withColumn("_n", F.row_number().over(w))
        .withColumn("_prev", F.lag("fingerprint").over(w))
        .withColumn("_change", (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("fingerprint"))).cast("long"))
    )
    stats = local.groupBy("_pid").agg(
        F.count("*").alias("n"),
        F.min_by("fingerprint", "_mono").alias("first"),
        F.max_by("fingerprint", "_mono").alias("last"),
        F.sum("_change").alias("changes"),
    ).collect()
    rows, prev_last, seen, opened = [], base_digest, 0, 0
    for st in sorted(stats, key=lambda r: r["_pid"]):
        first_new = prev_last is None or st["first"] != prev_last
        rows.append((int(st["_pid"]), seen, opened, bool(first_new)))
        seen += int(st["n"])
        opened += int(first_new) + int(st["changes"] or 0)
        prev_last = st["last"]
    # One row per partition: a bounded table, safe to broadcast.
    offsets = F.broadcast(spark.createDataFrame(
        rows, "_pid int, _seen long, _opened long, _first_new boolean"))
    flagged = local.join(offsets, "_pid").withColumn(
        "is_new", F.when(F.col("_n") == 1, F.col("_first_new")).otherwise(F.col("_change") == 1))
    running = F.sum(F.col("is_new").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return flagged.select(
        "*",
        (F.col("_seen") + F.col("_n")).alias(seq),
        (F.lit(base_id) + F.col("_opened") + running).alias("version_id"),
    ).drop("_pid", "_mono", "_n", "_prev", "_change", "_seen", "_opened", "_first_new", *keys)


def new_log_rows(versioned: DataFrame, load_ts: datetime) -> DataFrame:
    """Version-log rows for the files that open a version."""
    opened = versioned.where(F.col("is_new"))
    text = struct_text_udf("record_schema")
    return opened.select(
        F.col("version_id").cast("long").alias("id"),
        text.alias("schema"),
        F.col("file_name"),
        F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
    ).select(
        "id", "schema", charsort_fingerprint("schema").alias("version"), "file_name", "load_timestamp"
    )
