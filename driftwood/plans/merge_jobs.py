"""Jobs that merge pending files into the stored employee table, or explain a merge.

The pending batch is the flat rows of every valid pending file (parses as an
object or an array of objects, no two leaves clashing), typed to agree with
the stored table. Merging files one after another in file order is computed
at once as "the last source carrying a key wins" (see
:mod:`driftwood.operators.merge`); the per-file reports derive the same
sequence from per-key and per-file counts, with running sums over the file
order instead of a loop over files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import paths
from driftwood.operators.align import align_union
from driftwood.operators.flatten import INDEX, with_own_names
from driftwood.operators.merge import batch_keys, last_source_wins, rows_not_in_batch
from driftwood.operators.sequence import number_rows, previous_in_order, running_sum
from driftwood.operators.versions import assign_versions
from driftwood.plans.common import (
    DEFAULT_AS_OF, DEFAULT_LOAD_TS, HrTables, employee_view, flat_rows, parsed, valid,
)
from driftwood.sources import landing as landing_src

ORDER = "_order"
FILE_KEY = ["path", "modification_time"]


@dataclass
class Batch:
    """Valid pending files and their flat rows (``_order`` is the file order)."""

    files: DataFrame
    rows: DataFrame

    def table_rows(self) -> DataFrame:
        """Flat rows as they enter the table: flat columns plus lineage."""
        drop = ["path", "modification_time", "length", "file_date", "record_index", ORDER]
        drop += [c for c in self.rows.columns if c.startswith(INDEX)]
        return with_own_names(self.rows.drop(*drop))


def pending_batch(hr: HrTables, stored: DataFrame | None, load_ts: datetime,
                  ledger: DataFrame | None = None, as_of: date | None = None) -> Batch:
    """The batch of valid pending files (optionally only those dated up to ``as_of``)."""
    files = hr.pending_files(ledger)
    if as_of is not None:
        files = files.where(F.col("file_date") <= F.lit(as_of))
    return batch_of(valid(parsed(files)), stored, load_ts)


def batch_of(valid_files: DataFrame, stored: DataFrame | None, load_ts: datetime | None,
             order=None, layout=None) -> Batch:
    """Flat rows of already parsed, valid files, ordered by ``order`` (file order by default).

    Without ``load_ts`` the files have a column ``load_timestamp`` of their own.
    """
    own_time = ["load_timestamp"] if load_ts is None else []
    good = valid_files.withColumn(ORDER, landing_src.file_order() if order is None else order)
    rows = flat_rows(good, stored=stored, load_ts=load_ts, layout=layout,
                     carry=["path", "modification_time", "length", "file_name", "file_date", ORDER, *own_time])
    return Batch(good, with_key(rows))


def with_key(rows: DataFrame, key: str = "id") -> DataFrame:
    """Files whose records never carry the key give rows with a null key."""
    if key.lower() in {c.lower() for c in rows.columns}:
        return rows
    return rows.withColumn(key, F.lit(None).cast("string"))


def merged_table(stored: DataFrame | None, batch: Batch, key: str = "id") -> DataFrame:
    """The stored table after merging the batch's files in order (or a new table)."""
    winners = Batch(batch.files, last_source_wins(batch.rows, ORDER, key)).table_rows()
    if stored is None:
        return align_union([winners])
    kept = rows_not_in_batch(stored, batch.rows, key)
    return align_union([kept, winners])


def align_union_job(spark: SparkSession, tables_dir: str,
                    load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Stored rows plus all pending flat rows over the union of their columns."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts)
    both = align_union([stored, batch.table_rows()])
    return both.select(
        "id", "file_name", "email", F.col("value").try_cast("double"),
        F.col("teamSize").cast("string"), "satisfactionScoe", "satisfactionScore",
    )


def replace_by_key(spark: SparkSession, tables_dir: str,
                   load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Replace stored rows of every key in the pending batch by all of its rows."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts)
    kept = rows_not_in_batch(stored, batch.rows)
    return employee_view(align_union([kept, batch.table_rows()]))


def stored_rows_not_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose key is null or not carried by the pending batch."""
    hr = HrTables(spark, tables_dir)
    batch = pending_batch(hr, hr.employees, DEFAULT_LOAD_TS)
    return rows_not_in_batch(hr.employees, batch.rows)


def batch_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null keys of the pending batch's flat rows."""
    hr = HrTables(spark, tables_dir)
    return batch_keys(pending_batch(hr, hr.employees, DEFAULT_LOAD_TS).rows)


def last_file_wins(spark: SparkSession, tables_dir: str,
                   load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Per key, the rows of the last pending file carrying it; null keys all kept."""
    hr = HrTables(spark, tables_dir)
    batch = pending_batch(hr, hr.employees, load_ts)
    winners = last_source_wins(batch.rows, ORDER)
    return employee_view(Batch(batch.files, winners).table_rows())


def late_file_guard(spark: SparkSession, tables_dir: str,
                    load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge by file date so a late file cannot overwrite newer stored rows."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts)
    return employee_view(date_guarded_merge(stored, _with_sources(batch)))


def _with_sources(batch: Batch) -> DataFrame:
    rows = batch.rows.withColumn("_src", F.struct(
        paths.source_order_date(F.col("file_name")).alias("d"), F.lit(1).alias("k"),
        F.col("path").alias("p"), F.col("modification_time").alias("t"),
    ))
    return Batch(batch.files, rows).table_rows()


def date_guarded_merge(stored: DataFrame, sourced_rows: DataFrame) -> DataFrame:
    """Per key keep the rows of its latest source; stored rows rank below pending ones of a day."""
    # Stored rows have no path or time: all stored rows of one date are one source.
    stored_src = stored.withColumn("_src", F.struct(
        paths.source_order_date(F.col("file_name")).alias("d"), F.lit(0).alias("k"),
        F.lit(None).cast("string").alias("p"), F.lit(None).cast("timestamp").alias("t"),
    ))
    everything = align_union([stored_src, sourced_rows])
    return last_source_wins(everything, "_src").drop("_src")


def late_file_conflicts(spark: SparkSession, tables_dir: str,
                        load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Pending files that would overwrite stored rows of a key from a later-dated file."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts)
    file_ids = batch.rows.where(F.col("id").isNotNull() & F.col("file_date").isNotNull()).select(
        "path", "modification_time", "file_date", "id").distinct()
    # Per key, stored row counts by source date: bounded by the calendar, so the
    # join below emits one row per (file, key), however hot the key.
    by_date = (
        stored.select("id", paths.file_date(F.col("file_name")).alias("d"))
        .where(F.col("id").isNotNull() & F.col("d").isNotNull())
        .groupBy("id", "d").count()
        .groupBy("id").agg(F.collect_list(F.struct("d", "count")).alias("dates"))
    )
    later = F.aggregate(
        F.filter("dates", lambda x: x["d"] > F.col("file_date")),
        F.lit(0).cast("long"), lambda acc, x: acc + x["count"],
    )
    hits = file_ids.join(by_date, "id").select(*FILE_KEY, "file_date", "id", later.alias("n"))
    return (
        hits.where(F.col("n") > 0)
        .groupBy(*FILE_KEY, "file_date")
        .agg(F.count("*").alias("keys"), F.sum("n").cast("long").alias("stored_rows"))
    )


def employee_table_as_of(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                         load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The table after merging only pending files dated on or before ``as_of``."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts, as_of=as_of)
    return employee_view(merged_table(stored, batch))


def _numbered_files(batch: Batch) -> DataFrame:
    meta = batch.files.select(*FILE_KEY, "file_name", "leaves", "record_schema", ORDER)
    return number_rows(meta, [F.col(ORDER)], "file_seq")


def _key_steps(stored: DataFrame, batch: Batch, files: DataFrame) -> DataFrame:
    """Per (key, file carrying it): rows it brings and rows of the key it displaces."""
    per_key_file = (
        batch.rows.where(F.col("id").isNotNull())
        .groupBy("id", *FILE_KEY).agg(F.count("*").alias("rows"))
        .join(files.select(*FILE_KEY, "file_seq"), FILE_KEY)
    )
    numbered = number_rows(per_key_file, [F.struct("id", "file_seq")], "_k")
    linked = previous_in_order(numbered, "_k", ["id", "rows"])
    stored_counts = stored.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("_stored"))
    first = ~F.col("prev_id").eqNullSafe(F.col("id"))
    return linked.join(stored_counts, "id", "left").select(
        "id", "file_seq", *FILE_KEY, "rows",
        F.when(first, F.coalesce("_stored", F.lit(0))).otherwise(F.col("prev_rows"))
        .cast("long").alias("replaced_rows"),
        first.alias("first_time"),
        F.coalesce("_stored", F.lit(0)).alias("_stored"),
    )


def key_replacement_history(spark: SparkSession, tables_dir: str,
                            load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Per key and valid pending file carrying it: rows brought and rows displaced."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts)
    files = _numbered_files(batch)
    steps = _key_steps(stored, batch, files)
    return steps.select("id", F.col("file_seq").cast("long"), *FILE_KEY,
                        F.col("rows").cast("long"), "replaced_rows")


def column_coverage(spark: SparkSession, tables_dir: str,
                    load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Per column of the merged table: filled rows, files filling it, total rows."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    table = merged_table(stored, pending_batch(hr, stored, load_ts))
    cols = table.columns
    # Count per source file first (one row per file), then unpivot that small result.
    per_file = table.groupBy("file_name").agg(
        F.count("*").alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)]
    )
    stacked = per_file.select(
        "file_name", "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("filled"))
            for i, c in enumerate(cols)
        ])).alias("s"),
    )
    out = stacked.groupBy(F.col("s.column_name").alias("column_name")).agg(
        F.sum("s.filled").cast("long").alias("filled_rows"),
        F.count_distinct(F.when(F.col("s.filled") > 0, F.col("file_name"))).alias("files"),
        # Every column sees every file once, so this is the table's row count.
        F.sum("_rows").cast("long").alias("total_rows"),
    )
    return out.select("column_name", "filled_rows", F.col("files").cast("long"), "total_rows")


def records_dropped_by_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid pending file: records, records without flat rows, keys left stale."""
    from driftwood.operators.flatten import Layout
    from driftwood.functions.documents import json_path

    hr = HrTables(spark, tables_dir)
    files = valid(parsed(hr.pending_files()))
    layout = Layout.of(files)
    top = [(p, keys) for p, keys in layout.arrays() if "[]" not in keys]
    arrays = F.array_distinct(F.flatten(F.transform("leaves", lambda l: l["arrays"])))

    def dropped(r):
        conds = [
            F.array_contains(arrays, p)
            & F.coalesce(F.size(F.try_variant_get(r, json_path(list(keys)), "array<variant>")) <= 0,
                         F.lit(True))
            for p, keys in top
        ]
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    flags = F.transform("records", lambda r: F.struct(
        dropped(r).alias("d"), F.try_variant_get(r, "$.id", "string").alias("id")))
    per = files.select(*FILE_KEY, flags.alias("f"))
    gone = F.transform(F.filter("f", lambda x: x["d"] & x["id"].isNotNull()), lambda x: x["id"])
    kept = F.transform(F.filter("f", lambda x: ~x["d"] & x["id"].isNotNull()), lambda x: x["id"])
    return per.select(
        *FILE_KEY,
        F.size("f").cast("long").alias("records"),
        F.size(F.filter("f", lambda x: x["d"])).cast("long").alias("dropped"),
        F.size(F.array_except(gone, kept)).cast("long").alias("stale_keys"),
    )


def landing_vs_table_reconcile(spark: SparkSession, tables_dir: str,
                               load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Per valid pending file: flat rows loaded, and how many survive the later files."""
    hr = HrTables(spark, tables_dir)
    batch = pending_batch(hr, hr.employees, load_ts)
    survivors = last_source_wins(batch.rows, ORDER).groupBy(*FILE_KEY).agg(
        F.count("*").alias("rows_surviving"))
    loaded = batch.rows.groupBy(*FILE_KEY).agg(F.count("*").alias("rows_loaded"))
    every = batch.files.select(*FILE_KEY)
    out = every.join(loaded, FILE_KEY, "left").join(survivors, FILE_KEY, "left")
    loaded_n = F.coalesce("rows_loaded", F.lit(0)).cast("long")
    surv_n = F.coalesce("rows_surviving", F.lit(0)).cast("long")
    return out.select(*FILE_KEY, loaded_n.alias("rows_loaded"), surv_n.alias("rows_surviving"),
                      (loaded_n - surv_n).alias("rows_superseded"))


def per_file_load_report(spark: SparkSession, tables_dir: str,
                         load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Per valid pending file in order: batch size, replacements and table state after it."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts)
    # One range-partitioned pass numbers the files and flags version changes.
    meta = batch.files.select(*FILE_KEY, "file_name", "leaves", "record_schema", ORDER)
    files = assign_versions(meta, [F.col(ORDER)], hr.schema_log).withColumn(
        "new_version", F.col("is_new").cast("long"))
    steps = _key_steps(stored, batch, files)

    per_file_rows = batch.rows.groupBy(*FILE_KEY).agg(F.count("*").alias("batch_rows"))
    per_file_keys = steps.groupBy(*FILE_KEY).agg(
        F.sum("replaced_rows").alias("rows_replaced"),
        F.sum(F.when(F.col("first_time") & (F.col("_stored") == 0), 1).otherwise(0)).alias("new_keys"),
    )
    stored_names = {f.name.lower() for f in stored.schema.fields}
    firsts = (
        files.select("file_seq", F.explode("leaves.name").alias("name"))
        .groupBy(F.lower("name").alias("k")).agg(F.min("file_seq").alias("file_seq"))
        .where(~F.col("k").isin(list(stored_names)))
        .groupBy("file_seq").agg(F.count("*").alias("new_columns"))
    )
    base = (
        files.join(per_file_rows, FILE_KEY, "left")
        .join(per_file_keys, FILE_KEY, "left")
        .join(firsts, "file_seq", "left")
        .select(
            "file_seq", *FILE_KEY,
            F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows"),
            (F.size(F.array_distinct(F.transform("leaves", lambda l: F.lower(l["name"])))) + 2)
            .cast("long").alias("batch_columns"),
            F.coalesce("rows_replaced", F.lit(0)).cast("long").alias("rows_replaced"),
            F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
            F.coalesce("new_columns", F.lit(0)).cast("long").alias("new_columns"),
            F.coalesce("new_version", F.lit(0)).cast("long").alias("new_version"),
        )
        .withColumn("net_rows", F.col("batch_rows") - F.col("rows_replaced"))
    )
    stored_rows = stored.count()
    stored_keys = stored.where(F.col("id").isNotNull()).select("id").distinct().count()
    log_rows = hr.schema_log.count()
    acc = running_sum(base, [F.col("file_seq")], ["net_rows", "new_keys", "new_columns", "new_version"],
                      ["_r", "_k", "_c", "_v"])
    return acc.select(
        F.col("file_seq").cast("long"), *FILE_KEY, "batch_rows", "batch_columns", "rows_replaced",
        (F.col("_r") + stored_rows).cast("long").alias("table_rows"),
        (F.col("_k") + stored_keys).cast("long").alias("table_keys"),
        (F.col("_c") + len(stored_names)).cast("long").alias("table_columns"),
        (F.col("_v") + log_rows).cast("long").alias("log_rows"),
    )


def stored_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file of the stored table: rows, keys, null keys, duplicates, load time."""
    stored = HrTables(spark, tables_dir).employees
    per = stored.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("keys"),
        F.sum(F.col("id").isNull().cast("long")).alias("null_id_rows"),
        F.max("load_timestamp").alias("load_timestamp"),
    )
    # Equal rows have equal JSON text (nulls included as absent keys); grouping
    # on its digest shuffles 64 characters per row instead of the row.
    digest = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in stored.columns])), 256)
    distinct_rows = (
        stored.select("file_name", digest.alias("_row")).distinct()
        .groupBy("file_name").agg(F.count("*").alias("_distinct"))
    )
    return per.join(distinct_rows, "file_name").select(
        "file_name", "rows", F.col("keys").cast("long"), F.col("null_id_rows").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"), "load_timestamp",
    )
