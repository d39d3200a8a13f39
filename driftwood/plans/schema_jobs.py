"""Jobs about schemas: per-file discovery, fingerprints, versions and drift.

Per-file schemas come from the parsed file row itself (``leaves``), so they
cost no shuffle. Comparisons between consecutive files use range-partitioned
numbering and an equi-join on the previous number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import paths
from driftwood.functions.documents import charsort_fingerprint, leaf_set_fingerprint
from driftwood.functions.schema_text import logged_schema_leaves_udf
from driftwood.operators.sequence import number_rows, previous_in_order, running_sum
from driftwood.operators.versions import assign_versions, new_log_rows
from driftwood.plans.common import DEFAULT_LOAD_TS, HrTables, parsable, parsed, valid
from driftwood.sources import landing as landing_src
from driftwood.sources.warehouse import Warehouse

LOG_COLUMNS = ["id", "schema", "version", "file_name", "load_timestamp"]


def _leaf_type(t: F.Column) -> F.Column:
    return F.when(t == "null", F.lit("string")).otherwise(t)


def file_leaves(files: DataFrame, carry: list[str]) -> DataFrame:
    """One row per file and leaf: ``field_path``, ``field_name``, ``field_type``."""
    return files.select(*carry, F.explode("leaves").alias("l")).select(
        *carry,
        F.col("l.path").alias("field_path"),
        F.col("l.name").alias("field_name"),
        F.col("l.type").alias("raw_type"),
        _leaf_type(F.col("l.type")).alias("field_type"),
    )


def per_file_schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsable data file's inferred leaf fields and types."""
    files = parsable(parsed(HrTables(spark, tables_dir).data_files()))
    return file_leaves(files, ["path", "modification_time"]).select(
        "path", "modification_time", "field_path", "field_type"
    )


def schema_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of each parsable file's leaf set, independent of field order."""
    files = parsable(parsed(HrTables(spark, tables_dir).data_files()))
    return files.where(F.col("record_count") > 0).select(
        "path", "modification_time", leaf_set_fingerprint("leaves").alias("fingerprint")
    )


def versioned_pending(hr: HrTables, ledger: DataFrame | None = None,
                      log: DataFrame | None = None) -> DataFrame:
    """Parsable pending files with the version each would be logged under."""
    files = parsable(parsed(hr.pending_files(ledger)))
    return assign_versions(files, [landing_src.file_order()], hr.schema_log if log is None else log)


def schema_version_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version id each pending parsable file would get, and whether it opens one."""
    v = versioned_pending(HrTables(spark, tables_dir))
    return v.select("path", "modification_time", F.col("version_id").cast("long"), "is_new")


def schema_version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and records per version the pending files would be logged with."""
    v = versioned_pending(HrTables(spark, tables_dir))
    return v.groupBy("version_id").agg(
        F.count("*").alias("files"),
        F.sum("record_count").cast("long").alias("records"),
        F.min_by("path", "file_seq").alias("first_path"),
        F.max_by("path", "file_seq").alias("last_path"),
    ).select(F.col("version_id").cast("long"), "files", "records", "first_path", "last_path")


def schema_version_job(spark: SparkSession, tables_dir: str,
                       load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The version log after appending a row for each pending file that changes schema."""
    hr = HrTables(spark, tables_dir)
    added = new_log_rows(versioned_pending(hr), load_ts)
    store = Warehouse.fresh(spark, "schema-log")
    store.append("schema_log", added, "versions")
    return store.current("schema_log", hr.schema_log.select(*LOG_COLUMNS))


def schema_drift_between_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, leaves added, removed or retyped from one parsable file to the next."""
    files = parsable(parsed(HrTables(spark, tables_dir).data_files())).withColumn(
        "unit", paths.unit("path")
    )
    order = [F.struct(F.col("unit").alias("u"), landing_src.file_order().alias("o"))]
    meta = number_rows(files.select("unit", "path", "modification_time", "file_name", "leaves"),
                       order, "seq")
    linked = previous_in_order(meta, "seq", ["unit", "path", "modification_time", "leaves"])
    linked = linked.where(F.col("prev_unit").eqNullSafe(F.col("unit")) & F.col("prev_path").isNotNull())
    key = ["unit", "path", "modification_time", "previous_path"]
    base = linked.select("unit", "path", "modification_time",
                         F.col("prev_path").alias("previous_path"), "leaves", "prev_leaves")
    new = base.select(*key, F.explode("leaves").alias("l")).select(
        *key, F.col("l.path").alias("field_path"), _leaf_type(F.col("l.type")).alias("new_type"))
    old = base.select(*key, F.explode("prev_leaves").alias("l")).select(
        *key, F.col("l.path").alias("field_path"), _leaf_type(F.col("l.type")).alias("old_type"))
    both = new.join(old, key + ["field_path"], "full")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return both.select(*key, "field_path", change.alias("change"), "old_type", "new_type").where(
        F.col("change").isNotNull()
    ).select("unit", "path", "modification_time", "previous_path", "field_path", "change",
             "old_type", "new_type")


def _table_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def schema_diff_table_vs_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending parsable file: flat columns added, missing or retyped against the table."""
    hr = HrTables(spark, tables_dir)
    files = parsable(parsed(hr.pending_files()))
    table = _table_columns(hr.employees)
    # The table's column list is schema metadata: a literal map, not a join.
    table_map = F.create_map(*[x for n, t in table for x in (F.lit(n.lower()), F.lit(t))])
    spelled = F.create_map(*[x for n, t in table for x in (F.lit(n.lower()), F.lit(n))])
    file_cols = F.array_union(
        F.transform("leaves", lambda l: F.struct(
            F.lower(l["name"]).alias("k"), l["name"].alias("n"), _leaf_type(l["type"]).alias("t"))),
        F.array(
            F.struct(F.lit("file_name").alias("k"), F.lit("file_name").alias("n"), F.lit("string").alias("t")),
            F.struct(F.lit("load_timestamp").alias("k"), F.lit("load_timestamp").alias("n"),
                     F.lit("timestamp").alias("t")),
        ),
    )
    per_file = files.select("path", "modification_time", file_cols.alias("fc"))
    present = per_file.select("path", "modification_time", F.explode("fc").alias("c")).select(
        "path", "modification_time",
        F.coalesce(F.try_element_at(spelled, F.col("c.k")), F.col("c.n")).alias("column_name"),
        F.try_element_at(table_map, F.col("c.k")).alias("table_type"),
        F.col("c.t").alias("file_type"),
    )
    changed = present.select(
        "path", "modification_time", "column_name",
        F.when(F.col("table_type").isNull(), F.lit("added"))
        .when(F.col("table_type") != F.col("file_type"), F.lit("retyped")).alias("change"),
        "table_type", "file_type",
    ).where(F.col("change").isNotNull())
    table_keys = F.array(*[F.lit(n.lower()) for n, _ in table])
    missing = per_file.select(
        "path", "modification_time",
        F.explode(F.array_except(table_keys, F.transform("fc", lambda c: c["k"]))).alias("k"),
    ).select(
        "path", "modification_time",
        F.try_element_at(spelled, F.col("k")).alias("column_name"),
        F.lit("missing").alias("change"),
        F.try_element_at(table_map, F.col("k")).alias("table_type"),
        F.lit(None).cast("string").alias("file_type"),
    )
    return changed.unionByName(missing).distinct()


def type_conflict_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One type per flat column over the stored table and all parsable landing files."""
    hr = HrTables(spark, tables_dir)
    files = parsable(parsed(hr.data_files()))
    leaves = file_leaves(files, []).select(
        F.col("field_name").alias("name"),
        F.when(F.col("raw_type") != "null", F.col("raw_type")).alias("type"),
        F.lit(1).alias("rank"),
    )
    table = spark.createDataFrame(
        [(n, t, 0) for n, t in _table_columns(hr.employees)], "name string, type string, rank int"
    )
    grouped = table.unionByName(leaves).groupBy(F.lower("name").alias("k")).agg(
        F.min(F.struct("rank", "name")).alias("spelling"),
        F.array_sort(F.collect_set("type")).alias("types_seen"),
    )
    return grouped.select(
        F.col("spelling.name").alias("column_name"),
        F.when(F.size("types_seen") == 0, F.lit("string"))
        .when(F.size("types_seen") == 1, F.col("types_seen")[0])
        .when(F.array_sort("types_seen") == F.array(F.lit("bigint"), F.lit("double")), F.lit("double"))
        .otherwise(F.lit("string")).alias("resolved_type"),
        "types_seen",
    )


def cumulative_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the table's column set grows as the valid pending files merge in order."""
    hr = HrTables(spark, tables_dir)
    files = valid(parsed(hr.pending_files()))
    stored = {n.lower() for n, _ in _table_columns(hr.employees)}
    numbered = number_rows(files.select("path", "modification_time", "file_name", "leaves"),
                           [landing_src.file_order()], "file_seq")
    firsts = (
        numbered.select("file_seq", F.explode("leaves.name").alias("name"))
        .groupBy(F.lower("name").alias("k"))
        .agg(F.min(F.struct("file_seq", "name")).alias("f"))
        .where(~F.col("k").isin(list(stored)))
        .select(F.col("f.file_seq").alias("file_seq"), F.col("f.name").alias("name"))
    )
    per_step = firsts.groupBy("file_seq").agg(
        F.array_sort(F.collect_list("name")).alias("added"), F.count("*").alias("n_added")
    )
    steps = numbered.join(per_step, "file_seq", "left").select(
        "file_seq", "path", "modification_time",
        F.coalesce("added", F.array().cast("array<string>")).alias("added"),
        F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added"),
    )
    grown = running_sum(steps, [F.col("file_seq")], "n_added", "_grown")
    return grown.select(
        "file_seq", "path", "modification_time",
        (F.col("_grown") + F.lit(len(stored))).cast("long").alias("columns"), "added",
    )


def schema_log_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the stored version log: fingerprints, id sequence, real changes."""
    log = HrTables(spark, tables_dir).schema_log
    numbered = number_rows(log, [F.col("id")], "pos")
    linked = previous_in_order(numbered, "pos", ["version"])
    recomputed = charsort_fingerprint("schema")
    return linked.select(
        "id",
        recomputed.alias("recomputed"),
        (recomputed == F.col("version")).alias("fingerprint_ok"),
        (F.col("id") == F.col("pos")).alias("id_ok"),
        F.when(F.col("pos") == 1, F.lit(True))
        .otherwise(~F.col("version").eqNullSafe(F.col("prev_version"))).alias("changed_ok"),
        F.col("schema").contains("_corrupt_record").alias("corrupt"),
    )


def schema_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf fields and types described by each logged schema text."""
    log = HrTables(spark, tables_dir).schema_log
    return log.select("id", F.explode(logged_schema_leaves_udf("schema")).alias("l")).select(
        "id", F.col("l.path").alias("field_path"), _leaf_type(F.col("l.type")).alias("field_type")
    )


def latest_schema_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest entry of the version log, or no row for an empty log."""
    log = HrTables(spark, tables_dir).schema_log
    top = log.agg(F.max_by(F.struct("id", "version", "file_name", "load_timestamp"), "id").alias("r"))
    return top.where(F.col("r").isNotNull()).select("r.id", "r.version", "r.file_name", "r.load_timestamp")
