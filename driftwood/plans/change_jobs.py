"""Jobs about what an ingest changes: changed employees, retyped columns, renamed columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.align import resolve_type
from driftwood.operators.flatten import Layout, flat_name, flatten
from driftwood.operators.merge import last_source_wins, shuffled
from driftwood.plans.common import DEFAULT_LOAD_TS, HrTables, parsed, valid
from driftwood.plans.ingest_jobs import IngestJob
from driftwood.plans.merge_jobs import ORDER, Batch, pending_batch
from driftwood.session import materialise
from driftwood.sources.warehouse import Warehouse

LINEAGE = {"id", "file_name", "load_timestamp"}
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Columns that a feed spelt wrongly at first, and their right names.
RENAMES = (("satisfactionScoe", "satisfactionScore"),)


def _types(table: DataFrame) -> dict[str, tuple[str, str]]:
    """(spelling, type) of each column by its lower-case name."""
    return {f.name.lower(): (f.name, f.dataType.simpleString()) for f in table.schema.fields}


def _comparable(column: Column, own: str, other: str) -> Column:
    """A value as text that is equal for equal values of both types."""
    if own == other:
        return column.cast("string")
    as_double = column.try_cast("double").cast("string")
    if "string" not in (own, other):
        return as_double
    # Text against another type: numbers are equal by value, all else as text.
    text = column.cast("string")
    return F.when(text.rlike(JSON_NUMBER), as_double).otherwise(text)


def changed_employees(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose set of distinct rows differs between two versions of their rows.

    Returns id, change, rows_before, rows_after and changed_columns. Both sides
    are counted per id, column and value, so an id with very many rows is spread
    over all tasks until only one row per column is left of it.
    """
    old, new = _types(before), _types(after)
    names = {k: old.get(k, new.get(k))[0] for k in sorted(old | new) if k not in LINEAGE}

    def figures(table: DataFrame, own: dict, other: dict, side: str) -> DataFrame:
        values = {
            name: _comparable(F.col(f"`{own[k][0]}`"), own[k][1], other.get(k, own[k])[1])
            if k in own else F.lit(None).cast("string") for k, name in names.items()}
        cells = [F.struct(F.lit(n).alias("column"), F.sha2(v, 256).alias("value")) for n, v in values.items()]
        row = F.struct(F.lit(None).cast("string").alias("column"),
                       F.sha2(F.to_json(F.struct(*[v.alias(n) for n, v in values.items()])), 256).alias("value"))
        return table.where(F.col("id").isNotNull()).select(
            F.col("id").cast("string").alias("id"), F.lit(side).alias("side"), F.explode(F.array(row, *cells)).alias("cell")
        ).select("id", "side", "cell.*").where("value IS NOT NULL")

    both = figures(before, old, new, "before").union(figures(after, new, old, "after"))
    counted = both.groupBy("id", "column", "value").agg(
        F.count_if(F.col("side") == "before").alias("before"), F.count_if(F.col("side") == "after").alias("after"))
    differs = (F.col("before") > 0) != (F.col("after") > 0)
    whole = F.col("column").isNull()
    return (
        counted.groupBy("id")
        .agg(F.sum(F.when(whole, F.col("before"))).alias("rows_before"),
             F.sum(F.when(whole, F.col("after"))).alias("rows_after"),
             F.array_sort(F.collect_set(F.when(differs, F.col("column")))).alias("changed_columns"),
             F.bool_or(whole & differs).alias("changed"))
        .where("changed")
        .select("id", F.when(F.col("rows_before") == 0, "inserted").otherwise("updated").alias("change"),
                "rows_before", "rows_after", "changed_columns")
    )


def employee_change_feed(spark: SparkSession, tables_dir: str, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Employees that an ingest of all pending files really changes, and in which columns.

    Only the ids that pending files carry are compared; the feed is written as a table.
    """
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    batch = pending_batch(hr, stored, load_ts)
    after = materialise(Batch(batch.files, last_source_wins(batch.rows, ORDER)).table_rows(), "delivered")
    before = stored.join(shuffled(after.select("id").distinct()), "id", "left_semi")
    return Warehouse.fresh(spark, "changes").replace("employee_changes", changed_employees(before, after))


def ingest_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of pending files typed differently from the stored table, and the values that become text."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    table = _types(stored)
    files = valid(parsed(hr.pending_files()))
    key = ["path", "modification_time"]
    # The table's column list is schema metadata: literal maps, not joins.
    spelling = F.create_map(*[F.lit(x) for k, (name, _) in table.items() for x in (k, name)])
    table_type = F.create_map(*[F.lit(x) for k, (_, kind) in table.items() for x in (k, kind)])
    conflicts = (
        files.select(*key, F.explode("leaves").alias("leaf"))
        .select(*key, F.lower("leaf.name").alias("column"), F.col("leaf.type").alias("file_type"))
        .withColumn("table_type", F.try_element_at(table_type, F.col("column")))
        .where("file_type <> 'null' AND table_type <> file_type")
        .withColumn("merged_type", F.when(
            F.col("table_type").isin("bigint", "double") & F.col("file_type").isin("bigint", "double"), "double")
            .otherwise("string"))
    )
    become_text = {r["column"] for r in conflicts.where("merged_type = 'string'").select("column").distinct().collect()}
    if become_text:
        layout = Layout([leaf for leaf in Layout.of(files).leaves if leaf.name.lower() in become_text])
        rows = flatten(files, layout, key, keep_empty=True, types=dict.fromkeys(become_text, "string"),
                       spellings={k: k for k in become_text})
        cells = F.array(*[F.struct(F.lit(k).alias("column"), F.col(f"`{flat_name(k, key)}`").alias("value"))
                          for k in sorted(become_text)])
        values = rows.select(*key, F.inline(cells)).groupBy(*key, "column").agg(
            F.array_sort(F.collect_set("value")).alias("values"))
        retyped = [k for k in sorted(become_text) if table[k][1] != "string"]
        filled = stored.agg(F.count("*"), *[F.count(f"`{table[k][0]}`") for k in retyped]).first()[1:]
        stored_rows = F.create_map(*[F.lit(x) for k, n in zip(retyped, filled) for x in (k, n)]) if retyped else None
    else:
        values = conflicts.select(*key, "column", F.array().cast("array<string>").alias("values"))
        stored_rows = None
    is_text = F.col("merged_type") == "string"
    lost = F.lit(0) if stored_rows is None else F.coalesce(F.try_element_at(stored_rows, F.col("column")), F.lit(0))
    return conflicts.join(values, [*key, "column"], "left").select(
        *key, F.try_element_at(spelling, F.col("column")).alias("column_name"), "table_type", "file_type", "merged_type",
        F.when(is_text, F.col("values")).otherwise(F.array().cast("array<string>")).alias("file_values"),
        F.when(is_text, lost).otherwise(F.lit(0)).cast("long").alias("stored_rows"))


def fold_column(table: DataFrame, old: str, new: str) -> tuple[DataFrame, DataFrame | None]:
    """``table`` with column ``old`` folded into ``new``, and the rows where both hold different values.

    ``new`` keeps its own value where it has one. Without a column ``old``
    nothing changes, so folding twice equals folding once.
    """
    types = _types(table)
    if old.lower() not in types or old.lower() == new.lower():
        return table, None
    source, old_type = types[old.lower()]
    if new.lower() not in types:
        return table.withColumnRenamed(source, new), None
    target, new_type = types[new.lower()]
    kind = resolve_type({old_type, new_type})
    given, other = F.col(f"`{target}`").cast(kind), F.col(f"`{source}`").cast(kind)
    return table.withColumn(target, F.coalesce(given, other)).drop(source), table.where(given != other)


def hr_table_rename_columns(spark: SparkSession, tables_dir: str, renames: tuple[tuple[str, str], ...] = RENAMES,
                            load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The employee table after an ingest, with misspelt columns folded into their right names.

    Rows that hold different values in both columns go to the table ``rename_conflicts`` too.
    """
    hr = HrTables(spark, tables_dir)
    store = Warehouse.fresh(spark, "rename")
    IngestJob(spark, hr, store, load_ts).run()
    table = store.published("employees")
    table = hr.employees if table is None else table
    for old, new in renames:
        table, conflicts = fold_column(table, old, new)
        if conflicts is not None:
            store.append("rename_conflicts", conflicts, f"{old}-{new}")
    table = store.replace("employees", table)
    return table.select(
        "id", "type", "currency", F.col("value").try_cast("double").alias("value"),
        F.col("satisfactionScore").try_cast("double").alias("satisfactionScore"), "file_name", "load_timestamp")
