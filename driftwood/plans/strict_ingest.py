"""The ingest under a fixed schema: column types never change and every row has a key.

A file is rejected as a whole if one of its columns has another type than the
table's column of that name. A column new to the table gets its type from the
first accepted file, in file order, that has a value in it. So whether a file
is accepted depends on earlier files, but only on their columns and types: the
distinct sets of those, few however many files there are, are walked in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.documents import STAGE_PERSIST_DATA
from driftwood.plans.common import DEFAULT_LOAD_TS, EMPLOYEE_VIEW, HrTables, employee_view, valid
from driftwood.plans.ingest_jobs import IngestJob
from driftwood.plans.merge_jobs import Batch
from driftwood.sources import landing as landing_src
from driftwood.sources.warehouse import Warehouse

REASON_TYPE_CONFLICT = "type_conflict"
LINEAGE_TYPES = {"file_name": "string", "load_timestamp": "timestamp"}
# The table's whole-number columns keep their type here.
STRICT_VIEW = [c for c in EMPLOYEE_VIEW if c[0] != "value"] + [("value", "bigint"), ("teamSize", "bigint")]


def fits(file_type: str, table_type: str | None) -> bool:
    return table_type in (None, file_type) or (file_type, table_type) == ("bigint", "double")


def filled_columns() -> Column:
    """(name, type) of each column a file has a value in, by lower-case table name."""
    name = lambda leaf: F.lower(leaf["name"])
    own = lambda leaf: F.when(name(leaf).isin(*LINEAGE_TYPES), F.concat(F.lit("document_"), name(leaf))).otherwise(name(leaf))
    return F.array_sort(F.transform(
        F.filter("leaves", lambda leaf: leaf["type"] != "null"),
        lambda leaf: F.struct(own(leaf).alias("name"), leaf["type"].alias("type"))))


def type_conflicts(types: dict[str, str]) -> Column:
    """(column_name, table_type, file_type) of a file's columns that don't fit ``types``."""
    table = F.create_map(*[F.lit(x) for item in types.items() for x in item])
    compared = F.transform(filled_columns(), lambda c: F.struct(
        c["name"].alias("column_name"), F.try_element_at(table, c["name"]).alias("table_type"), c["type"].alias("file_type")))
    return F.filter(compared, lambda c: (c["table_type"] != c["file_type"])
                    & ~((c["table_type"] == "double") & (c["file_type"] == "bigint")))


def column_types(files: DataFrame, stored: DataFrame | None) -> dict[str, str]:
    """Type of each column, by lower-case name, once all acceptable ``files`` are merged into ``stored``."""
    types = dict(LINEAGE_TYPES)
    if stored is not None:
        types |= {f.name.lower(): f.dataType.simpleString() for f in stored.schema.fields}
    new = F.filter(filled_columns(), lambda c: ~c["name"].isin(*types))
    shapes = (
        files.where(F.size(type_conflicts(types)) == 0)
        .groupBy(new.alias("columns")).agg(F.min(landing_src.file_order()).alias("first"))
        .orderBy("first").select("columns").collect()
    )
    # A set of columns is accepted or rejected for good where it first occurs, as no type changes later.
    for shape in shapes:
        if all(fits(c["type"], types.get(c["name"])) for c in shape["columns"]):
            types = {c["name"]: c["type"] for c in shape["columns"]} | types
    return types


class StrictIngestJob(IngestJob):
    """An ingest that rejects files of other column types and drops rows without an id."""

    def employees(self) -> DataFrame | None:
        table = super().employees()
        return None if table is None else table.where("id IS NOT NULL")

    def checked(self, files: DataFrame) -> DataFrame:
        conflicts = type_conflicts(column_types(valid(files), self.employees()))
        self.store.append(
            "type_conflicts", valid(files).select("path", "modification_time", F.inline(conflicts)), self.run_id)
        rejected = F.col("reason").isNull() & (F.size(conflicts) > 0)
        return files.withColumns({
            "reason": F.when(rejected, REASON_TYPE_CONFLICT).otherwise(F.col("reason")),
            "failed_stage": F.when(rejected, STAGE_PERSIST_DATA).otherwise(F.col("failed_stage")),
        })

    def batch(self, good: DataFrame, table: DataFrame | None) -> Batch:
        batch = super().batch(good, table)
        return Batch(batch.files, batch.rows.where("id IS NOT NULL"))


def hr_ingest_strict(spark: SparkSession, tables_dir: str, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The employee table after an ingest of all pending files that keeps its column types."""
    job = StrictIngestJob(spark, HrTables(spark, tables_dir), Warehouse.fresh(spark, "strict"), load_ts)
    job.run()
    return employee_view(job.employees(), STRICT_VIEW)
