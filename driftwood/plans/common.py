"""Inputs and shared building blocks of the HR ingestion jobs.

Every job reads the feed's tables from one folder of Parquet tables
(``<dir>/<name>.parquet``):

``hr_landing``    landing listing with file contents
``hr_ledger``     processed-file ledger
``hr_employees``  stored flat employee table
``hr_schema_log`` schema-version log
``hr_task_runs``  scheduler task outcomes
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from driftwood.functions.documents import parse_files
from driftwood.operators.align import resolve_type
from driftwood.operators.flatten import Layout, flatten
from driftwood.sources import landing as landing_src

# Load time used when a job is not given one: one fixed instant per batch.
DEFAULT_LOAD_TS = datetime(2025, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
# Day used by the as-of reconstruction when none is given.
DEFAULT_AS_OF = date(2025, 3, 31)

# Columns the employee-table jobs return, in order.
EMPLOYEE_VIEW = [
    ("id", "string"), ("name", "string"), ("position", "string"), ("joinedOn", "string"),
    ("type", "string"), ("currency", "string"), ("value", "double"), ("isDeleted", "boolean"),
    ("email", "string"), ("file_name", "string"), ("load_timestamp", "timestamp"),
]

FILE_CARRY = ["path", "modification_time", "length", "file_name", "file_date"]


class HrTables:
    """Lazy readers for the feed's tables in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.dir}/{name}.parquet")

    @property
    def landing(self) -> DataFrame:
        return self.table("hr_landing")

    @property
    def ledger(self) -> DataFrame:
        return self.table("hr_ledger")

    @property
    def employees(self) -> DataFrame:
        return self.table("hr_employees")

    def stored_employees(self) -> DataFrame | None:
        """The employee table, or None before its first load."""
        try:
            return self.employees
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @property
    def schema_log(self) -> DataFrame:
        return self.table("hr_schema_log")

    @property
    def task_runs(self) -> DataFrame:
        return self.table("hr_task_runs")

    def data_files(self) -> DataFrame:
        return landing_src.data_files(spread(self.landing))

    def pending_files(self, ledger: DataFrame | None = None) -> DataFrame:
        return landing_src.pending(self.data_files(), self.ledger if ledger is None else ledger)


def ts_literal(ts: datetime) -> Column:
    """A timestamp literal for an aware datetime (naive values are taken as UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts).cast("timestamp")


def spread(landing: DataFrame, per_core: int = 2) -> DataFrame:
    """Give a stored listing at least a few partitions per core before heavy parsing.

    A listing with file contents can be one small Parquet split that would be
    parsed by one task; a large one already has many splits and is left alone,
    so big inputs are never shuffled for this. ``landing`` is a plain table scan,
    whose splits are known without running a job.
    """
    target = landing.sparkSession.sparkContext.defaultParallelism * per_core
    if landing.rdd.getNumPartitions() < target:
        return landing.repartition(target)
    return landing


def parsed(files: DataFrame) -> DataFrame:
    """Parse files once and keep the result for the several passes a job makes."""
    return parse_files(files).persist()


def valid(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.where(F.col("reason").isNull())


def parsable(parsed_files: DataFrame) -> DataFrame:
    """Files whose content is one object or an array of objects (leaf clashes allowed)."""
    return parsed_files.where(F.col("parsable") & F.col("all_objects"))


def resolved_columns(layout: Layout, stored: DataFrame | None, naming: str = "leaf"):
    """Spellings and types of the flat columns, agreeing with a stored table."""
    spellings: dict[str, str] = {}
    stored_types: dict[str, str] = {}
    if stored is not None:
        for f in stored.schema.fields:
            spellings.setdefault(f.name.lower(), f.name)
            stored_types[f.name.lower()] = f.dataType.simpleString()
    types: dict[str, str] = {}
    for name, leaves in layout.columns(naming, spellings).items():
        seen = set().union(*(l.types for l in leaves))
        if name.lower() in stored_types:
            seen = seen | {stored_types[name.lower()]}
        types[name] = resolve_type(seen)
    return spellings, types


def flat_rows(valid_files: DataFrame, stored: DataFrame | None = None,
              load_ts: datetime | None = None, naming: str = "leaf",
              keep_empty: bool = False, carry: list[str] | None = None,
              layout: Layout | None = None) -> DataFrame:
    """Flat rows of valid parsed files, typed to agree with ``stored``.

    Lineage columns: ``file_name`` is carried from the file row, and
    ``load_timestamp`` is ``load_ts`` on every row when given.
    """
    layout = layout or Layout.of(valid_files)
    spellings, types = resolved_columns(layout, stored, naming)
    rows = flatten(valid_files, layout, carry or FILE_CARRY, naming=naming,
                   keep_empty=keep_empty, types=types, spellings=spellings)
    if load_ts is not None:
        rows = rows.withColumn("load_timestamp", ts_literal(load_ts))
    return rows


def employee_view(table: DataFrame, columns: list[tuple[str, str]] = EMPLOYEE_VIEW) -> DataFrame:
    """The returned columns of the employee-table jobs (``email`` from any case)."""
    have = {f.name.lower(): f.name for f in table.schema.fields}
    cols = []
    for name, typ in columns:
        src = have.get(name.lower())
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).try_cast(typ).alias(name))
    return table.select(*cols)
