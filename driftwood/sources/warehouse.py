"""A folder of Parquet tables that jobs publish to.

Two kinds of table:

* **replaced** tables (the employee table): a new version
  is written once, to a folder of its own, and then published by a small record
  that names it. A run that fails before that leaves the table as it was.
* **appended** tables (version log, ledger, status events, quarantine): rows
  are written into a ``run=<id>`` partition. Writing the same run again
  replaces only that partition, so a replayed run or micro-batch never leaves
  duplicates. A compaction rewrites such a table as a version of its own, which
  reads then start from.

A table may start from rows that live elsewhere (the feed's own tables); the
current contents are those base rows plus what runs here added.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from driftwood.session import work_dir

RUN_COLUMN = "run"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse under the session's shared work folder."""
        return Warehouse(spark, work_dir(spark, name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            # Anything but a missing folder is a damaged table, not an absent one.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # Replaced tables -------------------------------------------------------

    def published(self, name: str) -> DataFrame | None:
        """The published version of a replaced table, or None."""
        found = self._newest_version(name)
        return None if found is None else self.spark.read.parquet(found["path"])

    def _newest_version(self, name: str) -> Row | None:
        versions = self._read(f"{self.root}/_published/{name}")
        return None if versions is None else versions.orderBy(F.desc("published_at")).first()

    def published_by(self, name: str, run_id: str) -> bool:
        """Whether the current version of a replaced table was staged by this run."""
        found = self._newest_version(name)
        return found is not None and found["path"].rsplit("/", 1)[-1].startswith(f"{run_id}-")

    def stage(self, name: str, df: DataFrame, run_id: str) -> str:
        """Write ``df`` as a new version of the table and return its folder; readers don't see it yet."""
        staged = f"{self.root}/_versions/{name}/{run_id}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(staged)
        return staged

    def publish(self, name: str, staged: str, covers: list[str] | None = None) -> DataFrame:
        """Make a staged version the current one by adding a small record that names it.

        The version before stays whole, so a publish that stops half-way leaves
        the table as it was.
        """
        record = self.spark.range(1).select(F.lit(staged).alias("path"), F.lit(time.time_ns()).alias("published_at"),
                                              F.lit(covers or []).cast("array<string>").alias("covers"))
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_published/{name}")
        return self.spark.read.parquet(staged)

    def replace(self, name: str, df: DataFrame, run_id: str = "current") -> DataFrame:
        """Stage, then publish."""
        return self.publish(name, self.stage(name, df, run_id))

    # Runs --------------------------------------------------------------------

    def begin_run(self, load_ts: datetime) -> tuple[str, datetime]:
        """Id and load time of the run to work on: one that never finished, or else a new one."""
        runs = self.appended("runs")
        if runs is not None:
            unfinished = runs.groupBy("run_id").agg(
                F.min("load_timestamp").alias("load_timestamp"), F.bool_or("finished").alias("finished"),
            ).where("NOT finished").select("run_id", F.unix_seconds("load_timestamp").alias("at")).first()
            if unfinished:
                return unfinished["run_id"], datetime.fromtimestamp(unfinished["at"], timezone.utc)
        run_id = f"run-{uuid.uuid4().hex[:12]}"
        self._note_run(run_id, load_ts, finished=False)
        return run_id, load_ts

    def finish_run(self, run_id: str, load_ts: datetime) -> None:
        self._note_run(run_id, load_ts, finished=True)

    def _note_run(self, run_id: str, load_ts: datetime, finished: bool) -> None:
        at = load_ts if load_ts.tzinfo else load_ts.replace(tzinfo=timezone.utc)
        row = self.spark.range(1).select(
            F.lit(run_id).alias("run_id"), F.lit(at).cast("timestamp").alias("load_timestamp"),
            F.lit(finished).alias("finished"))
        self.append("runs", row, f"{run_id}-{'finished' if finished else 'begun'}")

    # Appended tables -------------------------------------------------------

    def appended(self, name: str, exclude_run: str | None = None) -> DataFrame | None:
        """Rows added by runs (optionally leaving one run out), without the run column."""
        df = self._read(self.path(name))
        if df is None:
            return None
        if exclude_run is not None:
            df = df.where(F.col(RUN_COLUMN) != exclude_run)
        return df.drop(RUN_COLUMN)

    def append(self, name: str, df: DataFrame, run_id: str) -> None:
        """Write ``df`` as the rows of run ``run_id``, replacing an earlier try of it.

        Each run owns one ``run=<id>`` folder, overwritten as a whole, so a
        replay leaves exactly one copy of the run's rows.
        """
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{RUN_COLUMN}={run_id}")

    def compact(self, name: str, rows: Callable[[DataFrame], DataFrame], base: DataFrame | None = None) -> DataFrame | None:
        """Publish ``rows`` of an appended table's current contents; later reads start from there.

        The record that publishes it names the runs it covers, so what other runs
        append in the meantime still counts.
        """
        added = self._read(self.path(name))
        runs = [] if added is None else [r[0] for r in added.select(RUN_COLUMN).distinct().collect()]
        current = self.current(name, base, only_runs=runs)
        if current is None:
            return None
        return self.publish(name, self.stage(name, rows(current), "compacted"), covers=runs)

    def current(self, name: str, base: DataFrame | None, exclude_run: str | None = None,
                only_runs: list[str] | None = None) -> DataFrame | None:
        """Base rows, or those of the newest compaction, plus the rows runs appended here."""
        compacted = self._newest_version(name)
        added = self._read(self.path(name))
        if added is not None:
            run = F.col(RUN_COLUMN)
            if exclude_run is not None:
                added = added.where(run != exclude_run)
            if only_runs is not None:
                added = added.where(run.isin(only_runs))
            if compacted is not None:
                added = added.where(~run.isin(compacted["covers"] or []))
            added = added.drop(RUN_COLUMN)
        if compacted is not None:
            stored = self.spark.read.parquet(compacted["path"])
            columns = (base if base is not None else added if added is not None else stored).columns
            base = stored.select(*columns)
        if base is None:
            return added
        if added is None:
            return base
        return base.unionByName(added.select(*base.columns))
