"""Reports over the employee table as it stands after an ingest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.plans.common import DEFAULT_LOAD_TS, HrTables
from driftwood.plans.merge_jobs import merged_table, pending_batch

# Salary component types reported in their own columns; any other type is
# summed into ``other`` so no amount is left out.
COMPONENTS = ["Base", "Bonus", "Benefits"]


def compensation_summary(table: DataFrame) -> DataFrame:
    """Per key and currency: amount per salary component, other components, total.

    Rows with a null key are grouped under a null key. One partial aggregation:
    each component is a conditional sum, so no pivot pass over the data is needed.
    """
    value = F.col("value").cast("double")
    known = F.col("type").isin(COMPONENTS)
    sums = [F.sum(F.when(F.col("type") == c, value)).alias(c.lower()) for c in COMPONENTS]
    return table.groupBy("id", "currency").agg(
        *sums,
        F.sum(F.when(~known | F.col("type").isNull(), value)).alias("other"),
        F.sum(value).alias("total"),
        F.count("*").alias("components"),
    )


def employee_compensation_summary(spark: SparkSession, tables_dir: str,
                                  load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Compensation per employee and currency in the table after all pending files merge."""
    hr = HrTables(spark, tables_dir)
    stored = hr.employees
    return compensation_summary(merged_table(stored, pending_batch(hr, stored, load_ts)))
