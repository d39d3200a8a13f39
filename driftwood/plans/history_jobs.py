"""Jobs that follow employees over time, from all landing files rather than the merged table.

The merged table keeps only the rows of the last file that carries an employee.
These jobs read the records themselves, so earlier states count too. Records
are reduced per employee and day, or per file, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.plans.common import HrTables, parsable, parsed, valid


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's periods of equal name, position and deletion flag.

    A day's state is that of the employee's last record in the files of that
    day. Files without a date in their name, and records without an id, don't
    count. The last period of an employee is open (null ``valid_to``).
    """
    files = valid(parsed(HrTables(spark, tables_dir).data_files())).where(F.col("file_date").isNotNull())
    records = files.select("file_date", "path", "modification_time", F.posexplode("records").alias("place", "rec"))
    states = records.select(
        F.try_variant_get("rec", "$.id", "string").alias("id"), F.col("file_date").alias("valid_from"),
        F.struct("path", "modification_time", "place").alias("order"),
        F.struct(
            F.try_variant_get("rec", "$.name", "string").alias("name"),
            F.try_variant_get("rec", "$.attributes.position", "string").alias("position"),
            F.try_variant_get("rec", "$.isDeleted", "boolean").alias("isDeleted"),
        ).alias("state"),
    ).where(F.col("id").isNotNull())
    # One row per employee and day: the windows below hold no more rows than the calendar has days.
    daily = states.groupBy("id", "valid_from").agg(F.max_by("state", "order").alias("state"))
    by_day = Window.partitionBy("id").orderBy("valid_from")
    opens = F.lag("valid_from").over(by_day).isNull() | ~F.lag("state").over(by_day).eqNullSafe(F.col("state"))
    return (
        daily.withColumn("opens", opens).where("opens")
        .withColumn("valid_to", F.lead("valid_from").over(by_day))
        .select("id", "valid_from", "valid_to", "state.*")
    )


def _given(record: Column, path: str) -> Column:
    """A record's value as a variant; null if it is absent or a JSON null."""
    value = F.try_variant_get(record, path, "variant")
    return F.when(~F.is_variant_null(value), value)


def _number(value: Column) -> Column:
    """A variant as double if it is a JSON number, else null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def score_trend_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and average satisfaction and performance scores per month and position.

    Of a path delivered several times, the loadable copy modified last counts.
    The satisfaction score also comes under a misspelt name, used where the
    right one is missing.
    """
    files = parsable(parsed(HrTables(spark, tables_dir).data_files()))
    scores = F.transform("records", lambda r: F.struct(
        F.try_variant_get(r, "$.attributes.position", "string").alias("position"),
        _number(F.coalesce(_given(r, "$.attributes.satisfactionScore"), _given(r, "$.attributes.satisfactionScoe")))
        .alias("satisfaction"),
        _number(_given(r, "$.attributes.performanceScore")).alias("performance"),
    ))
    latest = files.select("path", "modification_time", "file_date", scores.alias("scores")).groupBy("path").agg(
        F.max_by(F.struct("file_date", "scores"), "modification_time").alias("file"))
    return (
        latest.select(F.trunc("file.file_date", "month").alias("month"), F.inline("file.scores"))
        .groupBy("month", "position")
        .agg(F.count("*").alias("records"), F.avg("satisfaction").alias("avg_satisfaction"),
             F.avg("performance").alias("avg_performance"))
    )
