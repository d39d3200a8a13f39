"""Small helpers shared by the operators: reading, materialising and ordering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import work_dir

LAST_ID = 2**63 - 1


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder once and return the written table.

    Later steps then read a stored table instead of repeating the work above
    it, also after an executor is lost.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sort_id(doc_id: str | Column = "doc_id") -> Column:
    """The id that orders a document; documents without an id come last."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(column.cast("long"), F.lit(LAST_ID))


def text_key() -> Column:
    """Tells rows apart that have the same id or none; rows with one id and one text stay together."""
    return F.xxhash64(F.col("text").cast("string"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
