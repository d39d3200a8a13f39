"""People who appear under several employee ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.components import connected_components
from driftwood.plans.common import HrTables, parsable, parsed
from driftwood.session import materialise

# Ids of nobody in particular: blank, or zeros only.
PLACEHOLDER_ID = r"(?U)^[0\s]*$"


def _same_spelling(text: Column) -> Column:
    """Equal for texts that differ only in case and white space at both ends; null for blank ones."""
    return F.nullif(F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")), F.lit(""))


def linked_by(seen: DataFrame, key: str) -> DataFrame:
    """(node, other): each id with the smallest id that shares its ``key``.

    One link an id joins everyone with the same key, so a key that very many
    ids share costs no more than one that few do.
    """
    pairs = seen.where(F.col(key).isNotNull()).select("id", key).distinct()
    first = pairs.groupBy(key).agg(F.min("id").alias("other"))
    return pairs.join(first, key).where("id != other").select(F.col("id").alias("node"), "other")


def identity_groups(seen: DataFrame) -> DataFrame:
    """(id, person_id, ids) for each id in ``seen`` (id, email) whose person has several.

    Ids belong to one person if they or their addresses are spelt alike, also
    through other ids. A person is known by the smallest id. Blank addresses,
    and ids that are null, blank or only zeros, link nothing.
    """
    seen = seen.where(~F.col("id").rlike(PLACEHOLDER_ID)).select(
        "id", _same_spelling(F.col("id")).alias("spelling"), _same_spelling(F.col("email")).alias("address")).distinct()
    seen = materialise(seen, "identities")
    people = connected_components(linked_by(seen, "spelling").union(linked_by(seen, "address")))
    sizes = people.groupBy("component").agg(F.count("*").alias("ids"))
    return people.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("person_id"), "ids")


def employee_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids of the same person, over the stored table and the records of all landing files."""
    hr = HrTables(spark, tables_dir)
    files = parsed(hr.data_files())
    records = parsable(files).select(F.explode("records").alias("rec")).select(
        F.try_variant_get("rec", "$.id", "string").alias("id"),
        F.coalesce(*[F.try_variant_get("rec", f"$.{name}", "string") for name in ("email", "Email")]).alias("email"))
    groups = identity_groups(records.union(hr.employees.select("id", "email")))
    files.unpersist()
    return groups
