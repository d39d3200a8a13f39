"""Parsing landing file contents as JSON documents, one row per file.

A landing file holds one multi-line JSON value: an object is one record, an
array of objects is one record per element. Contents are parsed once per file
row into a ``VARIANT`` with ``try_parse_json`` (JVM side, no Python), and every
per-file fact the ingest needs is derived from that value in the same row:

* whether it parses, and whether its root is an object or an array of objects;
* the record array;
* the file's inferred schema, from ``schema_of_variant``, which merges the
  records' shapes the way JSON schema inference does (numbers widen, nulls
  give way to any type, conflicting kinds become text);
* the flat leaf fields of that schema, and whether two leaves clash.

Nothing here shuffles: a file row carries its own schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.schema_text import record_leaves_udf

# Reasons a data file is rejected, in the order they are tested.
REASON_UNPARSABLE = "unparsable"
REASON_NOT_OBJECT = "not_object"
REASON_LEAF_CLASH = "leaf_clash"

# Pipeline stage that fails for each reason.
STAGE_SCHEMA_VERSION = "schema_version"
STAGE_PERSIST_DATA = "persist_data"


# Stands after a file's text when it is parsed, to show that one value came before.
END_MARK = "driftwood-end-of-file"


def _only_value(content: Column) -> Column:
    """The single JSON value of a text, or null if it holds none, several, or other text.

    The parser accepts anything after a first value, so the text is parsed as
    the first of two elements; the second is a mark only this function adds.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), content, F.lit(f',"{END_MARK}"]')))
    return F.transform(
        F.array(F.try_variant_get(wrapped, "$", "array<variant>")),
        lambda parts: F.when(
            (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == END_MARK),
            F.get(parts, F.lit(0))))[0]


def parse_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Add parse results to a DataFrame of files with a text ``content`` column.

    The content column is replaced by these:
      ``root_kind`` object/array/scalar/null;
      ``parsable``; ``records`` array<variant>; ``all_objects``;
      ``record_count``; ``record_schema`` the merged variant type of a record;
      ``leaves`` array of leaf structs; ``leaf_clash``; ``reason``;
      ``failed_stage``.
    """
    c = F.col(content)
    parsed = files.withColumn("doc", _only_value(c))
    parsed = parsed.withColumn("_root_schema", F.schema_of_variant("doc"))
    root_schema = F.col("_root_schema")
    parsed = parsed.withColumn(
        "root_kind",
        F.when(F.col("doc").isNull(), F.lit(None))
        .when(root_schema.startswith("OBJECT<"), F.lit("object"))
        .when(root_schema.startswith("ARRAY<"), F.lit("array"))
        .otherwise(F.lit("scalar")),
    )
    parsed = parsed.withColumn("parsable", F.col("doc").isNotNull())
    records = (
        F.when(F.col("root_kind") == "object", F.array(F.col("doc")))
        .when(F.col("root_kind") == "array",
              F.expr("try_variant_get(doc, '$', 'array<variant>')"))
    )
    parsed = parsed.withColumn("records", F.when(F.col("parsable"), records))
    # The root schema merges all elements: it stays ARRAY<OBJECT<...>> only if
    # every non-null element is an object (ARRAY<VOID> for [] or all nulls);
    # null elements are then the only non-objects left to rule out.
    array_of_objects = (
        (root_schema.startswith("ARRAY<OBJECT<") | (root_schema == "ARRAY<VOID>"))
        & F.forall("records", lambda e: ~F.is_variant_null(e))
    )
    parsed = parsed.withColumn(
        "all_objects",
        F.coalesce(
            (F.col("root_kind") == "object") | ((F.col("root_kind") == "array") & array_of_objects),
            F.lit(False),
        ) & F.col("parsable"),
    )
    parsed = parsed.withColumn("record_count", F.size("records"))
    record_schema = (
        F.when(F.col("root_kind") == "object", root_schema)
        .otherwise(F.regexp_extract(root_schema, r"^ARRAY<(.*)>$", 1))
    )
    parsed = parsed.withColumn(
        "record_schema", F.when(F.col("parsable") & F.col("all_objects"), record_schema)
    )
    parsed = parsed.withColumn("leaves", record_leaves_udf("record_schema"))
    lower_names = F.transform("leaves", lambda l: F.lower(l["name"]))
    parsed = parsed.withColumn(
        "leaf_clash", F.size(F.array_distinct(lower_names)) < F.size("leaves")
    )
    reason = (
        F.when(~F.col("parsable"), F.lit(REASON_UNPARSABLE))
        .when(~F.col("all_objects"), F.lit(REASON_NOT_OBJECT))
        .when(F.col("leaf_clash"), F.lit(REASON_LEAF_CLASH))
    )
    parsed = parsed.withColumn("reason", reason)
    parsed = parsed.withColumn(
        "failed_stage",
        F.when(F.col("reason") == REASON_LEAF_CLASH, F.lit(STAGE_PERSIST_DATA))
        .when(F.col("reason").isNotNull(), F.lit(STAGE_SCHEMA_VERSION)),
    )
    # The records hold everything later steps read; the text and the whole
    # parsed document are not carried further.
    return parsed.drop("doc", "_root_schema", content)


def leaf_set(leaves: str | Column = "leaves") -> Column:
    """Sorted ``path:type`` strings of a file's leaves; null-only leaves count as string."""
    col = F.col(leaves) if isinstance(leaves, str) else leaves
    return F.array_sort(F.transform(
        col,
        lambda l: F.concat(l["path"], F.lit(":"),
                           F.when(l["type"] == "null", F.lit("string")).otherwise(l["type"])),
    ))


def leaf_set_fingerprint(leaves: str | Column = "leaves") -> Column:
    """SHA-256 hex of the sorted ``path:type`` strings joined by ','."""
    return F.sha2(F.array_join(leaf_set(leaves), ","), 256)


def charsort_fingerprint(schema_text: str | Column) -> Column:
    """SHA-256 hex of the schema text with spaces removed and characters sorted.

    This is the fingerprint stored in the version log: a hash of the bag of
    characters, so it ignores field order but also some real changes.
    """
    col = F.col(schema_text) if isinstance(schema_text, str) else schema_text
    stripped = F.replace(col, F.lit(" "), F.lit(""))
    chars = F.array_sort(F.filter(F.split(stripped, ""), lambda ch: ch != ""))
    return F.sha2(F.array_join(chars, ""), 256)


def json_path(keys: list[str]) -> str:
    """Variant path literal for a list of object keys."""
    out = "$"
    for k in keys:
        if '"' in k:
            out += "['" + k.replace("'", "\\'") + "']"
        else:
            out += '["' + k + '"]'
    return out
