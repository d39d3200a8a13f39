"""Flatten nested records into one row per record and array element.

The input is parsed files (see :func:`driftwood.functions.documents.parse_files`):
one row per file with its ``records`` and ``leaves``. The output has one row
per record and element of every array in *that file's* inferred schema (the
cross product when a file has several arrays), with every leaf field lifted
to a column.

The plan is built from a :class:`Layout`: the distinct leaf fields over all the
input files. That is schema metadata, bounded by how many shapes the feed
uses, not by the number of rows, so it is collected to the driver and turned
into one projection per array level. Values are read from the parsed
``VARIANT`` with ``variant_get``, so the work stays in the JVM.

Naming:
  ``leaf``  the leaf name (``attributes.position`` -> ``position``); names that
            differ only in case are one column.
  ``path``  names joined from the root with ``_`` (``attributes_position``).

A document's field named like a column that every flat row has anyway (a carried
column, a position or the load time) is marked by a prefix until those columns
are gone; see :func:`with_own_names`.

Arrays that are null, absent or empty drop the record by default, as an
explode does; ``keep_empty=True`` keeps it as one row with null element fields.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.documents import json_path
from driftwood.functions.schema_text import ARRAY_STEP, path_of


# Marks a document's field whose name a column of the file or the load already has.
FIELD = "field:"
INDEX = "idx_"


def flat_name(name: str, carry: list[str]) -> str:
    """The column that holds a document's field next to the carried columns."""
    taken = {c.lower() for c in carry} | {"record_index", "load_timestamp"}
    return FIELD + name if name.lower() in taken or name.lower().startswith(INDEX) else name


def with_own_names(rows: DataFrame) -> DataFrame:
    """Give marked fields their own names back, or ``document_<name>`` where that name is still taken."""
    taken = {c.lower() for c in rows.columns}
    marked = {c: c.removeprefix(FIELD) for c in rows.columns if c.startswith(FIELD)}
    return rows.withColumnsRenamed({c: f"document_{n}" if n.lower() in taken else n for c, n in marked.items()})


@dataclass(frozen=True)
class Leaf:
    path: str
    name: str
    keys: tuple[str, ...]
    types: frozenset = field(default_factory=frozenset)

    @property
    def path_name(self) -> str:
        return "_".join(k for k in self.keys if k != ARRAY_STEP)

    @property
    def context(self) -> tuple[str | None, tuple[str, ...]]:
        """(innermost enclosing array path or None, keys relative to it)."""
        idx = [i for i, k in enumerate(self.keys) if k == ARRAY_STEP]
        if not idx:
            return None, self.keys
        last = idx[-1]
        return path_of(list(self.keys[:last])), self.keys[last + 1:]


@dataclass
class Layout:
    """Distinct leaf fields of a set of files."""

    leaves: list[Leaf]

    @staticmethod
    def of(files: DataFrame) -> "Layout":
        rows = (
            files.select(F.explode("leaves").alias("l"))
            .select("l.path", "l.name", "l.keys", "l.type")
            .distinct()
            .collect()
        )
        return Layout.of_leaves(rows)

    @staticmethod
    def of_leaves(rows: Iterable) -> "Layout":
        """The layout of leaf structs that are already on the driver."""
        by_path: dict[str, dict] = {}
        for r in rows:
            e = by_path.setdefault(r["path"], {"name": r["name"], "keys": tuple(r["keys"]), "types": set()})
            e["types"].add(r["type"])
        leaves = [Leaf(p, e["name"], e["keys"], frozenset(e["types"])) for p, e in sorted(by_path.items())]
        return Layout(leaves)

    def arrays(self) -> list[tuple[str, tuple[str, ...]]]:
        """(array path, keys of the array field) for every array, parents first."""
        found: dict[str, tuple[str, ...]] = {}
        for leaf in self.leaves:
            for i, k in enumerate(leaf.keys):
                if k == ARRAY_STEP:
                    keys = leaf.keys[:i]
                    found[path_of(list(keys))] = keys
        return sorted(found.items(), key=lambda kv: (list(kv[1]).count(ARRAY_STEP), kv[0]))

    def columns(self, naming: str = "leaf", spellings: dict[str, str] | None = None):
        """Group leaves into flat columns: {column name: [leaves]}, names resolved."""
        groups: dict[str, list[Leaf]] = {}
        for leaf in self.leaves:
            key = leaf.name.lower() if naming == "leaf" else leaf.path_name
            groups.setdefault(key, []).append(leaf)
        out: dict[str, list[Leaf]] = {}
        for key, leaves in groups.items():
            if naming == "leaf":
                name = (spellings or {}).get(key) or min(l.name for l in leaves)
            else:
                name = key
            out[name] = leaves
        return out


def resolve_type(types) -> str:
    """One type for a set of leaf types: bigint+double widen to double, other mixes to string."""
    seen = {t for t in types if t and t != "null"}
    if not seen:
        return "string"
    if len(seen) == 1:
        return next(iter(seen))
    if seen == {"bigint", "double"}:
        return "double"
    return "string"


def index_column(array_path: str) -> str:
    """Name of the 0-based element position column of an exploded array."""
    return INDEX + array_path.replace(ARRAY_STEP, "").replace(".", "_")


# What a file has for a leaf of the layout, if anything.
FILE_HAS, FILE_HAS_DOUBLE = 1, 2


def _kinds(layout: Layout) -> Column:
    """One small number for each leaf of the layout: whether a file has it, and as a double."""
    wanted = F.array(*[F.lit(leaf.path) for leaf in layout.leaves]).cast("array<string>")
    kind = lambda found: F.when(found == "double", FILE_HAS_DOUBLE).when(found.isNotNull(), FILE_HAS).cast("tinyint")
    return F.transform(wanted, lambda path: kind(F.get("leaves.type", (F.array_position("leaves.path", path) - 1).cast("int"))))


def _extract(ctx: Column, rel: tuple[str, ...], target: str, kind: Column) -> Column:
    p = json_path(list(rel))
    if target == "string":
        # A number the file typed as double prints as a double ("1500.0").
        as_double = F.variant_get(ctx, p, "double").cast("string")
        return F.when(kind == FILE_HAS_DOUBLE, as_double).otherwise(F.variant_get(ctx, p, "string"))
    return F.variant_get(ctx, p, target)


def _known(kind: Column) -> Column:
    """Whether a file has a leaf.

    Written with a lambda, which Spark leaves out of the one function it generates
    for a whole stage. With many columns that function gets too long for the JVM
    to compile, and reading values takes three times as long.
    """
    return F.exists(F.array(kind), lambda k: k.isNotNull())


def flatten(
    files: DataFrame,
    layout: Layout,
    carry: list[str],
    naming: str = "leaf",
    keep_empty: bool = False,
    types: dict[str, str] | None = None,
    spellings: dict[str, str] | None = None,
) -> DataFrame:
    """Flat rows of parsed files.

    ``carry`` columns of the file rows are kept on every output row, followed by
    ``record_index``, one ``idx_<array>`` column per array and the flat columns.
    ``types`` overrides the resolved type of a flat column (by output name).
    """
    per_file = files.select(
        *carry,
        "records",
        _kinds(layout).alias("_kinds"),
        F.array_distinct(F.flatten(F.transform("leaves", lambda l: l["arrays"]))).alias("_arrays"),
    )
    rows = per_file.select(
        *carry, "_kinds", "_arrays",
        F.posexplode("records").alias("record_index", "_rec"),
    )
    columns = {
        name: (leaves, (types or {}).get(name) or resolve_type(set().union(*(l.types for l in leaves))))
        for name, leaves in layout.columns(naming, spellings).items()
    }
    places = {leaf.path: i for i, leaf in enumerate(layout.leaves)}
    contexts: dict[str | None, str] = {None: "_rec"}

    def with_values(rows: DataFrame, context: str | None) -> DataFrame:
        """Read the leaves that lie directly in a record or array element, once for each of those."""
        values = {}
        for leaf, target in ((leaf, target) for leaves, target in columns.values() for leaf in leaves):
            apath, rel = leaf.context
            if apath == context:
                kind = F.get("_kinds", F.lit(places[leaf.path]))
                value = _extract(F.col(contexts[apath]), rel, target, kind)
                values[f"_v{places[leaf.path]}"] = F.when(_known(kind), value)
        return rows.withColumns(values) if values else rows

    rows = with_values(rows, None)
    index_cols = []
    for n, (apath, akeys) in enumerate(layout.arrays()):
        parent_idx = [i for i, k in enumerate(akeys) if k == ARRAY_STEP]
        if parent_idx:
            parent = path_of(list(akeys[: parent_idx[-1]]))
            rel = akeys[parent_idx[-1] + 1:]
        else:
            parent, rel = None, akeys
        ctx = F.col(contexts[parent])
        arr = F.try_variant_get(ctx, json_path(list(rel)), "array<variant>")
        has = F.array_contains("_arrays", apath)
        elem, pos = f"_e{n}", f"_p{n}"
        if keep_empty:
            gen = F.posexplode_outer(F.when(has, arr))
        else:
            gen = F.posexplode(F.when(has, arr).otherwise(F.array(F.lit(None).cast("variant"))))
        rows = rows.select("*", gen.alias(pos, elem))
        rows = rows.withColumn(pos, F.when(has, F.col(pos)))
        contexts[apath] = elem
        rows = with_values(rows, apath)
        index_cols.append((pos, index_column(apath)))

    out_cols = [F.col(c) for c in carry] + [F.col("record_index")]
    out_cols += [F.col(pos).alias(name) for pos, name in index_cols]
    for name, (leaves, target) in columns.items():
        parts = [F.col(f"_v{places[leaf.path]}") for leaf in leaves]
        value = parts[0] if len(parts) == 1 else F.coalesce(*parts)
        out_cols.append(value.cast(target).alias(flat_name(name, carry)))
    return rows.select(*out_cols)
