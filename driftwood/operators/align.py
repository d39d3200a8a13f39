"""Align DataFrames whose columns drift, then union them without losing values.

Columns are matched by name ignoring case; the first frame's spelling wins
(the stored table's, when it is passed first). Each column gets one type:
a single type stays, ``bigint`` with ``double`` widens to ``double``, whole
numbers of different widths widen to ``bigint``, and any other mix becomes
``string``, so a retyped column keeps its values as text instead of being
nulled out. Absent columns are padded with typed nulls, and every frame is
projected in the same, name-sorted order before ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WHOLE = {"tinyint", "smallint", "int", "bigint"}


def resolve_type(types) -> str:
    """One type for a set of Spark type names (``simpleString`` form)."""
    seen = {t for t in types if t and t not in ("null", "void")}
    if not seen:
        return "string"
    if len(seen) == 1:
        return next(iter(seen))
    if seen <= _WHOLE:
        return "bigint"
    if seen <= _WHOLE | {"double", "float"}:
        return "double"
    return "string"


def unified_columns(dfs: list[DataFrame], extra: dict[str, set] | None = None):
    """Resolve names and types over frames.

    Returns ``{lower name: (spelling, type)}``. ``extra`` adds candidate types
    per spelling (for columns known from metadata, such as file schemas).
    """
    spelling: dict[str, str] = {}
    types: dict[str, set] = {}
    for df in dfs:
        for f in df.schema.fields:
            key = f.name.lower()
            spelling.setdefault(key, f.name)
            types.setdefault(key, set()).add(f.dataType.simpleString())
    for name, ts in (extra or {}).items():
        key = name.lower()
        spelling.setdefault(key, name)
        types.setdefault(key, set()).update(ts)
    return {k: (spelling[k], resolve_type(types[k])) for k in spelling}


def conform(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Project ``df`` onto resolved columns: cast, rename, pad and sort by name."""
    have = {f.name.lower(): f.name for f in df.schema.fields}
    out = []
    for key, (name, typ) in sorted(columns.items(), key=lambda kv: kv[1][0]):
        if key in have:
            out.append(F.col(f"`{have[key]}`").cast(typ).alias(name))
        else:
            out.append(F.lit(None).cast(typ).alias(name))
    return df.select(*out)


def align_union(dfs: list[DataFrame]) -> DataFrame:
    """Union frames over the union of their columns (see module docstring)."""
    columns = unified_columns(dfs)
    return reduce(lambda a, b: a.unionByName(b), [conform(d, columns) for d in dfs])
