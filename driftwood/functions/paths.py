"""Column expressions over landing file paths and names.

Landing files are named ``<YYYYMMDD>_<unit>_employees_details.json`` and live
under ``.../new/<unit>/``. Everything here is a plain Spark column expression,
so it stays inside whole-stage code generation and never touches file contents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Glob a landing base name must match to be a data file (case-sensitive).
DATA_FILE_GLOB = "*_employees_details.json"
# The same rule as a Java regular expression over the base name.
DATA_FILE_REGEX = r"^.*_employees_details\.json$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: str | Column) -> Column:
    """Text after the last ``/`` of a path, unchanged."""
    return F.substring_index(_col(path), "/", -1)


def is_data_file(path: str | Column) -> Column:
    """True when the base name matches the data-file glob; never null."""
    return F.coalesce(base_name(path).rlike(DATA_FILE_REGEX), F.lit(False))


def file_date(name: str | Column) -> Column:
    """Leading ``yyyyMMdd`` of a base name as a date.

    Null unless the first eight characters are digits forming a real calendar
    date and are followed by ``_``.
    """
    digits = F.regexp_extract(_col(name), r"^(\d{8})_", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def file_order_date(name: str | Column) -> Column:
    """Sort key for file order: the name's date, invalid dates last."""
    return F.coalesce(file_date(name), F.lit("9999-12-31").cast("date"))


def source_order_date(name: str | Column) -> Column:
    """Sort key where invalid dates count as the earliest."""
    return F.coalesce(file_date(name), F.lit("0001-01-01").cast("date"))


def unit(path: str | Column, folder: str = "/landing/hr/new/") -> Column:
    """The path segment directly after the landing folder, or null."""
    rest = F.when(F.instr(_col(path), folder) > 0,
                  F.substring_index(_col(path), folder, -1))
    return F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1))


def extension(path: str | Column) -> Column:
    """Text after the last ``.`` of the base name, or null without a dot."""
    name = base_name(path)
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1))


def archive_path(path: str | Column) -> Column:
    """Replace the first ``/new/`` folder segment by ``/processed/``.

    Only the folder part is rewritten, so a base name containing ``new``
    stays as it is.
    """
    p = _col(path)
    name = base_name(p)
    folder = F.substring(p, F.lit(1), F.length(p) - F.length(name))
    pos = F.instr(folder, "/new/")
    moved = F.concat(
        F.substring(folder, F.lit(1), pos - 1),
        F.lit("/processed/"),
        F.substring(folder, pos + 5, F.length(folder)),
    )
    return F.concat(F.when(pos > 0, moved).otherwise(folder), name)
