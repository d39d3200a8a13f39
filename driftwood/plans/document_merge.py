"""Merge any folder of JSON documents into one flat table, replacing by key.

This is the ingest without the HR bookkeeping: parse each file, flatten its
records (one row per record and array element), then let every key keep only
the rows of the last file carrying it, in the order given. Files that do not
parse, or whose leaf names clash, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.documents import parse_files
from driftwood.operators.flatten import with_own_names
from driftwood.operators.merge import last_source_wins
from driftwood.plans.common import flat_rows
from driftwood.plans.merge_jobs import with_key
from driftwood.sources import landing as landing_src

ORDER = "_order"


def merge_documents(listing: DataFrame, order: Column | None = None, key: str = "id",
                    carry: list[str] | None = None) -> DataFrame:
    """Flat rows of the files in ``listing`` after replacing by ``key`` in ``order``.

    ``listing`` has ``path, modification_time, length, content``; ``order``
    defaults to the file order (name date, path, time). ``carry`` lists extra
    listing columns to keep on every row.
    """
    files = listing.withColumn("file_name", F.substring_index("path", "/", -1))
    files = files.withColumn(ORDER, landing_src.file_order() if order is None else order)
    good = parse_files(files).where(F.col("reason").isNull()).persist()
    keep = ["path", "file_name", ORDER] + (carry or [])
    rows = with_key(flat_rows(good, carry=keep), key)
    winners = last_source_wins(rows, ORDER, key)
    return with_own_names(winners.drop(ORDER))
