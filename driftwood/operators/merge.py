"""Replace rows by key, and its many-file form: the last source wins.

Replacing by key removes every stored row whose key occurs in the batch and
adds every batch row. Keys are compared as exact text; a null key never
matches, so null-key rows always stay. Applying a sequence of batches one
after another is the same as keeping, for each key, only the rows of the last
source (in the chosen order) that carries it; that form needs no loop over
files and runs as two shuffles:

* a partial ``max(order)`` per key (map-side combined, so a hot key costs one
  row per task before the shuffle), and
* a semi join on the key and the source together, so the rows of one key that
  many files deliver spread over as many partitions.

Rows without a key take no part in either join, and adaptive execution splits
the partitions of a key that fills the stored table. Neither side of these joins
is sent whole to every task, and rows are not sorted for them: see :func:`shuffled`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.operators.align import align_union


def shuffled(side: DataFrame) -> DataFrame:
    """The right side of a join, with few rows for a key: shuffled and then looked up, however small it seems.

    Flat rows come from compressed files and parsed documents. Their size is
    estimated from those, far too low, and then their keys would be collected
    and broadcast, which takes memory in proportion to the input everywhere.
    The left side streams past a task's share of the keys. Sorting it instead
    would hold all rows of a frequent key, such as a placeholder id, in one task.
    """
    return side.hint("shuffle_hash")


def batch_keys(batch: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-null keys of a batch."""
    return batch.select(key).where(F.col(key).isNotNull()).distinct()


def rows_not_in_batch(stored: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Stored rows whose key is null or absent from the batch (a left anti join), columns as stored."""
    columns = [F.col(f"`{c}`") for c in stored.columns]
    absent = stored.where(F.col(key).isNotNull()).join(shuffled(batch_keys(batch, key)), key, "left_anti")
    return absent.select(*columns).union(stored.where(F.col(key).isNull()).select(*columns))


def replace_by_key(stored: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Stored rows not replaced by the batch, plus every batch row, aligned."""
    return align_union([rows_not_in_batch(stored, batch, key), batch])


def last_source_wins(rows: DataFrame, order: str | Column, key: str = "id") -> DataFrame:
    """Keep, per non-null key, only the rows whose ``order`` is the key's maximum.

    ``order`` is any orderable column (a struct of sort keys works); rows with a
    null key are all kept.
    """
    tagged = rows.withColumn("_src", F.col(order) if isinstance(order, str) else order)
    keyed = tagged.where(F.col(key).isNotNull())
    last = keyed.groupBy(key).agg(F.max("_src").alias("_src"))
    winners = keyed.join(shuffled(last), [key, "_src"], "left_semi").select(*[F.col(f"`{c}`") for c in tagged.columns])
    return winners.union(tagged.where(F.col(key).isNull())).drop("_src")


def merge_newer_sources(stored: DataFrame, batch: DataFrame, source: str, key: str = "id") -> DataFrame:
    """``stored`` after merging ``batch``, where a key's rows come from its highest ``source``.

    In ``stored`` a key already has rows of one source only; ``batch`` may hold
    several. As the source decides and not the time of the merge, batches may be
    merged in any order, together or again. Rows with a null key are all kept.
    """
    newest = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(source).alias("_newest"))
    met = stored.where(F.col(key).isNotNull()).select(key, source).join(shuffled(newest), key)
    ahead = met.where(F.col(source) > F.col("_newest")).select(key).distinct()
    columns = [F.col(f"`{c}`") for c in stored.columns]
    behind = newest.join(shuffled(ahead), key, "left_anti")
    kept = stored.where(F.col(key).isNotNull()).join(shuffled(behind.select(key)), key, "left_anti").select(*columns)
    winners = last_source_wins(batch, source, key)
    winners = winners.where(F.col(key).isNotNull()).join(shuffled(ahead), key, "left_anti").select(
        *[F.col(f"`{c}`") for c in batch.columns])
    return align_union([kept, stored.where(F.col(key).isNull()), winners, batch.where(F.col(key).isNull())])
