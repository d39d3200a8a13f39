"""Running numbers and sums in a global order, without a single-task sort.

``row_number()`` over a window with no partition moves every row into one
task. Here rows are range-partitioned on the order, sorted inside each
partition, and numbered from per-partition offsets. Only one total per
partition reaches the driver, so the cost grows with the data, not with one
task's memory.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import reliable_checkpoint


def ranged_partitions(df: DataFrame, order: list[Column], partitions: int | None = None):
    """Range-partition and sort ``df`` by ``order``; adds ``_pid`` and ``_mono`` (checkpointed)."""
    spark = df.sparkSession
    # Numbered rows are file- or key-level metadata: a few tasks per core
    # suffice, and the count still grows with the cluster.
    n = partitions or min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          4 * spark.sparkContext.defaultParallelism)
    keys = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[o.alias(k) for o, k in zip(order, keys)])
    ranged = (
        keyed.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Materialise once so totals and numbering see the same partitions.
    return reliable_checkpoint(ranged), keys


def _offsets(ranged: DataFrame, value: Column):
    spark = ranged.sparkSession
    totals = {
        r["_pid"]: r["_t"]
        for r in ranged.groupBy("_pid").agg(F.sum(value).alias("_t")).collect()
    }
    pids = sorted(totals)
    starts = [0] + list(accumulate(int(totals[p] or 0) for p in pids))[:-1]
    # One row per partition: a bounded table, safe to broadcast.
    return F.broadcast(spark.createDataFrame(
        [(int(p), int(s)) for p, s in zip(pids, starts)], "_pid int, _start long"
    ))


def number_rows(df: DataFrame, order: list[Column], name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order)."""
    ranged, keys = ranged_partitions(df, order, partitions)
    offsets = _offsets(ranged, F.lit(1))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(offsets, "_pid")
        .withColumn(name, local + F.col("_start") + 1)
        .drop("_pid", "_mono", "_start", *keys)
    )


def running_sum(df: DataFrame, order: list[Column], value: str | list[str], name: str | list[str],
                partitions: int | None = None) -> DataFrame:
    """Add running sums: each ``name`` sums its ``value`` over all rows up to this one.

    Several columns share one range-partitioned pass.
    """
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    ranged, keys = ranged_partitions(df, order, partitions)
    spark = ranged.sparkSession
    totals = {
        r["_pid"]: [int(r[f"_t{i}"] or 0) for i in range(len(values))]
        for r in ranged.groupBy("_pid").agg(
            *[F.sum(v).alias(f"_t{i}") for i, v in enumerate(values)]).collect()
    }
    rows, acc = [], [0] * len(values)
    for pid in sorted(totals):
        rows.append((int(pid), *acc))
        acc = [a + t for a, t in zip(acc, totals[pid])]
    # One row per partition: a bounded table, safe to broadcast.
    offsets = F.broadcast(spark.createDataFrame(
        rows, "_pid int, " + ", ".join(f"_s{i} long" for i in range(len(values)))))
    w = Window.partitionBy("_pid").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(offsets, "_pid")
    for i, (v, n) in enumerate(zip(values, names)):
        out = out.withColumn(n, F.sum(v).over(w) + F.col(f"_s{i}"))
    return out.drop("_pid", "_mono", *[f"_s{i}" for i in range(len(values))], *keys)


def previous_in_order(df: DataFrame, seq: str, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Attach the columns of the row whose ``seq`` is one less (an equi-join)."""
    prev = df.select(
        (F.col(seq) + 1).alias(seq), *[F.col(c).alias(prefix + c) for c in cols]
    )
    return df.join(prev, seq, "left")
