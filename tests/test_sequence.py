"""Global numbering and running sums across many range partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from driftwood.operators.sequence import number_rows, previous_in_order, running_sum


def test_numbering_and_running_sums_match_a_sort(spark):
    rng = random.Random(7)
    rows = [(f"k{rng.randrange(10_000):05d}", i, rng.randrange(3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    order = [F.struct("k", "i")]
    expected = sorted(rows, key=lambda r: (r[0], r[1]))
    numbered = number_rows(df, order, "seq", partitions=7).orderBy("seq").collect()
    assert [r["seq"] for r in numbered] == list(range(1, len(rows) + 1))
    assert [(r["k"], r["i"]) for r in numbered] == [(r[0], r[1]) for r in expected]
    summed = running_sum(df, order, ["v", "i"], ["sv", "si"], partitions=5).collect()
    got = sorted((r["k"], r["i"], r["sv"], r["si"]) for r in summed)
    sv = si = 0
    want = []
    for k, i, v in expected:
        sv += v
        si += i
        want.append((k, i, sv, si))
    assert got == sorted(want)
    linked = previous_in_order(number_rows(df, order, "seq", partitions=3), "seq", ["i"])
    pairs = {r["seq"]: r["prev_i"] for r in linked.collect()}
    assert pairs[1] is None
    assert all(pairs[n + 1] == expected[n - 1][1] for n in range(1, len(rows)))
