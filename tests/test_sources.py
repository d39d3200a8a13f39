"""Sources and sinks: landing folders, document folders, the warehouse and JDBC."""

from __future__ import annotations

import os
import tempfile
from driftwood.sources.warehouse import Warehouse


def test_warehouse_replays_replace_a_run(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = spark.createDataFrame([(1,)], "x int")
    store.append("t", first, "r1")
    store.append("t", spark.createDataFrame([(2,), (3,)], "x int"), "r2")
    store.append("t", spark.createDataFrame([(4,)], "x int"), "r2")
    assert sorted(r["x"] for r in store.appended("t").collect()) == [1, 4]
    assert sorted(r["x"] for r in store.current("t", spark.createDataFrame([(0,)], "x int")).collect()) == [0, 1, 4]
    staged = store.stage("tab", first, "r1")
    assert store.publish("tab", staged).count() == 1
