"""Connected components of a link table by alternating large-star and small-star steps.

Each step replaces the links of a node by links to its smallest neighbour
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Links
stay distributed in every round; only a two-number signature of the link table
reaches the driver, to see when it stops changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import materialise


def _star(links: DataFrame, of: DataFrame) -> DataFrame:
    """Link every neighbour in ``links`` (node, other) to the smallest one in ``of``."""
    lowest = of.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    return links.join(lowest, "node")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node of ``links`` (node, other), both of any orderable type.

    ``component`` is the smallest node reachable. Links may point either way,
    repeat, or join a node to itself; an empty table gives an empty result.
    """
    down = links.select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).where("node != other").distinct()
    down = materialise(down, "links")
    before = _signature(down)
    while before[0]:
        both = down.union(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _star(both, both).where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        )
        small = _star(large, large)
        small = (
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .where("node != other").distinct()
        )
        down = materialise(small, "links")
        after = _signature(down)
        if after == before:
            break
        before = after
    ends = down.groupBy("other").agg(F.min("other").alias("component"))
    return down.select("node", F.col("other").alias("component")).union(ends)
