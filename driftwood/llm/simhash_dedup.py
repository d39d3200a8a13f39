"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``d`` bits both lie within ``d / 2``
bits of some common value. So every distinct fingerprint is sent to all values
within half the distance; fingerprints that meet at a value are then at most
``d`` bits apart. Each meeting group is small (at most one member per emitted
variant) and is linked to its smallest member only, which keeps it connected
without listing its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components
from driftwood.llm.tables import materialise, read_documents, sort_id, text_key

BITS = 64
SEED = 42
# Shingles whose bits are counted at once, so a very long text needs little memory.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    ones = np.zeros(BITS, dtype=np.int64)
    for part in batched((xxhash.xxh64_intdigest(s, SEED) for s in shingles), CHUNK):
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column (long) over a text column."""

    @F.arrow_udf("long")
    def hashed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array((simhash(t.as_py(), shingle_words) for t in batch), pa.int64())

    return hashed(text)


def _ball(radius: int) -> list[int]:
    """All bit masks (as signed longs) with at most ``radius`` of 64 bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints (node, print).
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: both sides search half of it")
    ball = F.explode(F.lit(_ball(max_distance // 2))).alias("mask")
    meetings = prints.select("node", "print", ball).select(
        "node", "print", F.col("print").bitwiseXOR(F.col("mask")).alias("value"))
    first = F.min(F.struct("node", "print")).over(Window.partitionBy("value"))
    return (
        meetings.withColumn("first", first)
        .where("first.node != node")
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("first.print"))) <= max_distance)
        .select("node", F.col("first.node").alias("other"))
        .distinct()
    )


def _labelled(prints: DataFrame, max_distance: int) -> DataFrame:
    """(print, component, first): each fingerprint's group, and the first row that has the fingerprint.

    Groups are linked by fingerprint, so ids that are missing or repeated join no texts.
    """
    first = F.min(F.struct(sort_id().alias("doc"), "row")).alias("first")
    nodes = materialise(prints.groupBy("print").agg(first), "fingerprint-nodes")
    groups = connected_components(near_links(nodes.select(F.col("print").alias("node"), "print"), max_distance))
    return nodes.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("component", "print").alias("component"), "first")


def _prints(docs: DataFrame, shingle_words: int) -> DataFrame:
    text = F.col("text")
    return materialise(
        docs.select("doc_id", text_key().alias("row"), fingerprint(text, shingle_words).alias("print")), "fingerprints")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits. Texts without words share fingerprint 0
    and are linked like any other; repeated rows stay repeated.
    """
    prints = _prints(docs, shingle_words)
    labels = _labelled(prints, max_distance)
    lowest = labels.groupBy("component").agg(F.min("first.doc").alias("component_id"))
    return prints.join(labels.join(lowest, "component"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id."""
    labels = _labelled(_prints(docs, shingle_words), max_distance)
    kept = labels.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc").alias("_doc"), F.col("first.row").alias("_row"))
    rows = docs.withColumns({"_doc": sort_id(), "_row": text_key()}).join(kept, ["_doc", "_row"], "left_semi")
    return rows.dropDuplicates(["_doc", "_row"]).select(docs.columns)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir), shingle_words=3, max_distance=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
