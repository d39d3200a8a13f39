"""Passages repeated across documents, found by hashes of all their windows.

A window is a run of ``min_words`` words. To hash only windows that can repeat,
content-selected places are compared first: of the word k-grams of a window the
one with the smallest hash. Documents that share a window share that k-gram too,
so only windows around k-grams found in several documents are kept. For each of
those the first two documents that have it are looked up, and a document's
windows with the same other document are joined to passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import LAST_ID, materialise, read_documents, sort_id, text_key

MIN_WORDS = 51
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_hashes(text: str | None) -> np.ndarray:
    """A non-zero 64-bit hash of each word, with A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) | np.uint64(1 << 32)


def gram_hashes(words: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of ``gram`` words."""
    n = len(words) - gram + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(gram if n > 0 else 0):
        out = out * MULTIPLIER + words[i:i + n]
    return (out ^ (out >> np.uint64(29))) * MULTIPLIER


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - width + span], values[width - span:]) if width > span else values


def selected_places(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the grams that are smallest in some window of ``window`` grams."""
    if len(grams) < window:
        return np.zeros(0, dtype=np.int64)
    lowest = np.pad(_sliding(grams, window, np.minimum), window - 1)
    return np.flatnonzero(_sliding(lowest, window, np.maximum) == grams)


def _windows_around(places: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of a text's ``n`` windows hold the gram at one of ``places``."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(places - window + 1, 0), 1)
    np.add.at(edges, np.minimum(places + 1, n), -1)
    return np.flatnonzero(np.cumsum(edges[:-1]))


def _repeatable_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """(window, doc, row, at): hashes of the windows around grams that several documents have."""
    gram = min_words // 2
    window = min_words - gram + 1
    texts = docs.select(sort_id().alias("doc"), text_key().alias("row"), F.col("text").cast("string").alias("text"))

    def selected(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for text in part["text"]:
                grams = gram_hashes(word_hashes(text.as_py()), gram)
                found.append(np.unique(grams[selected_places(grams, window)]))
            of = np.repeat(np.arange(len(found)), [len(x) for x in found])
            grams = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.record_batch([pa.array(grams), part["doc"].take(pa.array(of)), part["row"].take(pa.array(of))],
                                  ["gram", "doc", "row"])

    def windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for doc, row, text, shared in zip(*(part[c] for c in ("doc", "row", "text", "grams"))):
                words = word_hashes(text.as_py())
                grams = gram_hashes(words, gram)
                places = selected_places(grams, window)
                places = places[np.isin(grams[places], shared.values.to_numpy().view(np.uint64))]
                hashes = gram_hashes(words, min_words)
                at = _windows_around(places, window, len(hashes))
                yield pa.record_batch(
                    [pa.array(hashes[at].view(np.int64)), pa.array(np.full(len(at), doc.as_py())),
                     pa.array(np.full(len(at), row.as_py())), pa.array(at.astype(np.int32))],
                    ["window", "doc", "row", "at"])

    places = materialise(texts.mapInArrow(selected, "gram long, doc long, row long"), "passage-places")
    shared = places.groupBy("gram").agg(
        *(f(c).alias(f"{n}_{c}") for c in ("doc", "row") for n, f in (("low", F.min), ("high", F.max)))
    ).where("low_doc < high_doc OR low_row < high_row")
    chosen = places.join(shared, "gram", "left_semi").groupBy("doc", "row").agg(F.collect_set("gram").alias("grams"))
    around = texts.join(chosen, ["doc", "row"]).select("doc", "row", "text", "grams")
    return materialise(around.mapInArrow(windows, "window long, doc long, row long, at int"), "passage-windows")


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """(own, other, start, stop): passages with the first other document that has them.

    ``own`` and ``other`` are structs of a document's sorting id and text key.
    """
    windows = _repeatable_windows(docs, min_words)
    nth = F.dense_rank().over(Window.partitionBy("window").orderBy("doc", "row"))
    own = F.struct("doc", "row")
    holders = (
        windows.select("window", "doc", "row", nth.alias("nth")).where("nth <= 2")
        .groupBy("window").agg(F.min(own).alias("first"), F.max(own).alias("second")).where("first < second")
    )
    held = windows.join(holders, "window").select(
        own.alias("own"), F.when(F.col("first") == own, F.col("second")).otherwise(F.col("first")).alias("other"), "at")
    order = Window.partitionBy("own", "other").orderBy("at")
    opens = F.coalesce(F.col("at") > F.lag("at").over(order) + min_words, F.lit(True)).cast("int")
    return (
        held.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(order))
        .groupBy("own", "other", "passage").agg(F.min("at").alias("start"), (F.max("at") + min_words).alias("stop"))
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, first_word, n_words, other_doc_id): passages of a document that another one has too.

    Passages have at least ``min_words`` words (runs of anything but ASCII white
    space, compared with A-Z lower-cased). ``first_word`` counts from 0 and
    ``other_doc_id`` is the smallest other document that has the passage; those
    of one other document that touch or overlap are merged. Repeats inside one
    document don't count.
    """
    return _passages(docs, min_words).select(
        _id("own.doc").alias("doc_id"), F.col("start").cast("long").alias("first_word"),
        (F.col("stop") - F.col("start")).cast("long").alias("n_words"), _id("other.doc").alias("other_doc_id"))


def _id(column: str):
    """Back from the sorting id to the document's own, which may be null."""
    return F.when(F.col(column) != LAST_ID, F.col(column))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id also has.

    Only words that an earlier document has in the same passage are cut, so the
    first document with a passage keeps it, whatever stands beside it.
    """
    gone = _passages(docs, min_words).where("other < own").groupBy(
        F.col("own.doc").alias("_doc"), F.col("own.row").alias("_row")).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_gone"))

    @F.arrow_udf("string")
    def cut(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, passages in parts:
            out = []
            for text, spans in zip(texts.to_pylist(), passages.to_pylist()):
                if spans:
                    bounds = [m.span() for m in WORD.finditer(text)]
                    kept, at, reached = [], 0, -1
                    for span in spans:
                        if span["start"] > reached:
                            kept.append(text[at:bounds[span["start"]][0]])
                        reached = max(reached, span["stop"])
                        at = bounds[reached - 1][1]
                    text = "".join([*kept, text[at:]])
                out.append(text)
            yield pa.array(out, pa.string())

    joined = docs.withColumns({"_doc": sort_id(), "_row": text_key()}).join(gone, ["_doc", "_row"], "left")
    return joined.withColumn("text", cut(F.col("text").cast("string"), F.col("_gone"))).drop("_doc", "_row", "_gone")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of over 50 words that repeat across documents."""
    return repeated_passages(read_documents(spark, tables_dir))
