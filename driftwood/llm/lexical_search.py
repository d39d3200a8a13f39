"""Ranked search for the words of a text, exact and in whole numbers.

A document is a sparse vector: for each of its terms, what the term adds to the
score of a text that has it. The score of a document for a searched text is the
sum over the text's terms, repeats included.

The index lies in parts of documents that share their strongest terms. In a part
each term has its posting list, cut into blocks of similar documents, and each
block a summary: for every term the most that any of its documents has. A summary
times the searched terms is never less than the score of a document in the block,
so a block is skipped only if none of its documents can be among the best.

A first pass scores the most promising block of a few lists and so gives each
searched text a score that its best documents reach for certain. The second pass
starts from there: terms that could not reach it even together need no list at all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import LAST_ID, materialise, read_documents, sort_id

# Documents of a posting list's block.
BLOCK = 64
# Lists of which the first pass scores a block.
OPENING_LISTS = 4
# Strongest terms by which similar documents are brought together.
LEADING = 4
# Texts, and their terms, searched for in one go.
TEXTS_AT_ONCE, TERMS_AT_ONCE = 1000, 1_000_000
# Letters, digits and everything beyond ASCII belong to terms; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def text_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    return Counter(text.translate(TERM_BYTES).split())


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """(key, n_terms, terms, counts) of a table (key, text); a null text has no terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            terms = pa.array([t for f in found for t in f], pa.binary()).cast(pa.string())
            counts = pa.array([n for f in found for n in f.values()], pa.int32())
            yield pa.record_batch(
                [batch[key], pa.array([f.total() for f in found], pa.int64()),
                 pa.ListArray.from_arrays(offsets, terms), pa.ListArray.from_arrays(offsets, counts)],
                [key, "n_terms", "terms", "counts"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, F.col("text").cast("string")).mapInArrow(
        count, f"{key} {kind}, n_terms long, terms array<string>, counts array<int>")


def _entries(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries of some rows, and how many each row has."""
    sizes = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(sizes)
    return np.repeat(offsets[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0), sizes


class Part:
    """Posting lists of a part of the documents, in blocks with their summaries."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, gains: np.ndarray, width: int):
        self.ids, self.offsets, self.terms, self.gains, self.width = ids, offsets, terms, gains, width
        order = np.argsort(terms, kind="stable")
        self.postings = np.repeat(np.arange(len(ids)), np.diff(offsets))[order]
        self.lists = np.searchsorted(terms[order], np.arange(width + 1))
        self.most = np.zeros(width, np.int64)
        np.maximum.at(self.most, terms, gains)
        self.known: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents, and the summaries of their blocks: where each starts, terms and most."""
        if term not in self.known:
            rows = self.postings[self.lists[term]:self.lists[term + 1]]
            places, sizes = _entries(self.offsets, rows)
            key = np.repeat(np.arange(len(rows)) // BLOCK, sizes) * self.width + self.terms[places]
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            most = np.maximum.reduceat(self.gains[places][order], first)
            starts = np.flatnonzero(np.diff(key[first] // self.width, prepend=-1))
            self.known[term] = rows, starts, key[first] % self.width, most
        return self.known[term]

    def scores(self, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        places, sizes = _entries(self.offsets, rows)
        return np.add.reduceat(self.gains[places] * wanted[self.terms[places]], np.cumsum(sizes) - sizes)

    def search(self, terms: np.ndarray, counts: np.ndarray, least: int, k: int,
               opening: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of this part's best documents that reach ``least``; when opening, of some good ones."""
        wanted = np.zeros(self.width, np.int64)
        wanted[terms] = counts
        gain = self.most[terms] * counts
        order = np.argsort(-gain, kind="stable")
        # What a document can have that holds none of the terms up to this one.
        left = np.cumsum(gain[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i, term in enumerate(terms[order]):
            if left[i] < least or not gain[order[i]] or opening and i == OPENING_LISTS:
                break
            rows, starts, summary, most = self.blocks(term)
            bounds = np.add.reduceat(most * wanted[summary], starts)
            good = bounds == bounds.max() if opening else bounds >= least
            rows = rows[good[np.arange(len(rows)) // BLOCK]]
            rows = rows[~seen[rows]]
            if not len(rows):
                continue
            seen[rows] = True
            found = self.scores(rows, wanted)
            enough = found >= least
            ids, scores = np.append(ids, self.ids[rows[enough]]), np.append(scores, found[enough])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, int(scores.min()))
        return ids, scores


class Index:
    """Documents as vectors over the terms of some searched texts."""

    def __init__(self, documents: DataFrame, n_documents: int, n_terms: int, texts: list):
        self.texts = texts
        vocabulary = sorted({t for text in texts for t in text["terms"]})
        self.width = len(vocabulary)
        number = {t: i for i, t in enumerate(vocabulary)}
        self.wanted = [(np.array([number[t] for t in text["terms"]]), np.array(text["counts"], np.int64)) for text in texts]
        held = materialise(_held_terms(documents, pa.array(vocabulary, pa.string())), "search-terms")
        # At most one row for every searched term.
        holders = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(i, 0) + 1)))
                            for i in range(self.width)], np.int64)
        gains = _gains(held, weights, n_documents, n_terms)
        self.parts = materialise(
            gains.repartitionByRange("leading", "doc_id").sortWithinPartitions("leading", "doc_id").drop("leading"),
            "search-index")

    def search(self, least: list[int], k: int, opening: bool) -> DataFrame:
        """(text, doc_id, score): from each part of the index its best documents for each text."""
        wanted, width = self.wanted, self.width

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                terms, gains = batch["terms"], batch["gains"]
                part = Part(batch["doc_id"].to_numpy(), terms.offsets.to_numpy().astype(np.int64) - terms.offsets[0].as_py(),
                            terms.flatten().to_numpy(), gains.flatten().to_numpy(), width)
                for number, (asked, counts) in enumerate(wanted):
                    ids, scores = part.search(asked, counts, least[number], k, opening)
                    if len(ids):
                        yield pa.record_batch([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)],
                                              ["text", "doc_id", "score"])

        return self.parts.mapInArrow(find, "text long, doc_id long, score long")


def _held_terms(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n_terms, terms, counts) with the vocabulary's terms only, as numbers."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.index_in(batch["terms"].flatten(), vocabulary)
            held = found.is_valid()
            offsets = np.append(0, np.cumsum(held.to_numpy(zero_copy_only=False)))
            offsets = pa.array(offsets[batch["terms"].offsets.to_numpy() - batch["terms"].offsets[0].as_py()], pa.int32())
            yield pa.record_batch(
                [batch["doc_id"], batch["n_terms"], pa.ListArray.from_arrays(offsets, found.filter(held)),
                 pa.ListArray.from_arrays(offsets, batch["counts"].flatten().filter(held))],
                ["doc_id", "n_terms", "terms", "counts"])

    return documents.mapInArrow(number, "doc_id long, n_terms long, terms array<int>, counts array<int>").where(
        F.size("terms") > 0)


def _gains(held: DataFrame, weights: np.ndarray, n_documents: int, n_terms: int) -> DataFrame:
    """(doc_id, terms, gains, leading): what each term adds to a score, and the document's strongest terms."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, sizes = batch["terms"].flatten().to_numpy(), np.diff(batch["terms"].offsets.to_numpy())
            often = batch["counts"].flatten().to_numpy().astype(np.int64)
            length = 100 - 25 + 25 * batch["n_terms"].to_numpy() * n_documents // n_terms
            gains = weights[terms] * (1_000_000_000 * often // (1000 * often + 12 * np.repeat(length, sizes)))
            ends = np.cumsum(sizes)
            order = np.lexsort((terms, -gains, np.repeat(np.arange(len(sizes)), sizes)))
            leading = [terms[order[e - s:min(e, e - s + LEADING)]] for s, e in zip(sizes, ends)]
            offsets = pa.array(np.append(0, ends), pa.int32())
            yield pa.record_batch(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(terms)),
                 pa.ListArray.from_arrays(offsets, pa.array(gains)), pa.array(leading, pa.list_(pa.int32()))],
                ["doc_id", "terms", "gains", "leading"])

    return held.mapInArrow(weigh, "doc_id long, terms array<int>, gains array<long>, leading array<int>")


def _groups(texts: DataFrame) -> Iterator[list]:
    """Searched texts in groups that fit one go."""
    group, size = [], 0
    for text in texts.toLocalIterator():
        if group and (len(group) == TEXTS_AT_ONCE or size + len(text["terms"]) > TERMS_AT_ONCE):
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text["terms"])
    if group:
        yield group


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("text").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``k`` documents that score highest for its text.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored. Equal scores rank by smaller ``doc_id``, documents
    without one last. Only scores above 0 count, so an item can have fewer rows,
    and one without known terms has none. Repeated items count once; different
    texts of one ``item_id`` are searched for together. Every document row is a
    document of its own.
    """
    documents = materialise(term_counts(docs.select(sort_id().alias("doc_id"), "text"), "doc_id"), "document-terms")
    total = documents.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    texts = items.select("item_id", F.col("text").cast("string")).distinct().groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    results = []
    for group in _groups(materialise(term_counts(texts, "item_id").where("n_terms > 0"), "searched")) if total[0] else []:
        index = Index(documents, *total, group)
        opening = _best(index.search([1] * len(group), k, opening=True), k)
        reached = {r["text"]: r["score"] for r in opening.where(F.col("rank") == k).collect()}
        found = _best(index.search([reached.get(i, 1) for i in range(len(group))], k, opening=False), k)
        # As many rows as texts searched for in one go.
        names = docs.sparkSession.createDataFrame([(i, t["item_id"]) for i, t in enumerate(group)], f"text long, item_id {kind}")
        results.append(materialise(found.join(names, "text").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score"), "ranked"))
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return rank_documents(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), k=20)
