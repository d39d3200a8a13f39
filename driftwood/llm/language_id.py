"""Language identification with language-bitmask n-gram filters.

Each language has a Bloom filter of its most frequent letter n-grams. All
filters share one table of bit masks, one bit per language, so a single look-up
returns every language that has an n-gram. A text's hits are counted per
language, corrected for each filter's false positives, and the language with
the highest share of known n-grams wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import read_documents

UNKNOWN = "und"
GRAM_BYTES = 4
CELL_BITS = 20
# Languages in one slice of the filter table (bits of a cell).
SLICE = 64
# Bytes looked up at once; longer texts are counted in overlapping parts.
PART = 1 << 20
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Odd multipliers of the two hash functions (golden ratio and a prime, 32 bits).
HASHES = (np.uint32(2654435769), np.uint32(2246822519))


def letters(text: str | None) -> bytes:
    """The text's letters in lower case as UTF-8, words parted and framed by one blank; empty if none."""
    kept = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {kept} ".encode() if any(map(str.isalpha, kept)) else b""


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of four bytes as one number."""
    wide = data.astype(np.uint32)
    return wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24


def cells(values: np.ndarray) -> list[np.ndarray]:
    return [(values * h) >> np.uint32(32 - CELL_BITS) for h in HASHES]


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: ``masks[slice][cell]`` has a bit for each language."""

    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> LanguageFilters:
        """``known``: n-grams by language."""
        names = list(known)
        masks = np.zeros((-(-len(names) // SLICE) or 1, 1 << CELL_BITS), dtype=np.uint64)
        for i, name in enumerate(names):
            for at in cells(known[name].astype(np.uint32)):
                masks[i // SLICE][at] |= np.uint64(1 << i % SLICE)
        filled = [np.mean(masks[i // SLICE] >> np.uint64(i % SLICE) & np.uint64(1)) for i in range(len(names))]
        return cls(names, masks, np.array(filled) ** len(HASHES))

    def hits(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Hits per text (between consecutive bounds) and language."""
        first, second = cells(found)
        out = np.zeros((len(bounds) - 1, len(self.languages)), dtype=np.int64)
        for s, table in enumerate(self.masks):
            both = table[first] & table[second]
            for i in range(s * SLICE, min(len(self.languages), (s + 1) * SLICE)):
                running = np.concatenate([[0], np.cumsum(both >> np.uint64(i % SLICE) & np.uint64(1), dtype=np.int64)])
                out[:, i] = np.diff(running[bounds])
        return out

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """Language and score for texts as ``letters`` gives them."""
        hits = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        total = np.array([max(0, len(t) - GRAM_BYTES + 1) for t in texts])
        for rows, data, bounds in _parts(texts):
            np.add.at(hits, rows, self.hits(grams(data), bounds))
        share = hits / np.maximum(total, 1)[:, None]
        share = np.clip((share - self.false_hits) / (1 - self.false_hits), 0, 1)
        best = share.argmax(axis=1) if self.languages else np.zeros(len(texts), dtype=int)
        return (
            [self.languages[b] if t and self.languages else UNKNOWN for t, b in zip(texts, best)],
            [float(share[i, b]) if t and self.languages else 0.0 for i, (t, b) in enumerate(zip(texts, best))],
        )


def _parts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into parts of about PART bytes: their rows, the bytes, and bounds of their n-grams.

    Blanks between texts keep n-grams within one text: a bound skips the n-grams
    that reach into the next.
    """
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - GRAM_BYTES + 1), PART):
            piece = text[at:at + PART + GRAM_BYTES - 1]
            if len(piece) < GRAM_BYTES:
                continue
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= PART:
                yield _joined(rows, pieces)
                rows, pieces, size = [], [], 0
    if rows:
        yield _joined(rows, pieces)


def _joined(rows: list[int], pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A gap row after each piece takes the n-grams that span two pieces."""
    ends = np.cumsum([len(p) for p in pieces])
    starts = ends - [len(p) for p in pieces]
    bounds = np.stack([starts, ends - GRAM_BYTES + 1], axis=1).ravel()
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    return np.repeat(rows, 2)[:-1], data, bounds


def learn_filters(labelled: DataFrame, sample_docs: int = 4000, known_grams: int = 6000) -> LanguageFilters:
    """Fit filters on (doc_id, text, lang).

    About ``sample_docs`` documents of each language, chosen by a hash of their
    id, are read; each language's ``known_grams`` most frequent n-grams enter
    its filter. Both bounds hold at any table size.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    names = sorted(sizes, key=lambda name: (-sizes[name], name))
    share = F.element_at(F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, sample_docs / sizes[n]))]),
                         F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-gram counts of each batch and language."""
        for part in parts:
            by: dict[str, list[bytes]] = {}
            for name, text in zip(part["lang"].to_pylist(), part["text"]):
                by.setdefault(name, []).append(letters(text.as_py()))
            for name, texts in by.items():
                found, times = np.unique(grams(np.frombuffer(b"   ".join([b"", *texts, b""]), np.uint8)), return_counts=True)
                yield pa.record_batch(
                    [pa.array([name] * len(found)), pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))],
                    ["lang", "gram", "times"])

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = (
        sample.select("lang", "text").mapInArrow(counted, "lang string, gram long, times long")
        .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
        .withColumn("rank", rank).where(F.col("rank") <= known_grams)
        .groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    )
    known = {r["lang"]: np.array(r["grams"], dtype=np.int64) for r in top.collect()}
    return LanguageFilters.build({n: known[n] for n in names if n in known})


def language(text: Column, filters: LanguageFilters) -> Column:
    """struct(lang_pred, score) of a text column; ``und`` and 0 if it has no letter."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = shared.value.predict([letters(t.as_py()) for t in texts])
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predicted(text.cast("string"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, which no filter is fitted on; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged by the text alone.

    A null text or one without letters is ``und`` with score 0. Without any
    labelled row every text is ``und``.
    """
    filters = learn_filters(labelled)
    return (
        docs.withColumn("_language", language(F.col("text"), filters))
        .withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")})
        .drop("_language")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with filters fitted outside the held-out quarter."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
