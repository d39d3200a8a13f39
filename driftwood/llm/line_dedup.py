"""Lines repeated across documents, removed with levelled sorted runs of line hashes.

Documents arrive in batches of ascending doc_id. The lines seen so far lie in
runs: tables of (line hash, first document and its text key), bucketed and sorted by hash. A new
batch is reduced to one row per line, merge-anti-joined with each run (the runs
themselves are not shuffled again), and what is left becomes a new run. When a
level holds ``fan_in`` runs they are merged into one run of the next level, so
the number of runs to look up grows only with the logarithm of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import materialise, read_documents, shuffle_partitions, sort_id, text_key
from driftwood.session import work_dir

BLANKS = " \t\n\v\f\r"


def line_hashes(text: str, min_chars: int) -> Iterator[bytes | None]:
    """128-bit hash of each line's key; None for lines too short to be compared.

    The key is the line without blanks at both ends and with A-Z lower-cased.
    """
    for line in text.split("\n"):
        key = line.strip(BLANKS)
        yield xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


class LineRuns:
    """The lines of all batches so far, each with the document that keeps it."""

    def __init__(self, spark: SparkSession, fan_in: int = 2):
        self.spark = spark
        self.fan_in = fan_in
        self.buckets = shuffle_partitions(spark)
        self.levels: list[list[str]] = []
        self.paths: dict[str, str] = {}

    def _write(self, rows: DataFrame) -> str:
        """Store rows as one run, bucketed and sorted by line hash."""
        table = f"line_run_{uuid.uuid4().hex[:12]}"
        self.paths[table] = work_dir(self.spark, table)
        (rows.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", self.paths[table]).saveAsTable(table))
        return table

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of (line, doc, row); return its rows that repeat an earlier document's line."""
        fresh = lines.groupBy("line").agg(F.min(F.struct("doc", "row")).alias("first")).select("line", "first.*")
        for run in (t for level in self.levels for t in level):
            fresh = fresh.join(self.spark.table(run).select("line"), "line", "left_anti")
        table = self._write(fresh)
        kept = self.spark.read.schema("line binary, doc long, row long").parquet(self.paths[table])
        repeated = lines.join(kept, ["line", "doc", "row"], "left_anti")
        self._push(table, 0)
        return repeated

    def _push(self, table: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(table)
        if len(self.levels[level]) == self.fan_in:
            merged = self.spark.table(self.levels[level][0])
            for other in self.levels[level][1:]:
                merged = merged.unionByName(self.spark.table(other))
            compacted = self._write(merged)
            self._forget(self.levels[level])
            self.levels[level] = []
            self._push(compacted, level + 1)

    def _forget(self, tables: list[str]) -> None:
        """Remove runs' catalog entries; their files stay for results still to be read."""
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")

    def close(self) -> None:
        for level in self.levels:
            self._forget(level)
        self.levels = []


def repeated_lines(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """(line, doc, row) for each line of a document that an earlier document also has.

    Documents with one id, or none, are told apart and ordered by ``row``, their text key.
    """
    spark = docs.sparkSession

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lines, ids, rows = [], [], []
            for doc, row, text in zip(part["doc"].to_pylist(), part["row"].to_pylist(), part["text"]):
                found = {h for h in line_hashes(text.as_py() or "", min_chars) if h}
                lines += found
                ids += [doc] * len(found)
                rows += [row] * len(found)
            yield pa.record_batch(
                [pa.array(lines, pa.binary()), pa.array(ids, pa.int64()), pa.array(rows, pa.int64())],
                ["line", "doc", "row"])

    texts = docs.select(sort_id().alias("doc"), text_key().alias("row"), F.col("text").cast("string").alias("text"))
    lines = materialise(texts.mapInArrow(hashed, "line binary, doc long, row long"), "lines")
    cuts = lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 10_000)).first()[0]
    edges = [None, *sorted(set(cuts or [])), None]
    runs, found = LineRuns(spark), None
    for low, high in zip(edges, edges[1:]):
        batch = lines if low is None else lines.where(F.col("doc") > low)
        batch = batch if high is None else batch.where(F.col("doc") <= high)
        repeated = runs.add(batch)
        found = repeated if found is None else found.unionByName(repeated)
    runs.close()
    return found


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with each line kept only in the first document (by doc_id) that has it.

    Lines whose key has fewer than ``min_chars`` code points always stay, and so
    do repeats inside the document that keeps the line. Adds (or replaces)
    ``n_lines`` (before dropping; an empty text has one line) and ``n_dropped``.
    """
    dropped = repeated_lines(docs, min_chars, batches).groupBy(
        F.col("doc").alias("_doc"), F.col("row").alias("_row")).agg(F.collect_list("line").alias("_lines"))

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def kept(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, drops in parts:
            out, total, gone = [], [], []
            for text, drop in zip(texts, drops):
                text = text.as_py() or ""
                drop = set(drop.as_py() or ())
                n = text.count("\n") + 1
                if drop:
                    text = [line for line, h in zip(text.split("\n"), line_hashes(text, min_chars)) if h not in drop]
                    gone.append(n - len(text))
                    text = "\n".join(text)
                else:
                    gone.append(0)
                out.append(text)
                total.append(n)
            yield pa.StructArray.from_arrays(
                [pa.array(out, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                ["text", "n_lines", "n_dropped"])

    joined = docs.withColumns({"_doc": sort_id(), "_row": text_key()}).join(dropped, ["_doc", "_row"], "left")
    rewritten = joined.withColumn("_kept", kept(F.col("text").cast("string"), F.col("_lines")))
    return rewritten.withColumns(
        {c: F.col(f"_kept.{c}") for c in ("text", "n_lines", "n_dropped")}).drop("_doc", "_row", "_lines", "_kept")


def line_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: line counts and the SHA-256 of the text that is left."""
    left = drop_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"), min_chars=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
