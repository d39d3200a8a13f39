"""Exact top-k search by inner product over norm-sorted blocks of vectors.

Candidates are processed by descending length. Vectors are rotated onto their
principal directions, so the first few coordinates carry most of an inner
product; what the others can add is at most the product of the two residual
lengths (Cauchy-Schwarz). A pair is scored exactly, in integers, only if that
bound reaches the query's k-th best score so far. Blocks are searched in waves,
each with about twice as many vectors as the one before, and every wave starts
from the best scores of all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import materialise

BLOCK = 2048
# Candidates compared between two updates of the best scores.
STEP = 128
# Vectors that fit the rotation; any rotation gives the same results.
SAMPLE = 5000
# Squared length from which on a score might not fit 64 bits.
TOO_LONG = 2.0**62
BLOCK_TYPE = "block long, wave int, longest double, ids binary, vectors binary"


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector) with each component x turned into floor(scale * x).

    Vectors that are null, hold a null or non-finite component, or are so long
    that scores might not fit 64 bits take no part, and neither do rows without
    an id.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    # Null beyond 2**31, which makes the squared length null and drops the vector.
    floored = F.transform("scaled", lambda x: F.when(F.abs(x) < 2.0**31, F.floor(x)).cast("double"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = F.when(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull(), finite)
    return (
        table.where(F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"))
        .select("vec_id", floored.alias("vector"))
        .withColumn("squares", squares).where(F.col("squares") < TOO_LONG)
    )


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as if they ended in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors by descending length, BLOCK to a row, with the wave in which they are searched."""
    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id = TaskContext.get().partitionId()
        block, wave = part_id << 33, (part_id + 1).bit_length() - 1
        for part in parts:
            for at in range(0, part.num_rows, BLOCK):
                some = part.slice(at, BLOCK)
                ids = some["vec_id"].to_numpy()
                yield pa.record_batch(
                    [pa.array([block], pa.int64()), pa.array([wave], pa.int32()),
                     pa.array([float(np.sqrt(some["squares"].to_numpy().max()))]), pa.array([ids.tobytes()], pa.binary()),
                     pa.array([_matrix(some["vector"], width).tobytes()], pa.binary())],
                    ["block", "wave", "longest", "ids", "vectors"])
                block += 1

    n = max(1, -(-vectors.count() // BLOCK))
    ordered = vectors.repartitionByRange(n, F.desc("squares"), "vec_id").sortWithinPartitions(F.desc("squares"), "vec_id")
    return ordered.mapInArrow(cut, BLOCK_TYPE)


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal directions of a sample of at most about SAMPLE vectors."""
    share = min(1.0, SAMPLE / max(1, vectors.count()))
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").collect()
    sample = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        sample[i, :len(r["vector"])] = r["vector"]
    return np.linalg.svd(sample.T @ sample)[0] if rows else np.eye(width)


class Search:
    """The k best candidates of a block of queries, kept up to date block by block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int, best: np.ndarray):
        self.ids, self.vectors, self.k, self.best = ids, vectors, k, best
        self.head = max(1, vectors.shape[1] // 4)
        self.rotation = rotation
        self.turned, self.rest = self._turn(vectors)

    def _turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first rotated coordinates and the length of the others, rounded up."""
        turned = vectors @ self.rotation
        length = np.sqrt((turned[:, self.head:] ** 2).sum(axis=1))
        return turned[:, :self.head], length * (1 + 1e-9)

    def reach(self) -> float:
        """The length below which no vector can reach a query's k-th best score."""
        limit, norms = self.best[:, -1], np.linalg.norm(self.vectors, axis=1)
        return float(np.where(limit > 1e-6, (limit - 1e-6) / np.maximum(norms, 1e-300) * (1 - 1e-9), -np.inf).min())

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, candidate id, score) of each query's k best candidates in a block, if they can be its k best."""
        found = []
        for at in range(0, len(ids), STEP):
            some, own = ids[at:at + STEP], vectors[at:at + STEP]
            turned, rest = self._turn(own)
            bound = self.turned @ turned.T + np.outer(self.rest, rest)
            # Room for rounding in the floating-point sums, relative to the vectors' lengths.
            room = 1e-6 + 1e-9 * np.outer(np.linalg.norm(self.vectors, axis=1), np.linalg.norm(own, axis=1))
            q, c = np.nonzero((bound + room >= self.best[:, -1:]) & (self.ids[:, None] != some))
            score = np.einsum("ij,ij->i", self.vectors[q], own[c])
            enough = score >= self.best[q, -1]
            q, c, score = q[enough], c[enough], score[enough]
            found.append(self._first(q, some[c], score))
            self._keep(q, score)
        return self._first(*map(np.concatenate, zip(*found)))

    def _first(self, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k first rows of each query, by score and then by id."""
        order = np.lexsort((ids, -score, q))
        q, ids, score = q[order], ids[order], score[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < self.k
        return q[first], ids[first], score[first]

    def _keep(self, q: np.ndarray, score: np.ndarray) -> None:
        """Raise the k best scores of the queries that gained some."""
        order = np.lexsort((-score, q))
        q, score = q[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        new = np.full((len(self.best), self.k), -np.inf)
        top = rank < self.k
        new[q[top], rank[top]] = score[top]
        self.best = -np.sort(-np.concatenate([self.best, new], axis=1), axis=1)[:, :self.k]


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best candidates other than itself.

    Both tables are as ``whole_vectors`` gives them. Equal scores rank by smaller
    vec_id. Queries have fewer rows only if there are fewer candidates. Query
    rows that share an id are one query, with the smallest of their vectors;
    every candidate row counts, also a repeated one.
    """
    spark = candidates.sparkSession
    candidates = materialise(candidates, "vectors")
    queries = queries.groupBy("vec_id").agg(F.min(F.struct("vector", "squares")).alias("v")).select("vec_id", "v.*")
    width = max(int(t.agg(F.max(F.size("vector"))).first()[0] or 1) for t in (candidates, queries))
    width = max(width, 1)
    blocks = materialise(_blocks(candidates, width), "vector-blocks")
    asked = materialise(_blocks(queries, width).select(
        F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "query-blocks")
    rotation = spark.sparkContext.broadcast(_rotation(candidates, width))

    def search(row: dict, known: np.ndarray) -> Search:
        ids, vectors = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"], np.int64)
        return Search(ids, vectors.reshape(-1, width), rotation.value, k, np.repeat(known[:, None], k, axis=1))

    def limited(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries with their k-th best scores and the length that candidates need."""
        for part in parts:
            for i in range(part.num_rows):
                row = part.slice(i, 1).to_pylist()[0]
                scores = {x["query_id"]: x["score"] for x in row["limits"] or []}
                ids = np.frombuffer(row["query_ids"], np.int64).tolist()
                limits = np.array([scores.get(q, -np.inf) for q in ids], np.float64)
                yield pa.record_batch(
                    [pa.array([row["asked"]]), pa.array([limits.tobytes()], pa.binary()),
                     pa.array([search(row, limits).reach()])], ["asked", "limits", "reach"])

    def compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                row = part.slice(i, 1).to_pylist()[0]
                block = search(row, np.frombuffer(row["limits"], np.float64))
                q, found, score = block.compare(np.frombuffer(row["ids"], np.int64),
                                                np.frombuffer(row["vectors"], np.int64).reshape(-1, width))
                yield pa.record_batch([pa.array(np.full(len(q), row["asked"])), pa.array(block.ids[q]), pa.array(found),
                                       pa.array(score)], ["asked", "query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = spark.createDataFrame([], "asked long, query_id long, vec_id long, score long, rank int")
    for wave in range((blocks.agg(F.max("wave")).first()[0] or 0) + 1):
        # One entry for each query of a block, so BLOCK at most.
        limits = best.where(F.col("rank") == k).groupBy("asked").agg(
            F.collect_list(F.struct("query_id", "score")).alias("limits"))
        limits = materialise(asked.join(limits, "asked", "left").mapInArrow(
            limited, "asked long, limits binary, reach double"), "query-limits")
        now = blocks.where(F.col("wave") == wave)
        # Numbers of blocks only; their vectors follow by equal numbers.
        pairs = limits.select("asked", "reach").join(
            now.select("block", "longest"), F.col("longest") >= F.col("reach")).select("asked", "block")
        found = (
            pairs.join(asked.join(limits.drop("reach"), "asked"), "asked").join(now.select("block", "ids", "vectors"), "block")
            .mapInArrow(compared, "asked long, query_id long, vec_id long, score long")
        )
        best = materialise(best.drop("rank").union(found).withColumn("rank", rank).where(F.col("rank") <= k), "best-so-far")
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), scale=64)
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)
