"""Whiten an embeddings table along its principal components.

The components come from a block Jacobi-Davidson iteration. It never forms the
covariance matrix: all it asks of the data is the product of the covariance with
a few directions, which is one pass over the stored vectors. Each step

1. finds the best eigenvector estimates inside a small subspace (Rayleigh-Ritz);
2. locks leading estimates whose residual is down to rounding;
3. solves, by a few MINRES steps, the correction equation of the others, at right
   angles to every estimate so far, and adds the corrections to the subspace.

All open estimates move together, so a MINRES step costs one pass for all of them.
The driver holds a few directions as long as one vector, never rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import materialise

SCALE, SHIFT = 64, 1_000_000
# Vectors stored in one row.
BLOCK = 2048
# MINRES steps for one correction.
INNER_STEPS = 6
# Steps without progress after which a residual counts as down to rounding.
PATIENCE = 3
# Exact sums add three parts of this many bits each.
LIMB = 21
EPS = float(np.finfo(np.float64).eps)
WHITENED_TYPE = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                 "identity_error double")


def whole_entries(table: DataFrame) -> DataFrame:
    """(vec_id, entries): each entry c of a vector as the whole number floor(64 * c) + 1000000.

    Vectors that are null or hold a null or non-finite entry are left out, and so
    are those with an entry too large for a 64-bit number.
    """
    fits = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**56, F.lit(False)))
    usable = F.when(F.col("embedding").isNotNull(), fits)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return table.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("entries"))


@dataclass
class Vectors:
    """Vectors stored in blocks, with their number and exact sum for each dimension."""

    blocks: DataFrame
    width: int
    n: int
    sums: list[int]

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """Takes the mean off a block; whole parts first, so that nothing is lost to rounding."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return lambda block: (block - whole) - rest


def _rows(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(block, np.int64).reshape(-1, width)


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``part`` over all blocks, in a fixed order.

    Tasks send one sum each to about as many groups as the root of their number,
    and the groups' sums go to the driver.
    """
    def add(sums: Iterator[np.ndarray]) -> pa.RecordBatch:
        total = sum(sums)
        return pa.record_batch(
            [pa.array([TaskContext.get().partitionId()]), pa.array([total.tobytes()], pa.binary()),
             pa.array([total.dtype.str])], ["part", "total", "kind"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [sum(part(_rows(b.as_py(), width)) for b in batch["block"]) for batch in batches if batch.num_rows]
        if sums:
            yield add(sums)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: r["part"])
        if rows:
            yield add(np.frombuffer(r["total"], r["kind"]) for r in rows)

    kind = "part long, total binary, kind string"
    groups = math.ceil(math.sqrt(blocks.rdd.getNumPartitions()))
    found = blocks.select("block").mapInArrow(partial, kind).repartition(groups).mapInArrow(grouped, kind).collect()
    found.sort(key=lambda r: r["part"])
    return sum(np.frombuffer(r["total"], r["kind"]) for r in found) if found else None


def store_vectors(entries: DataFrame) -> Vectors:
    """Write vectors in blocks; shorter ones count as if they ended in entries of 0."""
    width = int(entries.agg(F.max(F.size("entries"))).first()[0] or 0)
    padded = F.concat("entries", F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(width) - F.size("entries")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                block = some["entries"].flatten().to_numpy().tobytes()
                ids = pa.ListArray.from_arrays([0, some.num_rows], some["vec_id"])
                yield pa.record_batch([ids, pa.array([block], pa.binary())], ["ids", "block"])

    packed = entries.select("vec_id", padded.alias("entries")).mapInArrow(pack, "ids array<long>, block binary")
    blocks = materialise(packed, "whitening")

    def sums(block: np.ndarray) -> np.ndarray:
        low = [(block >> shift) & (2**LIMB - 1) for shift in (0, LIMB)]
        return np.concatenate([[len(block)], *(p.sum(axis=0) for p in (*low, block >> 2 * LIMB))])

    found = _total(blocks, width, sums) if width else None
    if found is None:
        return Vectors(blocks, width, 0, [])
    low, middle, high = found[1:].reshape(3, width).tolist()
    return Vectors(blocks, width, int(found[0]),
                   [a + (b << LIMB) + (c << 2 * LIMB) for a, b, c in zip(low, middle, high)])


def _orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """Directions spanning ``new`` at right angles to ``against``; those that add nothing are left out."""
    old = np.hstack(against)
    for _ in range(2):
        new = new - old @ (old.T @ new)
        length = np.linalg.norm(new, axis=0)
        new = new[:, length > 0] / length[length > 0]
        basis, size, _ = np.linalg.svd(new, full_matrices=False)
        new = basis[:, size > 1e-8]
    return new


def corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray,
                known: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (V - value) t = -residual at right angles to ``known``, by MINRES.

    Every column has its own value; all columns share each product with V.
    """
    def outside(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    def unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = np.linalg.norm(x, axis=0)
        return np.divide(x, length, out=np.zeros_like(x), where=length > 0), length

    v, left = unit(outside(-residuals))
    before, found = np.zeros_like(v), np.zeros_like(v)
    way, way_before = np.zeros_like(v), np.zeros_like(v)
    beta = np.zeros_like(left)
    cos, cos_before, sin, sin_before = np.ones_like(left), np.ones_like(left), np.zeros_like(left), np.zeros_like(left)
    for _ in range(steps):
        image = outside(product(v) - values * v)
        alpha = (v * image).sum(axis=0)
        after, beta_after = unit(image - alpha * v - beta * before)
        turned = cos * alpha - cos_before * sin * beta
        size = np.hypot(turned, beta_after)
        safe = np.where(size > 0, size, np.inf)
        step = (v - (sin * alpha + cos_before * cos * beta) * way - sin_before * beta * way_before) / safe
        way_before, way = way, step
        cos_before, sin_before, cos, sin = cos, sin, turned / safe, beta_after / safe
        found = found + cos * left * way
        left = -sin * left
        before, v, beta = v, after, beta_after
    return outside(found)


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], width: int,
                         count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix with a block of directions. A vector is
    locked once its residual is within rounding of zero or stops falling.
    """
    count = min(count, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).normal(size=(width, count)), locked)
    images = product(basis)
    least, stalled = np.inf, 0
    while True:
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        order = np.argsort(-ritz)[:count - locked.shape[1]]
        ritz, turn = ritz[order], turn[:, order]
        found, found_images = basis @ turn, images @ turn
        residuals = found_images - ritz * found
        size = np.linalg.norm(residuals, axis=0)
        largest = max([1e-300, *np.abs(values), *np.abs(ritz)])
        least, stalled = (size[0], 0) if size[0] < least / 2 else (least, stalled + 1)
        rounding = size <= width * EPS * largest
        done = len(size) if rounding.all() else int(np.argmin(rounding))
        if not done and stalled >= PATIENCE and size[0] <= 1e-10 * largest:
            done = 1
        if done:
            locked, values = np.hstack([locked, found[:, :done]]), np.append(values, ritz[:done])
            least, stalled = np.inf, 0
        if locked.shape[1] == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        found, residuals, ritz = found[:, done:], residuals[:, done:], ritz[done:]
        # Start anew from the best estimates once the subspace holds several of each.
        basis = _orthonormal(basis if basis.shape[1] <= 3 * count else found, locked)
        new = corrections(product, ritz, residuals, np.hstack([locked, found]), INNER_STEPS)
        if locked.shape[1] + basis.shape[1] < width:
            basis = np.hstack([basis, _orthonormal(new, locked, basis)])
        images = product(basis)
        images = images - locked @ (locked.T @ images)


def whiten(table: DataFrame, components: int) -> DataFrame:
    """One row for each usable vector and component: its coordinate there, scaled to variance 1.

    ``table`` has ``vec_id`` and ``embedding``; ``whole_entries`` tells which
    vectors are usable and what their entries become. Columns:

    * ``component``: from 1, by falling variance. Directions without variance are
      no components, so few or equal vectors have fewer than asked for, or none;
    * ``n``: usable vectors; ``deviation``: the sum of (n * entry - sum of entries)^2
      over the dimensions, null beyond 64 bits;
    * ``whitened``; ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the whitened covariance is from the identity at most.

    Repeated rows count, and are returned, as often as they occur.
    """
    vectors = store_vectors(whole_entries(table))
    width, n, sums = vectors.width, vectors.n, vectors.sums
    nothing = table.sparkSession.createDataFrame([], WHITENED_TYPE)
    if not n:
        return nothing
    centre = vectors.centre()

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def part(block: np.ndarray) -> np.ndarray:
            rows = centre(block)
            return (rows.T @ (rows @ directions)).ravel()
        return _total(vectors.blocks, width, part).reshape(directions.shape) / n

    trace = float(_total(vectors.blocks, width, lambda block: np.square(centre(block)).sum(keepdims=True).ravel())[0]) / n
    if not trace:
        return nothing
    values, directions = leading_eigenvectors(covariance_times, width, components)
    real = values > width * EPS * values[0]
    values, directions = values[real], directions[:, real]
    project = directions / np.sqrt(values)
    count = len(values)

    def products(block: np.ndarray) -> np.ndarray:
        white = centre(block) @ project
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()]) / n

    found = _total(vectors.blocks, width, products)
    mean, squares = found[:count], found[count:].reshape(count, count)
    error = float(np.abs(squares - np.outer(mean, mean) - np.eye(count)).max())
    explained = values / trace

    def deviations(block: np.ndarray) -> pa.Array:
        whole = np.array([s // n for s in sums], dtype=np.int64)
        away = block - whole
        if (int(np.abs(away).max(initial=0)) + 1) * n * math.sqrt(width) < 2**31:
            return pa.array(np.square(away * n - np.array([s % n for s in sums])).sum(axis=1))
        exact = [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for row in block.tolist()]
        return pa.array([d if d < 2**63 else None for d in exact], pa.int64())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, stored in zip(batch["ids"], batch["block"]):
                block = _rows(stored.as_py(), width)
                each = pa.array(np.repeat(np.arange(len(block)), count))
                number = np.tile(np.arange(count), len(block))
                yield pa.record_batch(
                    [ids.values.take(each), pa.array(number + 1, pa.int32()), pa.array(np.full(len(each), n)),
                     deviations(block).take(each), pa.array((centre(block) @ project).ravel()),
                     pa.array(explained[number]), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.blocks.mapInArrow(whitened, WHITENED_TYPE)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table whitened along its 32 strongest components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), components=32)
