"""Documents packed into training sequences by Karmarkar-Karp multiway differencing.

Every task packs its own documents, group by group, so no text is shuffled. A
group holds the ids of ``windows`` sequences. Its documents are cut into pieces.
As many pieces as windows, of about one size, start as a partition, one in each
window. The two partitions with the largest imbalance are merged again and again,
the fullest windows of one onto the emptiest of the other. The windows end up
nearly equal. If one exceeds the capacity, the group is packed again with one
window more.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.encoding import default_tokenizer, encoder
from driftwood.llm.tables import read_documents

CAPACITY = 2048
WINDOWS = 128
# Ids per window left free on average, which absorbs the windows' inequality.
SLACK = 16
# Documents encoded at a time.
TEXTS = 200


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each piece, with nearly equal window totals."""
    if windows == 1:
        return np.zeros(len(sizes), dtype=np.int64)
    # A partition: window totals above its emptiest window, ascending, and for
    # each window the first and last piece of its chain (-1: none).
    after = np.full(len(sizes), -1)
    parts, heap = {}, []
    # Balanced start: a partition holds a piece for each window, all of about the same size.
    ascending = np.argsort(sizes, kind="stable")
    for end in range(len(sizes), 0, -windows):
        pieces = ascending[max(0, end - windows):end]
        totals, first = np.zeros(windows, dtype=np.int64), np.full(windows, -1)
        totals[-len(pieces):], first[-len(pieces):] = sizes[pieces], pieces
        totals -= totals[0]
        parts[end] = (totals, first, first.copy())
        heap.append((-int(totals[-1]), end))
    heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heappop(heap), heappop(heap)
        (ta, fa, la), (tb, fb, lb) = parts.pop(a), parts.pop(b)
        tb, fb, lb = tb[::-1], fb[::-1], lb[::-1]
        both = (fa >= 0) & (fb >= 0)
        after[la[both]] = fb[both]
        totals, first, last = ta + tb, np.where(fa >= 0, fa, fb), np.where(fb >= 0, lb, la)
        order = np.argsort(totals, kind="stable")
        totals = totals[order] - totals[order[0]]
        parts[a] = (totals, first[order], last[order])
        heappush(heap, (-int(totals[-1]), a))
    window = np.empty(len(sizes), dtype=np.int64)
    for w, piece in enumerate(parts[heap[0][1]][1].tolist()):
        while piece >= 0:
            window[piece] = w
            piece = after[piece]
    return window


def pack_group(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each piece such that no window exceeds ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


class _Packer:
    """Cuts documents into pieces and packs them group by group."""

    def __init__(self, capacity: int, windows: int, task: int):
        self.capacity = capacity
        self.room = self.left = windows * max(1, capacity - SLACK)
        self.piece = max(1, capacity // 4)
        self.pieces: list[tuple] = []
        self.next_sequence = task << 33

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[pa.RecordBatch]:
        total, at = len(ids) // 4, 0
        while at < total:
            size = min(self.piece, total - at, self.left)
            self.pieces.append((doc_id, at, size, total, ids[4 * at:4 * (at + size)]))
            at += size
            self.left -= size
            if not self.left:
                yield self.pack()

    def pack(self) -> pa.RecordBatch:
        """The waiting pieces in their sequences, one row per piece."""
        docs, starts, sizes, totals, ids = zip(*self.pieces)
        sizes = np.array(sizes)
        window = pack_group(sizes, self.capacity)
        order = np.argsort(window, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        opens = np.r_[True, np.diff(window[order]) > 0]
        offset = before - before[opens][np.cumsum(opens) - 1]
        rows = order.tolist()
        batch = pa.record_batch(
            [pa.array([docs[i] for i in rows], pa.int64()), pa.array([starts[i] for i in rows], pa.int64()),
             pa.array(sizes[order], pa.int64()), pa.array([totals[i] for i in rows], pa.int64()),
             pa.array(self.next_sequence + window[order], pa.int64()), pa.array(offset, pa.int64()),
             pa.array([ids[i] for i in rows], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.next_sequence += int(window.max()) + 1
        self.pieces, self.left = [], self.room
        return batch


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, capacity: int = CAPACITY,
                   windows: int = WINDOWS) -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``capacity`` ids.

    A document is the ids of its text (null: none) and ``end_id``. ``start`` and
    ``length`` say which of its ``doc_tokens`` ids a piece holds, ``ids`` are
    those (little-endian unsigned 32-bit), and ``offset`` is where they stand in
    sequence ``sequence_id``, without gaps from 0. Repeated rows are packed each.
    """
    tokenizer = tokenizer or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = _Packer(capacity, windows, TaskContext.get().partitionId())
        for part in parts:
            for at in range(0, part.num_rows, TEXTS):
                some = part.slice(at, TEXTS)
                texts = [t or "" for t in some["text"].to_pylist()]
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encode(texts)):
                    yield from packer.add(doc_id, ids + end)
        if packer.pieces:
            yield packer.pack()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, tables_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
