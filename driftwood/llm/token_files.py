"""Token ids in compressed binary files, in document order, and their reader.

A file holds ids in blocks of ``BLOCK``. Of each block the minimum is
subtracted, and the rest is packed at the bit width that fits most of its
values; the few larger ones ("exceptions") have their upper bits in a list
(patched frame of reference). An index of block starts lets a reader decode any
range of ids alone.

Layout, all little-endian, in this order:

* ``TOKP``, then unsigned 32-bit: blocks, exceptions, documents; 64-bit: ids
* per block: minimum (u32), bit width (u8), start of its packed words (u64),
  start of its exceptions (u32)
* packed values (u64 words; each 64 values of width w fill w words)
* per exception: position in its block (u16), bits above the width (u32)
* per document: doc_id (i64), ids including its end id (u64)
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.encoding import default_tokenizer, encoder
from driftwood.llm.tables import LAST_ID, materialise, read_documents, shuffle_partitions, sort_id
from driftwood.session import work_dir

BLOCK = 512
# Share of a block's values that the packed width must fit.
FITTING = 0.9
HEADER = struct.Struct("<4sIIIQ")
# Ids that end one file and start the next; documents are never split.
FILE_IDS = 1 << 22
TEXTS = 200


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 * n values below 2 ** width as rows of n * width 64-bit words."""
    lanes = values.reshape(len(values), -1, 64).astype(np.uint64)
    words = np.zeros((*lanes.shape[:2], width + 1), dtype=np.uint64)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        words[..., word] |= lanes[..., i] << np.uint64(bit)
        if bit + width > 64:
            words[..., word + 1] |= lanes[..., i] >> np.uint64(64 - bit)
    return words[..., :width].reshape(len(values), -1)


def unpack(words: np.ndarray, width: int, block: int = BLOCK) -> np.ndarray:
    """The inverse of ``pack``."""
    lanes = np.zeros((len(words), block // 64, 64), dtype=np.uint64)
    words = words.reshape(len(words), block // 64, width)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        lanes[..., i] = words[..., word] >> np.uint64(bit)
        if bit + width > 64:
            lanes[..., i] |= words[..., word + 1] << np.uint64(64 - bit)
    return (lanes & np.uint64((1 << width) - 1)).reshape(len(words), block)


def encode_file(ids: np.ndarray, doc_ids: list[int], lengths: list[int]) -> bytes:
    """A file's bytes for the ids of whole documents."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.pad(ids, (0, blocks * BLOCK - len(ids)), mode="edge") if blocks else ids
    table = padded.reshape(blocks, BLOCK)
    low = table.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = table - low[:, None]
    at = int(FITTING * (BLOCK - 1))
    typical = np.partition(above, at, axis=1)[:, at] if blocks else low
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.uint64) * np.uint64(BLOCK // 64))]).astype(np.uint64)
    words = np.empty(int(starts[-1]), dtype="<u8")
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        packed = pack(above[rows] & np.uint32((1 << int(w)) - 1), int(w))
        words[starts[rows].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    upper = above >> width[:, None].astype(np.uint32)
    row, position = np.nonzero(upper)
    listed = np.searchsorted(row, np.arange(blocks)).astype("<u4")
    return b"".join([
        HEADER.pack(b"TOKP", blocks, len(row), len(doc_ids), len(ids)),
        low.astype("<u4").tobytes(), width.tobytes(), starts[:-1].astype("<u8").tobytes(), listed.tobytes(),
        words.tobytes(), position.astype("<u2").tobytes(), upper[row, position].astype("<u4").tobytes(),
        np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<u8").tobytes(),
    ])


class TokenFile:
    """A file's ids and documents, read from its bytes."""

    def __init__(self, data: bytes):
        magic, blocks, exceptions, docs, self.size = HEADER.unpack_from(data)
        if magic != b"TOKP":
            raise ValueError("not a token file")
        at = HEADER.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.low, self.width = take("<u4", blocks), take("u1", blocks)
        self.starts, self.listed = take("<u8", blocks).astype(np.int64), take("<u4", blocks).astype(np.int64)
        self.words = take("<u8", int(self.width.astype(np.int64).sum()) * (BLOCK // 64))
        self.position, self.upper = take("<u2", exceptions), take("<u4", exceptions)
        self.doc_ids, self.lengths = take("<i8", docs), take("<u8", docs).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive); only their blocks are decoded."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        out = np.empty((max(0, last - first), BLOCK), dtype=np.uint32)
        width = self.width[first:last]
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            words = self.words[self.starts[first + rows][:, None] + np.arange(int(w) * (BLOCK // 64))]
            out[rows] = unpack(words, int(w))
        bounds = np.append(self.listed, len(self.position))
        some = slice(bounds[first], bounds[last]) if last > first else slice(0, 0)
        row = np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1])) if last > first else slice(0, 0)
        out[row, self.position[some]] |= self.upper[some] << width[row].astype(np.uint32)
        out += self.low[first:last, None]
        return out.ravel()[start - first * BLOCK:stop - first * BLOCK]


def _write(folder: str, name: str, data: bytes) -> str:
    """Write a file under its final name only once it is whole, so a lost task leaves none half done."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, f"{path}/{name}")
    return f"{folder}/{name}"


def _folder_uri(folder: str) -> str:
    return folder if ":" in folder.split("/")[0] else f"file://{folder}"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' ids to ``folder`` in ascending doc_id order; return the list of files.

    Columns: file, part and number (which order the files), n_tokens. Each
    document ends with ``end_id``; a null text has that id alone. ``folder`` must
    be shared by all executors.
    """
    tokenizer = tokenizer or default_tokenizer()
    folder = _folder_uri(folder)

    def written(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        end, number = np.array([end_id], "<u4").tobytes(), 0
        ids, doc_ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            data = encode_file(np.frombuffer(b"".join(ids), "<u4"), doc_ids, [len(x) // 4 for x in ids])
            file = _write(folder, f"tokens-{task:06d}-{number:06d}.bin", data)
            return pa.record_batch(
                [pa.array([file]), pa.array([task], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([size], pa.int64())], ["file", "part", "number", "n_tokens"])

        for part in parts:
            for at in range(0, part.num_rows, TEXTS):
                some = part.slice(at, TEXTS)
                for doc, found in zip(some["doc"].to_pylist(), encode([t or "" for t in some["text"].to_pylist()])):
                    ids.append(found + end)
                    doc_ids.append(doc)
                    size += len(found) // 4 + 1
                    if size >= FILE_IDS:
                        yield flush()
                        ids, doc_ids, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    ordered = (
        docs.select(sort_id().alias("doc"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc").sortWithinPartitions("doc")
    )
    return materialise(ordered.mapInArrow(written, "file string, part int, number int, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the listed files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    # One row per file: a window over the list alone.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for uri, start in zip(part["file"].to_pylist(), part["before"].to_pylist()):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path) as data:
                    file = TokenFile(data.read())
                ends = np.cumsum(file.lengths)
                ids = file.ids(0, file.size).astype("<u4").tobytes()
                yield pa.record_batch(
                    [pa.array([None if d == LAST_ID else d for d in file.doc_ids.tolist()], pa.int64()),
                     pa.array(start + ends - file.lengths, pa.int64()), pa.array(file.lengths, pa.int64()),
                     pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), file.lengths.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    spread = placed.repartition(shuffle_partitions(files.sparkSession), "file")
    return spread.select("file", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token files, read them back, and give each one's place and checksum."""
    files = write_token_files(read_documents(spark, tables_dir), work_dir(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
