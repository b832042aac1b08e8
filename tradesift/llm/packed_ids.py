"""Files of token ids in fixed-width bit packing, for training jobs that read at random places.

Each id takes as many bits as the vocabulary needs.  A file holds, one after the other:

* blocks of ``BLOCK`` ids (the last may be shorter), each starting on a byte;
* the byte offset of each block;
* for each document its id, whether that is missing, and its first id's place in the file;
* the tail: ids, documents, blocks and bits, then the name of the format.

All numbers are little-endian.  ``PackedFile`` finds any id by its block's offset and unpacks
whole stretches with numpy.

Writing is one Spark job: texts are sorted by document id over all files, and each task encodes
its share into a file of its own.  A repeated task writes new files, and only those that the returned list
names count, so lost executors leave nothing wrong.  The folder must be one that all
executors reach: a mounted path or an address that pyarrow knows, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids in a block; a reader of a single id unpacks one group of 64 of them.
BLOCK = 1 << 16
#: About as many bytes of text go into one file.
FILE_TEXT = 1 << 26
#: Ids handed on at once when files are read.
READ_IDS = 1 << 20
FORMAT = b"PACKIDS1"
TAIL = struct.Struct("<QQQQ8s")


def width_of(vocabulary: int) -> int:
    """The fewest bits that hold every id of a vocabulary."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits, one after the other, filled up to a whole byte."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits + 1), np.uint64)
    for k in range(64):  # 64 ids fill ``bits`` words of 64 bits
        word, shift = divmod(k * bits, 64)
        out[:, word] |= groups[:, k] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= groups[:, k] >> np.uint64(64 - shift)
    return out[:, :bits].astype("<u8").tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of packed data, as unsigned 32-bit integers."""
    words = np.zeros((-(-n // 64), bits + 1), "<u8")
    whole = np.frombuffer(data.ljust(len(words) * bits * 8, b"\0"), "<u8", len(words) * bits)
    words[:, :bits] = whole.reshape(-1, bits)
    out = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        own = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            own = own | (words[:, word + 1] << np.uint64(64 - shift))
        out[:, k] = own & mask
    return out.reshape(-1)[:n]


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the path in it."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class PackedWriter:
    """Appends documents to one file; holds a block of ids and 17 bytes a document."""

    def __init__(self, file: pa.NativeFile, bits: int):
        self.file, self.bits = file, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.at = 0
        self.offsets: list[int] = []
        self.docs: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id or 0, doc_id is None, self.n_ids))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for start in range(0, whole, BLOCK):
                self._write_block(ids[start : start + BLOCK])
            self.waiting, self.n_waiting = [ids[whole:].copy()], len(ids) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.offsets.append(self.at)
        self.file.write(data)
        self.at += len(data)

    def close(self) -> None:
        if self.n_waiting:
            self._write_block(np.concatenate(self.waiting))
        self.file.write(np.array(self.offsets, "<u8").tobytes())
        for k, kind in enumerate(("<i8", "u1", "<u8")):
            self.file.write(np.array([doc[k] for doc in self.docs], kind).tobytes())
        self.file.write(TAIL.pack(self.n_ids, len(self.docs), len(self.offsets), self.bits, FORMAT))
        self.file.close()


class PackedFile:
    """Reads any stretch of ids, or any document, of one file."""

    def __init__(self, path: str):
        system, inner = _opened(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        self.n_ids, n_docs, n_blocks, self.bits, name = TAIL.unpack(self._bytes(size - TAIL.size, TAIL.size))
        if name != FORMAT:
            raise ValueError(f"{path} holds no packed token ids")
        table = self._bytes(size - TAIL.size - 8 * n_blocks - 17 * n_docs, 8 * n_blocks + 17 * n_docs)
        self.offsets = np.frombuffer(table, "<u8", n_blocks).astype(np.int64)
        self.doc_ids = np.frombuffer(table, "<i8", n_docs, 8 * n_blocks)
        self.missing = np.frombuffer(table, np.uint8, n_docs, 8 * n_blocks + 8 * n_docs).astype(bool)
        self.starts = np.append(np.frombuffer(table, "<u8", n_docs, 8 * n_blocks + 9 * n_docs).astype(np.int64), self.n_ids)

    def _bytes(self, at: int, n: int) -> bytes:
        return self.file.read_at(n, at)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids number ``start`` up to ``end``, reading only the groups of 64 that hold them."""
        parts = [np.zeros(0, np.uint32)]
        while start < end:
            block, place = divmod(start, BLOCK)
            skipped = place // 64 * 64
            n = min(BLOCK, end - block * BLOCK) - skipped
            data = self._bytes(int(self.offsets[block]) + skipped * self.bits // 8, -(-n * self.bits // 8))
            parts.append(unpack(data, n, self.bits)[place - skipped :])
            start = block * BLOCK + skipped + n
        return np.concatenate(parts)

    def document(self, k: int) -> np.ndarray:
        return self.ids(int(self.starts[k]), int(self.starts[k + 1]))

    def close(self) -> None:
        self.file.close()


def write_packed(
    docs: DataFrame, folder: str, encoder: Callable[[], Callable[[list], list[bytes]]], bits: int, file_text: int = FILE_TEXT
) -> DataFrame:
    """Encode ``(doc_id, text)`` rows and write them to files in ``folder``, by ascending document id over all files.

    Each task calls ``encoder`` for a function that turns texts into ids (32-bit, little-endian).
    Returns the list of files: ``(place, file, n_ids, n_docs)``.  It writes them whenever it is
    computed, so store it before use.  Missing document ids come first; rows with equal ones
    keep their order in ``docs``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, inner = _opened(folder)
        writer = name = None
        encode = encoder()
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                doc_ids, texts = (batch.column(c).slice(first, 100).to_pylist() for c in ("doc_id", "text"))
                if writer is None:
                    name = f"ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
                    writer = PackedWriter(system.open_output_stream(f"{inner}/{name}"), bits)
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    writer.add(doc_id, np.frombuffer(ids, "<u4"))
        if writer is not None:
            writer.close()
            row = [[TaskContext.get().partitionId()], [f"{folder}/{name}"], [writer.n_ids], [len(writer.docs)]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], names=["place", "file", "n_ids", "n_docs"])

    system, inner = _opened(folder)
    system.create_dir(inner, recursive=True)
    order = [F.col("doc_id").asc_nulls_first(), F.col("_row")]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("_row"))
    dealt = rows.repartitionByRange(max(1, -(-total // file_text)), *order).sortWithinPartitions(*order)
    return dealt.mapInArrow(written, "place long, file string, n_ids long, n_docs long")


def read_packed(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``(doc_id, start, token_ids)``.

    ``start`` counts the ids of all documents before it; ``token_ids`` are unsigned 32-bit
    integers, little-endian.  The list has one small row a file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                file = PackedFile(path)
                yield from _documents(file, before)
                file.close()

    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("file", before.alias("before"))
    # A number of its own keeps adaptive execution from giving all files to one task.
    return placed.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, token_ids binary")


def _documents(file: PackedFile, before: int) -> Iterator[pa.RecordBatch]:
    first, n = 0, len(file.doc_ids)
    while first < n:
        last = max(first + 1, int(np.searchsorted(file.starts, file.starts[first] + READ_IDS, "right")) - 1)
        last = min(last, n)
        starts = file.starts[first : last + 1]
        data = file.ids(int(starts[0]), int(starts[-1])).astype("<u4").tobytes()
        offsets = (4 * (starts - starts[0])).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(file.doc_ids[first:last], pa.int64(), mask=file.missing[first:last]),
                pa.array(starts[:-1] + before),
                pa.array([data[i:j] for i, j in zip(offsets, offsets[1:])], pa.binary()),
            ],
            names=["doc_id", "start", "token_ids"],
        )
        first = last
