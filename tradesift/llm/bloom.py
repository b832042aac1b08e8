"""Bloom filters over 64-bit keys, built by all tasks and merged chunk by chunk.

A filter says "surely absent" or "possibly present".  It only decides which rows
may skip a shuffle, never a result, so its size can have a fixed upper bound: a
filter that is small for its keys lets more rows shuffle and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.llm.tokens import mix

#: No filter is larger than this many bits (16 MB), so one may be broadcast at any input size.
MAX_BITS = 1 << 27
MIN_BITS = 1 << 16
HASHES = 3
CHUNK = 1 << 12


def filter_bits(keys: int, bits_per_key: int = 16) -> int:
    """A power of two with about ``bits_per_key`` bits a key, within the bounds."""
    return min(MAX_BITS, max(MIN_BITS, 1 << max(0, keys * bits_per_key - 1).bit_length()))


def _places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    first, second = mix(keys), mix(keys ^ np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)
    return [((first + np.uint64(k) * second) & np.uint64(bits - 1)).astype(np.int64) for k in range(HASHES)]


def _has(seen: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    out = np.ones(len(places[0]), bool)
    for at in places:
        out &= (seen[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return out


def _add(seen: np.ndarray, places: list[np.ndarray]) -> None:
    for at in places:
        np.bitwise_or.at(seen, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))


def _first_column(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64)


def build_filter(
    keys: DataFrame, bits: int, repeated: bool = False, of: Callable[[pa.RecordBatch], Iterator[np.ndarray]] = _first_column
) -> np.ndarray:
    """The filter of the one long column of ``keys``, or of the keys that ``of`` finds in each batch.

    With ``repeated`` it holds only keys that may occur twice or more.  Each task
    remembers what it has seen and what came again; merging two tasks' filters adds
    what both have seen to what came again.  NULL keys are left out.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(bits >> 3, np.uint8), np.zeros(bits >> 3, np.uint8)
        for batch in batches:
            for own in of(batch):
                if repeated:
                    own, n = np.unique(own, return_counts=True)
                    places = _places(own, bits)
                    twice = (n > 1) | _has(seen, places)
                    _add(again, [at[twice] for at in places])
                else:
                    places = _places(own, bits)
                _add(seen, places)
        yield from _chunks(seen, again)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(bits >> 3, np.uint8), np.zeros(bits >> 3, np.uint8)
        for batch in batches:
            for chunk, s, a in zip(*(c.to_pylist() for c in batch.columns)):
                part = slice(chunk * CHUNK, (chunk + 1) * CHUNK)
                s, a = np.frombuffer(s, np.uint8), np.frombuffer(a, np.uint8)
                again[part] |= a | (seen[part] & s)
                seen[part] |= s
        yield from _chunks(seen, again)

    schema = "chunk int, seen binary, again binary"
    parts = max(1, min(64, bits >> 18))
    rows = keys.mapInArrow(local, schema).repartition(parts, "chunk").mapInArrow(merged, schema)
    out = np.zeros(bits >> 3, np.uint8)
    for row in rows.select("chunk", "again" if repeated else "seen").toLocalIterator():
        out[row[0] * CHUNK : (row[0] + 1) * CHUNK] = np.frombuffer(row[1], np.uint8)
    return out


def _chunks(seen: np.ndarray, again: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = min(CHUNK, len(seen))
    full = np.flatnonzero(seen.reshape(-1, size).any(axis=1))
    for i in range(0, len(full), 256):
        some = full[i : i + 256]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32())] + [pa.array([x[k * size : (k + 1) * size].tobytes() for k in some], pa.binary()) for x in (seen, again)],
            names=["chunk", "seen", "again"],
        )


def holds(seen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned keys the filter may hold."""
    return _has(seen, _places(keys, len(seen) * 8))


def possibly_in(seen: np.ndarray, key: Column, df: DataFrame) -> Column:
    """True where the filter may hold the key; false for NULL keys."""
    shared = df.sparkSession.sparkContext.broadcast(seen)

    @F.arrow_udf("boolean")
    def has(keys: pa.Array) -> pa.Array:
        own = keys.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
        found = holds(shared.value, own)
        return pa.array(found & keys.is_valid().to_numpy(zero_copy_only=False))

    return has(key)
