"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than the six ASCII white-space characters.  None
of those bytes occurs inside a multi-byte UTF-8 character, so words can be cut on
the encoded text.  Equal words have equal hashes in every task and every run.
Texts are handled in blocks of about ``BLOCK`` bytes, which bounds memory; a
longer text is a block of its own.  NULL counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 250_000
#: Rows of an Arrow batch.  Spark's default suits short rows; as many texts fill tens of megabytes in each of several copies.
BATCH_ROWS = 2_000

U = np.uint64
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits; words between these carry no punctuation.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most ``BATCH_ROWS`` rows for the rest of the session."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def spread(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` dealt evenly to tasks.

    One task reads a whole row group, and files may hold a million texts in each.
    Work that takes long for every text should not be left to so few tasks.
    """
    return docs.withColumn("_place", F.rand(0)).repartition("_place").drop("_place")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * U(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * BLOCK:
            _powers[base] = have
    return have[:n]


@dataclass
class Block:
    """Neighbouring rows of a batch: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, size: int = BLOCK) -> Iterator[Block]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of a block: text i has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words(block: Block, lower: bool = True, between: np.ndarray = IS_SPACE) -> Words:
    """The runs of bytes that ``between`` does not mark."""
    data = block.data
    inside = ~between[data]
    cuts = block.offsets[:-1][np.diff(block.offsets) > 0]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(data, starts, ends, lower)
    return Words(starts, ends, np.searchsorted(starts, block.offsets), hashes)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of ``data[start:end]`` for each span; equal bytes give equal hashes."""
    values = (BYTE_VALUES[LOWER] if lower else BYTE_VALUES)[data]
    values *= powers(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text each belongs to.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n, h = len(found.hashes), found.hashes
    text_of = found.text_of
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * U(_BASE)) | U(1)
    out = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        out += h[k : k + len(out)] * factors[k]
    whole = text_of[: len(out)] == text_of[size - 1 :][: len(out)]
    hashes, owner = out[whole], text_of[: len(out)][whole]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        at = found.bounds[:-1][short]
        extra = np.full(len(short), 0xA5A5, np.uint64)
        for k in range(size - 1):
            here = found.counts[short] > k
            extra[here] += h[at[here] + k] * factors[k]
        hashes, owner = np.concatenate([hashes, extra]), np.concatenate([owner, short])
    return mix(hashes), owner
