"""Byte-level BPE encoding and decoding with a rank queue.

A text is split into pre-tokens, and each pre-token's bytes are merged pair by pair,
lowest rank first and leftmost first among equals.  The queue has one bucket of
positions per merge rank and a two-level bitmap of the buckets in use: the first set
bit gives the next rank.  A merge relinks its neighbours and queues their new pairs;
entries that a merge has made stale are skipped when their bucket is reached.  A step
costs the same however long the pre-token is, so a run of a million letters takes
time in proportion to its length.

All new pre-tokens of a block share one linked list, with gaps that no pair crosses,
so that one bucket serves all of them.  Results of short pre-tokens are remembered.

NULL counts as the empty text, which has no tokens.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are cut into pre-tokens: letters, contractions, digits, other characters, white space.
SPLIT = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes of pre-tokens that share one queue, pre-tokens remembered by a worker, and the longest such.
QUEUE_BYTES = 1_500_000
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
#: Characters of text split at a time.
BLOCK_CHARS = 1_000_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Ranks with pending positions; ``pop`` gives the lowest rank and its positions from left to right."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low: dict[int, int] = {}
        self.high = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Both arrays are in order of rank."""
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, i, j in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]) if len(ranks) else ():
            if rank in self.buckets:
                self.buckets[rank].append(positions[i:j])
            else:
                self.buckets[rank] = [positions[i:j]]
                self.low[rank >> 8] = self.low.get(rank >> 8, 0) | 1 << (rank & 255)
                self.high |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.high & -self.high).bit_length() - 1
        bits = self.low[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        self.low[word] = bits & (bits - 1)
        if not self.low[word]:
            self.high &= self.high - 1
        parts = self.buckets.pop(rank)
        if len(parts) == 1:
            return rank, parts[0]
        found = np.concatenate(parts)
        found.sort()
        return rank, found[np.append(True, found[1:] != found[:-1])]


class ByteBPE:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # Any two neighbours whose joined bytes are a token can merge, whichever way the token was learned.
        pairs = {
            ranks[token[:k]] * (self.size + 1) + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()])
        self.split = regex.compile(SPLIT).findall
        self.remembered: dict[str, bytes] = {}

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of ids merges, -1 if it never does."""
        keys = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, packed as little-endian 32-bit integers."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n, bounds = len(data), np.cumsum([0, *map(len, pieces)])
        # Position n stands for "nothing" on either side of a piece; its id joins with none.
        ids = np.append(self.bytes[data], self.size)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[bounds[1:] - 1], before[bounds[:-1]] = n, n
        after[n] = n
        pending = self.joined(ids, ids[after])  # the rank at which a position's pair would merge now
        order = np.argsort(pending, kind="stable")
        order = order[np.searchsorted(pending[order], 0) :]
        queue = RankQueue()
        queue.push(pending[order], order)
        alive = np.ones(n, bool)
        while queue.high:
            rank, at = queue.pop()
            at = at[pending[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            chained = np.append(False, gone[:-1] == at[1:])
            if chained.any():  # of overlapping pairs, every other one from the left merges
                number = np.arange(len(at))
                first = np.maximum.accumulate(np.where(chained, 0, number))
                at = at[(number - first) % 2 == 0]
                gone = after[at]
            right = after[gone]
            ids[at], alive[gone], pending[gone] = rank, False, -1
            after[at], before[right] = right, at
            touched = np.concatenate([at, before[at]])
            new = self.joined(ids[touched], ids[after[touched]])
            pending[touched] = new
            pending[n] = -1
            order = np.argsort(new, kind="stable")
            order = order[np.searchsorted(new[order], 0) :]
            queue.push(new[order], touched[order])
        packed = ids[:n][alive].astype("<u4").tobytes()
        ends = (4 * np.append(0, np.cumsum(alive))[bounds]).tolist()
        return [packed[i:j] for i, j in zip(ends, ends[1:])]

    def learn(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of pre-tokens that are not remembered yet."""
        found, some, raw, n = {}, [], [], 0
        for piece in pieces:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                found[piece] = array("I", [whole]).tobytes()
                continue
            some.append(piece)
            raw.append(data)
            n += len(data)
            if n >= QUEUE_BYTES:
                found.update(zip(some, self.merge(raw)))
                some, raw, n = [], [], 0
        found.update(zip(some, self.merge(raw)))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.remembered) > REMEMBERED:
            self.remembered = {}
        known = self.remembered
        split = [self.split(text) for text in texts]
        new = self.learn([p for p in set().union(*split) if p not in known])
        known.update(new)
        packed = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return packed

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4")
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        return self.letters[np.repeat(self.places[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)].tobytes()


_coders: dict[int, ByteBPE] = {}


class _Shared:
    """One coder per worker process, made from broadcast ranks when first used."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.ranks = spark.sparkContext.broadcast(ranks)
        self.key = hash(frozenset(ranks.items()))

    def get(self) -> ByteBPE:
        if self.key not in _coders:
            _coders[self.key] = ByteBPE(self.ranks.value)
        return _coders[self.key]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the text's token ids in a binary column of little-endian unsigned 32-bit integers."""
    shared = _Shared(docs.sparkSession, ranks)
    schema = T.StructType([f for f in docs.schema.fields if f.name != into] + [T.StructField(into, T.BinaryType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.get()
        for batch in batches:
            if into in batch.schema.names:
                batch = batch.drop_columns([into])
            texts, first, chars = [], 0, 0
            for i, value in enumerate(batch.column(text)):
                texts.append(value.as_py() or "")
                chars += len(texts[-1])
                if chars >= BLOCK_CHARS or i + 1 == len(batch):
                    rows = batch.slice(first, len(texts))
                    yield rows.append_column(into, pa.array(coder.encode(texts), pa.binary()))
                    texts, first, chars = [], i + 1, 0
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(encoded, schema)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the packed ids stand for; NULL ids give NULL."""
    shared = _Shared(df.sparkSession, ranks)

    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        coder = shared.get()
        return pa.array([None if x is None else coder.decode(x) for x in packed.to_pylist()], pa.binary())

    return df.withColumn(into, decoded(ids))
