"""Removal of passages that occurred before, by refining buckets of suffixes.

A byte is removed if a string of ``LENGTH`` bytes around it also starts earlier in the
corpus: in a document with a smaller id, or further ahead in the same one.

Every such string has a leading place: the one of its ``SEED`` byte strings whose hash
is smallest.  Neighbouring strings with one leading place form a stretch, and equal
strings lie in stretches with equal seeds, so only stretches whose seed occurs again
leave their task.  Of equal stretches all but the first are removed whole.  Stretches
that share a seed but differ are sorted as suffixes: positions start in buckets of equal
8-byte strings, and each refinement splits a bucket by the bucket that lies further on,
reusing the numbers of the step before, until buckets hold equal strings of ``LENGTH``.
Where a seed has more differing stretches than one task should sort, their strings become
rows named by hashes, and all tasks together look for the first of each name.

Matches never cross documents.  NULL counts as the empty text.  Rows with equal ids are
ordered by a hash of their text, and rows that are equal in both get the same result as
if there were only one.  NULL ids come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.llm.bloom import MAX_BITS, build_filter, filter_bits, holds, possibly_in
from tradesift.llm.tokens import Block, blocks, mix
from tradesift.session import materialize

LENGTH = 100
SEED = 32
NO_ID = 2**63 - 1
#: Bytes of differing stretches that are sorted together; a seed with more is spread over tasks.
SORTED_BYTES = 2_000_000

_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; what lies beyond the end is zero."""
    out = np.zeros(len(data) + 8, np.uint64)
    out[: len(data)] = data
    for k in (1, 2, 4):
        out[:-k] |= out[k:] << np.uint64(8 * k)
    return out[: len(data)]


def _further(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of longer strings, from those of a string and of the one ``offset`` further on."""
    out = names * _A
    out[: len(out) - offset] += names[offset:] * _B
    return out ^ (out >> np.uint64(29))


class Stretches:
    """Stretches of a block's texts: seed and content hashes, the text, and first and last byte in it."""

    def __init__(self, block: Block):
        data, offsets = block.data, block.offsets
        sizes = np.diff(offsets)
        strings = np.maximum(sizes - LENGTH + 1, 0)
        text = np.repeat(np.arange(len(sizes)), strings)
        starts = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings) + offsets[text]
        if not len(starts):
            self.seeds = self.contents = np.zeros(0, np.uint64)
            self.text = self.start = self.stop = np.zeros(0, np.int64)
            return
        names = mix(_grams(data))
        for offset in (8, 16):
            names = _further(names, offset)
        bits = np.uint64(int(len(data)).bit_length())
        best = (names >> bits << bits) | np.arange(len(data), dtype=np.uint64)
        seeds = names
        for offset in (1, 2, 4, 8, 16, 32, LENGTH - SEED + 1 - 64):
            best = np.append(np.minimum(best[:-offset], best[offset:]), best[-offset:])
        for offset in (32, LENGTH - 64):
            names = _further(names, offset)
        lead = (best[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.append(True, lead[1:] != lead[:-1])
        first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
        lead = lead[new]
        shape = ((last - first) * 128 + lead - first).astype(np.uint64)
        self.seeds = mix(seeds[lead])
        self.contents = mix(names[first] * _A + mix(names[last] + shape))
        self.text = text[new]
        self.start, self.stop = first - offsets[self.text], last - offsets[self.text] + LENGTH


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of some seeds and contents, told apart as in ``_split_first``."""
    yield from _split_first([[c.to_numpy() for c in batch.columns] for batch in batches])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("place"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))


SPANS = "seed long, content long, place long, text_key long, start long, stop long"
_NAMES = [c.split()[0] for c in SPANS.split(", ")]


def _repeated_stretches(keyed: DataFrame) -> DataFrame:
    """Stretches whose seed may occur again; ``seed`` is NULL where an equal one comes earlier in the same task."""

    def seeds(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column(0)):
            yield Stretches(block).seeds

    seen = keyed.sparkSession.sparkContext.broadcast(build_filter(keyed.select("text"), MAX_BITS, repeated=True, of=seeds))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            place, key = (batch.column(c).to_numpy() for c in ("place", "text_key"))
            for block in blocks(batch.column("text")):
                s = Stretches(block)
                some = np.flatnonzero(holds(seen.value, s.seeds))
                row = s.text[some] + block.first
                waiting.append([s.seeds[some].view(np.int64), s.contents[some].view(np.int64), place[row], key[row], s.start[some], s.stop[some]])
                n += len(some)
            if n > 1_000_000:
                yield from _split_first(waiting)
                waiting, n = [], 0
        yield from _split_first(waiting)

    return keyed.select("text", "place", "text_key").mapInArrow(found, SPANS)


def _in_order(parts: list[list[np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Stretches by seed, content and place in the corpus, and which of them repeat the one before.

    Rows equal in id and text have the same stretches, which count once.
    """
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort(columns[4::-1])
    columns = [c[order] for c in columns]
    other = np.ones(len(order), bool)
    other[1:] = np.any([c[1:] != c[:-1] for c in columns[:5]], axis=0)
    columns = [c[other] for c in columns]
    again = np.zeros(len(columns[0]), bool)
    again[1:] = (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1])
    return columns, again


def _split_first(parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Stretches in order; those that repeat an earlier one have a NULL seed."""
    if parts:
        columns, again = _in_order(parts)
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], mask=again), *map(pa.array, columns[1:])], names=_NAMES)


def _string_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each string of ``LENGTH`` bytes in the slices, with a hash of it and its place."""
    for batch in batches:
        for block in blocks(batch.column("slice")):
            names = mix(_grams(block.data))
            for offset in (8, 16, 32, LENGTH - 64):
                names = _further(names, offset) if len(names) > offset else names
            sizes = np.diff(block.offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(owner)) - block.offsets[owner]
            whole = np.flatnonzero(at <= sizes[owner] - LENGTH)
            row = owner[whole] + block.first
            seed, place, key, start = (batch.column(c).to_numpy()[row] for c in ("seed", "place", "text_key", "start"))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (seed, names[whole].view(np.int64), place, key, start + at[whole])], names=["seed", "name", "place", "text_key", "start"])


def _later_strings(slices: DataFrame) -> DataFrame:
    """Spans of the strings that started before in a slice with the same seed."""
    strings = materialize(slices.mapInArrow(_string_names, "seed long, name long, place long, text_key long, start long"), "strings")
    at = F.struct("place", "text_key", "start")
    first = strings.groupBy("seed", "name").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return strings.join(first, ["seed", "name"]).where(at != F.col("first")).select("place", "text_key", "start", (F.col("start") + LENGTH).alias("stop"))


def repeated_strings(slices: list[bytes]) -> list[np.ndarray]:
    """For slices in corpus order, the places in each at which a string starts that started before."""
    data = np.frombuffer(b"".join(slices), np.uint8)
    sizes = np.array([len(s) for s in slices])
    _, buckets = np.unique(_grams(data), return_inverse=True)
    depth = 8
    while depth < LENGTH:
        offset = min(depth, LENGTH - depth)
        pairs = buckets[:-offset] * (buckets.max() + 1) + buckets[offset:]
        # Strings near a slice's end run into the next one; they get a bucket but are never reported.
        _, refined = np.unique(pairs, return_inverse=True)
        buckets, depth = np.append(refined, np.arange(refined.max() + 1, refined.max() + 1 + offset)), depth + offset
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(at <= sizes[owner] - LENGTH)
    _, first = np.unique(buckets[whole], return_index=True)
    later = np.ones(len(whole), bool)
    later[first] = False
    later = whole[later]
    return np.split(at[later], np.searchsorted(owner[later], np.arange(1, len(sizes))))


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n, seed = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if n >= SORTED_BYTES and row[0] != seed:
                yield from _later_spans(rows)
                rows, n = [], 0
            seed = row[0]
            rows.append(row[1:])
            n += len(row[4])
    if rows:
        yield from _later_spans(rows)


def _later_spans(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    rows.sort(key=lambda r: r[:3])
    out = []
    for (place, key, start, _), at in zip(rows, repeated_strings([r[3] for r in rows])):
        if len(at):
            cuts = np.flatnonzero(np.diff(at) > LENGTH) + 1
            out += [(place, key, start + int(a), start + int(b) + LENGTH) for a, b in zip(at[np.append(0, cuts)], at[np.append(cuts, len(at)) - 1])]
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["place", "text_key", "start", "stop"])


def _with_texts(keyed: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that have spans, with a list of them, and all other texts; only the former are shuffled."""
    lists = materialize(
        spans.groupBy("place", "text_key").agg(F.collect_list(F.struct(*[c for c in spans.columns if c not in ("place", "text_key")])).alias("spans")),
        "span-lists",
    )
    may_have = possibly_in(build_filter(lists.select("text_key"), filter_bits(lists.count())), F.col("text_key"), keyed)
    return keyed.where(may_have).join(lists, ["place", "text_key"], "left"), keyed.where(~may_have)


def _slices(keyed: DataFrame, stretches: DataFrame) -> DataFrame:
    """The bytes of each stretch, once for rows equal in id and text."""
    texts, _ = _with_texts(keyed, stretches.select("place", "text_key", "seed", "start", "stop"))
    spans = texts.select("place", "text_key", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"), F.explode("spans").alias("s"))
    piece = F.substring("bytes", F.col("s.start").cast("int") + 1, (F.col("s.stop") - F.col("s.start")).cast("int"))
    return spans.select("s.seed", "place", "text_key", "s.start", piece.alias("slice")).distinct()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row; ``kept`` holds the remaining bytes."""
    keyed = _keyed(docs)
    stretches = materialize(_repeated_stretches(keyed), "stretches")
    # A task has let through one stretch of each content, so no content has many rows here.
    compared = materialize(stretches.where("seed IS NOT NULL").repartition("seed", "content").mapInArrow(_compared, SPANS), "compared-stretches")
    sizes = compared.where("seed IS NOT NULL").groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("stop") - F.col("start")).alias("bytes"))
    sizes = materialize(sizes.where("n > 1").select("seed", (F.col("bytes") > SORTED_BYTES).alias("large")), "seed-sizes")
    differing = compared.join(sizes, "seed")
    few = _slices(keyed, differing.where("NOT large")).repartition("seed").sortWithinPartitions("seed")
    sorted_spans = few.mapInArrow(_sorted_suffixes, "place long, text_key long, start long, stop long")
    if not sizes.where("large").isEmpty():
        sorted_spans = sorted_spans.unionByName(_later_strings(_slices(keyed, differing.where("large"))))

    columns = ["place", "text_key", "start", "stop"]
    known = stretches.where("seed IS NULL").select(*columns).unionByName(compared.where("seed IS NULL").select(*columns))
    touched, others = _with_texts(keyed, known.unionByName(sorted_spans))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    cut = touched.select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")).mapInArrow(_cut, result)
    whole = F.coalesce("text", F.lit("")).cast("binary")
    zero = F.lit(0).cast("long")
    return cut.unionByName(others.select("doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), whole.alias("kept")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, starts, stops in zip(*(batch.column(c) for c in ("text", "starts", "stops"))):
            data = (text.as_py() or "").encode()
            depth = np.zeros(len(data) + 1, np.int64)
            if starts.is_valid:
                np.add.at(depth, starts.values.to_numpy(), 1)
                np.add.at(depth, stops.values.to_numpy(), -1)
            gone = np.cumsum(depth)[:-1] > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            out.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        columns = list(zip(*out)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
