"""A hierarchical Pitman-Yor language model, learned and applied by all tasks.

Each context has a restaurant whose customers are the words that follow it.  A table
opened there sends one customer to the parent restaurant that all contexts share, and a
new table of the parent is a word never seen before.  A context is the whole previous
word, or the beginning of the text.  Words that make up less than ``CONTEXT_SHARE`` of
all words have one restaurant in common, so there are at most ``1 / CONTEXT_SHARE``
others, and every task can hold the restaurants' totals whatever the input size.

Seatings are sampled by Gibbs sweeps.  In each, all customers of a word leave a context and
sit down again one by one, given all others as the sweep before left them; then the totals
are summed anew.  A prediction is the mean of the probabilities under the last sweeps' seatings.

Counts of a word live in the bucket of its hash, and a sweep needs nothing else but the
totals.  To score texts, the probabilities of the most frequent pairs of context and word
are sent to every task, a table of fixed size; occurrences of all other pairs are shuffled
to their word's bucket, looked up there and summed by text.

Words are lower-cased and followed by one end of text.  NULL counts as the empty text,
which is the end alone.  Repeated rows count, and each gets its score.  Words never seen
share one probability, as in the add-one baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.llm.tokens import Block, blocks, words
from tradesift.session import materialize

#: The least share of all words that gives a word a restaurant of its own.
CONTEXT_SHARE = 2.0**-14
#: Restaurants of rarer words and of text beginnings; the others follow.
RARE, START, FIRST = 0, 1, 2
#: The low bits of a key hold the context, the others the word.
BITS = np.uint64(15)
IN_CONTEXT = np.uint64((1 << 15) - 1)
END = np.uint64(0x7C0FFEE123456789)
#: Pairs of context and word whose probabilities every task gets (20 MB at any input size).
COMMON_PAIRS = 1 << 20
#: Bytes of text for each bucket of words, and occurrences that a task holds back to combine them.
BUCKET_BYTES = 4_000_000
HELD_BACK = 2_000_000
STRENGTH = 1.0
SWEEPS, BURN_IN = 5, 2


def _tokens(block: Block, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and text ends of a block, text by text, and the number in each text."""
    found = words(block)
    n = len(found.hashes) + len(block)
    ends = found.bounds[1:] + np.arange(len(block))
    inner = np.ones(n, bool)
    inner[ends] = False
    word, leads_to = np.full(n, END), np.full(n, START, np.uint64)
    word[inner] = found.hashes
    at, own = _find(contexts, found.hashes)
    leads_to[inner] = np.where(own, at + FIRST, RARE)
    context = np.full(n, START, np.uint64)
    context[1:] = leads_to[:-1]
    return word >> BITS << BITS | context, found.counts + 1


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value would be in the sorted ``values``, and whether it is there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own, ids = np.unique(keys, return_inverse=True)
    return own, np.bincount(ids, weights=n, minlength=len(own)).astype(np.int64)


def _by_bucket(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Sorted keys lie bucket by bucket."""
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(keys)]
    for i, j in zip(cuts, cuts[1:]) if len(keys) else ():
        yield int(bucket[i]), slice(i, j)


def _packed(keys: np.ndarray, n: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """A row of counts for each bucket that the sorted keys touch."""
    for bucket, part in _by_bucket(keys, bits):
        yield pa.RecordBatch.from_arrays(
            [pa.array([bucket], pa.int32()), pa.array([keys[part].tobytes()]), pa.array([n[part].astype(np.uint32).tobytes()])], names=["bucket", "keys", "n"]
        )


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The sums of all rows of each bucket."""
    held: dict[int, list] = {}
    for batch in batches:
        for bucket, keys, n in zip(*(c.to_pylist() for c in batch.columns)):
            held.setdefault(bucket, []).append((np.frombuffer(keys, np.uint64), np.frombuffer(n, np.uint32)))
    for bucket, parts in held.items():
        yield bucket, *_summed(*map(np.concatenate, zip(*parts)))


def context_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the words with a restaurant of their own.

    A word that has the least share of all words also has it in the texts of some task.
    So each task first names the words that have it there, which are few, and then the
    words named by any task are counted in all texts.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, limit = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0, HELD_BACK
        for batch in batches:
            for block in blocks(batch.column(0)):
                held.append(np.unique(words(block).hashes, return_counts=True))
                n += len(held[-1][0])
                if n > limit:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    n = len(held[0][0])
                    limit = max(HELD_BACK, 2 * n)
        own, times = _summed(*map(np.concatenate, zip(*held)))
        some = times >= times.sum() * CONTEXT_SHARE
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([b""]), pa.array([b""]), pa.array([times.sum()])], names=["bucket", "keys", "n", "total"])
        for row in _packed(own[some], times[some], 4):
            yield row.append_column("total", pa.array([0], pa.int64()))

    found = materialize(docs.select("text").mapInArrow(frequent, "bucket int, keys binary, n binary, total long"), "frequent-words")
    least = (found.agg(F.sum("total")).first()[0] or 0) * CONTEXT_SHARE
    named = _words_from(found.select("bucket", "keys", "n"), 0)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(named), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                at, known = _find(named, words(block).hashes)
                times += np.bincount(at[known], minlength=len(named))
        yield from _packed(named, times, 4)

    return _words_from(docs.select("text").mapInArrow(counted, "bucket int, keys binary, n binary"), least)


def _words_from(counts: DataFrame, least: float) -> np.ndarray:
    """Sorted hashes of the words that occur ``least`` times or more by all rows of ``counts`` together."""

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, times in _gathered(batches):
            yield pa.RecordBatch.from_arrays([pa.array([own[times >= least].tobytes()])], names=["words"])

    rows = counts.repartition("bucket").mapInArrow(enough, "words binary").collect()
    return np.sort(np.frombuffer(b"".join(r.words for r in rows), np.uint64))


@dataclass(frozen=True)
class Totals:
    """Sums over all buckets: customers and tables by context, distinct words, and the discounts."""

    customers: np.ndarray
    tables: np.ndarray
    n_words: int
    discount: float
    parent_discount: float

    @property
    def n_tokens(self) -> int:
        return int(self.customers.sum())

    def parent(self, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with so many tables in all contexts; 0 tables: any new word."""
        new = STRENGTH + self.parent_discount * self.n_words
        return np.where(tables > 0, tables - self.parent_discount, new) / (STRENGTH + self.tables.sum())

    def predict(self, context: np.ndarray, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        room = STRENGTH + self.discount * self.tables[context]
        return (customers - self.discount * tables + room * parent) / (STRENGTH + self.customers[context])

    def add_one(self, customers: np.ndarray) -> np.ndarray:
        return np.log10((customers + 1) / (self.n_tokens + self.n_words + 1))


class Bucket:
    """Counts of some words: keys in order, with customers and, for each seating kept, tables of each word in each context."""

    def __init__(self, keys: np.ndarray, customers: np.ndarray, tables: np.ndarray):
        self.keys, self.customers, self.tables = keys, customers, tables.reshape(-1, len(keys)) if len(keys) else tables
        self.words, self.of = np.unique(keys >> BITS, return_inverse=True)
        self.context = (keys & IN_CONTEXT).astype(np.int64)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.of, weights=values, minlength=len(self.words))

    @cached_property
    def word_customers(self) -> np.ndarray:
        return self.per_word(self.customers)

    @cached_property
    def word_tables(self) -> list[np.ndarray]:
        return [self.per_word(tables) for tables in self.tables]

    def seat(self, totals: Totals, rng: np.random.Generator) -> np.ndarray:
        """Tables after all customers of each word have left their context and sat down anew."""
        before = self.tables[-1]
        elsewhere = self.word_tables[-1][self.of] - before
        here, everywhere = totals.tables[self.context] - before, totals.tables.sum() - before
        tables, seated = np.ones(len(self.keys), np.int64), 1
        left = np.flatnonzero(self.customers > 1)
        while len(left):
            # One by one at first; later as many at a time as hardly change the odds.
            size = np.minimum(max(1, seated // 8), self.customers[left] - seated)
            own = tables[left]
            parent = (elsewhere[left] + own - totals.parent_discount) / (STRENGTH + everywhere[left] + own)
            new = (STRENGTH + totals.discount * (here[left] + own)) * parent
            tables[left] += rng.binomial(size, new / (new + seated - totals.discount * own))
            seated += max(1, seated // 8)
            left = left[self.customers[left] > seated]
        return tables

    def look_up(self, keys: np.ndarray, samples: list[Totals]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 probability by the model and by the baseline, and whether the word is known."""
        word, known = _find(self.words, keys >> BITS)
        pair, here = _find(self.keys, keys)
        context, none = (keys & IN_CONTEXT).astype(np.int64), np.zeros(len(keys))
        customers = self.customers[pair] * here if len(self.keys) else none
        score = np.zeros(len(keys))
        for k, totals in enumerate(samples):
            tables, in_all = (self.tables[k][pair] * here, self.word_tables[k][word] * known) if len(self.keys) else (none, none)
            score += totals.predict(context, customers, tables, totals.parent(in_all)) / len(samples)
        return np.log10(score), samples[0].add_one(self.word_customers[word] * known if len(self.keys) else none), known


MODEL = "bucket int, keys binary, customers binary, tables binary"


def _row(bucket: int, b: Bucket) -> pa.RecordBatch:
    """A bucket as written: each key less the one before it, and numbers in as few bytes as the largest needs."""
    number = np.min_scalar_type(b.customers.max(initial=0))
    columns = [[bucket], [np.diff(b.keys, prepend=np.uint64(0)).tobytes()], [b.customers.astype(number).tobytes()], [b.tables.astype(number).tobytes()]]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "keys", "customers", "tables"])


def _bucket(keys: bytes | pa.Buffer, customers: bytes | pa.Buffer, tables: bytes | pa.Buffer) -> Bucket:
    own = np.cumsum(np.frombuffer(keys, np.uint64), dtype=np.uint64)
    number = f"u{len(memoryview(customers)) // max(len(own), 1) or 1}"
    return Bucket(own, *(np.frombuffer(v, number).astype(np.int64) for v in (customers, tables)))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Bucket]]:
    """One bucket after another, without a copy of the whole batch."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.column(0)[k].as_py(), _bucket(*(batch.column(c)[k].as_buffer() for c in (1, 2, 3)))


def _totals(model: DataFrame, n_contexts: int) -> tuple[Totals, np.ndarray]:
    """The sums of all buckets' last seating, and how many pairs have 1, 2 to 3, 4 to 7 and so on customers."""
    width = n_contexts + 5 + 64

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width))
        for _, b in _buckets(batches):
            for k, values in enumerate((b.customers, b.tables[-1])):
                sums[k, :n_contexts] += np.bincount(b.context, weights=values, minlength=n_contexts)
            tables = b.word_tables[-1]
            sums[0, n_contexts : n_contexts + 5] += len(b.words), *((b.customers == k).sum() for k in (1, 2)), *((tables == k).sum() for k in (1, 2))
            sums[0, n_contexts + 5 :] += np.bincount(np.log2(b.customers).astype(np.int64), minlength=64)
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(v[some]) for v in sums)], names=["place", "customers", "tables"])

    rows = model.mapInArrow(summed, "place long, customers double, tables double").groupBy("place").agg(F.sum("customers"), F.sum("tables"))
    sums = np.zeros((2, width))
    for place, customers, tables in rows.collect():
        sums[:, place] = customers, tables
    n_words, *few = sums[0, n_contexts : n_contexts + 5]
    discount = lambda one, two: float(np.clip(one / max(one + 2 * two, 1), 0.05, 0.95))
    return Totals(*sums[:, :n_contexts], int(n_words), discount(*few[:2]), discount(*few[2:])), sums[0, n_contexts + 5 :]


def _sweep(model: DataFrame, totals: Totals, number: int) -> DataFrame:
    """All customers seated anew. Seatings before the burn-in ends are replaced, later ones kept beside the new one."""

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, b in _buckets(batches):
            kept = b.tables if number > BURN_IN else b.tables[:0]
            yield _row(bucket, Bucket(b.keys, b.customers, np.vstack([kept, b.seat(totals, np.random.default_rng([number, bucket]))])))

    return materialize(model.mapInArrow(seated, MODEL), "seatings")


@dataclass(frozen=True)
class PitmanYor:
    """Buckets of counts and seatings, each seating's totals, and the most frequent pairs with both their scores."""

    model: DataFrame
    samples: list[Totals]
    contexts: np.ndarray
    bits: int
    common: tuple[np.ndarray, np.ndarray, np.ndarray]

    @property
    def totals(self) -> Totals:
        return self.samples[-1]


def train(docs: DataFrame) -> PitmanYor:
    """Learn from the texts of ``docs``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size // BUCKET_BYTES).bit_length())
    contexts = context_words(docs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                keys, _ = _tokens(block, contexts)
                held.append(_summed(keys, np.ones(len(keys))))
                n += len(held[-1][0])
                if n > HELD_BACK:
                    yield from _counts(held)
                    held, n = [], 0
        yield from _counts(held)

    def _counts(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if held:
            yield from _packed(*_summed(*map(np.concatenate, zip(*held))), bits)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys, n in _gathered(batches):
            yield _row(bucket, Bucket(keys, n, np.ones(len(keys), np.int64)))

    counts = docs.select("text").mapInArrow(counted, "bucket int, keys binary, n binary").repartition("bucket")
    model = materialize(counts.mapInArrow(gathered, MODEL), "word-counts")
    totals, sizes = _totals(model, FIRST + len(contexts))
    samples = []
    for number in range(SWEEPS):
        model = _sweep(model, totals, number)
        totals, _ = _totals(model, FIRST + len(contexts))
        samples += [totals] * (number >= BURN_IN)
    larger = np.cumsum(sizes[::-1])[::-1]
    least = 2 ** int(np.argmax(larger <= COMMON_PAIRS))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, b in _buckets(batches):
            keys = b.keys[b.customers >= least]
            found, base, _ = b.look_up(keys, samples)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()]) for v in (keys, found.astype(np.float32), base)], names=["keys", "score", "base"])

    rows = model.mapInArrow(frequent, "keys binary, score binary, base binary").collect()
    keys, *scores = (np.frombuffer(b"".join(r[k] for r in rows), t) for k, t in enumerate((np.uint64, np.float32, np.float64)))
    order = np.argsort(keys)
    return PitmanYor(model, samples, contexts, bits, (keys[order], *(v[order] for v in scores)))


def score(docs: DataFrame, lm: PitmanYor) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row; scores are log10 probabilities."""
    samples, contexts, bits = lm.samples, lm.contexts, lm.bits
    shared = docs.sparkSession.sparkContext.broadcast(lm.common)

    def begun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_scores, common_base = shared.value
        number, held, n = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                keys, sizes = _tokens(block, contexts)
                text = np.repeat(np.arange(len(block)), sizes)
                at, hit = _find(common, keys)
                sums = [
                    np.bincount(text[hit], weights=v, minlength=len(block))
                    for v in (np.ones(hit.sum()), common_base[at[hit]], common_scores[at[hit]])
                ]
                numbers = number + np.arange(len(block))
                yield _sums(numbers, *sums, batch.column("doc_id").slice(block.first, len(block)), sizes)
                held.append((keys[~hit], numbers[text[~hit]]))
                n += len(held[-1][0])
                number += len(block)
                if n > HELD_BACK:
                    yield from _others(held)
                    held, n = [], 0
        yield from _others(held)

    def _others(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if held:
            keys, numbers = map(np.concatenate, zip(*held))
            order = np.argsort(keys)
            keys, numbers = keys[order], numbers[order]
            first = int(numbers.min()) if len(numbers) else 0
            for bucket, part in _by_bucket(keys, bits):
                places = (numbers[part] - first).astype(np.uint32).tobytes()
                columns = [[first], [0], [0.0], [0.0], [None], [0], [bucket], [keys[part].tobytes()], [places]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)

    parts = materialize(docs.select("doc_id", "text").mapInArrow(begun, _SCHEMA), "scored-words")
    asked = parts.where("bucket IS NOT NULL").select("bucket", "number", "keys", "places", F.lit(None).cast("binary").alias("customers"), F.lit(None).cast("binary").alias("tables"))
    model = lm.model.select("bucket", F.lit(-1).cast("long").alias("number"), "keys", F.lit(None).cast("binary").alias("places"), "customers", "tables")

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own, held, n = None, None, [], 0
        for batch in batches:
            for bucket, number, keys, places, customers, tables in zip(*(c.to_pylist() for c in batch.columns)):
                if number == -1:
                    at, own = bucket, _bucket(keys, customers, tables)
                    continue
                if bucket != at:  # no training text has a word of this bucket
                    at, own = bucket, _bucket(b"", b"", b"")
                found, base, known = own.look_up(np.frombuffer(keys, np.uint64), samples)
                held.append((number + np.frombuffer(places, np.uint32).astype(np.int64), known, base, found))
                n += len(found)
                if n > HELD_BACK:
                    yield _by_text(held)
                    held, n = [], 0
        if held:
            yield _by_text(held)

    looked_up = asked.unionByName(model).repartition("bucket").sortWithinPartitions("bucket", "number").mapInArrow(finished, _SCHEMA)
    sums = parts.where("bucket IS NULL").unionByName(looked_up).groupBy("number")
    return sums.agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    ).drop("number")


_SCHEMA = "number long, n_known long, base_score double, score double, doc_id long, n_tokens long, bucket int, keys binary, places binary"
_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]
_TYPES = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]


def _by_text(held: list[tuple]) -> pa.RecordBatch:
    number, *values = map(np.concatenate, zip(*held))
    own, ids = np.unique(number, return_inverse=True)
    return _sums(own, *(np.bincount(ids, weights=v, minlength=len(own)) for v in values))


def _sums(number: np.ndarray, known: np.ndarray, base: np.ndarray, scores: np.ndarray, doc_id: pa.Array | None = None, n_tokens: np.ndarray | None = None) -> pa.RecordBatch:
    n = len(number)
    doc_id = pa.nulls(n, pa.int64()) if doc_id is None else doc_id
    columns = [pa.array(number), pa.array(known.astype(np.int64)), pa.array(base), pa.array(scores), doc_id, pa.array(np.zeros(n, np.int64) if n_tokens is None else n_tokens)]
    return pa.RecordBatch.from_arrays(columns + [pa.nulls(n, t) for t in _TYPES[6:]], names=_NAMES)
