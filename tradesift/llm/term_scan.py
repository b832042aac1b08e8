"""Ranked search of many short texts in a corpus that has no index.

All terms of the searched items go into one Aho-Corasick automaton, each between two
spaces, so that it only matches whole terms.  A document is reduced to lower-case terms
with single-byte separators and run through the automaton once, which gives the number
of times each term occurs; the automaton's outputs lead to the items that hold the term.

The corpus is read twice: for the number of documents that hold each term, and to score.
Each task keeps the best documents of each item only, so what is shuffled does not depend
on how many documents match.  Items are searched in groups whose terms have a bounded size,
so the automaton that every task receives stays small.

Terms are runs of ASCII letters, digits and any characters beyond ASCII; only A-Z are
lower-cased.  NULL texts have no terms.  Equal item rows count once; other rows under one item
id are ranked together, as one text.  Documents are ranked row by row, also where ids repeat,
and missing ids come last among equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesift.session import materialize

#: Characters of item text searched at once; the automaton takes about 100 bytes for each.
ITEM_CHARS = 1 << 21
#: Items searched at once.
ITEMS = 1 << 12
#: Scores held at once while documents are scored.
SCORES = 1 << 21
#: Documents whose terms are counted together.
DOCS = 200
#: Results of an item are first ranked within this many parts, so that no task ranks all tasks' results.
PARTS = 32

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TERMS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def as_terms(text: str | None) -> bytes:
    """The text's terms with one or more spaces around each."""
    return b" " + (text or "").encode().translate(_TERMS) + b" "


@dataclass
class Items:
    """A group of items: their terms as an automaton, and for each term the items with it."""

    ids: list
    terms: list[bytes]
    #: Items of term t are ``holders[starts[t]:starts[t + 1]]``, with ``repeats`` occurrences each.
    starts: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found


def _grouped(items: DataFrame) -> Iterator[Items]:
    """Items in groups of bounded size; a single item is never divided."""
    rows = items.select("item_id", "text").distinct().orderBy("item_id", "text")
    own: dict = {}
    size = 0
    for item_id, text in rows.toLocalIterator():
        if item_id not in own and (size > ITEM_CHARS or len(own) >= ITEMS):
            yield _linked(own)
            own, size = {}, 0
        own.setdefault(item_id, Counter()).update(as_terms(text).split())
        size += len(text or "")
    if own:
        yield _linked(own)


def _linked(own: dict) -> Items:
    links: dict[bytes, list[tuple[int, int]]] = {}
    for number, counts in enumerate(own.values()):
        for term, n in counts.items():
            links.setdefault(term, []).append((number, n))
    flat = np.array([link for several in links.values() for link in several], np.int64).reshape(-1, 2)
    starts = np.append(0, np.cumsum([len(several) for several in links.values()], dtype=np.int64))
    return Items(list(own), list(links), starts, flat[:, 0].copy(), flat[:, 1].copy())


@dataclass
class Found:
    """Terms found in some documents: document, term and number of occurrences, and the length of each document."""

    docs: np.ndarray
    terms: np.ndarray
    tf: np.ndarray
    lengths: np.ndarray


def _scan(texts: pa.Array, automaton: ahocorasick.Automaton, n_terms: int) -> Found:
    keys, lengths = [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        spaced = as_terms(text.as_py())
        lengths[k] = len(spaced.split())
        hits = [number for _, number in automaton.iter(spaced.decode("latin-1"))]
        keys.append(np.array(hits, np.int64) + k * n_terms)
    found, tf = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_counts=True)
    return Found(found // max(1, n_terms), found % max(1, n_terms), tf, lengths)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, size):
            yield batch.slice(first, size)


@dataclass
class Statistics:
    """Documents with a term, terms in all of them, and documents with each searched term."""

    documents: int
    length: int
    df: np.ndarray


def count_terms(docs: DataFrame, items: Items) -> Statistics:
    """One row for each searched term and task is all that leaves the scan."""
    shared, n_terms = docs.sparkSession.sparkContext.broadcast(items.automaton()), len(items.terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, documents, length = np.zeros(n_terms, np.int64), 0, 0
        for batch in _slices(batches, DOCS):
            found = _scan(batch.column(0), shared.value, n_terms)
            df += np.bincount(found.terms, minlength=n_terms)
            documents += int(np.count_nonzero(found.lengths))
            length += int(found.lengths.sum())
        seen = np.flatnonzero(df)
        terms, n = np.append(seen, [-1, -2]), np.append(df[seen], [documents, length])
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], names=["term", "n"])

    sums = dict(docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    shared.unpersist()
    return Statistics(sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(t, 0) for t in range(n_terms)], np.int64))


def term_weights(found: Statistics) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * found.documents + 2) / (2 * int(df) + 1))) for df in found.df], np.int64)


class Best:
    """The highest-scoring documents of each item, pruned whenever many have gathered."""

    def __init__(self, n_items: int, top: int):
        self.top, self.limit = top, max(1 << 16, 4 * top * n_items)
        self.floor = np.ones(n_items, np.int64)
        # item, score, whether the document's id is missing, the id
        self.rows = [np.zeros((4, 0), np.int64)]
        self.n = 0

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        docs, items = np.nonzero(scores >= self.floor)
        self.rows.append(np.stack([items, scores[docs, items], missing[docs], ids[docs]]))
        self.n += len(docs)
        if self.n > self.limit:
            self.prune()

    def prune(self) -> np.ndarray:
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.top - 1]
        self.floor[last[0]] = last[1]
        rows = rows[:, place < self.top]
        self.rows, self.n = [rows], rows.shape[1]
        return rows


def _scored(docs: DataFrame, items: Items, top: int) -> DataFrame:
    known = count_terms(docs, items)
    weights, n_items, n_terms = term_weights(known), len(items.ids), len(items.terms)
    shared = docs.sparkSession.sparkContext.broadcast((items.automaton(), items.starts, items.holders, items.repeats, weights))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, starts, holders, repeats, weights = shared.value
        best, held = Best(n_items, top), np.diff(starts)
        for batch in _slices(batches, max(1, min(DOCS, SCORES // n_items))):
            found = _scan(batch.column("text"), automaton, n_terms)
            m = 100 - 25 + 25 * found.lengths * known.documents // max(1, known.length)
            part = weights[found.terms] * (1_000_000_000 * found.tf // (1000 * found.tf + 12 * m[found.docs]))
            # One entry for each document, term and item with the term.
            n = held[found.terms]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[found.terms], n)
            scores = np.zeros(batch.num_rows * n_items, np.int64)
            np.add.at(scores, np.repeat(found.docs * n_items, n) + holders[at], np.repeat(part, n) * repeats[at])
            ids = batch.column("doc_id")
            best.add(scores.reshape(-1, n_items), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        item, score, missing, doc_id = best.prune()
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(doc_id, mask=missing.astype(bool)), pa.array(score)], names=["item", "doc_id", "score"]
        )

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "item long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return rows.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each item, highest score first."""
    found = [materialize(_scored(docs, group, top), "term-scores") for group in _grouped(items) if group.terms]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    first = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    last = Window.partitionBy("item_id").orderBy(*order)
    few = rows.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
