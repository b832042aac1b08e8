"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

Shingles are put in one order for all documents, rare ones first.  Two similar sets
must share a shingle among their first few, so only documents that do are candidates.
A pair of candidates must pass three filters before its texts meet in a task and are
compared: the sets' lengths, the place of their first common shingle, and a lower bound
on how many shingles only one of them has.

Thousands of near copies would be millions of pairs.  So each shingle first names one
of its sets as hub, and every set is compared with the hub most like it.  Sets linked so
are one component.  Only pairs of different components are then left to join, and of
those none is skipped.

Documents with equal sets are one node of the graph.  NULL and empty texts have no
shingles and are linked with nothing.  A component is named by its smallest document
id; ids may repeat, and NULL ids never name a component that has another.  Shingles
and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tradesift.llm.bloom import build_filter, filter_bits, holds, possibly_in
from tradesift.llm.components import connected_components
from tradesift.llm.tokens import Block, blocks, mix, shingles, words
from tradesift.session import materialize

#: 16-bit counters of the frequency sketch that gives the common order (8 MB at any input size).
#: With too few, common shingles pass for rare ones and make candidates of unlike documents.
COUNTERS = 1 << 22
#: Where a counter stops.
MOST = 2**15 - 1
#: A shingle that is among the rarest of so many sets is not rare; it comes after all that are.
COMMON = 5
#: How many times sets are compared with hubs, other ones each time, before all pairs left are joined.
#: The first time links nearly all members of a group, as its hubs are the least changed ones.
HUB_ROUNDS = 1
#: Partners of one set that are compared with it in one task.
PARTNERS = 200


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block's texts, text by text and in order, and where each text's begin."""
    found, owner = shingles(words(block), size)
    if len(owner) and (owner[1:] < owner[:-1]).any():  # texts of few words come last
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    _sort_each(found, np.searchsorted(owner, np.arange(len(block) + 1)))
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(block) + 1))


def _sort_each(values: np.ndarray, bounds: np.ndarray) -> None:
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each counter occur, capped at the counter's range."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found, _ = shingles(words(block), size)
                np.add.at(counts, (found & np.uint64(COUNTERS - 1)).astype(np.int64), np.uint32(1))
        yield from _parts(counts)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part, own in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part * 4096 : (part + 1) * 4096] += np.frombuffer(own, np.uint16)
        yield from _parts(sums)

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(counted, schema).repartition(8, "part").mapInArrow(summed, schema)
    out = np.zeros(COUNTERS, np.uint16)
    for part, own in rows.toLocalIterator():
        out[part * 4096 : (part + 1) * 4096] = np.frombuffer(own, np.uint16)
    return out


def _parts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = counts.reshape(-1, 4096)
    full = np.flatnonzero(parts.any(axis=1))
    for i in range(0, len(full), 128):
        some = full[i : i + 128]
        capped = [np.minimum(parts[k], MOST).astype(np.uint16).tobytes() for k in some]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(capped, pa.binary())], names=["part", "counts"])


#: The part of a shingle's name that doesn't depend on how common it is.
HASH_BITS = 2**48 - 1


def _prefix(n: np.ndarray | int, percent: int):
    """How many of a set's first shingles must hold one that any similar set shares."""
    return n - -(-percent * n // 100) + 1


def _nodes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, the hash of its set, its parity bits and its rarest shingles.

    The sketch can't tell a shingle of a few documents from one of a single document.  So the
    rarest shingles are chosen twice, the second time after an exact count of the first choice.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))
    chosen = _described(docs, size, percent, counts, None).select(F.explode("prefix").alias("shingle"))
    common = chosen.groupBy("shingle").count().where(F.col("count") >= COMMON).select(F.col("shingle").bitwiseAND(HASH_BITS))
    common = materialize(common.toDF("shingle"), "common-shingles")
    known = docs.sparkSession.sparkContext.broadcast(build_filter(common, filter_bits(common.count())))
    nodes = materialize(_described(docs, size, percent, counts, known), "shingle-nodes")
    counts.unpersist()
    known.unpersist()
    return nodes


def _described(docs: DataFrame, size: int, percent: int, counts: Broadcast, common: Broadcast | None) -> DataFrame:

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found, bounds = shingle_sets(block, size)
                n = np.diff(bounds)
                # The shingle's count above 48 bits of its hash: a name that sorts rare shingles first.
                names = counts.value[(found & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                if common is not None:
                    names |= holds(common.value, found >> np.uint64(16)).astype(np.uint64) << np.uint64(15)
                names = (names << np.uint64(48)) | (found >> np.uint64(16))
                _sort_each(names, bounds)
                first = np.arange(len(found)) - np.repeat(bounds[:-1], n) < np.repeat(_prefix(n, percent), n)
                kept = np.append(0, np.cumsum(first))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array(n),
                        pa.array(set_hashes(found, bounds).view(np.int64)),
                        pa.array(parity_bits(found, bounds), pa.binary()),
                        pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(names[first].view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "node", "parity", "prefix"],
                )

    schema = "doc_id long, n_shingles long, node long, parity binary, prefix array<long>"
    return docs.select("doc_id", "text").mapInArrow(described, schema)


def parity_bits(found: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its shingles falls on each bit; a set has one to two bits a shingle."""
    n = np.diff(bounds)
    bits = np.array([max(64, 1 << max(0, k - 1).bit_length()) for k in n.tolist()], np.int64)
    starts = np.append(0, np.cumsum(bits))
    at = np.repeat(starts[:-1], n) + (found & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=starts[-1]) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [packed[i:j] for i, j in zip((starts[:-1] >> 3).tolist(), (starts[1:] >> 3).tolist())]


def least_difference(x: bytes, y: bytes) -> int:
    """At least so many shingles are in only one of two sets with these parity bits."""
    if len(x) > len(y):
        x, y = y, x
    while len(x) < len(y):  # halves laid over each other are the parity of half as many bits
        half = len(y) // 2
        y = (int.from_bytes(y[:half]) ^ int.from_bytes(y[half:])).to_bytes(half)
    return (int.from_bytes(x) ^ int.from_bytes(y)).bit_count()


@F.arrow_udf(LongType())
def _least_differences(x: pa.Array, y: pa.Array) -> pa.Array:
    return pa.array(map(least_difference, x.to_pylist(), y.to_pylist()), pa.int64())


def set_hashes(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0xC2B2AE3D27D4EB4F)), dtype=np.uint64))
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64))


def _labelled(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every row's set, by hash, and the group of sets it belongs to; NULL without shingles."""
    nodes = _nodes(docs, size, percent)
    groups = connected_components(_links(docs, nodes, size, percent))
    full = nodes.where("n_shingles > 0").join(groups, "node", "left").select("doc_id", "n_shingles", "node", F.coalesce("component", "node").alias("component"))
    return full.unionByName(nodes.where("n_shingles = 0").select("doc_id", "n_shingles", "node", F.lit(None).cast("long").alias("component")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row; linked are sets with a similarity of ``percent`` or more."""
    labelled = materialize(_labelled(docs, size, percent), "shingle-groups")
    smallest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = labelled.join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(labelled.where("component IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of similar sets that connect every component."""
    entries = _shared_shingles(nodes, percent)
    own = nodes.join(entries.select("node").distinct(), "node", "left_semi")
    sets = materialize(own.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("parity").alias("parity")), "candidate-sets")
    links = None
    for turn in range(HUB_ROUNDS + 1):
        grouped = entries.withColumn("component", F.col("node"))
        if links is not None:
            known = connected_components(links).withColumnRenamed("component", "known")
            grouped = entries.join(known, "node", "left").withColumn("component", F.coalesce("known", "node")).drop("known")
        grouped = _undecided(grouped)
        if turn < HUB_ROUNDS:
            pairs = _filtered(_hub_pairs(grouped, turn), sets, percent)
            pairs = pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
        else:
            pairs = _filtered(_other_pairs(grouped), sets, percent).select("a", "b")
        found = materialize(_verified(docs, materialize(pairs, "candidate-pairs"), sets, size, percent), "similar-sets")
        links = found if links is None else links.unionByName(found)
    return links


def _shared_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """``(shingle, node, n, at, private)``: the sets' rarest shingles and their places, where more than one set may have them.

    ``private`` says, roughly, how many of its rarest shingles only this set has.
    """
    found = nodes.select("node", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "shingle"))
    total = nodes.agg(F.sum(F.size("prefix"))).first()[0] or 0
    repeated = build_filter(found.select("shingle"), filter_bits(total), repeated=True)
    shared = materialize(found.where(possibly_in(repeated, F.col("shingle"), found)).distinct(), "shared-shingles")
    own = shared.groupBy("node").agg((F.floor(F.log2(1 + F.first("n") - F.ceil(percent * F.first("n") / 100) + 1 - F.count(F.lit(1))))).alias("private"))
    return materialize(shared.join(own, "node"), "shared-shingles")


def _undecided(entries: DataFrame) -> DataFrame:
    """Entries of shingles that occur in several components, with the component that has most of them."""
    sizes = entries.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    mains = sizes.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
    several = mains.where("components > 1").select("shingle", F.col("main.component").alias("main"))
    return materialize(entries.join(several, "shingle"), "undecided-shingles")


def _hub_pairs(entries: DataFrame, turn: int) -> DataFrame:
    """Every set with one set of another component for each of its shingles.

    The first hubs are sets with little of their own: what others were copied from, rather than changed copies.
    They may share earlier shingles with other hubs, so the places say nothing here.
    """
    own = F.col("private") if turn == 0 else F.lit(0)
    hub = F.min(F.struct(own.alias("own"), F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "n", "component")).alias("hub")
    pairs = entries.join(entries.groupBy("shingle").agg(hub), "shingle").where("component <> hub.component")
    return pairs.selectExpr("node AS a", "hub.node AS b", "n AS n_a", "hub.n AS n_b", "0 AS at_a", "0 AS at_b")


def _other_pairs(entries: DataFrame) -> DataFrame:
    """All pairs of sets that share a shingle and are of different components.

    Sets outside a shingle's main component meet all others; those inside never meet.
    """
    minor = entries.where("component <> main").selectExpr("shingle", "node AS a", "n AS n_a", "at AS at_a", "component AS component_a")
    every = entries.selectExpr("shingle", "node AS b", "n AS n_b", "at AS at_b", "component AS component_b", "main")
    pairs = minor.join(every, "shingle").where("component_a <> component_b AND (component_b = main OR a < b)")
    swap = F.col("a") > F.col("b")
    ends = [F.when(swap, F.col(f"{x}b")).otherwise(F.col(f"{x}a")).alias(f"{x}a") for x in ("", "n_", "at_")]
    ends += [F.when(swap, F.col(f"{x}a")).otherwise(F.col(f"{x}b")).alias(f"{x}b") for x in ("", "n_", "at_")]
    return pairs.select(*ends)


def _needed(percent: int) -> Column:
    """How many shingles two sets must share."""
    return F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-9)


def _filtered(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar, once each, and how many shingles at least are in one of the two only."""
    near = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    # Nothing before the first common shingle is shared, so that one has enough others after it.
    early = near.where(F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) >= _needed(percent))
    early = early.select("a", "b", "n_a", "n_b").distinct()
    bits = sets.select("node", "parity")
    both = early.join(bits.toDF("a", "parity_a"), "a").join(bits.toDF("b", "parity_b"), "b")
    compared = both.withColumn("apart", _least_differences("parity_a", "parity_b"))
    return compared.where(F.col("n_a") + F.col("n_b") - F.col("apart") >= 2 * _needed(percent)).select("a", "b", "apart")


def _verified(docs: DataFrame, pairs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar.  A set with many partners is compared with them in several tasks."""
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("parts"))
    dealt = pairs.join(parts, "b").select("a", "b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    rows = dealt.select("b", "part", F.col("a").alias("node")).unionByName(dealt.select("b", "part", F.col("b").alias("node")).distinct())
    rows = materialize(rows.join(sets.select("node", F.col("doc_id").alias("member_id")), "node"), "meetings")
    wanted = build_filter(rows.select("member_id"), filter_bits(rows.count()))
    texts = docs.select("doc_id", "text").where(possibly_in(wanted, F.col("doc_id"), docs) | F.col("doc_id").isNull())
    met = texts.join(rows, F.col("doc_id").eqNullSafe(F.col("member_id"))).select("b", "part", "node", "text")
    order = ["b", "part", F.col("node") != F.col("b")]
    return met.repartition("b", "part").sortWithinPartitions(*order).mapInArrow(_compared(size, percent), "a long, b long")


def _compared(size: int, percent: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            hubs, members = (batch.column(c).to_pylist() for c in ("b", "node"))
            similar = []
            for block in blocks(batch.column("text")):
                found, bounds = shingle_sets(block, size)
                names = set_hashes(found, bounds).view(np.int64).tolist()
                for k, name in enumerate(names):
                    b, a = hubs[block.first + k], members[block.first + k]
                    if name != a:  # another text under a repeated document id
                        continue
                    here = found[bounds[k] : bounds[k + 1]]
                    if a == b:
                        hub, own = b, here.copy()
                    elif b == hub:
                        shared = len(np.intersect1d(here, own, assume_unique=True))
                        if 100 * shared >= percent * (len(here) + len(own) - shared):
                            similar.append((a, b))
            if similar:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*similar)], names=["a", "b"])

    return compared


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; all columns are kept.

    Of rows of a group that share the smallest id one stays, whichever is first.  Rows
    without words are in no group and all stay.  Only rows that may be in a group of
    several are shuffled.
    """
    labelled = materialize(_labelled(docs, size, percent), "shingle-groups")
    several = labelled.where("component IS NOT NULL").groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = materialize(labelled.join(several, "component").select("doc_id", "node", "component"), "groups-of-several")
    ids = build_filter(grouped.select("doc_id"), filter_bits(grouped.count()))

    @F.arrow_udf("long")
    def set_of(texts: pa.Array) -> pa.Array:
        found = [set_hashes(*shingle_sets(block, size)) for block in blocks(texts)]
        return pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, "doc_id", "text").withColumn("may_go", possibly_in(ids, F.col("doc_id"), docs) | F.col("doc_id").isNull())
    checked = rows.where("may_go").withColumn("node", set_of("text")).join(grouped.select("node", "component").distinct(), "node", "left")
    best = checked.where("component IS NOT NULL").groupBy("component").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row"))
    alone = rows.where("NOT may_go").select("row.*").unionByName(checked.where("component IS NULL").select("row.*"))
    return alone.unionByName(best.select("row.*"))
