"""Toxicity by the passages that speak for it.

Words get log-odds of occurring in toxic and in other labelled texts, with a Dirichlet prior from
both together, so rare words need strong evidence.  Words that clearly speak for
toxicity score positive, every other word slightly negative.  A linear scan then finds
all maximal-scoring segments of a text.  How high segments of harmless text of that
length come by chance follows an extreme-value distribution; what goes beyond it is the
text's evidence, and a logistic curve fitted on the labelled texts turns that into a
probability.

NULL and empty texts have no segments and get the lowest score.  Labels that are NULL
are left out of training; an id labelled twice counts twice.  Without labels of both
kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.llm.tokens import IS_PUNCTUATION, blocks, words

#: Labelled texts that training reads at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Words kept at most; they are sent to every task.
LEXICON_WORDS = 20_000
#: Weight of the prior, as a share of all training words.
PRIOR = 0.05
#: A word enters the lexicon if its log-odds are this high, in themselves and in standard errors.
LEAST_ODDS = 1.5
LEAST_Z = 3.0
#: What a word outside the lexicon takes off a segment's score.
DRIFT = 0.05


@dataclass(frozen=True)
class ToxicModel:
    hashes: np.ndarray
    scores: np.ndarray
    scale: float
    slope: float
    offset: float


def segments(at: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first word, last word, score)``, from the lexicon words' places and scores.

    Each segment knows the last one before it that starts from a lower total, the only kind it
    can be joined with.  So no segment is passed over twice, and time grows with the text.
    """
    # First and last word, the running totals before and after, and the earlier segment's number.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist()):
        total -= DRIFT * (place - last - 1)
        first, low, high = place, total, total + score
        total, last = high, place
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            first, _, low, _, earlier = found[k]
            del found[k:]
            k = earlier
        found.append((first, last, low, high, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def _evidence(texts: pa.Array, hashes: np.ndarray, scores: np.ndarray, scale: float) -> Iterator[tuple[int, np.ndarray]]:
    for block in blocks(texts):
        found = words(block, between=IS_PUNCTUATION)
        near = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
        hits = np.flatnonzero(hashes[near] == found.hashes)
        owner = np.searchsorted(found.bounds, hits, "right") - 1
        out = np.zeros(len(block))
        for i in np.unique(owner):
            own = hits[slice(*np.searchsorted(owner, [i, i + 1]))]
            beyond = [scale * s - np.log1p(found.counts[i]) for _, _, s in segments(own - found.bounds[i], scores[near[own]])]
            # The best segment counts as it is, further ones as far as chance would not give them.
            out[i] = max(beyond) + np.log1p(found.counts[i]) + sum(b for b in sorted(beyond)[:-1] if b > 0)
        yield block.first, out


def _chance_scale(shares: np.ndarray, scores: np.ndarray) -> float:
    """The rate at which high segments become rarer in harmless text: where expected growth is one."""
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        grows = np.sum(shares * np.exp(np.minimum(rate * scores, 700))) + (1 - shares.sum()) * np.exp(-rate * DRIFT) > 1
        low, high = (low, rate) if grows else (rate, high)
    return max(low, 1e-3)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicModel | None:
    """Learn from labelled texts; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("long"), "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for block in blocks(batch.column("text")):
                found = words(block, between=IS_PUNCTUATION)
                order = np.lexsort((found.hashes, found.text_of))
                word, text = found.hashes[order], found.text_of[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                bad = toxic[block.first :][text[new]] == 1
                own, ids = np.unique(word[new], return_inverse=True)
                n, n_bad = np.bincount(ids, minlength=len(own)), np.bincount(ids[bad], minlength=len(own))
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n - n_bad), pa.array(n_bad)], names=["word", "other", "toxic"])

    counts = texts.mapInArrow(counted, "word long, other long, toxic long").groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    n_other, n_toxic = (x or 0 for x in counts.agg(F.sum("other"), F.sum("toxic")).first())
    if not n_other or not n_toxic:
        return None
    prior, prior_words = (F.col("toxic") + F.col("other")) * PRIOR, (n_toxic + n_other) * PRIOR
    odds = [F.log((F.col(c) + prior) / (n + prior_words - F.col(c) - prior)) for c, n in (("toxic", n_toxic), ("other", n_other))]
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))
    lexicon = (
        counts.select("word", (odds[0] - odds[1]).alias("score"), ((odds[0] - odds[1]) / spread).alias("z"), ((F.col("other") + prior) / (n_other + prior_words)).alias("share"))
        .where((F.col("score") >= LEAST_ODDS) & (F.col("z") >= LEAST_Z))
        .orderBy(F.desc("z"), "word")
        .limit(LEXICON_WORDS)
        .toPandas()
    )
    if lexicon.empty:
        return None
    hashes = lexicon["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, scores = hashes[order], lexicon["score"].to_numpy()[order]
    scale = _chance_scale(lexicon["share"].to_numpy(), lexicon["score"].to_numpy())

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, evidence in _evidence(batch.column("text"), hashes, scores, scale):
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, len(evidence)), pa.array(evidence)], names=["toxic", "evidence"])

    seen = texts.mapInArrow(weighed, "toxic long, evidence double").toPandas()
    slope, offset = _logistic(seen["evidence"].to_numpy(), seen["toxic"].to_numpy() == 1)
    return ToxicModel(hashes, scores, scale, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the most likely curve, slightly held back from extremes."""
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * w
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicModel | None) -> DataFrame:
    """``(doc_id, score)`` with scores from 0 to 1 for every row."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.zeros(len(batch)))], names=["doc_id", "score"])
                continue
            for first, evidence in _evidence(batch.column("text"), model.hashes, model.scores, model.scale):
                score = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(score)), pa.array(score)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
