"""The language model against plain counts and its own definition, on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tradesift.llm import pitman_yor
from tradesift.llm.tokens import blocks

SCHEMA = "doc_id long, text string"


def _texts(n: int) -> list[tuple]:
    """Each word decides which few words may follow it."""
    rng, rows = random.Random(5), []
    for k in range(n):
        word, text = rng.randrange(40), []
        for _ in range(rng.randrange(1, 60)):
            text.append(f"W{word}")
            word = (word * 3 + rng.choice([1, 1, 1, 2, 7])) % 40
        rows.append((k, " ".join(text)))
    return rows


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "never-seen words"), (903, "never-seen words"), (904, "w1 " * 50_000), (None, "W1 w2")]


@pytest.fixture(scope="module")
def learned(spark):
    return pitman_yor.train(spark.createDataFrame(_texts(200), SCHEMA))


def test_baseline_equals_plain_counts(spark, learned):
    counts = Counter(w for _, text in _texts(200) for w in [*text.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    rows = _texts(260)[200:] + ODD
    scored = pitman_yor.score(spark.createDataFrame(rows, SCHEMA), learned).collect()
    expected = []
    for doc_id, text in rows:
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        expected.append((str(doc_id), len(tokens), sum(w in counts for w in tokens), round(base, 4)))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scored) == sorted(expected)
    assert learned.totals.n_tokens == n
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 900]
    # At most three words follow a word, of forty.
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_probabilities_after_a_word_sum_to_one(spark, learned):
    vocabulary = [f"w{k}" for k in range(40)]
    for before in ("", "w3 ", "never-seen "):
        texts = [before + w for w in [*vocabulary, "unheard-of"]]
        keys = _keys(texts, learned.contexts)
        # Each word's key after ``before``, then that of a text's end.
        last = np.array([k[-2] for k in keys] + [_keys([before], learned.contexts)[0][-1]])
        total = np.zeros(len(last))
        for row in learned.model.collect():
            bucket = pitman_yor._bucket(row.keys, row.customers, row.tables)
            score, _, known = bucket.look_up(last, learned.samples)
            total += 10**score * known
        unseen = 10 ** pitman_yor._bucket(b"", b"", b"").look_up(last[40:41], learned.samples)[0]
        assert total.sum() + unseen.sum() == pytest.approx(1)


def _keys(texts: list[str], contexts: np.ndarray) -> list[np.ndarray]:
    out = []
    for block in blocks(pa.array(texts)):
        keys, sizes = pitman_yor._tokens(block, contexts)
        out += np.split(keys, np.cumsum(sizes)[:-1])
    return out


def test_seatings_follow_the_restaurant_process():
    """The mean number of tables of one word equals that of seating customers one by one."""
    totals = pitman_yor.Totals(np.array([100.0]), np.array([40.0]), 20, 0.5, 0.4)
    keys, n = np.array([1 << 15, 2 << 15], np.uint64), 12
    bucket = pitman_yor.Bucket(keys, np.array([n, 1]), np.array([3, 1]))
    rng, plain_rng = np.random.default_rng(1), random.Random(1)

    def plain() -> int:
        tables = 1
        for seated in range(1, n):
            parent = (tables - 0.4) / (1 + 37 + tables)
            new = (1 + 0.5 * (37 + tables)) * parent
            tables += plain_rng.random() < new / (new + seated - 0.5 * tables)
        return tables

    ours = np.mean([bucket.seat(totals, rng)[0] for _ in range(4000)])
    assert ours == pytest.approx(np.mean([plain() for _ in range(4000)]), abs=0.1)


def test_words_that_are_frequent_in_few_tasks_are_counted_in_all(spark):
    """Made-up texts: "seldom" makes up 1/16,384 of all words only with the one time it occurs in the long text."""
    filler = " ".join(f"w{i}" for i in range(10)) + " "
    texts = [(filler * 2_000 + "seldom " * 6,), (filler * 8_192 + "seldom",)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 2), "text string")
    assert len(pitman_yor.context_words(docs)) == 11
    # Words of a task without any frequent word count towards the total.
    texts = [(" ".join(f"w{i}" for i in range(40_000)),), ("twice twice",)]
    assert len(pitman_yor.context_words(spark.createDataFrame(spark.sparkContext.parallelize(texts, 2), "text string"))) == 0
