"""Ranked search against a plain count of terms, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tradesift.llm import term_scan

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, item_id long, rank string, score string"
ITEMS = "item_id long, text string, doc_id string"


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER))


def _plain_ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, own in counts:
            m = 75 + 25 * sum(own.values()) * n_docs // length
            weights = ((own[t], math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))) for t in _terms(text) if t in own)
            score = sum(w * (10**9 * tf // (1000 * tf + 12 * m)) for tf, w in weights)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item_id, k, None if missing else i, -s) for k, (s, missing, i) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(6)
    words = ["the", "The", "of", "ÉTÉ", "été", "x1", "漢字", "a", "ab", "b", "of-the", "it's"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " .,;\x00 "), (None, "ab ab x1"), (303, rows[3][1]), (304, rows[3][1]), (3, rows[3][1])]
    return rows + [(305, "the,of " * 40_000), (306, "été" + "y" * 50_000)]


@pytest.mark.parametrize("at_once", [1, 1000])
def test_ranking_equals_a_plain_count(spark, docs, monkeypatch, at_once):
    monkeypatch.setattr(term_scan, "ITEMS", at_once)
    items = [(1, "The été, of x1 x1"), (2, "ab-AB 漢字"), (3, None), (4, "absent"), (5, "b a it's"), (6, "")]
    table = spark.createDataFrame([(*row, 1, "clashing", None) for row in docs], DOCS).repartition(5)
    asked = spark.createDataFrame([(*row, "clashing") for row in [*items, items[1]]], ITEMS)
    got = term_scan.rank_documents(table, asked, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == _plain_ranking(docs, items, 7)


def test_nothing_to_search(spark, docs):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, "the", None)], ITEMS)
    assert term_scan.rank_documents(no_docs, one).count() == 0
    assert term_scan.rank_documents(spark.createDataFrame([(1, "the", 1, "", "")], DOCS), no_items).count() == 0
