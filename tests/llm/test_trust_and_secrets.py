"""Host trust against a plain PageRank, and secrets that no pattern describes."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradesift.llm import disclosure, link_trust

PAGES = "page_id long, url string, html string"


def _plain_rank(edges: list[tuple[str, str, float]], seeds: dict[str, float]) -> dict[str, float]:
    now = dict(seeds)
    leaving = defaultdict(float)
    for source, _, weight in edges:
        leaving[source] += weight
    for _ in range(link_trust.ROUNDS):
        moved = defaultdict(float, {host: (1 - link_trust.DAMPING) * mass for host, mass in seeds.items()})
        for source, target, weight in edges:
            moved[target] += link_trust.DAMPING * now.get(source, 0) * weight / leaving[source]
        now = moved
    return now


def test_spread_equals_a_plain_pagerank(spark):
    edges = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("d", "c", 1.0), ("c", "e", 1.0)]
    seeds = {"trust": {"a": 2.0}, "distrust": {"c": 1.0, "e": 4.0}, "led_to": {h: 1.0 for h in "abcde"}, "leads_to": {h: 2.0 for h in "abcde"}}
    rows = [(host, walk, mass) for walk, masses in seeds.items() for host, mass in masses.items()]
    found = link_trust.spread(spark.createDataFrame(edges, "source string, target string, weight double"), spark.createDataFrame(rows, "host string, walk string, mass double"))
    found = {r.host: r for r in found.collect()}
    back = [(target, source, weight) for source, target, weight in edges]
    for walk, forward, _ in link_trust.WALKS:
        plain = _plain_rank(edges if forward else back, seeds[walk])
        assert {h: found[h][walk] for h in "abcde"} == pytest.approx({h: plain.get(h, 0.0) for h in "abcde"})


def test_few_blocked_pages_do_not_condemn_a_host(spark):
    rows = [(k, f"https://large.com/{'bad' if k < 9 else 'good'}/{k}", None) for k in range(94)]
    rows += [(100 + k, f"https://small.com/{'bad' if k < 9 else 'good'}/{k}", "") for k in range(12)]
    rows += [(200, "https://large.com/good/" + "x" * 100_000, "y" * 300_000), (10, "https://large.com/good/10", None)]
    pages = spark.createDataFrame(rows, PAGES)
    rules = [("block", "com", "/bad/")]
    found = [(r.host, r.rule, r.verdict) for r in link_trust.judge_urls(pages, rules).collect()]
    assert len(found) == len(rows)
    assert set(found) == {("large.com", "com/bad/", "block"), ("large.com", None, "allow"), ("small.com", "com/bad/", "block"), ("small.com", None, "block")}
    assert link_trust.judge_urls(pages.where("false"), rules).count() == 0


def test_secrets_are_terms(spark):
    # All keys and passwords here are made up for the test.
    copied = "the first to use password=7fa2c09b1e44 was never asked again"
    rows = [
        (1, 'set token = "9d8f7a6b5c4e3d2f1a0b" before the call'),
        (2, "AKQX7ZT2M4PL9RWB"),
        *((k, copied) for k in range(3, 40)),
        (40, copied.replace("was", "is")),
        *((k, f"word{k % 7} then iso8859latin1 and {'abcdefghij'[k % 10]} follow{k}") for k in range(50, 120)),
        *((k, f"{'abcdefghij'[k % 10]} iso8859latin1 {'klmnopqrst'[k // 10]}") for k in range(100)),
        (200, None),
        (201, ""),
        (202, "short a1b2c3, plain 12345678901234, internationalisation"),
        (203, "x1" * 50_000 + " " + "a b " * 20_000),
        (1, 'set token = "9d8f7a6b5c4e3d2f1a0b" before the call'),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text").distinct()
    found = disclosure.find_personal_data(docs)
    assert found.count() == len(rows)
    terms = {(r.text[s.start : s.end]) for r in found.join(keyed, "text_key").where("size(spans) > 0").collect() for s in r.spans}
    assert terms == {"9d8f7a6b5c4e3d2f1a0b", "AKQX7ZT2M4PL9RWB", "7fa2c09b1e44", "x1" * 50_000}
