"""The corpus operators against plain readings of what they promise, on small made-up texts.

All personal data and insults below are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tradesift.llm import (
    byte_bpe,
    disclosure,
    exact_dedup,
    jobs,
    line_rules,
    link_trust,
    mixing,
    pitman_yor,
    repeated_passages,
    shingle_join,
    toxic_segments,
)
from tradesift.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["th", "er", "on", "an", "é", "ing", "A"]) for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """NULL and empty texts, repeated rows and ids, copies, near copies, shared passages, a very long word."""
    rng = random.Random(5)
    base = [_prose(rng, 120) for _ in range(12)]
    near = base[0].split(" ")
    near[60] = "changed"
    passage = _prose(rng, 60)
    rows = list(enumerate(base)) + [
        (20, None),
        (21, ""),
        (22, " \n\t "),
        (None, base[1]),
        (3, base[3]),
        (3, "another text under a known id"),
        (23, base[2].replace(" ", "\n")),
        (24, " ".join(near)),
        (25, base[4] + " " + passage + " " + base[5][:50]),
        (26, passage + base[6][:300]),
        (27, "x" * 30_000),
        (28, "aba" * 500 + " aba" * 80),
        (29, "one"),
        (30, "one two"),
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, None, None if k % 5 == 0 else f"s{k % 3}", len(x or ""), "clashing", None) for k, (i, x) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _id_order(i: int | None) -> tuple:
    return i is None, i or 0


def test_exact_groups(docs, no_docs, texts):
    groups = defaultdict(list)
    for i, x in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", x or "")].append((-len(x or ""), *_id_order(i)))
    want = Counter()
    for i, x in texts:
        bare = re.sub(r"[\x20\x09-\x0D]", "", x or "")
        best = min(groups[bare])
        want[i, None if best[1] else best[2], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest()] += 1
    found = exact_dedup.duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(no_docs).count() == exact_dedup.drop_duplicates(no_docs).count() == 0


def _shingle_set(text: str | None) -> frozenset:
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(found[k : k + 3]) for k in range(max(1, len(found) - 2))) if found else frozenset()


def test_near_duplicates(docs, no_docs, texts):
    sets = [_shingle_set(x) for _, x in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    want = Counter()
    for (i, _), own, g in zip(texts, sets, group):
        ids = [j for (j, _), h in zip(texts, group) if h == g and j is not None]
        want[i, len(own), min(ids, default=None)] += 1
    assert Counter(map(tuple, shingle_join.near_duplicates(docs, 3, 90).collect())) == want
    kept = shingle_join.drop_near_duplicates(docs, 3, 90)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert shingle_join.near_duplicates(no_docs).count() == 0


def test_hubs_and_parts_change_no_near_duplicates(docs, monkeypatch):
    whole = sorted(map(str, shingle_join.near_duplicates(docs, 3, 90).collect()))
    monkeypatch.setattr(shingle_join, "HUB_ROUNDS", 0)
    monkeypatch.setattr(shingle_join, "PARTNERS", 1)
    assert sorted(map(str, shingle_join.near_duplicates(docs, 3, 90).collect())) == whole


def test_least_difference_never_exceeds_the_difference():
    rng = random.Random(2)
    for _ in range(300):
        x, y = (np.unique(np.array([rng.getrandbits(64) for _ in range(rng.choice([1, 60, 70, 500, 1030]))], np.uint64)) for _ in range(2))
        y = np.union1d(x[: rng.randint(0, len(x))], y[: rng.randint(0, 40)])
        if len(y):
            bits = shingle_join.parity_bits(np.concatenate([x, y]), np.array([0, len(x), len(x) + len(y)]))
            assert shingle_join.least_difference(*bits) <= len(np.setxor1d(x, y))
            assert shingle_join.least_difference(bits[0], bits[0]) == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_passages(docs, no_docs, texts):
    seen, want = set(), Counter()
    key = lambda row: (*_id_order(row[0]), row[1] or "")
    results = {}
    for i, x in sorted(set(texts), key=key):
        data = (x or "").encode()
        gone = [0] * len(data)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = [1] * 100
            seen.add(data[p : p + 100])
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        results[i, x] = (i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    for row in texts:
        want[results[row]] += 1
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == want
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_large_seeds_are_spread_over_tasks(docs, monkeypatch):
    want = sorted(map(str, repeated_passages.remove_repeated_passages(docs).collect()))

    def none_expected(batches):
        for batch in batches:
            assert not batch.num_rows
            yield from ()

    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 0)
    monkeypatch.setattr(repeated_passages, "_sorted_suffixes", none_expected)
    assert sorted(map(str, repeated_passages.remove_repeated_passages(docs).collect())) == want


def test_repeated_rows_keep_their_passages(spark):
    text = _prose(random.Random(8), 80)
    rows = [(3, text)] * 4 + [(None, text[::-1])] * 4 + [(5, "new " + text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = Counter((r.doc_id, bytes(r.kept).decode()) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert found == Counter({(3, text): 4, (None, text[::-1]): 4, (5, "new "): 1})


def test_encoding_matches_and_round_trips(docs, no_docs, texts):
    ranks = byte_bpe.read_ranks()
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = [int.from_bytes(r.token_ids[k : k + 4], "little") for k in range(0, len(r.token_ids), 4)]
        assert ids == reference.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def test_texts_of_one_row_group_are_encoded_by_several_tasks(spark, tmp_path):
    rows = [(i, f"text {i} " * 20) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    # Spark joins tasks with little to do; these few rows must not count as little.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = jobs.encode_and_decode(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r.doc_id for r in found) == list(range(400))
    assert len({r.task for r in found}) > 4


def test_line_rules(spark, no_docs):
    rng = random.Random(1)
    good = "\n".join(_prose(rng, 12) for _ in range(12))
    nav = "Home | News | Sport | Money | Weather"
    rows = [(1, good), (2, good + "\n" + nav), (3, "\n".join([nav + str(k) for k in range(30)])), (4, "too short"), (5, None), (6, "same words again " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in line_rules.measure_lines(docs).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}
    assert found[2].n_failed_lines == 1 and found[2].n_symbols == 4
    assert found[6].n_repeat_words == found[6].n_words == 120
    assert dict(map(tuple, line_rules.clean_documents(docs).collect())) == {1: good, 2: good}
    assert line_rules.measure_lines(no_docs).count() == 0


def test_mixing_keeps_every_document(spark, docs, no_docs):
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    ids = Counter(r.text for r in docs.collect())
    reads = Counter(r.text for r in mixed.collect())
    assert all(ids[x] <= reads[x] <= 3 * ids[x] for x in ids) and reads.keys() == ids.keys()
    rows = [(k, "large" if k < 900 else "small", "a b c d") for k in range(1000)]
    some = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_repeats=1.5)
    reads = {r.source: r["count"] for r in some.groupBy("source").count().collect()}
    assert reads["large"] == 900 and 140 <= reads["small"] <= 150
    assert mixing.mix_sources(no_docs).count() == 0


def test_mixing_with_columns_of_the_same_name(docs):
    clashing = docs.withColumn("mix_pass", F.lit("own")).withColumn("Mix_Place", F.lit("own"))
    mixed = mixing.mix_sources(clashing)
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_place", "mix_repeats"] and mixed.where("mix_pass >= 1").count() >= docs.count()
    repeated = mixing.repeat_documents(clashing)
    assert repeated.columns == clashing.columns and repeated.where("mix_pass = 'own'").count() == mixed.count()


def test_personal_data(spark, no_docs):
    rows = [
        (1, "Write to jo.doe@example.org or +1 (456) 555-2186, not to 300.1.1.1 but 10.0.0.1."),
        (2, "Card 4111 1111 1111 1111, not 4111 1111 1111 1112."),
        (3, None),
        *((k, f"Blue heron sanctuary keeper zorblax kim@example.com number {k}.") for k in range(10, 14)),
        (14, "kim@example.com" + " and so on" * 20 + ", says Zorblax."),
        (15, "Nobody but zorblax was there."),
        *((k, "The keeper of the number is in the sanctuary of the blue heron, as ever.") for k in range(20, 300)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = disclosure.find_personal_data(docs).join(docs, "doc_id").select("doc_id", "text", "spans", disclosure.sanitise(F.col("text"), F.col("spans")).alias("clean"))
    found = {r.doc_id: r for r in found.collect()}
    assert [(k, found[1].text[i:j]) for k, i, j in found[1].spans] == [("email", "jo.doe@example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (456) 555-2186")]
    assert found[1].clean == "Write to [email] or [phone], not to 300.1.1.1 but [ip]."
    assert found[2].clean == "Card [card], not 4111 1111 1111 1112."
    assert [found[10].text[i:j] for k, i, j in found[10].spans if k == "term"] == ["zorblax"]
    assert found[14].clean == "[email]" + " and so on" * 20 + ", says [term]."
    assert found[15].clean == "Nobody but [term] was there."
    assert disclosure.find_personal_data(no_docs).count() == 0


def test_urls(spark):
    rules = [("block", "bad.org", "/"), ("allow", "net", "/ok/"), ("block", "net", "/ok/not/")]
    link = '<a href="http://{}/x">'.format
    rows = [
        (1, "http://www.BAD.org/a?b", None),
        (2, "http://good.net/ok/1", link("friend.com")),
        (3, "http://good.net/ok/not/1#x", ""),
        (4, "http://friend.com", ""),
        (5, "http://pointer.com/x", link("www.bad.org") * 3),
        (6, None, None),
        (7, "no scheme", "x"),
    ]
    found = link_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("www.bad.org", "/a", "bad.org/", "block"),
        2: ("good.net", "/ok/1", "net/ok/", "allow"),
        3: ("good.net", "/ok/not/1", "net/ok/not/", "block"),
        4: ("friend.com", "", None, "allow"),
        5: ("pointer.com", "/x", None, "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_blocked_paths_spread_distrust(spark):
    rules = [("block", "mixed.com", "/spam/"), ("allow", "good.org", "/")]
    rows = [
        (1, "http://mixed.com/spam/1", None),
        (2, "http://mixed.com/news", None),
        (3, "http://fan.com/", '<a href="http://mixed.com/spam/1">'),
        (4, "http://good.org/", '<a href="http://liked.com/">'),
        (5, "http://liked.com/", None),
    ]
    found = link_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_held_out_toxicity_and_language_model(spark, no_docs):
    rng = random.Random(3)
    rows = [(k, _prose(rng, 60) + (" you awful grumbleface" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)] + [(400, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxic_segments.fit(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxic_segments.score_toxicity(docs, model).collect()}
    assert all((scores[k] >= 0.3) == bool(toxic) for k, _, toxic in rows)
    assert toxic_segments.score_toxicity(no_docs, toxic_segments.fit(no_docs, docs.where("false"))).count() == 0

    scored = pitman_yor.score(docs, pitman_yor.train(docs.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert len(scored) == 101 and sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert all(r.n_tokens == len((x or "").split()) + 1 for r in scored for k, x, _ in rows if k == r.doc_id)
    assert pitman_yor.score(no_docs, pitman_yor.train(no_docs)).count() == 0


def test_segments_join_only_what_is_worth_it():
    import numpy as np

    found = toxic_segments.segments(np.array([0, 5, 500]), np.array([2.0, 2.0, 3.0]))
    assert [(a, b) for a, b, _ in found] == [(0, 5), (500, 500)]


def _plain_segments(at: list[int], scores: list[float]) -> list[tuple[int, int]]:
    """The segment with the highest score, then those to its left and right; of equal ones the shortest."""
    best = None
    for i in range(len(at)):
        for j in range(i, len(at)):
            score = sum(scores[i : j + 1]) - toxic_segments.DRIFT * (at[j] - at[i] - (j - i))
            if best is None or score > best[0] + 1e-9:
                best = score, i, j
    if best is None:
        return []
    _, i, j = best
    return _plain_segments(at[:i], scores[:i]) + [(at[i], at[j])] + _plain_segments(at[j + 1 :], scores[j + 1 :])


def test_segments_equal_a_plain_search_and_take_linear_time():
    rng = random.Random(9)
    for _ in range(300):
        at = sorted(rng.sample(range(400), rng.randint(1, 14)))
        scores = [rng.uniform(0.5, 4) for _ in at]
        assert [(a, b) for a, b, _ in toxic_segments.segments(np.array(at), np.array(scores))] == _plain_segments(at, scores)
    apart = np.arange(300_000) * 100  # so far apart that none is joined; each starts lower than the last
    assert len(toxic_segments.segments(apart, np.full(len(apart), 1.0))) == len(apart)
