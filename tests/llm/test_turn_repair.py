"""Repairs of conversations against a plain search of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from tradesift.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, digest string, part int"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _faults(rows: list[tuple[str, str]]) -> list[str]:
    faults = []
    for k, (role, text) in enumerate(rows):
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in rows[:k] else "" if shown[-1] in ".!?" else "truncated")
    return faults


def _plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits, of those the least letters, and the rows that result."""
    faults = _faults(rows)

    @lru_cache(None)
    def best(k: int, last: str, made: int) -> tuple:
        options = [(0, "", ())] if k == len(rows) and last in ("", "a") else []

        def add(cost: int, letter: str, rest: tuple, row: tuple = ()) -> None:
            options.append((cost + rest[0], letter + rest[1], row + rest[2]))

        for initial, role in (("u", "user"), ("a", "assistant")):
            if (last, initial) in STEPS:
                if made < 3:
                    add(3, "I", best(k, initial, made + 1), ((role, ""),))
                if k < len(rows) and faults[k] not in ("blank", "duplicate"):
                    add(3 + 3 * (faults[k] == "truncated"), "R", best(k + 1, initial, 0), ((role, rows[k][1]),))
        if k < len(rows):
            add(4, "D", best(k + 1, last, 0))
            if faults[k] not in ("blank", "duplicate") and (last, rows[k][0][:1]) in STEPS:
                add(3 * (faults[k] == "truncated"), "K", best(k + 1, rows[k][0][:1], 0), (rows[k],))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    rng = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Hello.", "Yes!", "cut off", "", " \t", None, "Why?", "done. \n", "a", "b.", "c."]
    made = {i: [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 14))] for i in range(150)}
    made[150] = [(None, "user", "Hello."), (3, "assistant", "Yes!"), (3, "assistant", "Yes!"), (9, "user", "Hello.")]
    made[151] = [(t, ("user", "assistant")[t % 2], f"Turn {t}." * (1 + 3000 * (t == 7))) for t in range(1500)]
    made[152] = [(4, "system", "Be brief.")] * 40
    return made


def test_repairs_are_the_cheapest_with_the_least_letters(spark, conversations):
    rows = [(i, *row, "clashing", 7) for i, own in conversations.items() for row in own]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    known = spark.createDataFrame([(i,) for i in [*conversations, 999]], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.report_repairs(docs, known).collect()}
    repaired = {}
    for r in turn_repair.repair_turns(docs).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(got) == len(conversations) + 1
    for i, own in conversations.items():
        plain = [(" " if role is None else role, " " if text is None else text) for _, role, text in own]
        faults, turns = _faults(plain), [t for t, *_ in own if t is not None]
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(plain, plain[1:])]
        r = got[i]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == max(turns) - min(turns) + 1 - len(set(turns))
        assert r.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        if i == 151:  # too long for the plain search, and sound
            want = (0, "K" * 1500, tuple(plain))
        else:
            want = _plain_repair(plain)
        assert (r.cost, r.audit) == want[:2], (plain, r)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in want[2]).encode()).hexdigest()
        assert repaired.get(i, []) == list(want[2])
    empty = got[999]
    assert (empty.gaps, empty.cost, empty.audit, empty.repaired_sha256) == (0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.report_repairs(none).count() == turn_repair.repair_turns(none).count() == 0
