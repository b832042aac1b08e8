"""Cheapest repair of conversations whose turns are out of order, doubled, empty or cut off.

A sound conversation has the role initials ``(s?(ua)+)?``: an optional system turn, then user
and assistant in turn.  The repair that costs least is found by dynamic programming over
the places in that pattern.  A row's place among the costs is a vector, the cost of
finishing from each place, and vectors that differ by a constant behave alike.  Only a few
then exist, so the step over every block of ``BLOCK`` rows is computed once for each vector
and then looked up (the Four-Russians method).  Blocks are looked up from the last to the
first; then each is expanded from its end backward, which gives every row's choices, and
among equally cheap repairs the one whose letters sort first is taken.

Edits and their letters: K keeps a row; R makes it a user or assistant turn; D deletes it;
I inserts an empty turn.  Blank rows and repeats of an earlier row must be deleted.

Rows are ordered by turn, missing ones first; rows of one turn have a fixed order, in which
equal ones are neighbours.  NULL
roles and texts count as one space; a role that starts with no letter of the pattern cannot
be kept.  Rows with a NULL conversation id are one conversation.

A conversation's rows pass through one task in order, first without their texts (which
leaves a byte a row in memory, as many as its repair has letters), then with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesift.operators.joins import join_null_safe

BLOCK = 4
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\f\r"
#: Places in the pattern: at the start, after the system turn, after a user turn, after an answer.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
DONE = (0, 3)
NEVER = 1 << 20

#: A row is numbered by its role's initial and its fault; the last number stands for no row.
INITIALS = "sua-"
SOUND, TRUNCATED, REMOVED = 0, 1, 2
NO_ROW = 3 * len(INITIALS)
ROWS = NO_ROW + 1


def _turn(place: int) -> str:
    """The only turn that may be made up at a place."""
    return "a" if place == 2 else "u"


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(own, INSERT + costs[NEXT[place][_turn(place)]]) for place, own in enumerate(costs)]
    return costs


def _choices(place: int, row: int, after: list[int]) -> Iterator[tuple[str, int, int]]:
    """Edits of a row at a place: letter, cost to the end, next place."""
    initial, fault = INITIALS[row // 3], row % 3
    yield "D", DELETE + after[place], place
    if fault == REMOVED:
        return
    extra = CUT_OFF * (fault == TRUNCATED)
    if initial in NEXT[place]:
        yield "K", extra + after[NEXT[place][initial]], NEXT[place][initial]
    made = NEXT[place][_turn(place)]
    yield "R", REROLE + extra + after[made], made


def _before(row: int, after: list[int]) -> list[int]:
    """The cost of finishing from each place before a row, given that after it."""
    if row == NO_ROW:
        return after
    return _with_inserts([min(cost for _, cost, _ in _choices(place, row, after)) for place in range(len(NEXT))])


END = tuple(_with_inserts([0 if place in DONE else NEVER for place in range(len(NEXT))]))


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """The cost vectors, less their minimum, and for each of them and each block the vector before it and its added cost."""
    vectors, step, added = [END], [], []
    for vector in vectors:  # grows while new vectors turn up
        nexts, costs = [], []
        for row in range(ROWS):
            before = _before(row, list(vector))
            least = min(before)
            reduced = tuple(cost - least for cost in before)
            if reduced not in vectors:
                vectors.append(reduced)
            nexts.append(vectors.index(reduced))
            costs.append(least)
        step.append(nexts)
        added.append(costs)
    one, cost = np.array(step, np.int32), np.array(added, np.int32)
    table, total = one, cost
    for _ in range(BLOCK - 1):  # put another row before every block
        total = (total[:, None, :] + cost[table].transpose(0, 2, 1)).reshape(len(vectors), -1)
        table = one[table].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, table, total


@lru_cache(maxsize=1 << 16)
def _expanded(block: int, end: int, place: int) -> tuple[str, int]:
    """The letters of a block and the place after it, from the vector at its end and the place before it."""
    rows = [block // ROWS**k % ROWS for k in reversed(range(BLOCK))]
    costs = [list(block_tables()[0][end])]
    for row in reversed(rows):
        costs.append(_before(row, costs[-1]))
    costs.reverse()
    letters = []
    for row, here, after in zip(rows, costs, costs[1:]):
        while row != NO_ROW:
            inserted = NEXT[place][_turn(place)]
            options = [*_choices(place, row, after), ("I", INSERT + here[inserted], inserted)]
            letter, _, place = min(option for option in options if option[1] == here[place])
            letters.append(letter)
            if letter != "I":
                break
    return "".join(letters), place


def cheapest_edits(rows: bytes) -> tuple[str, int]:
    """The letters of the cheapest repair of numbered rows, and its cost."""
    _, table, added = block_tables()
    padded = np.frombuffer(rows.rjust(-(-len(rows) // BLOCK) * BLOCK, bytes([NO_ROW])), np.uint8)
    blocks = (padded.reshape(-1, BLOCK) @ (ROWS ** np.arange(BLOCK)[::-1])).tolist()
    ends, vector, cost = [0] * len(blocks), 0, 0
    for k in reversed(range(len(blocks))):
        ends[k] = vector
        cost += int(added[vector, blocks[k]])
        vector = int(table[vector, blocks[k]])
    cost += block_tables()[0][vector][0]
    letters, place = [], 0
    for block, end in zip(blocks, ends):
        own, place = _expanded(block, end, place)
        letters.append(own)
    while END[place]:
        letters.append("I")
        place = NEXT[place][_turn(place)]
    return "".join(letters), cost


@dataclass
class Conversation:
    """What is known of one conversation while its rows pass."""

    conv_id: int | None
    rows: bytearray = field(default_factory=bytearray)
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    last_row: tuple | None = None
    edits: str | None = None
    cost: int = 0
    at: int = 0
    place: int = 0

    def note(self, turn: int | None, initial: str, digest: str, blank: bool, truncated: bool, known: bool) -> None:
        """Take in a row without its text."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        known = known or (turn, digest) == self.last_row
        self.last_row = (turn, digest)
        fault = REMOVED if blank or known else TRUNCATED if truncated else SOUND
        self.blank += blank
        self.duplicate += known and not blank
        self.truncated += fault == TRUNCATED
        self.rows.append(3 * INITIALS.index(initial) + fault)

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0

    @property
    def illegal(self) -> int:
        """Neighbours whose roles may not follow each other."""
        initials = np.frombuffer(bytes(self.rows), np.uint8) // 3
        pairs = initials[:-1] * len(INITIALS) + initials[1:]
        sound = [len(INITIALS) * INITIALS.index(a) + INITIALS.index(b) for a, b in ("su", "ua", "au")]
        return int(np.count_nonzero(~np.isin(pairs, sound)))

    def inserted(self) -> Iterator[tuple[str, str]]:
        """Turns that the repair puts in before the next row."""
        if self.edits is None:
            self.edits, self.cost = cheapest_edits(bytes(self.rows))
        while self.edits[self.at : self.at + 1] == "I":
            yield self._made(), ""

    def _made(self) -> str:
        turn = _turn(self.place)
        self._move(turn)
        return "assistant" if turn == "a" else "user"

    def _move(self, initial: str) -> None:
        self.place = NEXT[self.place][initial]
        self.at += 1

    def repaired(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The next row as the repair leaves it, after any turns put in before it."""
        yield from self.inserted()
        edit = self.edits[self.at]
        if edit == "D":
            self.at += 1
        elif edit == "K":
            self._move(role[0])
            yield role, text
        else:
            yield self._made(), text


def _arranged(rows: DataFrame, known_ids: DataFrame | None) -> DataFrame:
    """Each conversation's rows in order, twice: ``text`` is NULL the first time, and set the second time.

    Ids in ``known_ids`` come with a row without anything, so that conversations that lost
    all their rows are not forgotten.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    filled = rows.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    filled = filled.withColumn("digest", F.md5(F.concat("role", F.lit("\0"), "text")))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    notes = filled.select(
        "conv_id",
        "turn",
        F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("-")).alias("initial"),
        "digest",
        (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("truncated"),
    )
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    firsts = notes.groupBy("conv_id", "digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    several = firsts.where("first <> last").select("conv_id", "digest", "first")
    notes = join_null_safe(notes, several, ["conv_id", "digest"], "left")
    notes = notes.withColumn("seen", F.coalesce(place > F.col("first"), F.lit(False))).drop("first")
    out = notes.withColumn("part", F.lit(1)).unionByName(filled.withColumn("part", F.lit(2)), allowMissingColumns=True)
    if known_ids is not None:
        out = out.unionByName(known_ids.select("conv_id").distinct().withColumn("part", F.lit(0)), allowMissingColumns=True)
    return out.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "digest")


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, Iterator[tuple[str, str]]]]:
    """Each conversation with the repaired rows that one input row leads to; the last time, those after all rows."""
    now = None
    columns = ("conv_id", "part", "turn", "initial", "digest", "blank", "truncated", "seen", "role", "text")
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            own = batch.slice(first, 500)
            for conv_id, part, turn, initial, digest, blank, truncated, seen, role, text in zip(*(own.column(c).to_pylist() for c in columns)):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        yield now, now.inserted(), True
                    now = Conversation(conv_id)
                if part == 1:
                    now.note(turn, initial, digest, blank, truncated, seen)
                elif part == 2:
                    yield now, now.repaired(role, text), False
    if now is not None:
        yield now, now.inserted(), True


def repair_turns(rows: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, turn, role, text)`` with turns numbered from 0."""

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, turn = [], 0
        for conversation, turns, last in _passing(batches):
            for role, text in turns:
                out.append((conversation.conv_id, turn, role, text))
                turn += 1
            if last:
                turn = 0
            if len(out) >= 500:
                yield _batch(out, repaired_schema)
                out = []
        if out:
            yield _batch(out, repaired_schema)

    repaired_schema = [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    return _arranged(rows, None).mapInArrow(repaired, "conv_id long, turn long, role string, text string")


def _batch(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), schema)], names=[name for name, _ in schema])


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def report_repairs(rows: DataFrame, known_ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair, and a digest of the repaired rows.

    The digest covers ``role:text`` of all repaired rows, joined by line breaks.  Conversations of
    ``known_ids`` without rows have zeros and the digest of the empty text.
    """
    schema = [("conv_id", pa.int64()), *((name, pa.int64()) for name in REPORT), ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest, between = [], hashlib.sha256(), ""
        for conversation, turns, last in _passing(batches):
            for role, text in turns:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            if last:
                figures = [getattr(conversation, name) for name in REPORT]
                out.append((conversation.conv_id, *figures, conversation.edits, digest.hexdigest()))
                digest, between = hashlib.sha256(), ""
                if len(out) >= 500:
                    yield _batch(out, schema)
                    out = []
        if out:
            yield _batch(out, schema)

    counts = ", ".join(f"{name} long" for name in REPORT)
    return _arranged(rows, known_ids).mapInArrow(reported, f"conv_id long, {counts}, audit string, repaired_sha256 string")
