"""Line-first cleaning of documents.

Every line is judged on its own first: navigation lists, symbol clutter, shouting
and boilerplate phrases fail.  Failing lines are removed, and a document that
loses more than half of its words that way is rejected, as is one that is too
short or repeats itself.  So one bad line costs a document that line only.

NULL and empty texts have no words and are rejected as too short.  Rows are judged
one by one, so repeated rows and repeated ids each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradesift.llm.tokens import Block, blocks, shingles, span_hashes, words

SYMBOLS = b"#*$%&|<>"
#: Phrases that mark a short line as site boilerplate.
BOILERPLATE = (
    b"all rights reserved",
    b"cookie policy",
    b"enable javascript",
    b"privacy policy",
    b"terms of use",
    b"uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds: shares are of a line's words, ``max_lost`` of a document's."""

    max_separators: float = 0.2
    max_symbols: float = 0.5
    max_exclamations: float = 0.3
    shouting_words: int = 5
    max_capitals: float = 0.7
    boilerplate_words: int = 30
    max_lost: float = 0.5
    min_words: int = 50
    max_repeated: float = 0.5


MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, n_failed_lines long, n_lost_words long"


def _marks(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _PIPE, _BANG = _marks(SYMBOLS), _marks(b"|"), _marks(b"!")
_CAPITAL, _SMALL = _marks(bytes(range(65, 91))), _marks(bytes(range(97, 123)))


class _Judged:
    """Lines of a block of texts and the verdict on each line and text."""

    def __init__(self, block: Block, rules: LineRules):
        data, offsets, n = block.data, block.offsets, len(block)
        found = words(block, lower=False)
        full = offsets[:-1][np.diff(offsets) > 0]
        starts = np.unique(np.concatenate([full, np.flatnonzero(data == 10) + 1]))
        self.starts = starts = starts[starts < len(data)]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        self.text_of = np.searchsorted(offsets, starts, "right") - 1
        self.n_words = found.counts

        def per_line(mask: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(mask, dtype=np.int64))
            return sums[ends] - sums[starts]

        in_line = np.diff(np.searchsorted(found.starts, np.append(starts, len(data))))
        symbols, capitals = per_line(_SYMBOL[data]), per_line(_CAPITAL[data])
        fails = per_line(_PIPE[data]) > rules.max_separators * in_line + 1
        fails |= symbols > rules.max_symbols * in_line + 1
        fails |= (in_line >= rules.shouting_words) & (per_line(_BANG[data]) > rules.max_exclamations * in_line)
        fails |= (in_line >= rules.shouting_words) & (capitals > rules.max_capitals * (capitals + per_line(_SMALL[data])))
        lower = data.tobytes().lower()
        for phrase in BOILERPLATE:
            at = lower.find(phrase)
            while at >= 0:
                line = np.searchsorted(starts, at, "right") - 1
                fails[line] |= in_line[line] <= rules.boilerplate_words and at + len(phrase) <= ends[line]
                at = lower.find(phrase, at + 1)
        self.fails = fails & (in_line > 0)

        def per_text(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
            return np.bincount(owner, weights=values, minlength=n).astype(np.int64)

        self.lost = per_text(in_line * self.fails, self.text_of)
        self.failed_lines = per_text(self.fails, self.text_of)
        self.symbols = per_text(symbols, self.text_of)
        begins = (data & 0xC0) != 0x80
        chars = np.append(0, np.cumsum(begins, dtype=np.int64))
        self.word_chars = per_text(chars[found.ends] - chars[found.starts], found.text_of)
        self.dup_lines = self._repeated_lines(data, starts, ends, in_line > 0, n)
        self.repeated = self._repeated_words(found, n)
        self.base_failed = (self.n_words < rules.min_words) | (self.repeated > rules.max_repeated * self.n_words)
        self.kept = ~self.base_failed & (self.lost <= rules.max_lost * self.n_words)

    def _repeated_lines(self, data, starts, ends, full, n) -> np.ndarray:
        ends = ends - (data[ends - 1] == 10) if len(ends) else ends
        text, line = self.text_of[full], span_hashes(data, starts[full], ends[full])
        order = np.lexsort((line, text))
        text, line = text[order], line[order]
        again = (text[1:] == text[:-1]) & (line[1:] == line[:-1])
        return np.bincount(text[1:][again], minlength=n)

    def _repeated_words(self, found, n) -> np.ndarray:
        """Words inside three-word windows that a text holds at least twice."""
        several = found.counts >= 3
        runs, owner = shingles(found, 3)
        whole = several[owner]
        runs, owner = runs[whole], owner[whole]
        keys = runs ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        hit = np.zeros(len(keys), bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        window = np.arange(len(owner)) - np.searchsorted(owner, owner) + found.bounds[owner]
        covered = np.zeros(len(found.hashes), bool)
        for k in range(3):
            covered[window[hit] + k] = True
        return np.bincount(found.text_of[covered], minlength=n)


def measure_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Counts and the verdict of every document, in ``MEASURES``' columns."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                j = _Judged(block, rules)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block))]
                    + [pa.array(x) for x in (j.n_words, j.word_chars, j.symbols, j.dup_lines, j.repeated)]
                    + [pa.array(x) for x in (j.base_failed, j.kept, j.failed_lines, j.lost)],
                    names=[c.split()[0] for c in MEASURES.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(measured, MEASURES)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failing lines; all other columns are kept as they are."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, column = batch.schema.get_field_index("text"), batch.column("text")
            for block in blocks(column):
                j = _Judged(block, rules)
                rows = batch.slice(block.first, len(block))
                texts = rows.column(at).to_pylist()
                for i in np.flatnonzero(j.kept & (j.failed_lines > 0)):
                    mine = ~j.fails[j.text_of == i]
                    texts[i] = "\n".join(line for line, good in zip(texts[i].split("\n"), [*mine, True]) if good)
                rows = rows.set_column(at, batch.schema.field(at), pa.array(texts, column.type))
                yield rows.filter(pa.array(j.kept))

    return docs.mapInArrow(cleaned, docs.schema)
