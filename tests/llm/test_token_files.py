"""Token ids in bit-packed files: exact round trips, order and random access."""

from __future__ import annotations

import os
import random
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradesift.llm import packed_ids, word_bpe
from tradesift.session import materialize

SCHEMA = "doc_id long, text string, packed string, n_tokens int"


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_ids_survive_packing(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 63, 64, 65, 1000):
        ids = rng.integers(0, 1 << bits, n).astype(np.uint32)
        data = packed_ids.pack(ids, bits)
        assert len(data) == -(-n * bits // 8)
        assert (packed_ids.unpack(data, n, bits) == ids).all()


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_pieces_are_encoded_as_in_the_whole_text(tokenizer):
    """Odd characters next to each other, made up for the test."""
    rng = random.Random(3)
    signs = ["a", "B", "The", " ", "\n", "\t", "\u0301", "\u00a0", "\x1c", "\x85", "'s", "'", ".", ",", "|", "é", "Σ", "İ", "ß", "\u0958", "12", "<|endoftext|>", "漢", "🙂", "#", "ﬁ", "ᄀ", "ᅡ"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)] + ["long" * 500 + ".", "x" * 20_000]
    encoder = word_bpe.PieceEncoder(word_bpe.tokenizer_path())
    for _ in range(2):  # the second time from what is remembered
        for text, ids in zip(texts, encoder(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_files_hold_all_documents_in_order(spark, tmp_path, tokenizer):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["one", "Two,", "trois.", "vier", "#"], k=rng.choice([0, 1, 5, 300]))) for i in range(200)}
    texts[77] = "a long text, " * 30_000
    rows = [(i, text, "clashing", 1) for i, text in texts.items()] + [(None, None, None, 1), (5, texts[5], None, 1)]
    rng.shuffle(rows)
    docs, encoder = spark.createDataFrame(rows, SCHEMA).repartition(4), partial(word_bpe.PieceEncoder, word_bpe.tokenizer_path(), 2)
    files = materialize(packed_ids.write_packed(docs, str(tmp_path / "ids"), encoder, 16, file_text=50_000), "files")
    assert files.count() > 3
    want = [(None, [2])] + [(i, tokenizer.encode(texts[i], add_special_tokens=False).ids + [2]) for i in sorted([*texts, 5])]
    got = sorted(packed_ids.read_packed(files).collect(), key=lambda r: r.start)
    assert [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *(len(ids) for _, ids in want)]).tolist()[:-1]
    whole = np.concatenate([ids for _, ids in want])
    before = 0
    for row in files.orderBy("place").collect():
        file = packed_ids.PackedFile(row.file)
        for _ in range(20):
            start, end = sorted(rng.choices(range(file.n_ids + 1), k=2))
            assert (file.ids(start, end) == whole[before + start : before + end]).all()
        assert (file.document(0) == file.ids(0, int(file.starts[1]))).all()
        before += file.n_ids


def test_no_documents(spark, tmp_path):
    files = packed_ids.write_packed(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), partial(word_bpe.PieceEncoder, word_bpe.tokenizer_path()), 16)
    assert packed_ids.read_packed(files).count() == 0
