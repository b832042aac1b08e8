"""Token ids of texts by a BPE tokenizer whose tokens never span white space.

The tokenizer file is read with the ``tokenizers`` library.  As no token spans a space or
a line break, texts are cut there and each piece is encoded once in a task, however often
it occurs.  Plain words go straight to the library's BPE model; all else takes the whole way,
with normalisation and splitting.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces remembered in a task; beyond that it starts over.
KNOWN_PIECES = 400_000
#: Longer pieces are encoded each time, so that what is remembered stays small.
LONGEST_KNOWN = 64
PUNCTUATION = string.punctuation


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # text that spells a special token is ordinary text
    return tokenizer


def vocabulary_size(path: str) -> int:
    return _tokenizer(path).get_vocab_size()


def _is_word(piece: str) -> bool:
    """Whether the tokenizer sees one word in a piece: Latin letters, without the one that lower case takes apart."""
    return piece.isalpha() and (piece.isascii() or max(piece) < "\u0250" and "\u0130" not in piece)


class _Pieces(dict):
    """Ids of pieces without spaces; finds those it is asked for the first time."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.model = self.tokenizer.model
        self.bytes_as_signs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.coded = [i.to_bytes(4, "little") for i in range(vocabulary_size(path))]

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(PUNCTUATION)
        if not _is_word(word):
            ids = b"".join([self.coded[i] for i in self.tokenizer.encode(piece, add_special_tokens=False).ids])
        elif word != piece:  # signs after a word are tokens of their own
            ids = self[word] + self[piece[len(word) :]]
        else:
            ids = self._word(piece.lower())
        if len(piece) <= LONGEST_KNOWN:
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            ((word, _),) = self.bytes_as_signs.pre_tokenize_str(word)
        return b"".join([self.coded[token.id] for token in self.model.tokenize(word)])


class PieceEncoder:
    """Encodes texts piece by piece, as the tokenizer would whole.  ``end_id`` closes each text."""

    def __init__(self, path: str, end_id: int | None = None):
        self.known = _Pieces(path)
        self.end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit little-endian integers; NULL counts as the empty text."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        cut = ((text or "").replace("\n", " ").split(" ") for text in texts)
        return [b"".join(map(self.known.__getitem__, pieces)) + self.end for pieces in cut]
