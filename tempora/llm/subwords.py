"""Vocabularies of byte-level BPE and SentencePiece files, and encoders of many texts or words at once."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

from tempora.llm.byte_bpe import PATTERN

#: ``PATTERN`` for texts without longer runs of white space; as it needs no look-ahead, it is much faster.
_QUICK_PATTERN = PATTERN.replace(r"|\s+(?!\S)|\s+", r"|\s")
_LONG_SPACE = re.compile(r"\s\s")
#: Stands between words that are encoded together; as white space it joins neither of them.
_BETWEEN = "\x0b"


def vocabulary_path(name: str) -> str:
    """The path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids of a byte-level BPE file in JSON, without special tokens.

    The ids must follow the order of the merges, so that they serve as ranks.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    # Printable bytes stand for themselves; the others, in order, for the code points from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError(f"the ids of {path} do not follow its merges")
    return {bytes(byte_of[c] for c in token): model["vocab"][token] for token in [*byte_of, *merged]}


class ByteEncoder:
    """Byte-level BPE without special tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.full, self.quick = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                 for pattern in (PATTERN, _QUICK_PATTERN))
        self.between = ranks[_BETWEEN.encode()]

    def text(self, text: str) -> np.ndarray:
        """The ids of a text."""
        encoding = self.full if _LONG_SPACE.search(text) else self.quick
        return encoding.encode_to_numpy(text, disallowed_special=())

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, a space before each word, and where each word's begin."""
        # White space at either end would join with what stands between, so such words are encoded by themselves.
        alone = {i: self.text(f" {w}") for i, w in enumerate(words) if not w or w[0].isspace() or w[-1].isspace() or _BETWEEN in w}
        ids = self.text("".join(f" {'x' if i in alone else w}{_BETWEEN}" for i, w in enumerate(words)))
        marks = np.flatnonzero(ids == self.between)
        sizes = np.diff(marks, prepend=-1) - 1
        if alone:
            parts = np.split(ids[ids != self.between], np.cumsum(sizes)[:-1])
            parts = [alone.get(i, part) for i, part in enumerate(parts)]
            return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids[ids != self.between], np.concatenate([[0], np.cumsum(sizes)])


class PieceEncoder:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece of the model goes on after a space, so words cannot be encoded apart")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, a space before each word, and where each word's begin."""
        # The model puts no space before an empty text.
        ids = [x or [self.model.piece_to_id("▁")] for x in self.model.encode(words, num_threads=1)]
        starts = np.cumsum([0, *map(len, ids)])
        return np.fromiter(chain.from_iterable(ids), np.int64, starts[-1]), starts
