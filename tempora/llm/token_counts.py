"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  Dynamic programming over these carries only the best score and its
number of pieces.  As in the tokenizer, of equally good paths the one whose
last piece starts first wins, a character that no piece covers scores
``UNKNOWN_PENALTY`` below the worst piece, and it counts as its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Characters of remembered words; texts without spaces are single long words.
REMEMBERED_CHARS = 20_000_000

# No piece has a space mark after another character, so words are counted one by one.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def load_pieces(path: str | None = None) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model and their scores (by default the one in ``TOKENIZER_DIR``)."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ordinary}


class Counter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, pieces: dict[str, float]) -> None:
        inner = [p for p in pieces if SPACE in p.lstrip(SPACE)]
        if inner:
            raise ValueError(f"pieces must not span words: {inner[:3]}")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}
        self.chars = 0

    def of_word(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        best, count = [0.0], [0]
        for end, matches in enumerate(ends):
            # The longest piece starts first; a later one wins only with a higher score.
            top, n = float("-inf"), 0
            for length, score in sorted(matches, reverse=True):
                if (total := best[end + 1 - length] + score) > top:
                    top, n = total, count[end + 1 - length] + 1
            if not any(length == 1 for length, _ in matches) and best[end] + self.unknown > top:
                top, n = best[end] + self.unknown, count[end] + len(word[end].encode("utf-8", "surrogatepass"))
            best.append(top)
            count.append(n)
        return count[-1]

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE))
        if len(self.known) > REMEMBERED_WORDS or self.chars > REMEMBERED_CHARS:
            self.known.clear()
            self.chars = 0
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.of_word(word)
            self.chars += len(word)
        return sum(map(known.__getitem__, words))


def count_tokens(df: DataFrame, pieces: dict[str, float], text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each whole text.

    A space mark is put before the text and in place of each space.  NULL and
    empty texts have no tokens.  Repeated rows are counted alike; a column
    named like ``count_col`` is replaced; an empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(shared.value)
        for texts in batches:
            yield pa.array([counter.of_text(t.as_py()) for t in texts], pa.int64())

    return df.withColumn(count_col, counted(F.col(text_col)))
