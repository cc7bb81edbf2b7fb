"""Language identification by spans.

Script ranges narrow the candidate languages of a word.  Its score per language
is a naive Bayes sum over its letter trigrams.  A Viterbi path over the words
with a penalty for each switch then labels the spans of a mixed-language text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Trigrams are hashed to this many features.
FEATURES = 1 << 16
#: Distinct texts of each language that the model is fitted on, about.
TRAINING_TEXTS = 5_000
#: Texts are drawn by their hash modulo this.
HASH_RANGE = 1 << 40
#: What a switch of language costs, in nats.
SWITCH_PENALTY = 12.0
#: A script belongs to a language from this share of its letters on.
SCRIPT_SHARE = 0.01
#: Distinct words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

#: First code points of ranges and their scripts; a range ends where the next begins.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = [start for start, _ in SCRIPTS]
_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The runs of letters, in lower case."""
    words = _WORDS.findall((text or "").lower())
    if not words or "".join(words).isalpha():
        return words
    # The pattern also finds signs like ½ and ②, which are neither letters nor digits.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


@cache
def script_of(letter: str) -> int:
    """The number of the letter's script in ``SCRIPT_NAMES``."""
    return SCRIPT_NAMES.index(SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1])


def features_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter trigrams of all words in a row, with marks at each word's ends, and where each word's begin."""
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)) >> np.uint64(7)
    # A word of n letters has n trigrams; the two after them reach into the next word.
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    own = np.repeat(2 * np.arange(len(words)), sizes) + np.arange(sizes.sum())
    return (hashed[own] % np.uint64(FEATURES)).astype(np.int64), starts


class Model(NamedTuple):
    """``scores``: log probability by feature and language; ``scripts``: whether a language uses a script."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and scripts by language, summed over a task's texts; scripts are numbered from ``FEATURES`` on."""
    totals: dict[str, np.ndarray] = {}

    def add(lang: str, counts: Counter) -> None:
        total = totals.setdefault(lang, np.zeros(FEATURES + len(SCRIPT_NAMES), np.int64))
        words, n = list(counts), np.array(list(counts.values()))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        np.add.at(total, features_of(words)[0], np.repeat(n, sizes))
        np.add.at(total, [FEATURES + script_of(w[0]) for w in words], n * sizes)
        counts.clear()

    seen: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            counts = seen.setdefault(lang, Counter())
            counts.update(words_of(text.as_py()))
            if len(counts) > REMEMBERED_WORDS:
                add(lang, counts)
    for lang, counts in seen.items():
        if counts:
            add(lang, counts)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(total[used])], ["lang", "feature", "n"])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TRAINING_TEXTS) -> Model:
    """A model of the languages in ``labelled``.

    Of each language at most about ``texts`` distinct texts are used, chosen by
    a hash, so a rare language is learned from all it has and copies count
    once.  Rows with a NULL text or language are not used.  The counts that
    reach the driver are bounded by ``FEATURES`` per language.  Without rows,
    the model knows no language.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    hashed = usable.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("distinct_texts"))
    drawn = F.pmod("hash", F.lit(HASH_RANGE)) < F.lit(texts * HASH_RANGE) / F.col("distinct_texts")
    chosen = (hashed.join(F.broadcast(sizes), "lang").filter(drawn)
              .groupBy("lang", "hash").agg(F.first("text").alias("text")).select("text", "lang"))
    counts = (chosen.mapInArrow(_counted, "lang string, feature int, n bigint")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((FEATURES + len(SCRIPT_NAMES), len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    seen, letters = table[:FEATURES] + 0.5, table[FEATURES:]
    return Model(languages, np.log(seen / seen.sum(0)).astype(np.float32), letters >= SCRIPT_SHARE * np.maximum(1, letters.sum(0)))


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language number of each word on the path of the highest score; each switch costs ``penalty``."""
    n, k = scores.shape
    top = int(scores.sum(0).argmax())
    # What a path gains over staying in the top language comes from stretches of others.  Each
    # costs a switch, but for one on a path that never is in the top language.  So no path is
    # better if no stretch gains a penalty and the best start and end together do not either.
    gain = np.vstack([np.zeros(k), np.cumsum(scores - scores[:, top:top + 1], axis=0, dtype=np.float64)])
    stretch = (gain - np.minimum.accumulate(gain, axis=0)).max()
    if stretch <= penalty and gain.max() + (gain[-1] - gain.min(0)).max() <= penalty:
        return np.full(n, top)
    came, best = np.empty((n, k), np.int32), np.zeros(k)
    stay = np.arange(k)
    for i in range(n):
        leader = int(best.argmax())
        switched = best[leader] - penalty > best
        came[i] = np.where(switched, leader, stay)
        best = np.where(switched, best[leader] - penalty, best) + scores[i]
    path = np.empty(n, np.int64)
    path[-1] = best.argmax()
    for i in range(n - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


class Labeller:
    """Labels texts with a model; remembers the scores of words."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.scores = np.empty((1024, len(self.model.languages)), np.float32)
        self.lengths = np.empty(1024, np.int64)

    def learn(self, words: list[str]) -> None:
        first, end = len(self.numbers), len(self.numbers) + len(words)
        while end > len(self.scores):
            self.scores, self.lengths = (np.concatenate([x, np.empty_like(x)]) for x in (self.scores, self.lengths))
        self.numbers.update(zip(words, range(first, end), strict=True))
        features, starts = features_of(words)
        scores = np.add.reduceat(self.model.scores[features], starts, axis=0)
        fits = self.model.scripts[[script_of(w[0]) for w in words]]
        narrowed = np.where(fits, scores, scores.min(1, keepdims=True) - SWITCH_PENALTY)
        # A script that no language uses tells nothing.
        self.scores[first:end] = np.where(fits.any(1, keepdims=True), narrowed, 0)
        self.lengths[first:end] = np.fromiter(map(len, words), np.int64, len(words))

    def label(self, text: str | None) -> tuple[str, float, list[dict]]:
        """The language of most letters, their share, and the spans in words."""
        words = words_of(text)
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0, []
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        if new := list(set(words).difference(self.numbers)):
            self.learn(new)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        path = best_path(self.scores[found])
        letters = np.bincount(path, self.lengths[found], len(self.model.languages))
        starts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        spans = [{"lang": self.model.languages[path[a]], "first_word": a, "end_word": b} for a, b in zip(starts, starts[1:])]
        return self.model.languages[letters.argmax()], float(letters.max() / letters.sum()), spans


def label_languages(df: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``df`` with a struct ``language``: ``lang``, ``score`` and ``spans``.

    ``lang`` has most letters of the whole text and ``score`` is their share.
    ``spans`` are (lang, first_word, end_word) over the runs of letters.  A
    text that is NULL or has no letter is ``und`` with score 0.  A column named
    ``language`` is replaced.  An empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = "struct<lang: string, score: double, spans: array<struct<lang: string, first_word: int, end_word: int>>>"
    arrow = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
        [("lang", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32())])))])

    @F.arrow_udf(kind)
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = Labeller(shared.value)
        for texts in batches:
            yield pa.array([dict(zip(("lang", "score", "spans"), labeller.label(t.as_py()), strict=True)) for t in texts], arrow)

    return df.withColumn("language", labelled(F.col(text_col)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the CRC of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
