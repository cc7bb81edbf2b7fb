"""Quality rules: a table of thresholds compiled into one projection over whole texts.

Measures are counted in one pass of built-in functions per text, without user
functions or shuffles.  ``RULES`` then turns into one boolean expression per
rule, so adding a rule means adding a row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.tables import let

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")

#: Frequent function words of the corpus languages.
STOP_WORDS = (
    "a", "and", "for", "in", "is", "it", "of", "that", "the", "to", "was", "with",
    "das", "der", "die", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "de", "des", "du", "est", "et", "la", "le", "les", "que", "un", "une",
    "del", "el", "en", "los", "para", "por", "se", "una", "y",
)


#: Texts with this many letters that no language with stop words above uses are in another one.
OTHER_LETTERS = r"\A(?:[\P{L}a-zäöüßéèêëàâçîïôûùœæñáíóú]*+\p{L}){5}"


class Rule(NamedTuple):
    """A text of at least ``from_words`` words passes if ``low <= measure <= high``, or if it matches ``unless`` in lower case."""

    name: str
    measure: str
    low: float
    high: float
    from_words: int = 0
    unless: str = ""


RULES = (
    Rule("word_length", "chars_per_word", 2.5, 12.0),
    Rule("symbols", "symbols_per_word", 0.0, 0.1),
    Rule("stop_words", "stop_word_ratio", 0.05, 1.0, from_words=50, unless=OTHER_LETTERS),
    Rule("repeated_lines", "dup_line_ratio", 0.0, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW_WORDS`` words found twice or more, the first one included."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            again = lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])
            return F.sort_array(F.array_compact(F.transform(s, lambda x, k: F.when(again(x, k), x["i"]))))

        step = lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n"), i.alias("last"))
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(let(ordered, starts), first, step, lambda acc: acc["n"])

    def windows(hashes: Column) -> Column:
        heads = F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1))
        return F.transform(heads, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW_WORDS))))

    repeated = let(let(F.transform(words, lambda w: F.xxhash64(w)), windows),
                   lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, repeated).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; NULL counts as a text without words."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.trim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\x09-\\x0D]+"))
    with_words = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    is_stop = lambda w: F.lower(w).isin(*(s + mark for s in STOP_WORDS for mark in ("", ".", ",", ";", ":")))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return let(words, lambda w: let(with_words, lambda lines: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
        F.when(text.rlike(f"[{SYMBOLS}]"), symbols).otherwise(0).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(w, is_stop)).cast("long").alias("n_stop_words"))))


def judge_quality(df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with a struct ``quality``: the counts, ``base_failed``, ``broken_rules`` and ``kept``.

    A text fails the base check when it has under ``MIN_WORDS`` words or more
    than ``MAX_REPEAT_PERCENT`` percent of its words lie in repeated windows.
    It is kept if it passes that and every rule.  NULL and empty texts have no
    words and so are not kept.  Repeated rows are judged alike; a column of
    ``df`` named ``quality`` is replaced.  An empty table stays empty.
    """
    def judged(m: Column) -> Column:
        per = lambda part, whole: F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))
        measures = {
            "chars_per_word": per("word_chars", "n_words"),
            "symbols_per_word": per("n_symbols", "n_words"),
            "stop_word_ratio": per("n_stop_words", "n_words"),
            "dup_line_ratio": per("n_dup_lines", "n_lines"),
        }
        breaks = lambda r: (m["n_words"] >= r.from_words) & ~measures[r.measure].between(r.low, r.high)
        exempt = lambda r: F.lower(F.col(text_col)).rlike(r.unless) if r.unless else F.lit(False)
        broken = F.array_compact(F.array(*(F.when(breaks(r), F.when(~exempt(r), F.lit(r.name))) for r in rules)))
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        return F.struct(*(m[c].alias(c) for c in COUNTS), failed.alias("base_failed"), broken.alias("broken_rules"),
                        (~failed & (F.size(broken) == 0)).alias("kept"))

    # The counts are bound once, so a filter on the verdict does not count again for each rule.
    return df.withColumn("quality", let(text_measures(F.col(text_col)), judged))
