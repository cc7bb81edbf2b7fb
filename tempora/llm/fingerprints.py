"""Document fingerprints: a Merkle tree of sections, paragraphs and sentences, written as one string.

The string starts with the root, which is equal only for equal texts.  Then
come the leaves: sections end with ``/``, paragraphs with ``;``.  Each leaf is
eight hex digits and its length, so two fingerprints show which parts differ
and how much of the texts is alike, without the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longer sentences are cut into leaves of this many characters.
LEAF_CHARS = 160

# A section ends after its empty lines.
_SECTION_ENDS = re.compile(r"(?<=\n\n)(?=[^\n])")
_PARAGRAPHS = re.compile(r"[^\n]*\n*")
_SENTENCES = re.compile(r"[^.!?]{1,%d}[.!?\s]*|[.!?]+\s*" % LEAF_CHARS)


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def fingerprint(text: str | None) -> str:
    """The tree of the whole text; NULL counts as empty, and an empty text has a root and no leaves."""
    roots, shown = [], []
    for section in filter(None, _SECTION_ENDS.split(text or "")):
        paragraphs = []
        for paragraph in filter(None, _PARAGRAPHS.findall(section)):
            leaves = _SENTENCES.findall(paragraph) if paragraph.strip("\n") else [paragraph]
            digests = [_digest(x.encode("utf-8", "surrogatepass")) for x in leaves]
            paragraphs.append(_digest(b"".join(digests)))
            shown.append(",".join(f"{d[:4].hex()}{len(x):x}" for d, x in zip(digests, leaves, strict=True)) + ";")
        roots.append(_digest(b"".join(paragraphs)))
        shown.append("/")
    return f"{_digest(b''.join(roots)).hex()}:{''.join(shown)}"


def _leaves(tree: str) -> Counter:
    """Characters by leaf."""
    found: Counter = Counter()
    for leaf in re.findall(r"[0-9a-f]+", tree.partition(":")[2]):
        found[leaf] += int(leaf[8:], 16)
    return found


def likeness(a: str, b: str) -> float:
    """The share of both texts' characters that lie in common leaves: 1 for equal texts, 0 for nothing in common."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _leaves(a), _leaves(b)
    return 2 * sum((x & y).values()) / max(1, sum(x.values()) + sum(y.values()))


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers (from 0) in ``b`` that ``a`` has nowhere; equal roots need no look below."""
    if a[:32] == b[:32]:
        return []
    branches = lambda tree: [section.split(";")[:-1] for section in tree.partition(":")[2].split("/")[:-1]]
    known = {paragraph for section in branches(a) for paragraph in section}
    return [(i, j) for i, section in enumerate(branches(b)) for j, p in enumerate(section) if p not in known]


@F.pandas_udf(T.StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint)


@F.pandas_udf(T.DoubleType())
def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def fingerprint_col(text: Column) -> Column:
    """``fingerprint`` of a string column."""
    return _fingerprints(text)


def likeness_col(a: Column, b: Column) -> Column:
    """``likeness`` of two columns of fingerprints."""
    return _likenesses(a, b)
