"""Packing documents into sequences of one length, by minimum bin slack.

A document gives whole sequences as long as it fills them; its rest goes to a
pool.  Each further sequence starts with the longest rest.  A subset-sum program
over a bit set then picks, out of the multiset of all lengths in the pool, those
that come closest to the space left, and backtracking tells how many of each.
What is still free is filled by cutting one more rest, so no sequence needs
padding.  Each task packs its own rows: texts and tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tempora.llm.subwords import ByteEncoder

#: Rests that a task gathers before it packs half of them.
POOL_PIECES = 4_096
#: Tokens that a task holds before it sends them on.
BATCH_TOKENS = 2_000_000

PIECE = (("start", T.LongType()), ("tokens", T.BinaryType()), ("doc_tokens", T.LongType()),
         ("sequence_id", T.LongType()), ("offset", T.LongType()))


class Piece(NamedTuple):
    """A stretch of a document's tokens (little-endian, four bytes each)."""

    doc: object
    start: int
    tokens: memoryview
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (self._replace(tokens=self.tokens[:4 * size]),
                self._replace(start=self.start + size, tokens=self.tokens[4 * size:]))


def best_fill(counts: list[int], space: int) -> dict[int, int]:
    """How many pieces of each length to take for a total as near to ``space`` as can be; ``counts`` is by length."""
    reached, steps, within = 1, [], (1 << space + 1) - 1
    for length in range(min(space, len(counts) - 1), 0, -1):
        left, several = min(counts[length], space // length), 1
        while left and not reached >> space:
            several = min(several, left)
            steps.append((length, several, reached))
            reached |= reached << length * several & within
            left, several = left - several, 2 * several
    total, taken = reached.bit_length() - 1, {}
    for length, several, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + several
            total -= length * several
    return taken


class Pool:
    """Pieces by length."""

    def __init__(self, longest: int) -> None:
        self.pieces: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.counts = [0] * (longest + 1)
        self.size = self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece.tokens) // 4
        self.pieces[n].append(piece)
        self.counts[n] += 1
        self.size, self.tokens = self.size + 1, self.tokens + n

    def take(self, length: int) -> Piece:
        self.counts[length] -= 1
        self.size, self.tokens = self.size - 1, self.tokens - length
        return self.pieces[length].pop()

    def longest(self, most: int) -> int:
        return next((n for n in range(min(most, len(self.counts) - 1), 0, -1) if self.counts[n]), 0)

    def filled(self, size: int) -> list[Piece]:
        """Pieces of ``size`` tokens together, which the pool must have."""
        first = self.longest(size)
        found = [self.take(first)] if first else []
        for length, n in best_fill(self.counts, size - first).items():
            found += [self.take(length) for _ in range(n)]
        if free := size - sum(len(p.tokens) // 4 for p in found):
            head, rest = self.take(self.longest(len(self.counts))).cut(free)
            found.append(head)
            self.add(rest)
        return found


def pack_documents(df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2_048, end_id: int = 1) -> DataFrame:
    """The pieces of all texts of ``df``: (id_col, start, tokens, doc_tokens, sequence_id, offset).

    A document is the byte-level BPE ids of its text, special tokens read as
    plain text, and ``end_id``; a NULL or empty text is ``end_id`` alone.
    ``tokens`` are ids of four bytes, little-endian, from token ``start`` of the
    document on; they lie at ``offset`` of their sequence.  Sequences have
    ``length`` tokens.  The last tokens of a task go to at most one sequence for
    each smaller power of two.  Repeated rows are packed each; an empty table
    has no pieces.  Other columns of ``df`` play no part; ``id_col`` must not
    be named like one of the result's.
    """
    if id_col in (names := [name for name, _ in PIECE]):
        raise ValueError(f"the id column must not be one of {names}")
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *(T.StructField(*p) for p in PIECE)])
    arrow = to_arrow_schema(schema)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(shared.value)
        pool, full, held = Pool(length - 1), [], 0
        sequence = TaskContext.get().partitionId() << 32

        def sent() -> pa.RecordBatch:
            nonlocal full, sequence, held
            rows = []
            for pieces in full:
                at = 0
                for p in pieces:
                    rows.append((p.doc, p.start, p.tokens, p.doc_tokens, sequence, at))
                    at += len(p.tokens) // 4
                sequence += 1
            full, held = [], 0
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                tokens = encoder.text(text.as_py() or "").astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                piece = Piece(doc.as_py(), 0, memoryview(tokens), len(tokens) // 4)
                held += piece.doc_tokens
                while len(piece.tokens) >= 4 * length:
                    head, piece = piece.cut(length)
                    full.append([head])
                if piece.tokens:
                    pool.add(piece)
                if pool.size >= POOL_PIECES:
                    while pool.size > POOL_PIECES // 2 and pool.tokens >= length:
                        full.append(pool.filled(length))
                if held >= BATCH_TOKENS and full:
                    yield sent()
        while pool.tokens:
            full.append(pool.filled(length if pool.tokens >= length else 1 << pool.tokens.bit_length() - 1))
        if full:
            yield sent()

    return df.select(id_col, text_col).mapInArrow(packed, schema)
