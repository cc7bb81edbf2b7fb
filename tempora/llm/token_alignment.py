"""Alignment of two tokenizers: which tokens of one end where tokens of the other do, and how often in the whole corpus.

The texts are read twice.  The first reading counts the linked id pairs of each
stretch of texts.  A minimal perfect hash over the distinct pairs then gives each
a place in dense count vectors, which are summed in a tree.  The second reading
aligns the texts again and looks the counts up; the stored keys tell a pair that
the first reading did not see.

Tokens that end together are suffixes of one another.  So there are fewer
distinct pairs than bytes in both vocabularies, whatever the size of the corpus,
and their hash and counts can go to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.subwords import ByteEncoder, PieceEncoder
from tempora.llm.tables import written

#: Bytes of text whose words are encoded together.
BLOCK_BYTES = 16_000_000
#: Counts that travel in one row, and how many vectors are about summed in one step.
SLAB = 65_536
BRANCHES = 32

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _hashed(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers 0, 1, 2, ... for distinct keys.

    Each level has twice as many slots as keys left.  A key alone in its slot
    is numbered by the taken slots before it; the others go to the next level.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left):
            slot = _hashed(left, len(self.levels), 2 * len(left))
            taken = np.bincount(slot, minlength=2 * len(left))
            self.levels.append(taken == 1)
            left = left[taken[slot] > 1]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._places(keys)] = keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        place, left, before = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, taken in enumerate(self.levels):
            slot = _hashed(keys[left], level, len(taken))
            rank, here = np.cumsum(taken), taken[slot]
            place[left[here]] = before + rank[slot[here]] - 1
            left, before = left[~here], before + int(rank[-1])
        return place

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; a key that is not known fails."""
        place = self._places(keys)
        if len(keys) and (not len(self.keys) or (self.keys[place] != keys).any()):
            raise ValueError("the input changed between two readings; write it to a table first")
        return place


class Aligned(NamedTuple):
    """The distinct words of some texts with their tokens and links, and the texts as sequences of words."""

    a: np.ndarray
    a_starts: np.ndarray
    b: np.ndarray
    b_starts: np.ndarray
    last_a: np.ndarray  # of each group, its last token of either tokenizer
    last_b: np.ndarray
    group_starts: np.ndarray
    sequence: np.ndarray
    text_starts: np.ndarray

    def by_text(self, by_word: np.ndarray) -> np.ndarray:
        """Sums of ``by_word`` over the words of each text."""
        total = np.concatenate([[0], np.cumsum(by_word[self.sequence])])
        return total[self.text_starts[1:]] - total[self.text_starts[:-1]]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


class Aligner:
    """Aligns texts, each distinct word once."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.a, self.b = ByteEncoder(ranks), PieceEncoder(model)
        self.a_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.a_bytes[rank] = len(token)
        self.b_tokens = pa.array(self.b.bytes, pa.binary())
        self.b_bytes = np.array([len(t) for t in self.b.bytes], np.int64)

    def pairs(self, aligned: Aligned) -> np.ndarray:
        """The linked ids of each group as one number."""
        return aligned.a[aligned.last_a].astype(np.int64) * len(self.b_bytes) + aligned.b[aligned.last_b]

    def align(self, texts: pa.Array) -> Aligned:
        """Texts without characters, or that a tokenizer does not give back, have no words."""
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring(texts, "  ")).as_py() or pc.any(pc.starts_with(texts, " ")).as_py():
            lists = pa.array([_words(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        words, sequence = coded.dictionary, coded.indices.to_numpy()
        sizes = pc.list_value_length(lists).to_numpy()
        listed = words.to_pylist()
        a, a_starts = self.a.words(listed)
        b, b_starts = self.b.words(listed)

        given = pc.binary_join_element_wise("", words, " ").cast(pa.binary())
        told = pc.binary_join(pa.ListArray.from_arrays(pa.array(b_starts, pa.int32()), self.b_tokens.take(pa.array(b))), b"")
        same = pc.equal(given, told).to_numpy(zero_copy_only=False)
        usable = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        if not same.all():
            kept = lambda starts: np.repeat(same, np.diff(starts))
            usable &= _sums(~same[sequence], np.concatenate([[0], np.cumsum(sizes)])) == 0
            a, b, a_starts, b_starts = a[kept(a_starts)], b[kept(b_starts)], *(
                np.concatenate([[0], np.cumsum(np.diff(s) * same)]) for s in (a_starts, b_starts))
        sequence, sizes = sequence[np.repeat(usable, sizes)], sizes * usable

        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_ends = np.concatenate([[0], a_ends])[a_starts]
        return Aligned(a, a_starts, b, b_starts, np.searchsorted(a_ends, common), np.searchsorted(b_ends, common),
                       np.searchsorted(common, word_ends, side="right"), sequence, np.concatenate([[0], np.cumsum(sizes)]))


def _words(text: str) -> list[str]:
    """The words of ``" " + text``, each without its first space; a longer run of white space stays with the word after it."""
    words: list[str] = []
    for part in text.split(" "):
        if words and (not words[-1] or words[-1][-1].isspace()):
            words[-1] += f" {part}"
        else:
            words.append(part)
    return words


def _groups_text(x: Aligned) -> pa.Array:
    """The groups of each text: ``a1,a2|b1;a3|b2,b3``."""
    def side(ids: np.ndarray, last: np.ndarray) -> pa.Array:
        starts = pa.array(np.concatenate([[0], last + 1]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(starts, pa.array(ids.astype(np.int64)).cast(pa.string())), ",")

    groups = pc.binary_join_element_wise(side(x.a, x.last_a), side(x.b, x.last_b), "|")
    words = pc.binary_join(pa.ListArray.from_arrays(pa.array(x.group_starts, pa.int32()), groups), ";")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(x.text_starts, pa.int32()), words.take(pa.array(x.sequence))), ";")


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Stretches of about ``BLOCK_BYTES``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES)))
        yield texts.slice(start, end - start)
        start = end


def _pairs_counted(ranks, model, gathered_bytes: int = BLOCK_BYTES):
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks.value, model.value)
        for texts in _gathered((b.column(0) for b in batches), gathered_bytes):
            x = aligner.align(texts)
            uses = np.bincount(x.sequence, minlength=len(x.a_starts) - 1)
            pairs, group = np.unique(aligner.pairs(x), return_inverse=True)
            counts = np.bincount(group, np.repeat(uses, np.diff(x.group_starts)), len(pairs)).astype(np.int64)
            yield pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "n"]).filter(pa.array(counts > 0))
    return out


def _gathered(arrays: Iterator[pa.Array], most: int) -> Iterator[pa.Array]:
    """The arrays put together to about ``most`` bytes, longer ones cut."""
    held, size = [], 0
    for array in arrays:
        for part in _blocks(array):
            held.append(part)
            size += part.nbytes
            if size >= most:
                yield pa.concat_arrays(held)
                held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def _dense(index):
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.value.keys), np.int64)
        for batch in batches:
            np.add.at(total, index.value.find(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        for slab in range(0, len(total), SLAB):
            yield pa.record_batch([pa.array([slab]), pa.array([total[slab:slab + SLAB].tobytes()])], ["slab", "counts"])
    return out


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slab, counts in zip(batch.column("slab").to_pylist(), batch.column("counts"), strict=True):
            own = np.frombuffer(counts.as_buffer(), np.int64)
            totals[slab] = totals[slab] + own if slab in totals else own
    for slab, total in totals.items():
        yield pa.record_batch([pa.array([slab]), pa.array([total.tobytes()])], ["slab", "counts"])


def pair_counts(df: DataFrame, ranks, model, text_col: str = "text") -> tuple[PerfectHash, np.ndarray]:
    """A perfect hash of the linked id pairs of all texts, and how often each is linked."""
    spark = df.sparkSession
    pairs = written(df.select(text_col).mapInArrow(_pairs_counted(ranks, model), "pair bigint, n bigint"), "token_pairs")
    index = PerfectHash(np.sort(pairs.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64)))
    vectors = pairs.mapInArrow(_dense(spark.sparkContext.broadcast(index)), "slab bigint, counts binary")
    some = (vectors.withColumn("branch", F.spark_partition_id() % BRANCHES).repartition("slab", "branch")
            .select("slab", "counts").mapInArrow(_added, "slab bigint, counts binary"))
    slabs = some.repartition("slab").mapInArrow(_added, "slab bigint, counts binary").orderBy("slab").collect()
    return index, np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["counts"], np.int64) for r in slabs)])


def align_tokenizers(df: DataFrame, ranks: dict[bytes, int], model: bytes, text_col: str = "text") -> DataFrame:
    """``df`` with a struct ``alignment`` of byte-level BPE (A, by ``ranks``) and a SentencePiece ``model`` (B).

    Both encode a space and the text, special tokens read as plain text.  Where
    tokens of both end, a group ends and its last tokens are linked.  The struct
    has the numbers of tokens, groups and links; ``count_sum``, over all links,
    of how often their ids are linked in the corpus; ``n_best``, the links with
    no more frequent partner of their B id; and ``groups``, as
    ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or that B does not give back byte by byte,
    have no tokens: zeros and no groups.  Repeated rows count each.  An empty
    table stays empty.  A column named ``alignment`` is replaced.  ``df`` is
    read twice and must have the same texts each time.
    """
    context = df.sparkSession.sparkContext
    shared_ranks, shared_model = context.broadcast(ranks), context.broadcast(model)
    shared = context.broadcast(pair_counts(df, shared_ranks, shared_model, text_col))
    kind = f"struct<{', '.join(f'{m}: bigint' for m in MEASURES)}, groups: string>"

    @F.arrow_udf(kind)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(shared_ranks.value, shared_model.value)
        index, counts = shared.value
        best = np.zeros(len(aligner.b_bytes), np.int64)
        np.maximum.at(best, index.keys % len(best), counts)
        for texts in batches:
            parts = []
            for block in _blocks(texts):
                x = aligner.align(block)
                pairs = aligner.pairs(x)
                count = counts[index.find(pairs)]
                groups = x.by_text(np.diff(x.group_starts))
                columns = (x.by_text(np.diff(x.a_starts)), x.by_text(np.diff(x.b_starts)), groups, groups,
                           x.by_text(_sums(count == best[pairs % len(best)], x.group_starts)), x.by_text(_sums(count, x.group_starts)))
                parts.append(pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns), _groups_text(x)], [*MEASURES, "groups"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([*((m, pa.int64()) for m in MEASURES), ("groups", pa.string())]))

    return df.withColumn("alignment", aligned(F.col(text_col)))
