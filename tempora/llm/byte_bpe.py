"""Byte-level BPE over a whole corpus, with each distinct word encoded once.

The texts of a task are cut into blocks.  A block's distinct pre-tokens go out
with their numbers, packed by word group.  All places of a word meet in its
group, where it is encoded once.  The ids come back to their block, where each
text is put together by position.  The texts themselves are never shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose distinct words are gathered before they are sent out.
BLOCK_CHARS = 16_000_000
#: Groups that all distinct words are dealt to by hash, at least; more if the session shuffles into more partitions.
WORD_GROUPS = 512
#: Distinct words of a group whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 2_000_000
#: Texts whose sequences or ids leave a task in one batch.
ROWS_OUT = 200

# A split before a lone space is always a split of PATTERN too, and much faster to find.
# The white space is that of Unicode.
_SPACE = "\t-\r \x85\xa0  -     　"
_COARSE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_FINE = regex.compile(PATTERN)


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines ``<base64> <rank>`` of a vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def load_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """The ranks in a vocabulary file (by default the multilingual one in ``TOKENIZER_DIR``)."""
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as f:
            return read_ranks(f.readlines())
    return read_ranks([r["value"] for r in spark.read.text(path).collect()])


class _Block:
    """Numbers for the distinct pre-tokens of some texts, and the texts as sequences of them."""

    def __init__(self) -> None:
        self.pieces: dict[str, int] = {}
        self.texts: list[np.ndarray] = []
        self.chars = 0

    def add(self, text: str | None) -> None:
        found = _COARSE.findall(text or "")
        number = self.pieces
        for piece in set(found).difference(number):
            number[piece] = len(number)
        self.texts.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
        self.chars += len(text or "")

    def words(self) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
        """The distinct pre-tokens, those of each piece in a row, and where each piece's begin."""
        number: dict[str, int] = {}
        flat: list[int] = []
        starts = [0]
        for piece in self.pieces:
            flat += [number.setdefault(w, len(number)) for w in _FINE.findall(piece)]
            starts.append(len(flat))
        return number, np.array(flat, np.int32), np.array(starts, np.int64)


def _told(words: dict[str, int]) -> int:
    """A number by which both readings of a block tell whether they found the same words."""
    return xxhash.xxh3_64_intdigest("\n".join(words).encode()) >> 1


def _gather(flat: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The stretches ``flat[starts[p]:starts[p + 1]]`` of all picks, one after the other."""
    sizes = starts[picks + 1] - starts[picks]
    ends = np.cumsum(sizes)
    if not len(ends):
        return flat[:0]
    return flat[np.repeat(starts[picks] - ends + sizes, sizes) + np.arange(ends[-1])]


def _blocks(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[int, _Block, pa.Table]]:
    """Numbered blocks of a task's rows; the same rows in the same order always give the same blocks."""
    at, block, rows = TaskContext.get().partitionId() << 32, _Block(), []
    for batch in batches:
        start = 0
        for i, text in enumerate(batch.column(text_col)):
            block.add(text.as_py())
            if block.chars >= BLOCK_CHARS:
                yield at, block, pa.Table.from_batches([*rows, batch.slice(start, i + 1 - start)])
                at, block, rows, start = at + 1, _Block(), [], i + 1
        if start < batch.num_rows:
            rows.append(batch.slice(start))
    if rows:
        yield at, block, pa.Table.from_batches(rows)


def _pack(sizes: list[int], data: bytes) -> bytes:
    """Stretches of ``data`` that follow each other, with their sizes, compressed."""
    return zstandard.compress(np.array([len(sizes), *sizes], np.int32).tobytes() + data, 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    raw = zstandard.decompress(packed)
    sizes = np.frombuffer(raw, np.int32, int.from_bytes(raw[:4], "little"), 4)
    return sizes, raw[4 + sizes.nbytes:]


def _words_out(text_col: str, groups: int):
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, block, _ in _blocks(batches, text_col):
            found = block.words()[0]
            words = list(found)
            group = np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words)) % groups
            order = np.argsort(group, kind="stable")
            used, starts = np.unique(group[order], return_index=True)
            members = np.split(order, starts[1:]) if len(used) else []
            numbers = [zstandard.compress(np.diff(m, prepend=0).astype(np.int32).tobytes(), 1) for m in members]
            packed = []
            for m in members:
                own = [words[i] for i in m.tolist()]
                packed.append(_pack(list(map(len, own)), "".join(own).encode()))
            same = lambda x: pa.array([x] * len(used), pa.int64())
            yield pa.record_batch([same(at), same(_told(found)), pa.array(used.astype(np.int32)), pa.array(numbers, pa.binary()), pa.array(packed, pa.binary())],
                                  ["_block", "_told", "_group", "_numbers", "_words"])
    return out


def _texts_out(text_col: str, kept: list[str]):
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, block, rows in _blocks(batches, text_col):
            words, flat, starts = block.words()
            told = _told(words)
            rows = rows.select(kept)
            for i in range(0, len(block.texts), ROWS_OUT):
                # Small numbers take fewer bytes; the first letter tells how many.
                packed = [(x.astype(np.uint16), b"H") if not len(x) or x.max() < 65536 else (x, b"I")
                          for x in (_gather(flat, starts, t) for t in block.texts[i:i + ROWS_OUT])]
                part = rows.slice(i, len(packed)).combine_chunks()
                columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in part.columns]
                yield pa.record_batch([*columns, pa.array([at] * len(packed), pa.int64()), pa.array([told] * len(packed), pa.int64()),
                                       pa.array([k + x.tobytes() for x, k in packed], pa.binary())],
                                      [*kept, "_block", "_told", "_sequence"])
    return out


def _encode_groups(ranks):
    """Ids for words that come group by group: each distinct word is encoded once and its ids go to all its places."""
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        group, known = None, {}
        for batch in batches:
            found = []
            for at, packed in zip(batch.column("_group").to_pylist(), batch.column("_words").to_pylist(), strict=True):
                if at != group or len(known) > REMEMBERED_WORDS:
                    group, known = at, {}
                sizes, data = _unpack(packed)
                text, ends = data.decode(), np.cumsum(sizes).tolist()
                words = [text[a:b] for a, b in zip([0, *ends], ends)]
                for word in words:
                    if word not in known:
                        known[word] = array("i", encoding.encode_ordinary(word)).tobytes()
                ids = [known[word] for word in words]
                found.append(_pack([len(x) // 4 for x in ids], b"".join(ids)))
            yield pa.record_batch([batch.column("_block"), batch.column("_told"), batch.column("_numbers"), pa.array(found, pa.binary())],
                                  ["_block", "_told", "_numbers", "_ids"])
    return out


def _put_together(kept: list[str], ids_col: str, schema: pa.Schema):
    def together(texts: pa.Table, words: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int32)
        told = {*texts.column("_told").to_pylist(), *words.column("_told").to_pylist()}
        if len(told) > 1 or not texts.num_rows:
            raise ValueError("the input changed between two readings; write it to a table first")
        numbers = np.concatenate([none, *(np.cumsum(np.frombuffer(zstandard.decompress(x), np.int32))
                                          for x in words.column("_numbers").to_pylist())])
        found = [_unpack(x) for x in words.column("_ids").to_pylist()]
        starts = np.concatenate([[0], np.cumsum(np.concatenate([none, *(sizes for sizes, _ in found)]), dtype=np.int64)])
        flat = np.frombuffer(b"".join(data for _, data in found), np.int32)
        place = np.argsort(numbers)
        parts, sequences = [], texts.column("_sequence").to_pylist()
        # Ids leave in small batches, so neither side holds those of a whole block several times.
        for i in range(0, len(sequences), ROWS_OUT):
            done = [_gather(flat, starts, place[np.frombuffer(x, np.uint16 if x[:1] == b"H" else np.int32, offset=1)])
                    for x in sequences[i:i + ROWS_OUT]]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in done], dtype=np.int64)]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(done))).cast(schema.field(ids_col).type))
        return pa.table([*(texts.column(c) for c in kept), pa.chunked_array(parts)], schema=schema)
    return together


def encode(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the token ids of each whole text in place of the text.

    The ids are those of the tiktoken library without special tokens.  NULL and
    empty texts get no ids; repeated rows each get theirs.  ``df`` is read
    twice and must give the same rows in the same order each time, as files
    do; if it does not, the job fails rather than mix up texts.
    A column named like ``ids_col`` is replaced; an empty table stays empty.
    """
    others = [c for c in df.columns if c not in (text_col, ids_col)]
    # The other columns travel as one, so their names meet none of those used here.
    kept, text = ["_row"] if others else [], "_text"
    given = df.select(*([F.struct(*others).alias("_row")] if others else []), F.col(text_col).alias(text))
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    fields = [given.schema[c] for c in kept]
    groups = max(WORD_GROUPS, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    words = given.mapInArrow(_words_out(text, groups), "_block bigint, _told bigint, _group int, _numbers binary, _words binary")
    encoded = (words.repartition("_group").sortWithinPartitions("_group")
               .mapInArrow(_encode_groups(shared), "_block bigint, _told bigint, _numbers binary, _ids binary"))
    texts = given.mapInArrow(_texts_out(text, kept), T.StructType(
        [*fields, T.StructField("_block", T.LongType()), T.StructField("_told", T.LongType()), T.StructField("_sequence", T.BinaryType())]))
    result = T.StructType([*fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    together = texts.groupBy("_block").cogroup(encoded.groupBy("_block")).applyInArrow(_put_together(kept, ids_col, to_arrow_schema(result)), result)
    return together.select("_row.*", ids_col) if others else together


def decode(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids stand for.

    Spark looks the ids up where they are, in a table as large as the
    vocabulary, so they go to no Python worker.  NULL ids give no bytes; an id
    outside the table fails the job.
    """
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    # A byte is written as the character of its number, so any other character can part the tokens.
    tokens = F.split(F.lit("\u0100".join(t.decode("latin-1") for t in table)), "\u0100", -1)
    unknown = F.raise_error(F.lit("an id is not in the vocabulary")).cast("string")
    texts = F.transform(F.col(ids_col), lambda i: F.coalesce(F.get(tokens, i.try_cast("int")), unknown))
    return df.withColumn(bytes_col, F.coalesce(F.encode(F.array_join(texts, ""), "ISO-8859-1"), F.lit(b"")))
