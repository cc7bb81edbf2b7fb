"""N-gram Jaccard join: groups of documents whose word n-grams are nearly the same.

A size-aware heavy-light join over the distinct n-gram sets:

* A light (small) set enumerates its subsets of fixed size: itself and all
  that lack one n-gram.  Two similar light sets share one of them.
* A heavy (large) set is posted to inverted lists.  A list belongs to a part
  of all n-grams and holds the sets that agree on that part.  Similar sets
  differ in fewer n-grams than there are parts, so they meet in some list.

The boundary between light and heavy is where posting becomes cheaper.
Candidates are checked exactly.  Within a list, sets are first compared with
its smallest and largest member.  Only sets that are not connected by then are
compared with each other, in blocks and by sketches that never miss a similar
pair, so many near copies make few candidates and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.components import components
from tempora.llm.tables import written

#: Following a posting to its false candidates, relative to writing one row.
SCAN_COST = 4
#: Bits of the parity sketch of a set; two sketches differ in no more bits than their sets in n-grams.
SKETCH_BITS = 2_048
#: Bits of the key of a list.
KEY_BITS = 48
#: Keys that one task holds before it passes them on, and about the keys of one range.
HELD_KEYS = 2_000_000
RANGE_KEYS = 1_000_000
#: Members of a list that are compared with each other in one task.
BLOCK_MEMBERS = 1_000
#: A list of nodes up to this size is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                               0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, a text without words none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=len(found))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(h) - words + 1
    total = h[:n] * _ODD[0]
    for i in range(1, words):
        total += h[i:i + n] * _ODD[i % len(_ODD)] ^ np.uint64(i)
    return np.unique(_mixed(total))


class Plan(NamedTuple):
    """How sets of each size meet when ``100 * intersection >= percent * union``."""

    percent: int
    light: int  # the largest size that enumerates subsets

    def overlap(self, a: int, b: int) -> int:
        """The smallest intersection that links sets of these sizes."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def most_apart(self, size_class: int) -> int:
        """How many n-grams similar sets of this class can differ in."""
        return 2 * self.highest(size_class) * (100 - self.percent) // (100 + self.percent)

    def parts(self, size_class: int) -> int:
        """More parts than similar sets of this class can differ in, with some to spare for empty ones."""
        apart = self.most_apart(size_class)
        return apart + 2 + int(13.5 * math.exp((100 + self.percent) / (2 * self.percent - 200)) * apart)

    def highest(self, size_class: int) -> int:
        return int((100 / self.percent) ** (size_class + 1))

    def size_class(self, size: int) -> int:
        """Sizes up to a factor of ``100 / percent`` apart are in the same or neighbouring classes."""
        c = max(0, int(np.log(size) / np.log(100 / self.percent)) - 2)
        while self.highest(c) < size:
            c += 1
        return c

    def keys(self, s: np.ndarray) -> np.ndarray:
        """The lists and subsets at which the set ``s`` meets similar sets."""
        keys, n = [], len(s)
        if not n:
            return s
        if n <= self.light:
            whole = s.sum(dtype=np.uint64)
            keys.append(_mixed(np.append(whole - s, whole) + np.append(np.full(n, n - 1, np.uint64), np.uint64(n)) * _ODD[1]))
        if n > self.light or 100 * n >= self.percent * (self.light + 1):
            c = self.size_class(n)
            told = _mixed(s)
            for k in (c, c + 1):
                parts = self.parts(k)
                sums = np.zeros(parts, np.uint64)
                np.add.at(sums, (s % np.uint64(parts)).astype(np.int64), told)
                lists = _mixed(sums + (np.arange(parts, dtype=np.uint64) + np.uint64(k << 32)) * _ODD[2])
                # One more part than similar sets can differ in is enough.  If each set takes its fullest parts,
                # the fullest part that both agree on is among those of both.
                filled = np.bincount((s % np.uint64(parts)).astype(np.int64), minlength=parts)
                keys.append(lists[np.lexsort((lists, filled))[-self.most_apart(k) - 1:]])
        # Lists that share their 48 bits by chance only add candidates.
        return np.concatenate(keys) >> np.uint64(64 - KEY_BITS)


def plan_for(percent: int) -> Plan:
    """The plan with the boundary where subsets stop being possible or cheaper than lists."""
    plan = Plan(percent, 0)
    size = 1
    while True:
        pairs = [(a, b) for b in (size,) for a in range(max(1, size * percent // 100), size + 1) if plan.overlap(a, b) <= a]
        one_less = all(b - plan.overlap(a, b) <= 1 for a, b in pairs)
        c = plan.size_class(size)
        if not one_less or size + 1 > (1 + SCAN_COST) * (plan.parts(c) + plan.parts(c + 1)):
            return Plan(percent, size - 1)
        size += 1


def _sketch(s: np.ndarray) -> bytes:
    odd = np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _node(packed: bytes) -> int:
    """The number by which a set is known; equal sets have the same."""
    return xxhash.xxh3_64_intdigest(packed) - (1 << 63)


def _signed(text_col: str, id_col: str, words: int, plan: Plan):
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                nodes, sizes, keys, sketches = [], [], [], []
                for text in part.column(text_col):
                    s = shingles(text.as_py(), words)
                    node = _node(s.tobytes())
                    nodes.append(node if len(s) else None)
                    sizes.append(len(s))
                    # Copies have the keys of the first.
                    keys.append(None if node in seen else plan.keys(s).view(np.int64))
                    sketches.append(None if node in seen else _sketch(s))
                    seen.add(node)
                if len(seen) > 1_000_000:
                    seen.clear()
                yield pa.record_batch([part.column(id_col), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                       pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                      ["id", "node", "size", "keys", "sketch"])
    return out


def _ranged_keys(ranges: int):
    """The distinct keys of a task by range, twice if several sets have them; sorted and by byte, which packs well."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        keys = np.repeat(keys, np.minimum(times, 2))
        place = (keys >> np.uint64(KEY_BITS - 32)) * np.uint64(ranges) >> np.uint64(32)
        ends = np.flatnonzero(np.append(place[1:] != place[:-1], True)) + 1
        told = keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BITS // 8:]
        return pa.record_batch([pa.array(place[ends - 1].astype(np.int64)),
                                pa.array([told[a:b].T.tobytes() for a, b in zip([0, *ends], ends)], pa.binary())], ["range", "packed"])

    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy().view(np.uint64)
            held.append(keys)
            n += len(keys)
            if n > HELD_KEYS:
                yield packed(held)
                held, n = [], 0
        if n:
            yield packed(held)
    return out


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that more than one set has; the rows come sorted by range."""
    def shared(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        again = keys[1:] == keys[:-1]
        return pa.record_batch([pa.array(np.unique(keys[1:][again]).astype(np.int64))], ["key"])

    held, current = [], None
    for batch in batches:
        for place, packed in zip(batch.column("range").to_pylist(), batch.column("packed")):
            if held and place != current:
                yield shared(held)
                held = []
            current = place
            told = np.frombuffer(packed.as_buffer(), np.uint8).reshape(KEY_BITS // 8, -1)
            wide = np.zeros((told.shape[1], 8), np.uint8)
            wide[:, 8 - KEY_BITS // 8:] = told.T
            held.append(wide.view(">u8")[:, 0].astype(np.uint64))
    if held:
        yield shared(held)


def _sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for every executor if its rows take no more than ``BROADCAST_BYTES``."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def _posted(rows: DataFrame) -> DataFrame:
    """(node, size, key): each different set at the lists that it shares with another.

    Most lists have one member.  Packed keys alone tell which have more, and
    only the members of those are posted.
    """
    keyed = rows.filter("keys is not null")
    first = keyed.groupBy("node").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    copies = written(keyed.select("node", "at").join(first, "node").filter("at > first").select("at"), "copies")
    keyed = keyed.join(_sized(copies, 16), "at", "left_anti")
    ranges = 1 + (keyed.agg(F.sum(F.size("keys"))).first()[0] or 0) // RANGE_KEYS
    shared = written(keyed.select("keys").mapInArrow(_ranged_keys(ranges), "range bigint, packed binary")
                     .repartition("range").sortWithinPartitions("range").mapInArrow(_shared_keys, "key bigint"), "shared")
    return written(keyed.select("node", "size", F.explode("keys").alias("key")).join(_sized(shared, 8), "key"), "posted")


def _sets(text_col: str, words: int):
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                sets = [shingles(t.as_py(), words).tobytes() for t in batch.slice(at, 200).column(text_col)]
                yield pa.record_batch([pa.array(map(_node, sets), pa.int64()), pa.array(sets, pa.binary())], ["node", "set"])
    return out


def _similar(percent: int):
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[place] == x).sum())
                ok.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(ok, pa.bool_()))
    return out


def _close_members(percent: int):
    """Pairs of unconnected members of a list that may be similar, told by sizes and sketches."""

    def close(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        node, size, component, block = (group.column(c).to_numpy() for c in ("node", "size", "component", "block"))
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
        within = group.column("block_a")[0] == group.column("block_b")[0]
        for i in range(len(node) - 1):
            rest = slice(i + 1, None)
            apart = (size[i] + size[rest]) * (100 - percent) // (100 + percent)
            ok = (component[rest] != component[i]) & (abs(size[rest] - size[i]) <= apart)
            ok &= within | (block[rest] != block[i])
            at = np.flatnonzero(ok)
            at = at[np.bitwise_count(sketch[rest][at] ^ sketch[i]).sum(1) <= apart[at]]
            other = node[rest][at]
            yield np.minimum(other, node[i]), np.maximum(other, node[i])

    def pairs(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        found = [pair for a, b in zip([0, *ends], ends) for pair in close(table.slice(a, b - a))]
        low, high = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
        return pa.record_batch([pa.array(low), pa.array(high)], ["a", "b"])

    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come sorted by list and blocks; the last group of a batch may go on in the next."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = (pa.concat_tables([held, table]) if held else table).combine_chunks()
            group = np.stack([held.column(c).to_numpy() for c in ("key", "block_a", "block_b")])
            ends = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1
            if len(ends):
                yield pairs(held, ends)
                held = held.slice(ends[-1])
        if held:
            yield pairs(held, np.array([held.num_rows]))

    return out


def _alike(percent: int):
    """Pairs whose sizes and sketches do not rule out that their sets are similar."""
    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
            size_a, size_b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            apart = (size_a + size_b) * (100 - percent) // (100 + percent)
            ok = (abs(size_a - size_b) <= apart) & (np.bitwise_count(x ^ y).sum(1) <= apart)
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(ok))
    return out


def _side(of: DataFrame, name: str) -> DataFrame:
    """``of`` with its node called ``name``, and the other columns after it."""
    return of.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in of.columns if c != "node"))


def _similar_pairs(pairs: DataFrame, texts: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar.

    The sets are made again from the texts: from one text for each, or those without an id.
    """
    met = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    first = rows.filter("node is not null and id is not null").groupBy("node").agg(F.min("id").alias("id"))
    wanted = written(first.join(met, "node").select("id").distinct(), "compared")
    needed = texts.join(_sized(wanted, 16), "id", "left_semi").unionByName(texts.filter("id is null")).select("text")
    sets = written(needed.mapInArrow(_sets("text", words), "node bigint, set binary"), "ngrams").dropDuplicates(["node"])
    both = pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
    return written(both.mapInArrow(_similar(percent), "a bigint, b bigint"), "links")


def near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``df``.

    Two texts link when the Jaccard similarity of their distinct word n-grams
    is at least ``percent``.  ``component_id`` is the smallest id that links
    lead to, a row's own id included.  Words are runs without ASCII white
    space, A to Z in lower case.  A text with fewer words is one n-gram; NULL
    and texts without words link with nothing.  Repeated rows are copies.  Rows
    with a NULL id get the component of their text.

    N-grams and sets are told apart by 64-bit hashes.
    """
    plan = plan_for(percent)
    given = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = given.select("id").schema.add("node", "long").add("size", "long").add("keys", T.ArrayType(T.LongType())).add("sketch", "binary")
    signed = given.mapInArrow(_signed("text", "id", words, plan), schema)
    rows = written(signed.withColumn("at", F.monotonically_increasing_id()), "sets")
    posted = _posted(rows)
    lists = written(posted.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
                    .filter("low < high"), "lists")
    # Lists of two are a pair; in longer ones every member meets the smallest and the largest.
    more = _sized(lists.filter("n > 2").select("key", "low", "high"), 32)
    long = written(posted.join(more, "key").distinct(), "members")
    stars = long.select("node", F.explode(F.array("low", "high")).alias("hub")).filter("node <> hub")
    pairs = (lists.select(F.col("low").alias("a"), F.col("high").alias("b"))
             .unionByName(stars.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))))
    sketches = written(rows.filter("sketch is not null").groupBy("node").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch")), "sketches")
    alike = pairs.distinct().join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b")
    pairs = written(alike.mapInArrow(_alike(percent), "a bigint, b bigint"), "pairs")
    links = _similar_pairs(pairs, given, rows, words, percent)
    known = components(links)

    # Members that still are not connected are compared in blocks; lists with the same members count once.
    placed = long.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = (placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members"),
                                       F.bit_xor(F.xxhash64("node")).alias("all"))
             .filter("x < y").groupBy("all", "members").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    blocks = (placed.join(split, "key").join(sketches.drop("size"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
                      "block", "node", "size", "component", "sketch"))
    groups = ["key", "block_a", "block_b"]
    apart = (blocks.repartition(*groups).sortWithinPartitions(*groups)
             .mapInArrow(_close_members(percent), "a bigint, b bigint").distinct().join(pairs, ["a", "b"], "left_anti"))
    apart = written(apart, "pairs")
    if not apart.isEmpty():
        known = components(links.unionByName(_similar_pairs(apart, given, rows, words, percent)))

    grouped = rows.select("id", "node", "size").join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id")).filter("component is not null")
    return (grouped.join(least, "component", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
