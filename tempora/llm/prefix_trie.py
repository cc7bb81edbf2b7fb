"""The prefix trie of all conversations: a node for each distinct beginning, with totals over its subtree.

A node is told by a 128-bit hash of the roles and texts before it, which a
running XOR gives for every turn without gathering a conversation in one row.

Subtree totals are made by time-forward processing: nodes come in reverse level
order, and each sends its totals ahead to its parent through a priority queue
that spills.  Nodes with few conversations lie in shards, one for each topmost
such node; the nodes above them, few by their definition, then take up the
totals of the shard roots.  So a beginning that most conversations share is
never one task's work.
"""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.tables import written

#: A node belongs to a shard if it has up to this many conversations, or the root of the number of all turns if that is more.
SHARD_CONVERSATIONS = 1_000
#: Messages that a queue holds in memory.
QUEUE_MESSAGES = 500_000
#: Characters of ids that are joined before they travel.
JOINED_CHARS = 1_000_000
#: A list of nodes up to this size is sent to every executor; Spark chooses the join of a larger one.
BROADCAST_BYTES = 32 << 20
NODE_BYTES = 64

TOTALS = ("n_children", "n_leaves", "saved_chars")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, chars, ends) for every conversation and each number of its first turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add ids
    without turns.  Turns are in the order of ``turn``, NULL first; NULL roles
    and texts count as empty.  ``chars`` is the length of the last text and
    ``ends`` tells the whole conversation.  Repeated rows are turns of their
    own.  Rows with a NULL conv_id are one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ids = turns.select("conv_id")
    begun = (ids.unionByName(conversations.select("conv_id")) if conversations is not None else ids).distinct()
    said = turns.select("conv_id", F.lit(1).alias("said"), F.col("turn").cast("long").alias("turn"),
                        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
                        F.length(text).cast("long").alias("chars"))
    start = begun.select("conv_id", F.lit(0).alias("said"), *(F.lit(0).cast("long").alias(c) for c in ("turn", "x", "y", "chars")))
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "x")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.unionByName(start).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    told = lambda c: F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0)).over(so_far)
    return (placed.withColumn("node", F.concat_ws(".", "depth", told("x"), told("y")))
            .select("conv_id", "depth", "node", F.lag("node").over(order).alias("parent"), "chars",
                    F.lead("depth").over(order).isNull().alias("ends")))


class SpillingQueue:
    """A priority queue that writes what it cannot hold to sorted files, where Spark's own sorts spill too.

    The files have no name and are gone with the task.
    """

    def __init__(self, most: int = QUEUE_MESSAGES) -> None:
        self.most, self.held, self.heads = most, [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.most:
            file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            for m in sorted(self.held):
                pickle.dump(m, file)
            file.seek(0)
            self.held = []
            self._next(len(self.heads), file)

    def _next(self, number: int, file) -> None:
        try:
            heapq.heappush(self.heads, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def pop_for(self, key: tuple) -> Iterator[tuple]:
        """All messages that begin with ``key``, which must be the least in the queue if it is there."""
        while True:
            spilled = self.heads and (not self.held or self.heads[0][0] < self.held[0])
            if not (self.heads if spilled else self.held) or (self.heads[0][0] if spilled else self.held[0])[:len(key)] != key:
                return
            if spilled:
                message, number, file = heapq.heappop(self.heads)
                self._next(number, file)
                yield message
            else:
                yield heapq.heappop(self.held)


_NODE = ("node string, parent string, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_chars bigint, parent_conv_id bigint")


def _time_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with the totals of their subtrees, and ``parent_conv_id`` if the parent is here too.

    Nodes come by depth, deepest first, then by name.  Each has the totals it
    starts with.  A node is given out when its parent is reached, or at once if its parent is not here (``top``).
    """
    queue, done = SpillingQueue(), []
    names = ("node", "parent", "conv_id", "depth", "n_convs", *TOTALS, "parent_conv_id")
    kinds = [pa.string(), pa.string(), *[pa.int64()] * 7]
    batch_of = lambda: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
    at = 0
    for batch in batches:
        for node, parent, conv, depth, n_convs, children, leaves, saved, own_saved, top in zip(
                *(batch.column(c).to_pylist() for c in (*names[:-1], "own_saved", "top")), strict=True):
            for _, _, _, child in queue.pop_for((-depth, node)):
                children, leaves, saved = children + 1, leaves + child[6], saved + child[7]
                done.append((*child, conv))
            own = (node, parent, conv, depth, n_convs, children, leaves or 1, saved + own_saved)
            at += 1
            if top:
                done.append((*own, None))
            else:
                queue.push((1 - depth, parent, at, own))
            if len(done) >= 10_000:
                yield batch_of()
                done.clear()
    if done:
        yield batch_of()


def prefix_trie(prefixes: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie of ``prefixes``, which must be a written table.

    ``node`` and ``parent`` name it and its parent; ``conv_id`` is the smallest
    conversation that begins with it, ``parent_conv_id`` that of its parent.
    ``n_convs`` counts these conversations, ``n_children`` the next nodes.  Over
    its subtree, itself included, ``n_leaves`` counts nodes without children and
    ``saved_chars`` adds up the characters that storing each node once saves.
    An empty table has no nodes.
    """
    most = max(shard_conversations, isqrt(prefixes.count()))
    counted = (F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    heavy = written(prefixes.groupBy("node", "parent", "depth").agg(*counted).filter(F.col("n_convs") > most), "trie_top")
    small = heavy.count() * NODE_BYTES <= BROADCAST_BYTES
    sent = F.broadcast if small else lambda df: df

    # The first node of a conversation that is not heavy is the root of its shard.
    light = prefixes.join(sent(heavy.select("node")), "node", "left_anti")
    top = F.min(F.struct("depth", "node")).over(Window.partitionBy("conv_id"))["node"]
    own_saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved")
    nodes = light.withColumn("shard", top).groupBy("shard", "node", "parent", "depth").agg(*counted)
    start = [F.lit(0).cast("long").alias(c) for c in TOTALS]
    columns = ["node", "parent", "conv_id", "depth", "n_convs"]
    done = written(nodes.repartition("shard").select(*columns, *start, own_saved, (F.col("node") == F.col("shard")).alias("top")).sortWithinPartitions(F.desc("depth"), "node")
                   .mapInArrow(_time_forward, _NODE), "trie_shards")

    roots = done.join(sent(heavy.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))), "parent")
    taken = roots.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    above = (heavy.join(taken, "node", "left").select(*columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in TOTALS), own_saved, F.col("parent").isNull().alias("top"))
             .repartition(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_time_forward, _NODE))
    below = done.join(sent(heavy.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))), "parent", "left")
    return below.withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id")).select(*done.columns).unionByName(above)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of the sorted ids of each node, joined by commas."""
    node, ids, size = None, [], 0
    send = lambda: pa.record_batch([pa.array([node]), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])], ["node", "first", "ids"])
    for batch in batches:
        for n, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if ids and (n != node or size > JOINED_CHARS):
                yield send()
                ids, size = [], 0
            node, size = n, size + 20
            ids.append(conv)
    if ids:
        yield send()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, sha256()
    for batch in batches:
        for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if n == node:
                digest.update(b",")
            elif node is not None:
                yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
            if n != node:
                node, digest = n, sha256()
            digest.update(ids.encode())
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(prefixes: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the ascending ids, joined by commas, of the conversations that end at a node.

    Ids are sorted and joined by many tasks, also those of one node; only the digest itself runs through them in order.
    """
    ends = prefixes.filter("ends and conv_id is not null").select("node", "conv_id")
    return (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined, "node string, first bigint, ids string")
            .repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node string, ends_sha256 string"))
