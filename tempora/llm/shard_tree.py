"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard.  On each level every child draws
``-ln(u) / weight``, with ``u`` a hash of the row's key and the child's name,
and the smallest draw wins.  A child is thus chosen in proportion to its
weight, and a changed weight only moves rows into or out of that child: all
other draws stay as they were.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Leaf(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def planned_tree(shards: int, per_rack: int = 5, racks_per_region: int = 4) -> tuple[Leaf, ...]:
    """Shards 0 to ``shards - 1`` in racks and regions filled in order."""
    return tuple(Leaf(f"region{s // (per_rack * racks_per_region)}", f"rack{s // per_rack}", s) for s in range(shards))


def grown(tree: tuple[Leaf, ...], weight: float = 1.0) -> tuple[Leaf, ...]:
    """``tree`` with one more shard in a region of its own.

    No existing node's weight changes, so rows move only into the new shard,
    however often the tree grows.
    """
    shard = max(leaf.shard for leaf in tree) + 1
    return (*tree, Leaf(f"region-of-{shard}", f"rack-of-{shard}", shard, weight))


def _draw(key: Column, children: Column) -> Column:
    """The name of the child with the smallest weighted draw; equal draws go to the first name."""

    def drawn(child: Column) -> Column:
        bits = F.xxhash64(key, child["name"]).bitwiseAND(F.lit((1 << 53) - 1))
        u = (bits + 1) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, drawn))["name"]


def _children(weights: dict[str, float]) -> Column:
    return F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in sorted(weights.items())))


def shard_of(key: Column, tree: tuple[Leaf, ...]) -> Column:
    """The shard of ``key`` (int).  NULL keys all go to one shard; equal keys share one.

    A shard of weight 0 is drained: it gets no rows.
    """
    tree = tuple(leaf for leaf in tree if leaf.weight > 0)
    if not tree:
        raise ValueError("no shard has a weight above 0")
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[str, dict[str, float]] = defaultdict(dict)
    for leaf in tree:
        rack = f"{leaf.region}/{leaf.rack}"
        regions[leaf.region] += leaf.weight
        racks[leaf.region][rack] += leaf.weight
        shards[rack][f"{rack}/{leaf.shard}"] = leaf.weight
    level = lambda nodes: F.create_map(*(x for n, kids in nodes.items() for x in (F.lit(n), _children(kids))))
    region = _draw(key, _children(regions))
    rack = _draw(key, F.element_at(level(racks), region))
    leaf = _draw(key, F.element_at(level(shards), rack))
    return F.substring_index(leaf, "/", -1).cast("int")


def assign_shards(df: DataFrame, key_col: str, tree: tuple[Leaf, ...], shard_col: str = "shard") -> DataFrame:
    """``df`` with its shard per row, computed without a shuffle.

    Repeated rows share a shard; a column named like ``shard_col`` is replaced;
    an empty table stays empty.
    """
    return df.withColumn(shard_col, shard_of(F.col(key_col), tree))
