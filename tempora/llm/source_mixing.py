"""Mixing sources to target weights by Pfair scheduling.

Each source's rows are cut into equal blocks.  Of a source with the share
``w`` of all slots, block ``j`` is released at slot ``floor(j / w)`` and due by
slot ``ceil((j + 1) / w)``.  Giving each slot to the released block with the
earliest deadline meets every deadline, so at any slot each source is less
than one block away from its share.

A phase ends when a source has no blocks left; the others keep their weights
relative to each other, so no row is dropped or repeated.

Each slot depends on those before it.  The driver walks through all slots once,
but keeps only where each segment of the schedule begins; the executors walk
through the segments again to write down the slots of their blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.tables import fresh_name, numbered_within

BLOCK_ROWS = 16
#: Weights are whole numbers out of this; so fine that rounding moves no block of any table.
RESOLUTION = 1 << 60
SEGMENT_SLOTS = 65_536
#: A schedule up to this size is sent to every executor; Spark chooses the join of a larger one.
BROADCAST_BYTES = 32 << 20
SLOT_BYTES = 48


class State(NamedTuple):
    """The next slot, the one its phase began at, and the blocks of each source placed before either."""

    at: int
    since: int
    done: list[int]
    first: list[int]


def next_slots(blocks: list[int], shares: list[int], state: State, most: int) -> tuple[list[tuple[int, ...]], State]:
    """Up to ``most`` slots from ``state`` on, as (source, block, release, slot, deadline), and the state after them."""
    at, since, done, first = state.at, state.since, list(state.done), state.first
    slots: list[tuple[int, ...]] = []
    while len(slots) < most and (live := [s for s, n in enumerate(blocks) if done[s] < n]):
        period = sum(shares[s] for s in live)
        waiting = [((done[s] - first[s]) * period // shares[s], s) for s in live]
        heapq.heapify(waiting)
        ready: list[tuple[int, int, int, int]] = []
        while len(slots) < most:
            while waiting and waiting[0][0] <= at - since:
                release, s = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(done[s] - first[s] + 1) * period // shares[s]), -shares[s], s, release))
            deadline, _, s, release = heapq.heappop(ready)
            slots.append((s, done[s], since + release, at, since + deadline))
            done[s], at = done[s] + 1, at + 1
            if done[s] == blocks[s]:
                since, first = at, list(done)
                break
            heapq.heappush(waiting, ((done[s] - first[s]) * period // shares[s], s))
    return slots, State(at, since, done, first)


def segments(blocks: list[int], shares: list[int], most: int = SEGMENT_SLOTS) -> Iterator[State]:
    """The states that the segments of the schedule begin with."""
    state = State(0, 0, [0] * len(blocks), [0] * len(blocks))
    while state.at < sum(blocks):
        yield state
        _, state = next_slots(blocks, shares, state, most)


def mix_sources(df: DataFrame, source_col: str = "source", weights: dict[str, float] | None = None,
                smoothing: float = 0.5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``mix_weight``, ``mix_block``, ``mix_release``, ``mix_slot``, ``mix_deadline`` and ``mix_position``.

    ``weights`` gives target weights above 0 by source; a source that it leaves
    out gets its row count to the power ``smoothing``, as a share of all such
    powers.  Sorting by ``mix_position`` gives the mixture.  Every row appears
    once.  NULL is a source of its own; repeated rows keep places of their own;
    an empty table stays empty.  Columns of these names are replaced.

    Only one count per source reaches the driver, which then takes a few
    microseconds for each block.
    """
    spark = df.sparkSession
    given = df.drop("mix_weight", "mix_block", "mix_release", "mix_slot", "mix_deadline", "mix_position", "mix_source")
    # A prefix keeps the NULL source apart from every named one.
    number = fresh_name(given, "mix_row")
    keyed = given.withColumn("mix_source", F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null")))
    rows = numbered_within(keyed, "mix_source", number, "mixing")
    counts = {r["mix_source"]: r["n"] for r in keyed.groupBy("mix_source").agg(F.count("*").alias("n")).collect()}
    powers = {s: n ** smoothing for s, n in counts.items()}
    target = {s: (weights or {}).get(s[1:] if s[0] == "=" else None, powers[s] / sum(powers.values())) for s in counts}
    total = sum(target.values())
    sources = sorted(counts)
    blocks = [-(-counts[s] // block_rows) for s in sources]
    shares = [max(1, round(RESOLUTION * target[s] / total)) for s in sources]
    slots = ("mix_release", "mix_slot", "mix_deadline")

    def written_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in batch.to_pylist():
                source, *numbers = zip(*next_slots(blocks, shares, State(**begin), SEGMENT_SLOTS)[0], strict=True)
                yield pa.record_batch([pa.array([sources[s] for s in source]), pa.array([target[sources[s]] / total for s in source]),
                                       *(pa.array(n, pa.int64()) for n in numbers)], ["mix_source", "mix_weight", "mix_block", *slots])

    begins = spark.createDataFrame(list(segments(blocks, shares)), "at bigint, since bigint, done array<bigint>, first array<bigint>")
    plan = begins.mapInArrow(written_down, "mix_source string, mix_weight double, mix_block bigint, "
                             "mix_release bigint, mix_slot bigint, mix_deadline bigint")
    if SLOT_BYTES * sum(blocks) <= BROADCAST_BYTES:
        plan = F.broadcast(plan)
    placed = (rows.withColumn("mix_block", F.floor(F.col(number) / block_rows)).join(plan, ["mix_source", "mix_block"])
              .withColumn("mix_position", F.col("mix_slot") * block_rows + F.col(number) % block_rows))
    return placed.select(*given.columns, "mix_weight", "mix_block", *slots, "mix_position")
