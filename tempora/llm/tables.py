"""Helpers shared by the training-data operators: written tables, let-bindings and distributed numbering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import run_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: what follows reads files that every executor sees,
    and a lost executor repeats neither the work before nor sees other rows.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.mode("append").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` bears it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered_within(df: DataFrame, group: str, number: str, purpose: str) -> DataFrame:
    """``df`` with ``number``: 0, 1, 2, ... without gaps within each value of ``group``.

    No row is shuffled and no group is gathered in one task.  Each task numbers
    the rows that it writes, which fixes the numbers for good; then they are
    shifted by the rows of the group in all tasks before it.  NULL is a group
    like any other.
    """
    task, before, own_group, own_task = (fresh_name(df, n) for n in ("_task", "_before", "_group", "_task_of"))
    local = df.withColumns({task: F.spark_partition_id(), number: _place_in_task(F.col(group))})
    rows = written(local, purpose)
    earlier = Window.partitionBy(group).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark sees how small this table is before it plans the join.
    starts = written(rows.groupBy(group, task).count()
                     .select(F.col(group).alias(own_group), F.col(task).alias(own_task),
                             F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before)), f"{purpose}_starts")
    joined = rows.join(starts, rows[group].eqNullSafe(starts[own_group]) & (rows[task] == starts[own_task]))
    return joined.withColumn(number, F.col(number) + F.col(before)).select(*df.columns, number)


def _place_in_task(group: Column) -> Column:
    """How many rows of the same group the task has met before."""

    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        met: Counter = Counter()
        for batch in batches:
            codes, values = pd.factorize(batch, use_na_sentinel=False)
            keys = [None if pd.isna(v) else v for v in values]
            first = np.array([met[k] for k in keys], dtype="int64")
            yield pd.Series(first[codes] + pd.Series(codes).groupby(codes).cumcount().to_numpy())
            met.update(dict(zip(keys, np.bincount(codes).tolist(), strict=True)))

    return F.pandas_udf(places, "bigint").asNondeterministic()(group)
