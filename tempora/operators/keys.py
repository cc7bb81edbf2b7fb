"""Keyed selection kernels: latest row per key, top-k per group, dimension joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (ties broken by ``order`` only).

    Planned as a window with a group limit, which Spark evaluates partially
    before the shuffle, so each task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a unique tie-breaker is the caller's job)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def as_dimension(df: DataFrame) -> DataFrame:
    """A dimension to be joined to a fact: broadcast when Spark measures it small.

    No hint is forced.  Spark's planner broadcasts a join side whose estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution re-checks with the measured shuffle size at runtime; beyond the
    bound the join stays a shuffle join on the key.  The size check therefore
    costs no extra job and can never broadcast a side that grew large.
    """
    return df
