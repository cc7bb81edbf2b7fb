"""As-of joins: attach to each left row the best right row known at its time.

Two physical shapes compute the same answer:

* **Step join** (right side small, e.g. statements or macro prints): the right
  side is folded into a step function per key -- for every distinct right time
  ``t`` the best row known at ``t``, valid until the next time.  Each step is
  bucketed by year, so the join is an equi-join on ``(key, year)`` with an
  exact range check.  Spark broadcasts the step table when its measured size
  is under the broadcast threshold (the large left side is then never
  shuffled) and otherwise plans a shuffle join on ``(key, year)``.
* **Union window** (right side large, e.g. prices): both sides are unioned,
  partitioned by key and ordered by time, and a running ``max`` of the right
  row's struct carries the best row forward.  One shuffle, no pairs.

"Best" is the greatest ``rank`` struct, so callers choose e.g. latest period,
then latest publication, then load order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Years outside [FLOOR_YEAR, HORIZON_YEAR] share the edge buckets; any values
# are correct, they only bound how far an open-ended step is replicated.
FLOOR_YEAR = 1990
HORIZON_YEAR = 2031


def _clamp_year(c: Column) -> Column:
    return F.least(F.greatest(F.year(c), F.lit(FLOOR_YEAR)), F.lit(HORIZON_YEAR))


def _best_struct(rank: Sequence[str | Column], payload: Sequence[str]) -> Column:
    fields = []
    for i, r in enumerate(rank):
        fields.append((F.col(r) if isinstance(r, str) else r).alias(f"_k{i}"))
    fields += [F.col(p).alias(p) for p in payload]
    return F.struct(*fields)


def asof_steps(right: DataFrame, by: Sequence[str], right_time: str,
               rank: Sequence[str | Column], payload: Sequence[str]) -> DataFrame:
    """Fold ``right`` into per-key steps ``[_start, _end)`` carrying the best row so far."""
    best = right.select(*by, F.col(right_time).alias("_t"), _best_struct(rank, payload).alias("_b"))
    per_time = best.groupBy(*by, "_t").agg(F.max("_b").alias("_b"))
    w = Window.partitionBy(*by).orderBy("_t")
    steps = (
        per_time.withColumn("_b", F.max("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_end", F.lead("_t").over(w))
        .withColumnRenamed("_t", "_start")
    )
    return steps


def bucket_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each step into every year bucket it covers; step keys become ``_r_<key>``."""
    first = _clamp_year(F.col("_start"))
    # An open step (no end) reaches the horizon bucket; greatest/least skip NULLs, so test it first.
    last = F.when(F.col("_end").isNull(), F.lit(HORIZON_YEAR)).otherwise(
        _clamp_year(F.date_sub(F.col("_end").cast("date"), 1)))
    bucketed = steps.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last))))
    return bucketed.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "_bucket", "_start", "_end", "_b")


def join_steps(left: DataFrame, buckets: DataFrame, by: Sequence[str], left_time: str,
               how: str = "left") -> DataFrame:
    """Join left rows to the bucketed steps covering their time (equi-join on key and year)."""
    lt = F.col(left_time)
    cond = [F.col(b) == F.col(f"_r_{b}") for b in by]
    cond.append(_clamp_year(lt) == F.col("_bucket"))
    cond.append(lt >= F.col("_start"))
    cond.append(F.col("_end").isNull() | (lt < F.col("_end")))
    return left.join(buckets, on=_and(cond), how=how)


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              rank: Sequence[str | Column], payload: Sequence[str], strict: bool = False) -> DataFrame:
    """Left rows with ``payload`` of the best right row having ``right_time <= left_time``.

    The step form, for a right side with few distinct times per key (the
    caller's design choice; use :func:`asof_union` when the right side is as
    large as the left).  With ``strict`` the right time must be earlier than
    the left time (dates only).  Left rows without a qualifying right row get
    NULL payload.
    """
    steps = asof_steps(right, by, right_time, rank, payload)
    if strict:
        # A right row at t serves left rows after t: shift the step start past t.
        steps = steps.withColumn("_start", F.date_add("_start", 1)).withColumn("_end", F.date_add("_end", 1))
    joined = join_steps(left, bucket_steps(steps, by), by, left_time)
    return joined.select(*left.columns, *[F.col(f"_b.{p}").alias(p) for p in payload])


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def asof_union(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
               rank: Sequence[str | Column], payload: Sequence[str], strict: bool = False) -> DataFrame:
    """The union-window form of :func:`asof_join`, for a large right side."""
    # At equal times the right row sorts first (``<=``) or last (strict ``<``).
    left_side, right_side = (0, 1) if strict else (1, 0)
    lrows = left.select(*by, F.col(left_time).alias("_t"), F.lit(left_side).alias("_side"),
                        F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
                        F.lit(None).cast(right.select(_best_struct(rank, payload)).schema[0].dataType).alias("_b"))
    rrows = right.select(*by, F.col(right_time).alias("_t"), F.lit(right_side).alias("_side"),
                         F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
                         _best_struct(rank, payload).alias("_b"))
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    out = (lrows.unionByName(rrows)
           .withColumn("_m", F.max("_b").over(w))
           .filter(F.col("_side") == left_side))
    return out.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns],
                      *[F.col(f"_m.{p}").alias(p) for p in payload])
