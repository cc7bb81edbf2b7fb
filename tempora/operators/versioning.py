"""Version merge kernels: bitemporal vaults and the type-2 security dimension.

A vault keeps one version per change of a key's tracked values.  Applying rows
one by one in load order -- open on an unseen key, close-and-open on changed
values, ignore equal values -- leaves each version's values equal to the row
that opened it, and the open version always equals the last row applied.  So
the sequential merge is a window computation: a row opens a version exactly
when its tracked values differ (NULL equal only to NULL) from the previous row
of its key, and a version closes when the next version opens.  One shuffle on
the key, no per-row loop, and re-applying the same rows opens nothing new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed_from_previous(tracked: Sequence[str], w: Window) -> Column:
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    return F.when(F.row_number().over(w) == 1, True).otherwise(~same)


def version_history(rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    tracked: Sequence[str], opened_at: str = "arrived_at",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Versions of ``rows`` applied in ``order`` per key.

    Returns keys, tracked values, ``carry`` columns of the opening row,
    ``valid_from`` (its ``opened_at``), ``valid_to`` (the next version's
    ``valid_from``, NULL while open) and ``is_current``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    flagged = rows.withColumn("_opens", _changed_from_previous(tracked, w))
    opened = flagged.filter("_opens")
    wv = Window.partitionBy(*keys).orderBy(*order)
    versions = (
        opened.withColumn("valid_from", F.col(opened_at))
        .withColumn("valid_to", F.lead(opened_at).over(wv))
        .withColumn("is_current", F.col("valid_to").isNull())
    )
    return versions.select(*keys, *tracked, *carry, "valid_from", "valid_to", "is_current")


def merge_versions(vault: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   tracked: Sequence[str], opened_at: str = "arrived_at",
                   carry: Sequence[str] = (), ranges: Sequence[str] = ()) -> DataFrame:
    """Merge a batch of later-arriving rows into an existing vault.

    Closed versions are kept, the open version of a key acts as the row applied
    before the batch, and the batch is applied after it; the result equals
    :func:`version_history` over all rows when the batch arrives after the
    vault's rows.  Both sides meet in one shuffle: on the keys, or by ranges of
    those keys that ``ranges`` names.
    """
    values = [*keys, *tracked, *carry]
    places = [f"_o{i}" for i in range(len(order))]
    held = vault.select(*values, "valid_from", "valid_to", (~F.col("is_current")).alias("_closed"), F.lit(0).alias("_seq"))
    added = batch.select(*values, F.col(opened_at).alias("valid_from"), F.lit(False).alias("_closed"), F.lit(1).alias("_seq"),
                         *[o.alias(p) for o, p in zip(order, places, strict=True)])
    rows = held.unionByName(added, allowMissingColumns=True)
    if ranges:
        rows = rows.repartitionByRange(*ranges)
    w = Window.partitionBy(*keys, "_closed").orderBy("_seq", *[F.col(p).asc_nulls_last() for p in places])
    opened = rows.withColumn("_opens", F.col("_closed") | _changed_from_previous(tracked, w)).filter("_opens")
    return (opened.withColumn("valid_to", F.when(F.col("_closed"), F.col("valid_to")).otherwise(F.lead("valid_from").over(w)))
            .select(*values, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def scd2_merge(dim: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str],
               new_key: Column, normalize: dict[str, Column] | None = None) -> DataFrame:
    """Type-2 merge of attribute ``changes`` into dimension ``dim``.

    Changes apply per ``key`` in ``(change_date, received_at)`` order against
    the open version (``valid_to`` NULL).  An equal change does nothing; a
    change dated after the open version's ``valid_from`` closes it and opens a
    new version from the change date; an earlier or same-dated change
    overwrites the open version's attributes.  ``normalize`` gives the form in
    which an attribute is compared and written by a change (e.g. a trimmed
    name).

    The sequential rule reduces to per-day facts, all computed with windows
    over the (small) change rows of each key: the attributes in force after a
    day are those of its last change, and a day opens a version exactly when
    one of its changes differs from the attributes in force at its start.
    """
    normalize = normalize or {}
    norm = {a: normalize.get(a, F.col(a)) for a in attrs}
    open_v = dim.filter(F.col("valid_to").isNull())
    base = open_v.select(key, F.col("valid_from").alias("_f0"),
                         *[norm[a].alias(f"_o_{a}") for a in attrs])
    ch = (changes.select(key, "change_date", "received_at", *[norm[a].alias(a) for a in attrs])
          .join(base, on=key, how="inner"))

    # Changes dated on or before the open version's start overwrite it.
    early = ch.filter(F.col("change_date") <= F.col("_f0"))
    early_any_diff = F.lit(False)
    for a in attrs:
        early_any_diff = early_any_diff | ~F.col(a).eqNullSafe(F.col(f"_o_{a}"))
    early_last = (early.withColumn("_d", early_any_diff.cast("int"))
                  .withColumn("_r", F.row_number().over(
                      Window.partitionBy(key).orderBy(F.desc("change_date"), F.desc("received_at"))))
                  .withColumn("_overwritten", F.max("_d").over(Window.partitionBy(key)) == 1)
                  .filter("_r = 1")
                  .select(key, "_overwritten", *[F.col(a).alias(f"_e_{a}") for a in attrs]))
    state0 = base.join(early_last, on=key, how="left")
    for a in attrs:
        state0 = state0.withColumn(
            f"_s_{a}", F.when(F.coalesce(F.col("_overwritten"), F.lit(False)), F.col(f"_e_{a}"))
            .otherwise(F.col(f"_o_{a}")))
    state0 = state0.select(key, F.coalesce("_overwritten", F.lit(False)).alias("_overwritten"),
                           *[f"_s_{a}" for a in attrs])

    late = ch.filter(F.col("change_date") > F.col("_f0"))
    last_in_day = Window.partitionBy(key, "change_date").orderBy(F.desc("received_at"))
    day_last = (late.withColumn("_r", F.row_number().over(last_in_day)).filter("_r = 1")
                .select(key, "change_date", *[F.col(a).alias(f"_d_{a}") for a in attrs])
                .join(state0, on=key, how="inner"))
    wd = Window.partitionBy(key).orderBy("change_date")
    first_day = F.row_number().over(wd) == 1
    for a in attrs:
        day_last = day_last.withColumn(
            f"_p_{a}", F.when(first_day, F.col(f"_s_{a}")).otherwise(F.lag(f"_d_{a}").over(wd)))
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"_p_{a}"))
    opened_days = (late.join(day_last.select(key, "change_date", *[f"_p_{a}" for a in attrs]),
                             on=[key, "change_date"])
                   .groupBy(key, "change_date").agg(F.max(differs.cast("int")).alias("_opens"))
                   .filter("_opens = 1").select(key, "change_date"))

    first_open = opened_days.groupBy(key).agg(F.min("change_date").alias("_first_open"))
    old_open = open_v.join(state0, on=key, how="left").join(first_open, on=key, how="left")
    for a in attrs:
        old_open = old_open.withColumn(a, F.when(F.col("_overwritten"), F.col(f"_s_{a}"))
                                       .otherwise(F.col(a)))
    old_open = (old_open.withColumn("valid_to", F.col("_first_open"))
                .withColumn("is_current", F.col("_first_open").isNull())
                .select(*dim.columns))

    wn = Window.partitionBy(key).orderBy("change_date")
    opened = (day_last.join(opened_days, on=[key, "change_date"], how="left_semi")
              .join(open_v.drop(*attrs, "valid_from", "valid_to", "is_current"), on=key)
              .withColumn("valid_from", F.col("change_date"))
              .withColumn("valid_to", F.lead("change_date").over(wn))
              .withColumn("is_current", F.col("valid_to").isNull()))
    for a in attrs:
        opened = opened.withColumn(a, F.col(f"_d_{a}"))
    opened = opened.withColumn("security_key", new_key).select(*dim.columns)
    closed_before = dim.filter(F.col("valid_to").isNotNull())
    return closed_before.unionByName(old_open).unionByName(opened)
