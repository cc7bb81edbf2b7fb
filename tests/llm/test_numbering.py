"""Rows are numbered within their groups where they lie."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tempora.llm.tables import numbered_within


def test_numbers_have_no_gaps_and_rows_are_not_shuffled(spark):
    rows = spark.range(0, 1000, numPartitions=5).withColumn("kind", F.when(F.col("id") % 3 > 0, F.concat(F.lit("k"), F.col("id") % 3)))
    out = numbered_within(rows, "kind", "n", "numbering")
    found = defaultdict(list)
    for r in out.collect():
        found[r["kind"]].append(r["n"])
    assert {k: sorted(v) for k, v in found.items()} == {None: list(range(334)), "k1": list(range(333)), "k2": list(range(333))}
    assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
