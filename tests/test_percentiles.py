"""Approximate per-user latency percentiles stay within the stated rank error."""

import os
from collections import defaultdict

from tempora.jobs.operations import query_latency_percentiles_approx
from tempora.sources.tables import Feeds


def test_percentiles_within_rank_bound(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    got = {r["user_name"]: r for r in query_latency_percentiles_approx(spark, sf).collect()}
    durations = defaultdict(list)
    counts = defaultdict(int)
    for r in Feeds(spark, sf).query_log.dropDuplicates(["query_id"]).select("user_name", "execution_time_ms").collect():
        counts[r[0]] += 1
        if r[1] is not None:
            durations[r[0]].append(r[1])
    assert set(got) == set(counts)
    for user, row in got.items():
        assert row["query_count"] == counts[user]
        values = durations[user]
        if not values:
            assert row["p50_ms"] is None
            continue
        n = len(values)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = row[col]
            assert v in values
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
