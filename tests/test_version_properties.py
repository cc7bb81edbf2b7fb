"""Properties of the version merge over generated load histories."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import feed
from tempora.operators.versioning import merge_versions, version_history

KEY = ["security_id", "price_date"]
TRACKED = ["open", "high", "low", "close", "volume"]
START = dt.datetime(2024, 1, 1, 18, 0)

# Generated loads: per row a key, a close (NULL allowed) and a volume, applied in arrival order.
LOADS = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([None, 1, 2, 3]), st.sampled_from([10, 20])),
                 min_size=1, max_size=12)


def _order():
    return [F.col("arrived_at"), F.col("source_file"), F.col("close").asc_nulls_last(),
            F.col("volume").asc_nulls_last()]


def _frame(spark, loads):
    return feed(spark, "price_feed", [
        {"security_id": sid, "price_date": dt.date(2024, 1, 2), "close": None if c is None else Decimal(c),
         "volume": v, "source_file": f"f{i:03d}", "arrived_at": START + dt.timedelta(hours=i)}
        for i, (sid, c, v) in enumerate(loads)])


def _bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(loads=LOADS, cut=st.integers(min_value=0, max_value=12))
def test_incremental_merge_equals_full_history(spark, loads, cut):
    rows = _frame(spark, loads)
    split = START + dt.timedelta(hours=cut)
    first = rows.filter(F.col("arrived_at") < F.lit(split))
    later = rows.filter(F.col("arrived_at") >= F.lit(split))
    merged = merge_versions(version_history(first, KEY, _order(), TRACKED), later, KEY,
                            [F.col("arrived_at"), F.col("source_file"), F.col("close"), F.col("volume")], TRACKED)
    assert _bag(merged) == _bag(version_history(rows, KEY, _order(), TRACKED))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(loads=LOADS)
def test_each_key_has_one_open_version_and_no_overlap(spark, loads):
    versions = version_history(_frame(spark, loads), KEY, _order(), TRACKED).collect()
    by_key = {}
    for v in versions:
        by_key.setdefault(v["security_id"], []).append(v)
    for vs in by_key.values():
        vs.sort(key=lambda v: v["valid_from"])
        assert sum(1 for v in vs if v["is_current"]) == 1
        for earlier, later in zip(vs, vs[1:]):
            assert earlier["valid_to"] == later["valid_from"]
