"""The version merge: sequential semantics as windows, idempotence, incremental equals full."""

from decimal import Decimal

from pyspark.sql import functions as F

from rows import d, feed, ts
from tempora.operators.versioning import merge_versions, version_history
from tempora.plans.financials import vault_financials

KEY = ["security_id", "price_date"]
TRACKED = ["open", "high", "low", "close", "volume"]
ORDER_COLS = ["arrived_at", "source_file", "close", "volume"]


def order():
    return [F.col(c) for c in ORDER_COLS]


def _rows(spark, closes):
    return feed(spark, "price_feed", [
        {"security_id": "S", "price_date": d("2024-01-02"), "close": None if c is None else Decimal(c),
         "volume": 1, "source_file": f"f{i}", "arrived_at": ts(f"2024-01-{i + 2:02d} 10:00")}
        for i, c in enumerate(closes)])


def test_a_a_b_a_gives_three_versions_last_current(spark):
    versions = version_history(_rows(spark, ["1", "1", "2", "1"]), KEY, order(), TRACKED).orderBy("valid_from").collect()
    assert [v["close"] for v in versions] == [Decimal("1.0000"), Decimal("2.0000"), Decimal("1.0000")]
    assert [v["is_current"] for v in versions] == [False, False, True]
    assert versions[0]["valid_to"] == versions[1]["valid_from"]
    assert versions[2]["valid_from"] == ts("2024-01-05 10:00")


def test_null_equals_only_null(spark):
    versions = version_history(_rows(spark, [None, None, "1", None]), KEY, order(), TRACKED).collect()
    assert len(versions) == 3


def test_reapplying_the_same_rows_adds_nothing(spark):
    rows = _rows(spark, ["1", "2", "2", "3"])
    once = version_history(rows, KEY, order(), TRACKED)
    twice = version_history(rows.unionByName(rows), KEY, order(), TRACKED)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_incremental_merge_equals_full_history(spark):
    rows = _rows(spark, ["1", "1", "2", "3", "3", "1"])
    first = rows.filter(F.col("arrived_at") < ts("2024-01-05"))
    later = rows.filter(F.col("arrived_at") >= ts("2024-01-05"))
    merged = merge_versions(version_history(first, KEY, order(), TRACKED), later, KEY, order(), TRACKED)
    full = version_history(rows, KEY, order(), TRACKED)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_financial_vault_keys_include_publication(spark):
    base = {"security_id": "S", "reporting_period_end": d("2022-12-31"), "source_file": "q"}
    fin = feed(spark, "financial_feed", [
        {**base, "publication_date": d("2023-04-15"), "revenue": Decimal("1000"), "arrived_at": ts("2023-04-15 20:00")},
        {**base, "publication_date": d("2023-07-20"), "revenue": Decimal("950"), "arrived_at": ts("2023-07-20 20:00")},
    ])
    vault = vault_financials(fin).collect()
    assert len(vault) == 2 and all(v["is_current"] for v in vault)
