"""A vault fed in batches equals the vault of all rows, whatever the order of files and however often a batch comes."""

from __future__ import annotations

from decimal import Decimal

from rows import d, feed, ts
from tempora.plans.financials import vault_financials
from tempora.session import run_folder
from tempora.sources.states import StateStore
from tempora.streaming.vaults import FINANCIALS, apply_batch


def _statement(file, hour, revenue, security="AAA", published="2024-02-01"):
    return {"security_id": security, "reporting_period_end": d("2023-12-31"), "publication_date": d(published), "revenue": Decimal(revenue),
            "total_assets": Decimal(1), "source_file": file, "arrived_at": ts(f"2024-03-01 {hour:02}:00:00")}


def _bag(df):
    return sorted(map(str, df.collect()))


def test_late_rows_open_the_versions_they_would_have(spark):
    # Made-up files; the third one's row lies between two equal ones, and the last one is invalid.
    files = [[_statement("a", 1, 5), _statement("a", 3, 5)], [_statement("b", 5, 7), _statement("b", 1, 1, "BBB")], [_statement("c", 2, 6)],
             [_statement("bad", 4, 9), _statement("bad", 4, 9, published="2023-01-01")]]
    store = StateStore(spark, run_folder(spark, "lasting"))
    for number, rows in enumerate(files):
        for _ in range(2):
            apply_batch(store, FINANCIALS, feed(spark, "financial_feed", rows), number)
    store.load()
    expected = vault_financials(feed(spark, "financial_feed", [r for rows in files[:3] for r in rows]))
    vault = store.table("financial_feed_vault")
    assert _bag(vault.select(*expected.columns)) == _bag(expected) and vault.filter("security_id = 'AAA'").count() == 4
    assert store.table("financial_feed_quarantine").count() == 2
    assert [r["source_file"] for r in store.table("financial_feed_dead_letters").collect()] == ["bad"]
    assert store.runs().count() == len(files)
