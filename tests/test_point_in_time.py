"""Point-in-time views: restatements, membership intervals, CAGR, as-of joins without look-ahead."""

from decimal import Decimal

import pytest

from rows import d, feed, ts
from tempora.jobs.statements import statements_known_at_prices
from tempora.plans import financials as fin
from tempora.plans.prices import known_prices


def _restated(spark):
    base = {"security_id": "S", "reporting_period_end": d("2022-12-31"), "source_file": "q"}
    return feed(spark, "financial_feed", [
        {**base, "publication_date": d("2023-04-15"), "revenue": Decimal("1000"), "arrived_at": ts("2023-04-15 20:00")},
        {**base, "publication_date": d("2023-07-20"), "revenue": Decimal("950"), "arrived_at": ts("2023-07-20 20:00")},
    ])


def test_restatement_replaces_original_only_once_public(spark):
    rows = _restated(spark)
    assert fin.latest_known(rows, "2023-04-14").count() == 0
    assert fin.latest_known(rows, "2023-04-30").first()["revenue"] == Decimal("1000.00")
    assert fin.latest_known(rows, "2023-08-31").first()["revenue"] == Decimal("950.00")


def test_revenue_cagr_doubling_over_five_years(spark):
    base = {"security_id": "S", "source_file": "q", "arrived_at": ts("2022-01-01")}
    rows = feed(spark, "financial_feed", [
        {**base, "reporting_period_end": d("2017-09-30"), "publication_date": d("2017-11-01"), "revenue": Decimal("100")},
        {**base, "reporting_period_end": d("2022-03-31"), "publication_date": d("2022-05-01"), "revenue": Decimal("200")},
    ])
    got = fin.revenue_cagr(fin.vault_financials(rows), 5, "2022-06-30").first()
    assert got["cagr_pct"] == pytest.approx(14.8698, abs=1e-4)


def test_asof_join_never_sees_later_publications(spark):
    price_rows = feed(spark, "price_feed", [
        {"security_id": "S", "price_date": d(day), "close": Decimal("10"), "source_file": "p", "arrived_at": ts("2024-01-01")}
        for day in ("2023-04-14", "2023-04-30", "2023-08-31")])
    known = known_prices(price_rows).select("security_id", "price_date", "close")
    base = _restated(spark)
    later = feed(spark, "financial_feed", [
        {"security_id": "S", "reporting_period_end": d("2023-06-30"), "publication_date": d("2023-09-15"),
         "revenue": Decimal("1"), "source_file": "q2", "arrived_at": ts("2023-09-15 20:00")},
        {"security_id": "S", "reporting_period_end": d("2021-12-31"), "publication_date": d("2023-08-01"),
         "revenue": Decimal("7"), "source_file": "q3", "arrived_at": ts("2023-08-01 20:00")}])
    payload = ["reporting_period_end", "publication_date", "revenue"]
    first = {r["price_date"]: r["revenue"] for r in statements_known_at_prices(known, base, payload).collect()}
    second = {r["price_date"]: r["revenue"] for r in
              statements_known_at_prices(known, base.unionByName(later), payload).collect()}
    assert first == {d("2023-04-14"): None, d("2023-04-30"): Decimal("1000.00"), d("2023-08-31"): Decimal("950.00")}
    assert second == first


def test_asof_reaches_rows_years_after_the_last_publication(spark):
    price_rows = feed(spark, "price_feed", [
        {"security_id": "S", "price_date": d(day), "close": Decimal("10"), "source_file": "p", "arrived_at": ts("2024-01-01")}
        for day in ("2023-08-31", "2026-03-02", "2040-01-02")])
    known = known_prices(price_rows).select("security_id", "price_date", "close")
    got = {r["price_date"]: r["revenue"] for r in
           statements_known_at_prices(known, _restated(spark), ["revenue"]).collect()}
    assert got == {d("2023-08-31"): Decimal("950.00"), d("2026-03-02"): Decimal("950.00"),
                   d("2040-01-02"): Decimal("950.00")}
