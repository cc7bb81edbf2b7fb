"""Corporate-action factors and the adjustment of price history."""

import datetime as dt
from decimal import Decimal

import pytest

from rows import d, feed, ts
from tempora.plans import prices


def _prices(spark, security, days, close=100, volume=900):
    return feed(spark, "price_feed", [
        {"security_id": security, "price_date": day, "open": Decimal(close), "high": Decimal(close),
         "low": Decimal(close), "close": Decimal(close), "volume": volume, "source_file": "f", "arrived_at": ts("2024-03-01")}
        for day in days])


def _days(start, end):
    out, day = [], d(start)
    while day <= d(end):
        out.append(day)
        day += dt.timedelta(days=1)
    return out


def test_factor_examples(spark):
    acts = feed(spark, "corporate_action_feed", [
        {"security_id": "S", "action_type": "SPLIT", "ex_date": d("2024-01-10"), "split_ratio_from": 1,
         "split_ratio_to": 2, "source_file": "a", "arrived_at": ts("2024-01-01")},
        {"security_id": "S", "action_type": " dividend ", "ex_date": d("2024-01-11"),
         "dividend_amount": Decimal("10"), "source_file": "a", "arrived_at": ts("2024-01-01")},
        {"security_id": "S", "action_type": "BONUS", "ex_date": d("2024-01-12"), "bonus_ratio_from": 1,
         "bonus_ratio_to": 1, "source_file": "a", "arrived_at": ts("2024-01-01")},
        {"security_id": "S", "action_type": "RIGHTS", "ex_date": d("2024-01-13"), "source_file": "a",
         "arrived_at": ts("2024-01-01")},
        {"security_id": "S", "action_type": "SPLIT", "ex_date": d("2024-01-14"), "split_ratio_from": 1,
         "split_ratio_to": 0, "source_file": "a", "arrived_at": ts("2024-01-01")},
    ])
    known = prices.known_prices(_prices(spark, "S", _days("2024-01-01", "2024-01-20")))
    got = {r["ex_date"].day: r["factor"] for r in prices.action_factors(acts, known).collect()}
    assert got[10] == pytest.approx(0.5)
    assert got[11] == pytest.approx(0.9)
    assert got[12] == pytest.approx(0.5)
    assert got[13] == pytest.approx(1.0)
    assert got[14] is None


def test_two_actions_adjust_earlier_prices(spark):
    days = _days("2024-01-10", "2024-02-05")
    acts = feed(spark, "corporate_action_feed", [
        {"security_id": "S", "action_type": "SPLIT", "ex_date": d("2024-01-15"), "split_ratio_from": 1,
         "split_ratio_to": 2, "source_file": "a", "arrived_at": ts("2024-01-01")},
        {"security_id": "S", "action_type": "DIVIDEND", "ex_date": d("2024-02-01"),
         "dividend_amount": Decimal("10"), "source_file": "a", "arrived_at": ts("2024-01-01")},
    ])
    adjusted = prices.adjusted_prices(_prices(spark, "S", days), acts)
    rows = {r["price_date"]: r for r in adjusted.collect()}
    assert len(rows) == len(days)
    assert rows[d("2024-01-14")]["adj_close"] == pytest.approx(45.0)
    assert rows[d("2024-01-14")]["adj_volume"] == 2000
    assert rows[d("2024-01-15")]["adj_close"] == pytest.approx(90.0)
    assert rows[d("2024-01-15")]["adj_volume"] == 1000
    assert rows[d("2024-02-01")]["adj_close"] == pytest.approx(100.0)
    assert rows[d("2024-02-01")]["adj_volume"] == 900


def test_known_prices_keep_latest_arrival_and_exact_ids(spark):
    feed_rows = feed(spark, "price_feed", [
        {"security_id": "S", "price_date": d("2024-01-02"), "close": Decimal("10"), "source_file": "a",
         "arrived_at": ts("2024-01-02 18:00")},
        {"security_id": "S", "price_date": d("2024-01-02"), "close": Decimal("11"), "source_file": "a_c1",
         "arrived_at": ts("2024-01-20 18:00")},
        {"security_id": " S ", "price_date": d("2024-01-02"), "close": Decimal("12"), "source_file": "b",
         "arrived_at": ts("2024-01-02 18:00")},
        {"security_id": "S", "price_date": d("2024-01-03"), "close": Decimal("-1"), "source_file": "b",
         "arrived_at": ts("2024-01-03 18:00")},
    ])
    got = {(r["security_id"], r["price_date"]): r["close"] for r in prices.known_prices(feed_rows).collect()}
    assert got == {("S", d("2024-01-02")): Decimal("11.0000"), (" S ", d("2024-01-02")): Decimal("12.0000")}
