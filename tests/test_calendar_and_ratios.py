"""Trading calendar totals and links, and the ratio definitions."""

from decimal import Decimal

import pytest

from rows import d, feed
from tempora.plans import calendar as cal
from tempora.plans import financials as fin


def test_calendar_totals_without_extra_closures(spark):
    calendar = cal.trading_calendar(spark, feed(spark, "price_feed", []))
    overall = [r for r in cal.calendar_summary(spark, calendar).collect() if r["fiscal_year"] is None][0]
    assert (overall["total_days"], overall["trading_days"], overall["weekend_days"]) == (11323, 8019, 3236)


def test_fiscal_year_and_holiday_links(spark):
    calendar = cal.trading_calendar(spark, feed(spark, "price_feed", []))
    rows = {r["calendar_date"]: r for r in calendar.filter(
        "calendar_date IN (DATE'2024-03-31', DATE'2024-04-01', DATE'2024-01-25')").collect()}
    march, april = rows[d("2024-03-31")], rows[d("2024-04-01")]
    assert (march["fiscal_year"], march["fiscal_quarter"], march["fiscal_month"]) == (2023, 4, 12)
    assert (april["fiscal_year"], april["fiscal_quarter"], april["fiscal_month"]) == (2024, 1, 1)
    assert rows[d("2024-01-25")]["next_trading_day"] == d("2024-01-29")
    assert march["day_name"] == "Sunday" and march["day_of_week"] == 0 and march["month_name"] == "March"


def test_ratio_definitions(spark):
    fact = spark.createDataFrame(
        [("S", d("2024-03-31"), d("2024-05-01"), Decimal("500"), None, Decimal("100"), None, Decimal("50"),
          Decimal("1000"), Decimal("400"), Decimal("600"))],
        "security_id string, reporting_period_end date, publication_date date, revenue decimal(18,2), "
        "gross_profit decimal(18,2), ebitda decimal(18,2), ebit decimal(18,2), net_income decimal(18,2), "
        "total_assets decimal(18,2), total_liabilities decimal(18,2), total_equity decimal(18,2)")
    r = fin.ratios(fact).first()
    assert r["ebitda_margin"] == pytest.approx(20)
    assert r["net_margin"] == pytest.approx(10)
    assert r["roa"] == pytest.approx(5)
    assert r["roe"] == pytest.approx(8.3333, abs=1e-4)
    assert r["debt_to_equity"] == pytest.approx(0.6667, abs=1e-4)
    assert r["gross_margin"] is None
