"""The return mart holds returns and risk side by side, each as computed alone."""

from __future__ import annotations

import datetime as dt

from tempora.plans import marts


def test_returns_and_risk_equal_the_separate_columns(spark):
    day = dt.date(2024, 1, 1)
    fact = spark.createDataFrame(
        [(s, day + dt.timedelta(days=i), 100.0 + i * k, i * k / 100 if i else None, 1000 + i)
         for s, k in (("A", 1), ("B", 3)) for i in range(30)],
        "security_id string, price_date date, close_price double, price_change_pct double, volume bigint")
    apart = marts.rolling_returns(fact).join(marts.rolling_risk(fact), ["security_id", "price_date"])
    together = marts.returns_and_risk(fact)
    assert sorted(map(str, together.collect())) == sorted(map(str, apart.select(*together.columns).collect()))
    assert together.filter("security_id = 'A' AND return_1m IS NOT NULL").count() == 9
