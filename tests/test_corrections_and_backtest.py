"""Pushed-through corrections equal full rebuilds; a backtest month sees only what had arrived by then."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tempora.jobs import research
from tempora.jobs.context import PRICE_FACT_RANGE
from tempora.plans import marts, prices
from tempora.sources.tables import Feeds

RETURNS = [f"return_{name}" for name, _ in marts.RETURN_HORIZONS]


def _rebuilt(feeds, known, row, close):
    """Returns of the corrected security, and the sector's mean change on the day, with ``close`` at the corrected day."""
    at = (F.col("security_id") == row["security_id"]) & (F.col("price_date") == F.lit(row["price_date"]))
    changed = known.withColumn("close", F.when(at, F.lit(close)).otherwise(F.col("close")).cast("decimal(18,4)"))
    factors = prices.action_factors(feeds.corporate_action_feed, changed)
    fact = prices.fact_daily_prices(prices.adjust_prices(changed, factors), feeds.security_master, *PRICE_FACT_RANGE)
    own = {r["price_date"]: r for r in marts.rolling_returns(fact.filter(F.col("security_id") == row["security_id"])).collect()}
    day = marts.sector_daily_aggregates(fact.filter(F.col("price_date") == F.lit(row["price_date"])), feeds.security_master)
    sector = marts.current_securities(feeds.security_master).filter(F.col("security_id") == row["security_id"]).first()["sector"]
    return own, day.filter(F.col("sector").eqNullSafe(sector)).first()["avg_change_pct"]


def test_corrections_change_what_a_full_rebuild_changes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feeds = Feeds(spark, folder)
    found = research.late_correction_impact(spark, folder).orderBy(F.desc("changed_return_rows"), "price_date").collect()
    assert found
    known = prices.known_prices(feeds.price_feed).select("security_id", "price_date", "open", "high", "low", "close", "volume").persist()
    for row in [found[0], found[len(found) // 2], found[-1]]:
        (old, old_sector), (new, new_sector) = (_rebuilt(feeds, known, row, row[c]) for c in ("old_close", "new_close"))
        assert row["old_return_1d"] == pytest.approx(old[row["price_date"]]["return_1d"])
        assert row["new_return_1d"] == pytest.approx(new[row["price_date"]]["return_1d"])
        assert (row["old_sector_change_pct"], row["new_sector_change_pct"]) == (pytest.approx(old_sector), pytest.approx(new_sector))
        moves = []
        for day in (d for d in old if d < row["corrected_at"].date()):
            pairs = [(old[day][c], new[day][c]) for c in RETURNS]
            moved = [abs(a - b) for a, b in pairs if a is not None and b is not None]
            if any((a is None) != (b is None) for a, b in pairs) or max(moved, default=0) > 1e-9:
                moves.append(max(moved, default=None))
        assert row["changed_return_rows"] == len(moves)
        assert row["max_return_change"] == (pytest.approx(max(moves)) if moves else None)
    known.unpersist()


def _picks(df, month):
    return {r["security_id"] for r in df.filter(F.col("picked") & (F.col("month_end") == month)).collect()}
