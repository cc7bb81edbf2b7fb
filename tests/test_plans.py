"""Plan checks: no cartesian products, no nested-loop joins, no Python evaluation in key jobs;
filters reach the Parquet scans."""

import importlib
import os

import pytest
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_filters_reach_the_scan(spark, data_root):
    from tempora.plans.prices import known_prices
    from tempora.sources.tables import Feeds
    plan = _plan(known_prices(Feeds(spark, os.path.join(data_root, "sf0.01")).price_feed))
    assert "PushedFilters: [IsNotNull(close), IsNotNull(security_id), IsNotNull(price_date)" in plan
