"""Studies and audits against plain versions of them, worked out in pandas or from the rows of the time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tempora.functions.columns import ts_lit
from tempora.jobs import audits, comparisons, market, studies
from tempora.plans import prices
from tempora.plans import financials as fin
from tempora.sources.tables import Feeds


def test_rows_outside_membership_are_the_yearly_lookahead_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = audits.audit_index_panel_rows(spark, folder).filter("outside_membership").groupBy("index_name", F.year("price_date").alias("year")).count()
    counted = {(r["index_name"], r["year"]): r["count"] for r in rows.collect()}
    yearly = comparisons.survivorship_bias_by_index(spark, folder).filter("lookahead_rows > 0").collect()
    assert counted and counted == {(r["index_name"], r["year"]): r["lookahead_rows"] for r in yearly}


def _screen_inputs(feeds, arrived, month, half_year_before):
    """Per security: the closes at both ends, the factors between them and the statement, from the rows that ``arrived``."""
    known = prices.known_prices(feeds.price_feed.filter(arrived))
    ends = [{r["security_id"]: tuple(r["p"]) for r in known.filter(F.col("price_date") <= F.lit(d).cast("date")).groupBy("security_id").agg(
        F.max(F.struct("price_date", "close")).alias("p")).collect()} for d in (half_year_before, month)]
    acts = prices.action_factors(feeds.corporate_action_feed.filter(arrived), known).filter("factor IS NOT NULL").collect()
    told = fin.keyed_statements(feeds.financial_feed.filter(arrived)).filter(F.col("publication_date") <= F.lit(month).cast("date"))
    statements = {r["security_id"]: (r["s"][0], r["s"][1], r["s"][5], r["s"][6]) for r in told.groupBy("security_id").agg(F.max(F.struct(
        "reporting_period_end", "publication_date", "arrived_at", "source_file", "hash_diff", "net_income", "total_equity")).alias("s")).collect()}
    out = {}
    for security in ends[1].keys() | statements.keys():
        a, b = (e.get(security) for e in ends)
        between = sorted((x["ex_date"], x["action_type"], x["factor"]) for x in acts if a and x["security_id"] == security and a[0] < x["ex_date"] <= b[0])
        out[security] = ((a, b), between, statements.get(security))
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reruns_differ_where_the_rows_of_then_differ(spark, data_root, data):
    folder = os.path.join(data_root, data)
    feeds = Feeds(spark, folder)
    found = studies.explain_backtest_reruns(spark, folder).persist()
    for month, half_year_before in (("2012-05-31", "2011-11-30"), ("2023-08-31", "2023-02-28")):
        arrived = F.col("arrived_at") < ts_lit(f"{month} 00:00:00") + F.expr("interval 1 day")
        then, today = (_screen_inputs(feeds, rows, month, half_year_before) for rows in (arrived, F.lit(True)))
        nothing = ((None, None), [], None)
        expected = {s: tuple(x != y for x, y in zip(then.get(s, nothing), today.get(s, nothing))) for s in then.keys() | today.keys()}
        rows = found.filter(F.col("month_end") == month).collect()
        assert {r["security_id"]: (r["price_changed"], r["action_changed"], r["statement_changed"]) for r in rows} == {
            s: e for s, e in expected.items() if any(e)}
    assert found.count()
    found.unpersist()


def test_the_series_of_one_security_is_read_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    whole = [tuple(r) for r in market.price_series(spark, folder).collect()]
    one = whole[0][0]
    series = market.price_series(spark, folder, securities=[one])
    assert sorted(map(tuple, series.collect())) == sorted(r for r in whole if r[0] == one)
    assert f"EqualTo(security_id,{one})" in series._jdf.queryExecution().toString()
