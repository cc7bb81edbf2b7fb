"""Incremental runs on a lasting store end with the tables of one full load, whatever happens between them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tempora.jobs import incremental
from tempora.jobs.market import load_fact_daily_prices
from tempora.jobs.reference import load_fact_institutional_flows, upsert_vault_flows, upsert_vault_prices
from tempora.jobs.statements import load_fact_quarterly_financials, upsert_vault_financials
from tempora.session import run_folder
from tempora.sources.states import StateStore
from tempora.sources.tables import Feeds

from compare import assert_same_rows

FULL_LOADS = {"vault_prices": upsert_vault_prices, "vault_financials": upsert_vault_financials, "vault_flows": upsert_vault_flows,
              "fact_daily_prices": load_fact_daily_prices, "fact_quarterly_financials": load_fact_quarterly_financials,
              "fact_institutional_flows": load_fact_institutional_flows}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_runs_end_with_the_tables_of_a_full_load(spark, data_root, data):
    folder, root = os.path.join(data_root, data), run_folder(spark, "lasting")
    out = {(r["run"], r["table_name"]): r for r in incremental.incremental_warehouse_runs(spark, folder, root=root).collect()}
    store = StateStore(spark, root)
    for name, job in FULL_LOADS.items():
        full = job(spark, folder)
        assert_same_rows([tuple(r) for r in store.table(name).select(*full.columns).collect()], [tuple(r) for r in full.collect()], full.columns)
        assert out[4, name]["row_count"] == out[5, name]["row_count"] == full.count()
        assert out[5, name]["delivered_rows"] == 0
    feeds = Feeds(spark, folder)
    assert sum(out[run, "vault_prices"]["delivered_rows"] for run in range(1, 6)) == feeds.price_feed.count()
    assert store.runs().count() == 5 * len(FULL_LOADS)


def _prices(spark, *rows):
    return spark.createDataFrame([(d, float(n)) for d, n in rows], "day string, n double")


def test_a_stop_leaves_the_state_before_and_a_second_writer_fails(spark):
    root = run_folder(spark, "lasting")
    first = StateStore(spark, root).change()
    first.replace("t", _prices(spark, ("a", 1), ("b", 2)).selectExpr("*", "day AS p"), "p")
    other = StateStore(spark, root).change()
    first.positions["feed"] = dt.datetime(2024, 1, 1)
    first.commit()
    stopped = StateStore(spark, root).change()
    stopped.replace("t", _prices(spark, ("a", 9)).selectExpr("*", "day AS p"), "p")
    store = StateStore(spark, root)
    assert sorted(map(tuple, store.table("t").collect())) == [("a", 1.0), ("b", 2.0)] and store.positions == {"feed": dt.datetime(2024, 1, 1)}
    with pytest.raises(Exception, match="(?i)exists"):
        other.commit()
    stopped.commit()
    assert sorted(map(tuple, StateStore(spark, root).table("t").collect())) == [("a", 9.0), ("b", 2.0)]


def test_a_stored_table_that_cannot_be_read_is_an_error(spark):
    root = run_folder(spark, "lasting")
    change = StateStore(spark, root).change()
    change.replace("t", _prices(spark, ("a", 1)).selectExpr("*", "day AS p"), "p")
    change.parts["t"]["b"] = change.parts["t"]["a"]._replace(path=f"{root}/data/t/nowhere")
    change.commit()
    with pytest.raises(Exception, match="(?i)not.*exist"):
        StateStore(spark, root).table("t").count()
    with pytest.raises(LookupError):
        StateStore(spark, root).table("u")
