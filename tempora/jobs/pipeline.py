"""Whole-warehouse jobs: the mart refresh and the daily chain from raw feeds to marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.jobs.context import FINANCIAL_FACT_RANGE, PRICE_FACT_RANGE, Warehouse
from tempora.jobs.quality import financial_file_verdicts, price_file_verdicts
from tempora.jobs.reference import FLOW_FACT_RANGE, fact_institutional_flows, vault_prices
from tempora.plans import financials as fin
from tempora.plans import marts, prices
from tempora.plans.securities import current_members
from tempora.plans.staging import stage_prices
from tempora.sources.store import TableStore

MART_NAMES = ["mv_precomputed_ratios", "mv_rolling_returns", "mv_current_index_constituents",
              "mv_sector_aggregates", "mv_market_cap_rankings"]


def build_marts(price_fact: DataFrame, fin_fact: DataFrame, security_master: DataFrame,
                index_membership: DataFrame) -> dict[str, DataFrame]:
    """The five marts as DataFrames over the given facts."""
    ratio = fin.ratios(fin_fact)
    growth = fin.revenue_growth(fin_fact).drop("publication_date", "revenue")
    return {
        "mv_precomputed_ratios": ratio.join(growth, ["security_id", "reporting_period_end"], "left"),
        "mv_rolling_returns": marts.returns_and_risk(price_fact),
        "mv_current_index_constituents": current_members(index_membership, security_master),
        "mv_sector_aggregates": marts.sector_daily_aggregates(price_fact, security_master),
        "mv_market_cap_rankings": marts.market_cap_rankings(price_fact, fin_fact, security_master),
    }


def write_marts(spark: SparkSession, store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Overwrite every mart, log the refresh with row counts, and return (mart_name, row_count)."""
    started = dt.datetime.now()
    counts = []
    for name, df in tables.items():
        written = store.overwrite(df, f"presentation/{name}")
        counts.append((name, written.count()))
    result = spark.createDataFrame(counts, "mart_name string, row_count bigint")
    store.log_run("refresh_all_materialized_views", "SUCCESS", sum(n for _, n in counts), started,
                  ", ".join(f"{n}={c}" for n, c in counts))
    return result


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five marts together as full overwrites and record the refresh."""
    wh = Warehouse(spark, data_dir)
    tables = build_marts(wh.price_fact, wh.financial_fact, wh.feeds.security_master, wh.feeds.index_membership)
    return write_marts(spark, TableStore(spark), tables)


def price_feed_to_marts(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31",
                        load_ts: dt.datetime = dt.datetime(2025, 1, 2)) -> DataFrame:
    """The daily chain: validate files, stage valid ones, version prices, adjust, load facts, rebuild marts.

    Returns one row per step with the rows it produced.
    """
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark)
    feeds = wh.feeds
    steps = []

    verdicts = store.overwrite(price_file_verdicts(spark, feeds.price_feed, as_of), "control/price_file_verdicts")
    valid_files = verdicts.filter("is_valid").select("source_file")
    valid_prices = feeds.price_feed.join(valid_files, "source_file", "left_semi")
    steps.append(("validate_price_files", verdicts.count()))

    stage_prices(spark, valid_prices, store, load_ts)
    staged = store.read("staging/stg_daily_prices") if store.exists("staging/stg_daily_prices") \
        else valid_prices.limit(0)
    steps.append(("stage_daily_prices", staged.count()))

    vault = store.write_version(vault_prices(valid_prices), "integration/vault_prices")
    steps.append(("upsert_vault_prices", vault.count()))

    fin_verdicts = financial_file_verdicts(spark, feeds.financial_feed, as_of)
    valid_statements = feeds.financial_feed.join(fin_verdicts.filter("is_valid").select("source_file"),
                                                 "source_file", "left_semi")
    fin_vault = store.write_version(fin.vault_financials(valid_statements), "integration/vault_financials")
    steps.append(("upsert_vault_financials", fin_vault.count()))

    known = prices.known_prices(valid_prices.select(*feeds.price_feed.columns))
    adjusted = prices.adjust_prices(known, prices.action_factors(feeds.corporate_action_feed, known))
    price_fact = store.replace_range(
        prices.fact_daily_prices(adjusted, feeds.security_master, *PRICE_FACT_RANGE),
        "presentation/fact_daily_prices", "price_date", *PRICE_FACT_RANGE).drop("year")
    steps.append(("load_fact_daily_prices", price_fact.count()))
    fin_fact = store.replace_range(
        fin.fact_quarterly_financials(fin_vault, feeds.security_master, *FINANCIAL_FACT_RANGE),
        "presentation/fact_quarterly_financials", "reporting_period_end", *FINANCIAL_FACT_RANGE).drop("year")
    steps.append(("load_fact_quarterly_financials", fin_fact.count()))
    flow_fact = store.replace_range(
        fact_institutional_flows(feeds.flow_feed, feeds.security_master, *FLOW_FACT_RANGE),
        "presentation/fact_institutional_flows", "flow_date", *FLOW_FACT_RANGE).drop("year")
    steps.append(("load_fact_institutional_flows", flow_fact.count()))

    refreshed = write_marts(spark, store, build_marts(price_fact, fin_fact, feeds.security_master,
                                                      feeds.index_membership))
    steps += [(f"refresh:{r['mart_name']}", r["row_count"]) for r in refreshed.collect()]
    return spark.createDataFrame(steps, "step string, row_count bigint").withColumn(
        "step_order", F.monotonically_increasing_id())
