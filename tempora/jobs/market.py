"""Price-side jobs: corporate actions, adjusted prices, the price fact and its marts.

Each job takes a Spark session and the folder holding the input feeds and
returns a DataFrame.  Jobs that maintain warehouse tables write them under the
session's shared folder first and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import date_lit, ts_lit
from tempora.jobs.context import PRICE_FACT_RANGE, Warehouse
from tempora.operators.keys import first_per_key, top_k_per_group
from tempora.plans import marts, prices
from tempora.plans.securities import members_as_of
from tempora.sources.store import TableStore

RELATIVE_FACTOR_TOLERANCE = 1e-12


def adjustment_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action's computed factor beside the vendor's; writes the integrated action table."""
    wh = Warehouse(spark, data_dir)
    out = wh.factors.select("security_id", "action_type", "ex_date", "prior_close", "factor", "vendor_factor")
    TableStore(spark).overwrite(wh.factors, "integration/corporate_actions")
    return out


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known price adjusted for later actions; writes the adjustment table by security."""
    wh = Warehouse(spark, data_dir)
    cols = ["security_id", "price_date", "unadjusted_close", "cumulative_factor",
            "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]
    store = TableStore(spark)
    written = store.overwrite(wh.adjusted.select(*cols).repartition("security_id"),
                              "integration/price_adjustments", sort_by=["security_id", "price_date"])
    return written.select(*cols)


def reconcile_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    diff = F.abs(F.col("factor") - F.col("vendor_factor").cast("double"))
    return (wh.factors.filter(F.col("vendor_factor").isNotNull())
            .select("security_id", "action_type", "ex_date", "factor", "vendor_factor",
                    diff.alias("abs_diff"), F.coalesce(diff <= 0.000001, F.lit(False)).alias("matches")))


def describe_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions newest first per security, with a readable label of their terms."""
    acts = prices.clean_actions(Warehouse(spark, data_dir).feeds.corporate_action_feed)
    t = F.col("action_type")
    label = (F.when(t == "SPLIT", F.concat_ws(":", F.col("split_ratio_from").cast("string"),
                                              F.col("split_ratio_to").cast("string")))
             .when(t == "BONUS", F.concat_ws(":", F.col("bonus_ratio_from").cast("string"),
                                             F.col("bonus_ratio_to").cast("string")))
             .when(t == "DIVIDEND", F.concat(F.lit("Rs "), F.col("dividend_amount").cast("decimal(18,4)")
                                             .cast("string")))
             .otherwise(F.col("details")))
    null_term = (F.when(t == "SPLIT", F.col("split_ratio_from").isNull() | F.col("split_ratio_to").isNull())
                 .when(t == "BONUS", F.col("bonus_ratio_from").isNull() | F.col("bonus_ratio_to").isNull())
                 .otherwise(F.lit(False)))
    rank = F.row_number().over(Window.partitionBy("security_id").orderBy(F.desc("ex_date"), F.asc_nulls_last("action_type")))
    return acts.select("security_id", rank.alias("rank_in_security"), "action_type", "ex_date",
                       "adjustment_factor", F.when(~null_term, label).alias("action_details"))


def rights_adjustment_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theoretical ex-rights price and its factor for each rights issue."""
    wh = Warehouse(spark, data_dir)
    r = wh.factors.filter(F.col("action_type") == "RIGHTS")
    mp = F.col("prior_close").cast("double")
    held, new = F.col("rights_ratio_to").cast("double"), F.col("rights_ratio_from").cast("double")
    terp = F.try_divide(mp * held + F.col("rights_price").cast("double") * new, held + new)
    return r.select("security_id", "ex_date", F.col("prior_close").alias("market_price"), "rights_price",
                    terp.alias("terp"), F.try_divide(terp, mp).alias("rights_factor"))


def load_fact_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted daily price fact for the full range; replaces the range and logs the load."""
    started = dt.datetime.now()
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark)
    table = store.replace_range(wh.price_fact, "presentation/fact_daily_prices", "price_date", *PRICE_FACT_RANGE)
    rows = table.filter(F.col("price_date").between(date_lit(PRICE_FACT_RANGE[0]), date_lit(PRICE_FACT_RANGE[1])))
    store.log_run("load_fact_daily_prices", "SUCCESS", rows.count(), started)
    return rows.drop("year")


def price_series(spark: SparkSession, data_dir: str, start: str = "2020-01-01", end: str = "2020-12-31",
                 adjusted: bool = True, securities: Sequence[str] | None = None) -> DataFrame:
    """Adjusted (or traded) daily OHLCV over an inclusive date range, of every security or only of those given.

    Given ids are looked for by the scan of the feeds, so files sorted by
    security are mostly skipped.
    """
    wh = Warehouse(spark, data_dir)
    if securities is None:
        rows = wh.adjusted
    else:
        prices_of, actions_of = (f.filter(F.col("security_id").isin(*securities)) for f in (wh.feeds.price_feed, wh.feeds.corporate_action_feed))
        rows = prices.adjusted_prices(prices_of, actions_of)
    adj = rows.filter(F.col("price_date").between(date_lit(start), date_lit(end)))
    pre = "adj_" if adjusted else ""
    return adj.select("security_id", "price_date", *[F.col(f"{pre}{c}").cast("double").alias(c) for c in
                                                     ["open", "high", "low", "close"]],
                      F.col(f"{pre}volume").alias("volume"), "unadjusted_close")


def monthly_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    rows = marts.with_current_attrs(wh.price_fact, wh.feeds.security_master, ["sector"])
    return rows.groupBy("security_id", F.trunc("price_date", "month").alias("month_start"), "sector").agg(
        F.count(F.lit(1)).alias("trading_days"), F.avg("close_price").alias("avg_close"),
        F.max("high_price").alias("max_high"), F.min("low_price").alias("min_low"),
        F.sum("volume").alias("total_volume"))


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).returns


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rolling_risk(Warehouse(spark, data_dir).price_fact)


def sector_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return marts.sector_daily_aggregates(wh.price_fact, wh.feeds.security_master)


def market_cap_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return marts.market_cap_rankings(wh.price_fact, wh.financial_fact, wh.feeds.security_master)


def top_performers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Best six-month returns on the latest trading date of the return mart."""
    r = Warehouse(spark, data_dir).returns
    latest = r.agg(F.max("price_date").alias("_d"))  # one row
    rows = r.join(F.broadcast(latest), r.price_date == F.col("_d")).filter(F.col("return_6m").isNotNull())
    ranked = rows.orderBy(F.desc("return_6m"), "security_id").limit(n)
    w = Window.orderBy(F.desc("return_6m"), "security_id")
    return ranked.select(F.row_number().over(w).alias("rank"), "security_id", "price_date", "close_price",
                         "return_6m")


def best_index_members_6m_return(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30",
                                 k: int = 10) -> DataFrame:
    """Members of each index on ``as_of`` ranked by split-adjusted six-month return.

    Each member's return row is its latest on or before the date (prices are
    sparse); members without one, or with no six-month return, drop.
    """
    wh = Warehouse(spark, data_dir)
    members = members_as_of(wh.feeds.index_membership, wh.feeds.security_master, as_of).select(
        "index_name", "security_id").distinct()
    member_ids = members.select("security_id").distinct()
    returns = wh.returns.join(member_ids, on="security_id", how="left_semi").filter(
        F.col("price_date") <= date_lit(as_of))
    latest = first_per_key(returns, ["security_id"], [F.desc("price_date")])
    rows = members.join(latest, on="security_id", how="inner").filter(F.col("return_6m").isNotNull())
    top = top_k_per_group(rows, ["index_name"], [F.desc("return_6m"), F.asc("security_id")], k)
    return top.select("index_name", "rank", "security_id", "price_date", "close_price", "return_6m")


def rebuild_after_corporate_action(spark: SparkSession, data_dir: str,
                                   cutoff: str = "2024-06-30 00:00:00") -> DataFrame:
    """Re-adjust the whole history of securities with newly arrived actions.

    Factors are computed from the actions known before ``cutoff`` and from all
    actions; for each affected security every price whose factor changed is
    reported, and the affected securities' adjusted rows are rewritten.
    """
    wh = Warehouse(spark, data_dir)
    cut = ts_lit(cutoff)
    feed = wh.feeds.corporate_action_feed
    old_feed = feed.filter(F.col("arrived_at") < cut)
    affected = (feed.filter((F.col("arrived_at") >= cut) & F.col("security_id").isNotNull())
                .select("security_id").distinct())
    known = wh.known_prices.join(affected, on="security_id", how="left_semi")
    old = prices.adjust_prices(known, prices.action_factors(old_feed, known)).select(
        "security_id", "price_date", F.col("cumulative_factor").alias("old_factor"))
    new = prices.adjust_prices(known, prices.action_factors(feed, known)).select(
        "security_id", "price_date", "close", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
        F.col("cumulative_factor").alias("new_factor"))
    both = new.join(old, on=["security_id", "price_date"], how="inner")
    changed = both.filter(F.abs(F.col("new_factor") - F.col("old_factor"))
                          > RELATIVE_FACTOR_TOLERANCE * F.greatest(F.abs("new_factor"), F.abs("old_factor")))
    store = TableStore(spark)
    store.overwrite(new.drop("close"), "integration/price_adjustments_rebuilt", partition_by=None)
    return changed.select("security_id", "price_date", "old_factor", "new_factor",
                          (F.col("close").cast("double") * F.col("new_factor")).alias("new_adj_close"))
