"""Prices and corporate actions: known prices, adjustment factors, adjusted prices.

The adjustment is set-based.  Each action's factor comes from its terms (and,
for dividends, the last known close before the ex-date, found with an as-of
join).  A price is multiplied by the product of the factors of its security's
later actions; per security those products form a step function over time
(one step between consecutive ex-dates), which is joined to the prices with
the as-of step join, so the large price table is never shuffled for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import date_lit, safe_div
from tempora.operators.asof import asof_join, asof_union
from tempora.operators.keys import as_dimension, first_per_key

PRICE_COLS = ["open", "high", "low", "close"]
EARLIEST = dt.date(1900, 1, 1)


def known_prices(price_feed: DataFrame) -> DataFrame:
    """One usable row per (security_id, price_date): positive close, latest arrival wins.

    Ids are kept exactly as delivered.  Ties on arrival go to the higher close,
    then to the later file, so the pick is deterministic.
    """
    rows = price_feed.filter(
        F.col("security_id").isNotNull() & F.col("price_date").isNotNull() & (F.col("close") > 0))
    # Hash-partitioned by security once: the pick per (security, day) and every later
    # per-security window reuse this partitioning instead of shuffling again.
    return latest_delivered(rows.repartition("security_id"))


def latest_delivered(rows: DataFrame) -> DataFrame:
    """The row of each (security_id, price_date) that arrived last, of rows with a positive close."""
    return first_per_key(rows, ["security_id", "price_date"], [
        F.desc("arrived_at"), F.desc("close"), F.desc("source_file"), F.desc("volume"),
        F.desc("open"), F.desc("high"), F.desc("low")])


def clean_actions(action_feed: DataFrame) -> DataFrame:
    """Corporate actions with a normalized type, one per (security, type, ex-date).

    A re-sent action keeps its latest delivery (then the greatest details text).
    """
    rows = (action_feed
            .filter(F.col("security_id").isNotNull() & F.col("ex_date").isNotNull())
            .withColumn("action_type", F.upper(F.trim("action_type"))))
    return first_per_key(rows, ["security_id", "action_type", "ex_date"],
                         [F.desc("arrived_at"), F.desc_nulls_last("details"), F.desc("source_file")])


def factor_expr(action_type: Column | str = "action_type", prior_close: Column | str = "prior_close") -> Column:
    """Price adjustment factor of an action from its terms.

    SPLIT from/to; DIVIDEND (close - dividend) / close on the prior close;
    BONUS from / (from + to); any other type 1.  NULL when an input is NULL or
    a divisor is zero.
    """
    t = F.col(action_type) if isinstance(action_type, str) else action_type
    pc = F.col(prior_close) if isinstance(prior_close, str) else prior_close
    split = safe_div("split_ratio_from", "split_ratio_to")
    dividend = safe_div(pc.cast("double") - F.col("dividend_amount").cast("double"), pc)
    bonus = safe_div(F.col("bonus_ratio_from").cast("double"),
                     F.col("bonus_ratio_from").cast("double") + F.col("bonus_ratio_to").cast("double"))
    return (F.when(t == "SPLIT", split)
            .when(t == "DIVIDEND", dividend)
            .when(t == "BONUS", bonus)
            .otherwise(F.lit(1.0)))


def with_prior_close(actions: DataFrame, known: DataFrame) -> DataFrame:
    """Actions with ``prior_close``: the known close on the latest date before the ex-date."""
    securities = as_dimension(actions.select("security_id").distinct())
    prices = known.join(securities, on="security_id", how="left_semi").select("security_id", "price_date", "close")
    return asof_union(actions, prices, ["security_id"], "ex_date", "price_date",
                      rank=["price_date"], payload=["close"], strict=True).withColumnRenamed("close", "prior_close")


def action_factors(action_feed: DataFrame, known: DataFrame) -> DataFrame:
    """Every cleaned action with its prior close, computed factor and the vendor's factor."""
    acts = with_prior_close(clean_actions(action_feed), known)
    return (acts.withColumn("factor", factor_expr())
            .withColumn("vendor_factor", F.col("adjustment_factor")))


def factor_steps(factors: DataFrame) -> DataFrame:
    """Cumulative factor as a step function: rows (security_id, _from, cumulative_factor).

    From ``_from`` until the next step, a price is scaled by the product of
    the factors of all actions dated after it.  Same-day actions combine;
    actions without a factor are ignored.
    """
    per_day = (factors.filter(F.col("factor").isNotNull())
               .groupBy("security_id", "ex_date").agg(F.product("factor").alias("day_factor")))
    desc = Window.partitionBy("security_id").orderBy(F.desc("ex_date")).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.partitionBy("security_id").orderBy("ex_date")
    cum = (per_day.withColumn("cumulative_factor", F.product("day_factor").over(desc))
           .withColumn("_from", F.coalesce(F.lag("ex_date").over(asc), date_lit(EARLIEST))))
    tail = per_day.groupBy("security_id").agg(F.max("ex_date").alias("_from")).withColumn(
        "cumulative_factor", F.lit(1.0))
    return cum.select("security_id", "_from", "cumulative_factor").unionByName(tail)


def adjust_prices(known: DataFrame, factors: DataFrame) -> DataFrame:
    """Known price rows with ``cumulative_factor`` and adjusted OHLCV.

    OHLC are multiplied by the factor; volume is divided by it and rounded
    half away from zero.  Rows keep the raw close as ``unadjusted_close``.
    """
    return adjust_by_steps(known, factor_steps(factors))


def adjust_by_steps(known: DataFrame, steps: DataFrame) -> DataFrame:
    """:func:`adjust_prices` with the cumulative factors of :func:`factor_steps`."""
    joined = asof_join(known, steps, ["security_id"], "price_date", "_from",
                       rank=["_from"], payload=["cumulative_factor"])
    f = F.coalesce(F.col("cumulative_factor"), F.lit(1.0))
    out = joined.withColumn("cumulative_factor", f)
    for c in PRICE_COLS:
        out = out.withColumn(f"adj_{c}", F.col(c).cast("double") * F.col("cumulative_factor"))
    return (out.withColumn("adj_volume", F.round(safe_div("volume", "cumulative_factor")).cast("bigint"))
            .withColumn("unadjusted_close", F.col("close")))


def adjusted_prices(price_feed: DataFrame, action_feed: DataFrame) -> DataFrame:
    known = known_prices(price_feed)
    return adjust_prices(known, action_factors(action_feed, known))


def current_securities(security_master: DataFrame) -> DataFrame:
    """The current version of each security (``is_current``; the latest ``valid_from`` if several)."""
    cur = security_master.filter(F.col("is_current"))
    return first_per_key(cur, ["security_id"], [F.desc("valid_from"), F.desc("security_key")])


def fact_daily_prices(adjusted: DataFrame, securities: DataFrame, start: str | dt.date,
                      end: str | dt.date) -> DataFrame:
    """The daily price fact for ``[start, end]``.

    Day-on-day changes are taken over the security's whole adjusted history
    before the range filter, so the first day of a range has a change.  Only
    securities with a current version are loaded.
    """
    cur = as_dimension(current_securities(securities).select("security_id", "security_key"))
    w = Window.partitionBy("security_id").orderBy("price_date")
    prev_close = F.lag("adj_close").over(w)
    prev_volume = F.lag("adj_volume").over(w)
    withchg = (adjusted.join(cur, on="security_id", how="inner")
               .withColumn("price_change", F.col("adj_close") - prev_close)
               .withColumn("price_change_pct", F.try_divide(F.col("adj_close") - prev_close, prev_close))
               .withColumn("volume_change", F.col("adj_volume") - prev_volume))
    ranged = withchg.filter(F.col("price_date").between(date_lit(start), date_lit(end)))
    return ranged.select(
        "price_date", "security_id", "security_key",
        F.col("adj_open").alias("open_price"), F.col("adj_high").alias("high_price"),
        F.col("adj_low").alias("low_price"), F.col("adj_close").alias("close_price"),
        F.col("adj_volume").alias("volume"), "unadjusted_close", "price_change", "price_change_pct",
        "volume_change")
