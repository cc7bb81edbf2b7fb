"""Return studies: index levels by true market cap, prices around results, and how well factors rank stocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import active_at, date_lit, ratio_if_positive
from tempora.jobs.context import Warehouse
from tempora.jobs.statements import statements_known_at_prices
from tempora.operators.asof import asof_join
from tempora.plans import backtest
from tempora.plans.marts import by_security
from tempora.plans.prices import factor_steps

#: Price rows before and after a publication that an event looks at.
EVENT_DAYS = (-10, 20)
#: The first price row counts as day 0 up to so many days after the publication.
EVENT_DELAY = 7


def market_cap_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index's daily total-return level from its members of the day, weighted by market cap.

    A statement's share count is carried to the day by the splits and bonuses
    since its period.  The weight is the market cap one price row earlier, so
    neither a new member nor a split moves the level.
    """
    wh = Warehouse(spark, data_dir)
    steps = factor_steps(wh.factors.filter("action_type IN ('SPLIT', 'BONUS') AND factor <> 0"))

    def scaled(rows: DataFrame, day: str, name: str) -> DataFrame:
        """``rows`` with the product of the factors after ``day``."""
        found = asof_join(rows, steps, ["security_id"], day, "_from", rank=["_from"], payload=["cumulative_factor"])
        return found.withColumn(name, F.coalesce("cumulative_factor", F.lit(1.0))).drop("cumulative_factor")

    rows = statements_known_at_prices(wh.price_fact.select("security_id", "price_date", "unadjusted_close", "price_change_pct"),
                                      wh.feeds.financial_feed, ["reporting_period_end", "shares_outstanding"])
    rows = scaled(scaled(rows, "reporting_period_end", "after_period"), "price_date", "after_day")
    cap = F.col("unadjusted_close").cast("double") * F.col("shares_outstanding") * F.col("after_day") / F.col("after_period")
    weighed = (rows.withColumn("cap", cap).withColumn("weight", F.lag("cap").over(by_security()))
               .filter("price_change_pct IS NOT NULL AND weight > 0").select("security_id", "price_date", "price_change_pct", "weight"))
    stints = wh.feeds.index_membership.groupBy("security_id").agg(
        F.collect_set(F.struct("index_name", "effective_date", "exit_date")).alias("stints"))
    member_of = F.filter("stints", lambda s: active_at(s["effective_date"], s["exit_date"], F.col("price_date")))
    members = weighed.join(stints, "security_id").select(
        "price_date", "price_change_pct", "weight", F.explode(F.array_distinct(F.transform(member_of, lambda s: s["index_name"]))).alias("index_name"))
    days = members.groupBy("index_name", "price_date").agg(
        F.count(F.lit(1)).alias("members"), (F.sum(F.col("weight") * F.col("price_change_pct")) / F.sum("weight")).alias("index_return"))
    so_far = Window.partitionBy("index_name").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.withColumn("level", 100 * F.product(1 + F.col("index_return")).over(so_far))


def results_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices move around the first publication of quarterly results, by whether profit rose on the year.

    Events meet prices by the number of the price row, an equality, so no event
    is compared with all prices of its security.
    """
    wh = Warehouse(spark, data_dir)
    facts = wh.financial_fact.select("security_id", "reporting_period_end", "publication_date", "net_income")
    events = facts.groupBy("security_id", "reporting_period_end").agg(F.min(F.struct("publication_date", "net_income")).alias("e")).select(
        "security_id", "reporting_period_end", "e.*")
    earlier = facts.select("security_id", F.col("reporting_period_end").alias("base_end"), F.col("publication_date").alias("base_published"),
                           F.col("net_income").alias("base_income"))
    base = (events.withColumn("base_end", F.add_months("reporting_period_end", -12)).join(earlier, ["security_id", "base_end"])
            .filter("base_published <= publication_date").groupBy("security_id", "reporting_period_end")
            .agg(F.max_by("base_income", "base_published").alias("base_income")))
    change = F.col("net_income") - F.col("base_income")
    events = events.join(base, ["security_id", "reporting_period_end"], "left").withColumn(
        "surprise", F.when(change > 0, "up").when(change < 0, "down").otherwise("other"))

    prices = wh.price_fact.select("security_id", "price_date", "price_change_pct", F.row_number().over(by_security()).alias("row"))
    usual = prices.groupBy("price_date").agg(F.median("price_change_pct").alias("usual"))
    moves = prices.join(usual, "price_date").select("security_id", "row", (F.col("price_change_pct") - F.col("usual")).alias("abnormal"))
    days = F.explode(F.sequence("publication_date", F.date_add("publication_date", EVENT_DELAY)))
    placed = (events.withColumn("price_date", days).join(prices.select("security_id", "price_date", "row"), ["security_id", "price_date"])
              .groupBy("security_id", "reporting_period_end", "surprise").agg(F.min("row").alias("day_0")))
    around = placed.withColumn("event_day", F.explode(F.sequence(*map(F.lit, EVENT_DAYS)))).withColumn("row", F.col("day_0") + F.col("event_day"))
    so_far = Window.partitionBy("security_id", "reporting_period_end").orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0)
    seen = around.join(moves.filter("abnormal IS NOT NULL"), ["security_id", "row"]).withColumn("cumulative", F.sum("abnormal").over(so_far))
    return seen.groupBy("surprise", "event_day").agg(
        F.count(F.lit(1)).alias("events"), F.median("abnormal").alias("median_abnormal"), F.median("cumulative").alias("median_cumulative"))


def factor_rank_correlations(spark: SparkSession, data_dir: str, first: str = backtest.FIRST_MONTH, last: str = backtest.LAST_MONTH) -> DataFrame:
    """Each month end and factor: the rank correlation of the factor, as known then, with the next month's return."""
    wh = Warehouse(spark, data_dir)
    f = wh.feeds
    months = backtest.judged_months(f.price_feed, f.corporate_action_feed, f.security_master, f.financial_feed, wh.factors, first, last)
    cap = F.col("now.close").cast("double") * F.col("statement.shares_outstanding")
    factors = {"momentum_6m": F.col("momentum"), "roe": ratio_if_positive("statement.net_income", "statement.total_equity", 100.0),
               "earnings_yield": ratio_if_positive("statement.net_income", cap)}
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), value.alias("value")) for name, value in factors.items())))
    both = (months.select("month_end", "next_return", each.alias("f")).select("month_end", "f.*", "next_return")
            .filter("value IS NOT NULL AND next_return IS NOT NULL"))

    def rank(column: str) -> Column:
        """The place among the month's securities; equal values share their mean place."""
        group = Window.partitionBy("month_end", "factor")
        ties = F.count(F.lit(1)).over(Window.partitionBy("month_end", "factor", column))
        return F.rank().over(group.orderBy(column)) + (ties - 1) / 2

    ranked = both.select("month_end", "factor", rank("value").alias("x"), rank("next_return").alias("y"))
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    found = ranked.groupBy("month_end", "factor").agg(
        F.count(F.lit(1)).alias("securities"), F.when(F.count(F.lit(1)) >= 3, F.try_divide(F.covar_pop("x", "y"), spread)).alias("rank_correlation"))
    starts = F.sequence(F.trunc(date_lit(first), "month"), F.trunc(date_lit(last), "month"), F.expr("interval 1 month"))
    grid = (spark.range(1).select(F.explode(starts).alias("m"))
            .select(F.last_day("m").alias("month_end"), F.explode(F.array(*map(F.lit, factors))).alias("factor")))
    return grid.join(found, ["month_end", "factor"], "left").select("month_end", "factor", F.coalesce("securities", F.lit(0)).alias("securities"), "rank_correlation")


def explain_backtest_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a month-end screen, run again today, sees other figures than at the time, and whether prices, actions or statements are the cause."""
    wh = Warehouse(spark, data_dir)
    return backtest.rerun_differences(wh.feeds.price_feed, wh.feeds.corporate_action_feed, wh.feeds.financial_feed, wh.factors)
