"""Research queries over the facts and marts: screens, index drawdowns against
flows, macro conditions, return statistics, point-in-time snapshots and a
look-ahead-free screen backtest.

Cross-sectional series (an index level per day, a market return per day) are
first reduced to one row per day; only then does an ordered window run over
them, so no window ever spans the fact table without a partition key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import active_at, date_lit, pct_change_if_positive, ratio_if_positive, ts_lit
from tempora.jobs.context import PRICE_FACT_RANGE, Warehouse
from tempora.jobs.reference import FlowWarehouse
from tempora.jobs.statements import statements_known_at_prices
from tempora.operators.asof import asof_join, asof_steps
from tempora.operators.keys import first_per_key
from tempora.plans import financials as fin
from tempora.plans import backtest, corrections, prices
from tempora.plans.marts import RETURN_HORIZONS, by_security, latest_row_per_security, market_cap_rankings, with_current_attrs
from tempora.plans.securities import current_members

TEN_YEAR_YIELD = "GSEC_10Y_YIELD"


def _latest_prints(macro: DataFrame, indicator: str) -> DataFrame:
    """One value per indicator date: the latest publication (repeated rows collapsed)."""
    rows = macro.filter(F.col("indicator_name") == indicator).distinct()
    return first_per_key(rows, ["indicator_date"], [F.desc("publication_date"), F.desc("indicator_value")])


def index_level(wh: Warehouse, index_name: str) -> DataFrame:
    """Equal-weighted level of an index from its current members' adjusted closes, one row per day."""
    members = current_members(wh.feeds.index_membership, wh.feeds.security_master).filter(
        F.col("index_name") == index_name).select("security_id").distinct()
    rows = wh.price_fact.join(members, "security_id", "left_semi")
    return rows.groupBy("price_date").agg(F.avg("close_price").alias("level"))


def fii_flow_during_drawdowns(spark: SparkSession, data_dir: str, index_name: str = "EQX 100",
                              threshold: float = -10.0, as_of: str = "2024-12-31",
                              lookback_days: int = 1825) -> DataFrame:
    """Monthly foreign flows on days the index sat at least ``threshold`` percent below its running peak."""
    wh = FlowWarehouse(spark, data_dir)
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=lookback_days)
    level = index_level(wh, index_name).filter(F.col("price_date").between(date_lit(start), date_lit(end)))
    return spark.sql(f"""
        WITH dd AS (
            SELECT price_date, (level - max(level) OVER (ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING
                                                          AND CURRENT ROW))
                               / max(level) OVER (ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND CURRENT ROW) * 100 AS drawdown_pct
            FROM {{level}}),
        deep AS (SELECT * FROM dd WHERE drawdown_pct <= {float(threshold)}),
        joined AS (SELECT d.price_date, d.drawdown_pct, f.net_fii_flow
                   FROM deep d JOIN {{flows}} f ON f.flow_date = d.price_date)
        SELECT trunc(price_date, 'MM') AS month_start, min(price_date) AS first_day, max(price_date) AS last_day,
               min(drawdown_pct) AS worst_drawdown_pct, sum(net_fii_flow) AS total_net_fii,
               avg(CAST(net_fii_flow AS DOUBLE)) AS avg_net_fii
        FROM joined GROUP BY trunc(price_date, 'MM')""", level=level, flows=wh.flow_fact)


def sector_performance_when(spark: SparkSession, data_dir: str, indicator: str = TEN_YEAR_YIELD,
                            above: float | None = 7.5, as_of: str = "2024-12-31",
                            lookback_days: int = 1825) -> DataFrame:
    """Sector daily-change statistics on days an indicator print exceeds ``above`` (all days if None)."""
    wh = Warehouse(spark, data_dir)
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=lookback_days)
    rows = wh.price_fact.filter(F.col("price_date").between(date_lit(start), date_lit(end))
                                & F.col("price_change_pct").isNotNull())
    if above is not None:
        days = _latest_prints(wh.feeds.macro_feed, indicator).filter(F.col("indicator_value") > above).select(
            F.col("indicator_date").alias("price_date"))
        rows = rows.join(days, "price_date", "left_semi")
    rows = with_current_attrs(rows, wh.feeds.security_master, ["sector"])
    return rows.groupBy("sector").agg(
        F.avg("price_change_pct").alias("avg_change_pct"),
        F.percentile("price_change_pct", 0.5).alias("median_change_pct"),
        F.count_if(F.col("price_change_pct") > 0).alias("positive_days"),
        F.count(F.lit(1)).alias("total_rows"))


def rate_vs_index_return(spark: SparkSession, data_dir: str, index_name: str = "EQX 100",
                         indicator: str = TEN_YEAR_YIELD, since: str = "2020-01-01") -> DataFrame:
    wh = Warehouse(spark, data_dir)
    level = index_level(wh, index_name)
    prints = _latest_prints(wh.feeds.macro_feed, indicator).filter(F.col("indicator_date") >= date_lit(since))
    return spark.sql("""
        WITH lv AS (SELECT price_date, level,
                           (try_divide(level, lag(level, 21) OVER (ORDER BY price_date)) - 1) * 100 AS index_return_21d
                    FROM {level})
        SELECT m.indicator_date, m.indicator_value, lv.level AS index_level, lv.index_return_21d
        FROM {prints} m JOIN lv ON lv.price_date = m.indicator_date""", level=level, prints=prints)


def sector_vs_indicator(spark: SparkSession, data_dir: str, indicator: str = TEN_YEAR_YIELD,
                        sector: str = "Financials", since: str = "2020-01-01") -> DataFrame:
    wh = Warehouse(spark, data_dir)
    prints = _latest_prints(wh.feeds.macro_feed, indicator)
    rows = with_current_attrs(wh.price_fact.filter(F.col("price_date") >= date_lit(since)),
                              wh.feeds.security_master, ["sector"]).filter(F.col("sector") == sector)
    return spark.sql("""
        SELECT month(p.price_date) AS month, avg(CAST(m.indicator_value AS DOUBLE)) AS avg_indicator,
               avg(p.price_change_pct) AS avg_change_pct
        FROM {rows} p JOIN {prints} m ON m.indicator_date = p.price_date
        GROUP BY month(p.price_date)""", rows=rows, prints=prints)


def equity_risk_premium(spark: SparkSession, data_dir: str, since: str = "2020-01-01",
                        indicator: str = TEN_YEAR_YIELD) -> DataFrame:
    """Per quarter end: 100 / mean P/E of the market minus the ten-year bond yield."""
    wh = Warehouse(spark, data_dir)
    stmts = wh.financial_fact.filter(F.col("reporting_period_end") >= date_lit(since))
    prints = _latest_prints(wh.feeds.macro_feed, indicator)
    return spark.sql("""
        WITH pe AS (
            SELECT s.reporting_period_end,
                   avg(CASE WHEN try_divide(CAST(s.net_income AS DOUBLE), CAST(s.shares_outstanding AS DOUBLE)) <> 0
                            THEN p.close_price / try_divide(CAST(s.net_income AS DOUBLE),
                                                            CAST(s.shares_outstanding AS DOUBLE)) END) AS avg_pe
            FROM {stmts} s JOIN {prices} p ON p.security_id = s.security_id AND p.price_date = s.reporting_period_end
            GROUP BY s.reporting_period_end)
        SELECT pe.reporting_period_end, m.indicator_value AS bond_yield_10y, pe.avg_pe,
               CASE WHEN pe.avg_pe <> 0 THEN 100 / pe.avg_pe - CAST(m.indicator_value AS DOUBLE) END
                   AS equity_risk_premium
        FROM pe JOIN {prints} m ON m.indicator_date = pe.reporting_period_end""",
                     stmts=stmts, prices=wh.price_fact, prints=prints)


def return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security: log returns, total and annualized return, 60-day volatility, beta to the market."""
    wh = Warehouse(spark, data_dir)
    market = wh.price_fact.groupBy("price_date").agg(F.avg("price_change_pct").alias("market"))
    return spark.sql("""
        WITH r AS (
            SELECT security_id, price_date, close_price, price_change_pct,
                   ln(try_divide(close_price, lag(close_price) OVER (PARTITION BY security_id ORDER BY price_date))) AS log_return,
                   row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC) AS back
            FROM {fact}),
        s AS (
            SELECT r.security_id, count(log_return) AS n_returns,
                   try_divide(max_by(close_price, r.price_date), min_by(close_price, r.price_date)) - 1 AS total_return,
                   stddev_samp(CASE WHEN back <= 60 THEN log_return END) AS volatility_60d,
                   covar_samp(CASE WHEN m.market IS NOT NULL THEN price_change_pct END,
                              CASE WHEN price_change_pct IS NOT NULL THEN m.market END) AS cov,
                   var_samp(CASE WHEN price_change_pct IS NOT NULL THEN m.market END) AS var
            FROM r LEFT JOIN {market} m ON m.price_date = r.price_date
            GROUP BY r.security_id)
        SELECT security_id, n_returns, total_return,
               CASE WHEN n_returns > 0 THEN power(1 + total_return, 252.0 / n_returns) - 1 END AS annualized_return,
               volatility_60d, CASE WHEN var > 0 THEN cov / var END AS beta
        FROM s""", fact=wh.price_fact, market=market)


def _screen_inputs(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    latest_returns = latest_row_per_security(wh.returns, "price_date")
    trend = fin.margin_trend(wh.ratios)
    latest_margin = latest_row_per_security(trend, "reporting_period_end")
    return latest_returns, latest_margin


def preset_screen(spark: SparkSession, data_dir: str, momentum: bool = True, improving_margin: bool = True,
                  high_roe: bool = False, n: int = 100) -> DataFrame:
    """Preset screens, each security judged on its own latest mart rows."""
    wh = Warehouse(spark, data_dir)
    rows = _preset_rows(wh, momentum, improving_margin, high_roe)
    return (rows.orderBy(F.desc("return_6m"), "security_id").limit(n)
            .select("security_id", "sector", "roe", "return_6m", "ebitda_margin", "ebitda_margin_4q_ago"))


def _preset_rows(wh: Warehouse, momentum: bool, improving_margin: bool, high_roe: bool) -> DataFrame:
    latest_returns, latest_margin = _screen_inputs(wh)
    cur = prices.current_securities(wh.feeds.security_master).select(
        "security_id", "security_name", "sector", "market_cap_category")
    rows = (cur.join(latest_margin.select("security_id", "roe", "ebitda_margin", "ebitda_margin_4q_ago"),
                     "security_id", "left")
            .join(latest_returns.select("security_id", "return_6m"), "security_id", "left"))
    if momentum:
        rows = rows.filter(F.col("return_6m") > 0)
    if improving_margin:
        rows = rows.filter(F.col("ebitda_margin") > F.col("ebitda_margin_4q_ago"))
    if high_roe:
        rows = rows.filter(F.col("roe") > 15)
    return rows


def midcap_momentum(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    rows = _preset_rows(wh, True, True, False).filter(F.col("market_cap_category") == "MIDCAP")
    return (rows.orderBy(F.desc("return_6m"), "security_id").limit(n)
            .select("security_id", "security_name", "return_6m", "ebitda_margin", "ebitda_margin_4q_ago"))


def stock_screen(spark: SparkSession, data_dir: str, min_cap: float | None = None, max_cap: float | None = None,
                 min_roe: float | None = 2, min_growth: float | None = None, min_return_6m: float | None = 0,
                 sectors: list[str] | None = ("Financials", "Information Technology", "Industrials"),
                 n: int = 100) -> DataFrame:
    """Optional inclusive filters at the global latest period and date; only supplied filters are planned."""
    wh = Warehouse(spark, data_dir)
    ratios = wh.ratios
    last_period = ratios.agg(F.max("reporting_period_end").alias("_p"))  # one row
    at_period = first_per_security_quarter(ratios.join(F.broadcast(last_period),
                                                       F.col("reporting_period_end") == F.col("_p")))
    growth = wh.growth.join(F.broadcast(last_period), F.col("reporting_period_end") == F.col("_p"))
    returns = wh.returns
    last_date = returns.agg(F.max("price_date").alias("_d"))  # one row
    at_date = returns.join(F.broadcast(last_date), F.col("price_date") == F.col("_d"))
    caps = market_cap_rankings(wh.price_fact, wh.financial_fact, wh.feeds.security_master)
    cur = prices.current_securities(wh.feeds.security_master).select("security_id", "security_name", "sector")
    rows = (cur.join(caps.select("security_id", "market_cap"), "security_id", "left")
            .join(at_period.select("security_id", "roe"), "security_id", "left")
            .join(growth.select("security_id", "revenue_growth_pct"), "security_id", "left")
            .join(at_date.select("security_id", "return_6m"), "security_id", "left"))
    if min_cap is not None:
        rows = rows.filter(F.col("market_cap") >= min_cap)
    if max_cap is not None:
        rows = rows.filter(F.col("market_cap") <= max_cap)
    if min_roe is not None:
        rows = rows.filter(F.col("roe") >= min_roe)
    if min_growth is not None:
        rows = rows.filter(F.col("revenue_growth_pct") >= min_growth)
    if min_return_6m is not None:
        rows = rows.filter(F.col("return_6m") >= min_return_6m)
    if sectors:
        rows = rows.filter(F.col("sector").isin(list(sectors)))
    return (rows.orderBy(F.desc_nulls_last("return_6m"), "security_id").limit(n)
            .select("security_id", "security_name", "sector", "market_cap", "roe", "revenue_growth_pct", "return_6m"))


def first_per_security_quarter(df: DataFrame) -> DataFrame:
    return fin.latest_per_quarter(df)


# Point-in-time views -------------------------------------------------------------------

def snapshot(wh: Warehouse, as_of: str) -> dict[str, DataFrame]:
    """The warehouse tables restricted to what was known at the end of ``as_of``.

    Statements: versions published and loaded by then.  Securities and
    memberships: versions and intervals started by then, with later ends
    reopened.  Prices: rows delivered by then, adjusted only for actions
    delivered by then.
    """
    at = date_lit(as_of)
    end_of_day = ts_lit(dt.datetime.combine(dt.date.fromisoformat(as_of), dt.time()) + dt.timedelta(days=1))
    feeds = wh.feeds
    # What was the current version on the date stays so, whatever replaced it later.
    statements = (fin.statements_as_of(wh.vault_financials, as_of)
                  .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).withColumn("is_current", F.lit(True)))
    securities = (feeds.security_master.filter(F.col("valid_from") <= at)
                  .withColumn("valid_to", F.when(F.col("valid_to") <= at, F.col("valid_to")))
                  .withColumn("is_current", F.col("valid_to").isNull())
                  .withColumn("delisting_reason", F.when(F.col("delisting_date") <= at, F.col("delisting_reason")))
                  .withColumn("delisting_date", F.when(F.col("delisting_date") <= at, F.col("delisting_date"))))
    membership = (feeds.index_membership.filter(F.col("effective_date") <= at)
                  .withColumn("exit_date", F.when(F.col("exit_date") <= at, F.col("exit_date")))
                  .withColumn("is_current", F.col("exit_date").isNull()))
    known = prices.known_prices(feeds.price_feed.filter((F.col("arrived_at") < end_of_day)
                                                        & (F.col("price_date") <= at)))
    actions = feeds.corporate_action_feed.filter(F.col("arrived_at") < end_of_day)
    adjusted = prices.adjust_prices(known, prices.action_factors(actions, known))
    price_fact = prices.fact_daily_prices(adjusted, securities, PRICE_FACT_RANGE[0], as_of)
    fin_fact = fin.fact_quarterly_financials(statements, securities, "1900-01-01", as_of)
    return {"fact_daily_prices": price_fact, "fact_quarterly_financials": fin_fact,
            "vault_financials": statements, "dim_security": securities, "dim_index_constituents": membership}


def point_in_time_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    """Row counts of each point-in-time table as of a date (the views themselves come from ``snapshot``)."""
    views = snapshot(Warehouse(spark, data_dir), as_of)
    parts = [f"SELECT '{name}' AS table_name, DATE'{as_of}' AS as_of, count(*) AS row_count FROM {{{name}}}"
             for name in views]
    return spark.sql(" UNION ALL ".join(parts), **views)


DEFAULT_ANALYST_SQL = """
    SELECT s.sector, f.security_id, f.reporting_period_end, f.publication_date, f.revenue, p.close_price
    FROM fact_quarterly_financials f
    JOIN dim_security s ON s.security_id = f.security_id AND s.is_current
    JOIN fact_daily_prices p ON p.security_id = f.security_id AND f.publication_date <= p.price_date
    WHERE p.price_date = (SELECT max(price_date) FROM fact_daily_prices)
"""


def analyst_sql_as_of(spark: SparkSession, data_dir: str, query: str = DEFAULT_ANALYST_SQL,
                      as_of: str = "2020-06-30") -> DataFrame:
    """Run analyst SQL over the warehouse as it was known on ``as_of``; later rows are invisible."""
    for name, df in snapshot(Warehouse(spark, data_dir), as_of).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def point_in_time_screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month end and index: the members of then, those that a momentum and profitability screen picked on data
    known then, and the mean next-month return of either."""
    wh = Warehouse(spark, data_dir)
    f = wh.feeds
    screened = backtest.screened_months(f.price_feed, f.corporate_action_feed, f.security_master, f.financial_feed, wh.factors)
    first, last = F.trunc(F.greatest("effective_date", date_lit(backtest.FIRST_MONTH)), "month"), F.coalesce("exit_date", date_lit(backtest.LAST_MONTH))
    members = (f.index_membership.filter(first <= last)
               .withColumn("month_end", F.explode(F.sequence(first, last, F.expr("interval 1 month")))).withColumn("month_end", F.last_day("month_end"))
               .filter(active_at("effective_date", "exit_date", F.col("month_end"))).select("index_name", "security_id", "month_end").distinct())
    picked = F.avg(F.when(F.col("picked"), F.col("next_return")))
    return members.join(screened, ["security_id", "month_end"]).groupBy("month_end", "index_name").agg(
        F.count("*").alias("members"), F.count_if("picked").alias("picks"), picked.alias("picks_next_return"),
        F.avg("next_return").alias("members_next_return"), (picked - F.avg("next_return")).alias("excess_return"))


def stock_screen_backtest_by_sector(spark: SparkSession, data_dir: str, first: str = backtest.FIRST_MONTH,
                                    last: str = backtest.LAST_MONTH) -> DataFrame:
    """Each month end and sector: the picks of a momentum and profitability screen on data known then, their turnover and next return."""
    wh = Warehouse(spark, data_dir)
    f = wh.feeds
    return backtest.by_sector(backtest.screened_months(f.price_feed, f.corporate_action_feed, f.security_master, f.financial_feed, wh.factors,
                                                       first, last), last)


def late_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each late price correction changes in returns and sector changes that were already published."""
    wh = Warehouse(spark, data_dir)
    return corrections.correction_impact(wh.feeds.price_feed, wh.known_prices, wh.factors, wh.price_fact, wh.feeds.security_master)


def _known_by_day(macro: DataFrame, indicator: str, start: str, end: str) -> DataFrame:
    """(day, value): the latest print of ``indicator`` that was public on each day of the range."""
    prints = macro.filter((F.col("indicator_name") == indicator) & F.col("indicator_value").isNotNull()
                          & F.col("publication_date").isNotNull())
    steps = asof_steps(prints, ["indicator_name"], "publication_date", rank=["indicator_date", "publication_date"],
                       payload=["indicator_value"])
    first = F.greatest("_start", date_lit(start))
    last = F.least(F.date_sub("_end", 1), date_lit(end))
    return (steps.filter(first <= last)
            .select(F.explode(F.sequence(first, last)).alias("day"), F.col("_b.indicator_value").alias("value")))


def daily_research_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row with the sector, statement, flows, bond yield and index memberships known that day.

    A security's versions and memberships are few, so they travel as lists in
    one row per security, and the day picks from them; nothing multiplies the
    price rows.
    """
    wh = FlowWarehouse(spark, data_dir)
    day = F.col("price_date")
    back = F.lag("close_price", dict(RETURN_HORIZONS)["1m"]).over(by_security())
    rows = wh.price_fact.select("security_id", "price_date", F.col("unadjusted_close").alias("close"),
                                pct_change_if_positive("close_price", back).alias("return_1m"))
    rows = statements_known_at_prices(rows, wh.feeds.financial_feed, [
        "reporting_period_end", "publication_date", "revenue", "net_income", "total_equity"])
    versions = wh.feeds.security_master.groupBy("security_id").agg(
        F.collect_set(F.struct("valid_from", "security_key", "sector", "valid_to")).alias("versions"))
    stints = wh.feeds.index_membership.filter("index_name IS NOT NULL").groupBy("security_id").agg(
        F.collect_set(F.struct("index_name", "effective_date", "exit_date")).alias("stints"))
    flows = wh.flow_fact.select("security_id", F.col("flow_date").alias("price_date"), "net_fii_flow")
    yields = _known_by_day(wh.feeds.macro_feed, TEN_YEAR_YIELD, *PRICE_FACT_RANGE).select(
        F.col("day").alias("price_date"), F.col("value").alias("bond_yield"))
    rows = (rows.join(versions, "security_id", "left").join(stints, "security_id", "left")
            .join(flows, ["security_id", "price_date"], "left").join(yields, "price_date", "left"))
    version = F.array_max(F.filter("versions", lambda v: active_at(v["valid_from"], v["valid_to"], day)))
    member_of = F.filter("stints", lambda s: active_at(s["effective_date"], s["exit_date"], day))
    indices = F.size(F.array_distinct(F.transform(member_of, lambda s: s["index_name"])))
    return rows.select(
        "security_id", "price_date", version["sector"].alias("sector"), "close", "return_1m", "reporting_period_end",
        "publication_date", ratio_if_positive("net_income", "total_equity", 100.0).alias("roe"),
        ratio_if_positive("net_income", "revenue", 100.0).alias("net_margin"), "net_fii_flow", "bond_yield",
        F.when(F.col("stints").isNull(), 0).otherwise(indices).cast("bigint").alias("index_count"))
