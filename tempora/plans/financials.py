"""Quarterly statements: change hashes, the bitemporal vault, point-in-time views,
the financial fact and the ratio and growth marts.

Three clocks: ``reporting_period_end`` (what a statement is about),
``publication_date`` (when it became public) and ``valid_from``/``valid_to``
(when the warehouse held it).  A question "as of a date" must filter on the
last two, never on the first alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import active_at, change_hash, date_lit, pct_change_if_positive, ratio_if_positive, ts_lit
from tempora.operators.keys import as_dimension, first_per_key
from tempora.operators.versioning import version_history
from tempora.plans.prices import current_securities
from tempora.sources.tables import FINANCIAL_MEASURES, TRACKED_FINANCIALS

STATEMENT_KEY = ["security_id", "reporting_period_end", "publication_date"]
# What a vault version takes from the row that opened it, besides the tracked measures.
CARRIED = [*(m for m in FINANCIAL_MEASURES if m not in TRACKED_FINANCIALS), "shares_outstanding", "hash_diff", "source_file"]
FACT_MEASURES = ["revenue", "gross_profit", "ebitda", "ebit", "net_income", "total_assets",
                 "total_liabilities", "total_equity"]


def keyed_statements(financial_feed: DataFrame) -> DataFrame:
    """Delivered statement rows with a complete key and their change hash."""
    rows = financial_feed.filter(F.col("security_id").isNotNull() & F.col("reporting_period_end").isNotNull()
                                 & F.col("publication_date").isNotNull())
    return rows.withColumn("hash_diff", change_hash(TRACKED_FINANCIALS))


def change_hashes(financial_feed: DataFrame) -> DataFrame:
    """Distinct change hashes per statement key with first arrival and row count."""
    return (keyed_statements(financial_feed)
            .groupBy(*STATEMENT_KEY, "hash_diff")
            .agg(F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("row_count")))


def vault_financials(financial_feed: DataFrame) -> DataFrame:
    """Versions of each statement key, one per change of its tracked measures.

    Rows apply in load order (arrived_at, source_file, hash_diff).  Every
    measure, the share count and the lineage of the opening row are carried.
    """
    rows = keyed_statements(financial_feed)
    return version_history(rows, STATEMENT_KEY, [F.col("arrived_at"), F.col("source_file"), F.col("hash_diff")],
                           TRACKED_FINANCIALS, "arrived_at", CARRIED)


def current_statements(vault: DataFrame) -> DataFrame:
    return vault.filter(F.col("is_current"))


def statements_as_of(vault: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Versions published by ``as_of`` and held by the warehouse at its midnight."""
    at = date_lit(as_of)
    at_ts = ts_lit(dt.datetime.combine(dt.date.fromisoformat(str(as_of)), dt.time()))
    return vault.filter((F.col("publication_date") <= at) & active_at("valid_from", "valid_to", at_ts))


def restatement_history(vault: DataFrame) -> DataFrame:
    """Every version of each quarter that has more than one, ordered by publication then load."""
    pair = ["security_id", "reporting_period_end"]
    n = F.count(F.lit(1)).over(Window.partitionBy(*pair))
    seq = F.row_number().over(Window.partitionBy(*pair).orderBy("publication_date", "valid_from"))
    return (vault.withColumn("_n", n).filter(F.col("_n") > 1).withColumn("version_seq", seq)
            .select(*pair, "version_seq", "publication_date", "valid_from", "valid_to", "revenue", "net_income"))


def latest_known(financial_feed: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per security and quarter, the latest publication on or before ``as_of`` (last delivery wins)."""
    rows = keyed_statements(financial_feed).filter(F.col("publication_date") <= date_lit(as_of))
    return first_per_key(rows, ["security_id", "reporting_period_end"], [
        F.desc("publication_date"), F.desc("arrived_at"), F.desc("source_file"), F.desc("hash_diff")])


def fact_quarterly_financials(vault: DataFrame, security_master: DataFrame, start: str | dt.date,
                              end: str | dt.date) -> DataFrame:
    """The financial fact: current versions of known securities with a period in range.

    ``is_restated`` marks every row of a quarter that has more than one current
    statement (an original and its restatement).
    """
    cur = as_dimension(current_securities(security_master).select("security_id", "security_key"))
    rows = (current_statements(vault)
            .filter(F.col("reporting_period_end").between(date_lit(start), date_lit(end)))
            .join(cur, on="security_id", how="inner"))
    restated = F.count(F.lit(1)).over(Window.partitionBy("security_id", "reporting_period_end")) > 1
    return rows.select(*STATEMENT_KEY, "security_key", F.col("publication_date").alias("as_of_date"),
                       restated.alias("is_restated"), *FACT_MEASURES, "shares_outstanding", "free_cash_flow")


def ratios(fact: DataFrame) -> DataFrame:
    """Margin, return and leverage ratios of each fact row (percent except debt to equity)."""
    return fact.select(
        *STATEMENT_KEY,
        ratio_if_positive("gross_profit", "revenue", 100.0).alias("gross_margin"),
        ratio_if_positive("ebitda", "revenue", 100.0).alias("ebitda_margin"),
        ratio_if_positive("ebit", "revenue", 100.0).alias("ebit_margin"),
        ratio_if_positive("net_income", "revenue", 100.0).alias("net_margin"),
        ratio_if_positive("net_income", "total_assets", 100.0).alias("roa"),
        ratio_if_positive("net_income", "total_equity", 100.0).alias("roe"),
        ratio_if_positive("total_equity", "total_assets", 100.0).alias("equity_ratio"),
        ratio_if_positive("total_liabilities", "total_assets", 100.0).alias("debt_ratio"),
        ratio_if_positive("total_liabilities", "total_equity").alias("debt_to_equity"),
    )


def latest_per_quarter(df: DataFrame) -> DataFrame:
    """One row per security and quarter: the greatest publication."""
    return first_per_key(df, ["security_id", "reporting_period_end"], [F.desc("publication_date")])


def revenue_growth(fact: DataFrame) -> DataFrame:
    """Year-on-year growth against the statement four quarters-rows back."""
    q = latest_per_quarter(fact)
    w = Window.partitionBy("security_id").orderBy("reporting_period_end")
    return (q.withColumn("revenue_4q_ago", F.lag("revenue", 4).over(w))
            .withColumn("net_income_4q_ago", F.lag("net_income", 4).over(w))
            .select("security_id", "reporting_period_end", "publication_date", "revenue", "revenue_4q_ago",
                    pct_change_if_positive("revenue", "revenue_4q_ago").alias("revenue_growth_pct"),
                    pct_change_if_positive("net_income", "net_income_4q_ago").alias("net_income_growth_pct")))


def margin_trend(ratio_rows: DataFrame) -> DataFrame:
    """EBITDA margin beside its value four quarter-rows earlier (taken before any date filter)."""
    q = latest_per_quarter(ratio_rows)
    w = Window.partitionBy("security_id").orderBy("reporting_period_end")
    return q.withColumn("ebitda_margin_4q_ago", F.lag("ebitda_margin", 4).over(w))


def revenue_cagr(vault: DataFrame, years: int, as_of: str | dt.date) -> DataFrame:
    """Compound annual revenue growth over ``years`` from statements published by ``as_of``.

    First is the earliest quarter ending on or after ``as_of - years*365``
    days, last the latest quarter; a tie on the quarter goes to the latest
    publication.  One aggregate per security, no per-security loop.
    """
    at = date_lit(as_of)
    start = F.date_sub(at, years * 365)
    rows = (current_statements(vault).filter(F.col("publication_date") <= at)
            .filter(F.col("reporting_period_end") >= start))
    far = date_lit("9999-12-31")
    agg = rows.groupBy("security_id").agg(
        F.min(F.struct("reporting_period_end", F.datediff(far, "publication_date").alias("_p"),
                       F.col("revenue"))).alias("_first"),
        F.max(F.struct("reporting_period_end", "publication_date", "revenue")).alias("_last"))
    first_rev, last_rev = F.col("_first.revenue").cast("double"), F.col("_last.revenue").cast("double")
    cagr = F.when((first_rev > 0) & (last_rev > 0),
                  (F.pow(last_rev / first_rev, F.lit(1.0 / years)) - 1.0) * 100.0)
    return agg.select("security_id", F.col("_first.reporting_period_end").alias("first_period_end"),
                      F.col("_last.reporting_period_end").alias("last_period_end"),
                      F.col("_first.revenue").alias("first_revenue"), F.col("_last.revenue").alias("last_revenue"),
                      cagr.alias("cagr_pct"))


def metric_series(vault: DataFrame, metric: str, start: str | dt.date, end: str | dt.date,
                  as_of: str | dt.date) -> DataFrame:
    """One tracked measure per current statement in a period range, every publication known by ``as_of``."""
    if metric not in TRACKED_FINANCIALS:
        raise ValueError(f"metric must be one of {TRACKED_FINANCIALS}, got {metric!r}")
    rows = current_statements(vault).filter(
        F.col("reporting_period_end").between(date_lit(start), date_lit(end))
        & (F.col("publication_date") <= date_lit(as_of)))
    return rows.select(*STATEMENT_KEY, F.col(metric).alias("metric_value"))
