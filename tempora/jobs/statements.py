"""Statement jobs: change hashes, the financial vault, point-in-time views, the
financial fact, ratio and growth marts and the statement-based research queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import date_lit
from tempora.jobs.context import FINANCIAL_FACT_RANGE, Warehouse
from tempora.operators.asof import asof_join
from tempora.operators.keys import first_per_key, top_k_per_group
from tempora.plans import financials as fin
from tempora.plans.marts import with_current_attrs
from tempora.plans.securities import listed_universe, members_as_of, security_version_at
from tempora.sources.store import TableStore
from tempora.sources.tables import TRACKED_FINANCIALS, Feeds

VAULT_COLUMNS = [*fin.STATEMENT_KEY, *TRACKED_FINANCIALS, "valid_from", "valid_to", "is_current"]


def financial_change_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.change_hashes(Feeds(spark, data_dir).financial_feed)


def upsert_vault_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version the financial feed and publish the vault as a new table version."""
    vault = Warehouse(spark, data_dir).vault_financials
    return TableStore(spark).write_version(vault, "integration/vault_financials").select(*VAULT_COLUMNS)


def current_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    vault = Warehouse(spark, data_dir).vault_financials
    return fin.current_statements(vault).select(*fin.STATEMENT_KEY, *TRACKED_FINANCIALS, "valid_from")


def financials_as_of(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    vault = Warehouse(spark, data_dir).vault_financials
    return fin.statements_as_of(vault, as_of).select(*fin.STATEMENT_KEY, *TRACKED_FINANCIALS, "valid_from")


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.restatement_history(Warehouse(spark, data_dir).vault_financials)


def latest_known_financials(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    rows = fin.latest_known(Feeds(spark, data_dir).financial_feed, as_of)
    return rows.select(*fin.STATEMENT_KEY, *TRACKED_FINANCIALS)


FACT_COLUMNS = [*fin.STATEMENT_KEY, "security_key", "as_of_date", "is_restated", *fin.FACT_MEASURES]


def load_fact_quarterly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial fact from current vault versions; replaces the period range and logs the load."""
    started = dt.datetime.now()
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark)
    table = store.replace_range(wh.financial_fact, "presentation/fact_quarterly_financials",
                                "reporting_period_end", *FINANCIAL_FACT_RANGE)
    rows = table.filter(F.col("reporting_period_end").between(date_lit(FINANCIAL_FACT_RANGE[0]),
                                                              date_lit(FINANCIAL_FACT_RANGE[1])))
    store.log_run("load_fact_quarterly_financials", "SUCCESS", rows.count(), started)
    return rows.select(*FACT_COLUMNS)


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).ratios


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).growth.drop("net_income_4q_ago")


def revenue_cagr(spark: SparkSession, data_dir: str, years: int = 5, as_of: str = "2022-06-30") -> DataFrame:
    return fin.revenue_cagr(Warehouse(spark, data_dir).vault_financials, years, as_of)


def financial_metric_series(spark: SparkSession, data_dir: str, metric: str = "revenue",
                            start: str = "2015-01-01", end: str = "2020-12-31",
                            as_of: str = "2022-06-30") -> DataFrame:
    return fin.metric_series(Warehouse(spark, data_dir).vault_financials, metric, start, end, as_of)


def latest_revenue(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    rows = with_current_attrs(wh.financial_fact, wh.feeds.security_master, ["security_name"])
    return (rows.orderBy(F.desc("reporting_period_end"), F.desc("publication_date"), "security_id").limit(n)
            .select("security_id", "security_name", "reporting_period_end", "publication_date", "revenue"))


def top_revenue_growth(spark: SparkSession, data_dir: str, since: str = "2023-01-01", k: int = 10) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    rows = wh.growth.filter((F.col("reporting_period_end") >= date_lit(since))
                            & F.col("revenue_growth_pct").isNotNull())
    rows = with_current_attrs(rows, wh.feeds.security_master, ["sector"])
    top = top_k_per_group(rows, ["sector"], [F.desc("revenue_growth_pct"), "security_id", "reporting_period_end"], k)
    return top.select("sector", "rank", "security_id", "reporting_period_end", "revenue_growth_pct")


def improving_margins(spark: SparkSession, data_dir: str, since: str = "2023-01-01", n: int = 20) -> DataFrame:
    trend = fin.margin_trend(Warehouse(spark, data_dir).ratios)
    rows = (trend.withColumn("margin_change", F.col("ebitda_margin") - F.col("ebitda_margin_4q_ago"))
            .filter((F.col("reporting_period_end") >= date_lit(since)) & F.col("margin_change").isNotNull()))
    top = rows.orderBy(F.desc("margin_change"), "security_id", "reporting_period_end").limit(n)
    return spark.sql("""
        SELECT CAST(row_number() OVER (ORDER BY margin_change DESC, security_id, reporting_period_end) AS INT) AS rank,
               security_id, reporting_period_end, ebitda_margin, ebitda_margin_4q_ago, margin_change
        FROM {t}""", t=top)


def sector_revenue(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", since: str = "2020-01-01") -> DataFrame:
    wh = Warehouse(spark, data_dir)
    known = fin.latest_known(wh.feeds.financial_feed, as_of).filter(F.col("reporting_period_end") >= date_lit(since))
    rows = with_current_attrs(known, wh.feeds.security_master, ["sector"])
    return rows.groupBy("sector", "reporting_period_end").agg(
        F.sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("num_securities"))


def index_cagr_ranking(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30", years: int = 5,
                       k: int = 20) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    members = members_as_of(wh.feeds.index_membership, wh.feeds.security_master, as_of).select(
        "index_name", "security_id", "security_name").distinct()
    cagr = fin.revenue_cagr(wh.vault_financials, years, as_of).filter(F.col("cagr_pct").isNotNull())
    rows = members.join(cagr.select("security_id", "cagr_pct"), "security_id", "inner")
    top = top_k_per_group(rows, ["index_name"], [F.desc("cagr_pct"), F.asc("security_id")], k)
    return top.select("index_name", "rank", "security_id", "security_name", "cagr_pct")


def statements_known_at_prices(known: DataFrame, financial_feed: DataFrame, payload: list[str]) -> DataFrame:
    """Each price row with the latest statement published by its date (latest period first).

    A restatement of an old period never displaces a newer period, and rows
    published after the price date cannot change the match.
    """
    stmts = fin.keyed_statements(financial_feed)
    return asof_join(known, stmts, ["security_id"], "price_date", "publication_date",
                     rank=["reporting_period_end", "publication_date", "arrived_at", "source_file", "hash_diff"],
                     payload=payload)


def asof_prices_with_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    prices = wh.known_prices.select("security_id", "price_date", "close")
    return statements_known_at_prices(prices, wh.feeds.financial_feed,
                                      ["reporting_period_end", "publication_date", "revenue", "net_income"])


def with_latest_period(prices: DataFrame, financial_feed: DataFrame) -> DataFrame:
    """``prices`` with the last ``publication_date`` of the latest period that had ended, published by then or not."""
    periods = (fin.keyed_statements(financial_feed)
               .groupBy("security_id", "reporting_period_end").agg(F.max("publication_date").alias("publication_date")))
    return asof_join(prices, periods, ["security_id"], "price_date", "reporting_period_end",
                     rank=["reporting_period_end"], payload=["publication_date"])


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per security, the price rows a naive period join pairs with a not-yet-published statement.

    The naive dataset takes the statement of the latest period ending on or
    before the price date, whatever its publication date.
    """
    wh = Warehouse(spark, data_dir)
    paired = with_latest_period(wh.known_prices.select("security_id", "price_date"), wh.feeds.financial_feed)
    flagged = F.col("publication_date") > F.col("price_date")
    return paired.groupBy("security_id").agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if(flagged).alias("lookahead_rows"),
        F.min(F.when(flagged, F.col("price_date"))).alias("first_lookahead_date"))


def _valuation_inputs(wh: Warehouse, as_of: str) -> DataFrame:
    """Per security: the latest known close on or before ``as_of`` and the statement known then."""
    at = date_lit(as_of)
    close = first_per_key(wh.known_prices.filter(F.col("price_date") <= at).select("security_id", "price_date", "close"),
                          ["security_id"], [F.desc("price_date")])
    stmts = fin.keyed_statements(wh.feeds.financial_feed).filter(F.col("publication_date") <= at)
    current = first_per_key(stmts, ["security_id"], [F.desc("reporting_period_end"), F.desc("publication_date"),
                                                     F.desc("arrived_at"), F.desc("source_file"), F.desc("hash_diff")])
    return close, stmts, current


def valuation_ratios(spark: SparkSession, data_dir: str, as_of: str = "2024-06-28") -> DataFrame:
    wh = Warehouse(spark, data_dir)
    close, stmts, current = _valuation_inputs(wh, as_of)
    per_period = first_per_key(stmts, ["security_id", "reporting_period_end"], [
        F.desc("publication_date"), F.desc("arrived_at"), F.desc("source_file"), F.desc("hash_diff")])
    return spark.sql("""
        WITH base AS (
            SELECT p.security_id, p.price_date, s.reporting_period_end, p.close, s.net_income, s.total_equity,
                   s.total_liabilities, s.ebitda, s.shares_outstanding, s.free_cash_flow,
                   try_divide(CAST(s.net_income AS DOUBLE), CAST(s.shares_outstanding AS DOUBLE)) AS eps,
                   try_divide(CAST(s.total_equity AS DOUBLE), CAST(s.shares_outstanding AS DOUBLE)) AS bvps,
                   CAST(p.close AS DOUBLE) * s.shares_outstanding AS market_cap,
                   try_divide(CAST(y.net_income AS DOUBLE), CAST(y.shares_outstanding AS DOUBLE)) AS eps_1y
            FROM {close} p JOIN {current} s ON p.security_id = s.security_id
            LEFT JOIN {per_period} y ON y.security_id = s.security_id
                 AND y.reporting_period_end = add_months(s.reporting_period_end, -12))
        SELECT security_id, price_date, reporting_period_end, close, eps,
               CASE WHEN eps > 0 THEN CAST(close AS DOUBLE) / eps END AS pe,
               CASE WHEN bvps > 0 THEN CAST(close AS DOUBLE) / bvps END AS pb,
               market_cap,
               CASE WHEN ebitda > 0 THEN (market_cap + CAST(total_liabilities AS DOUBLE)) / CAST(ebitda AS DOUBLE) END
                   AS ev_ebitda,
               CASE WHEN eps_1y > 0 THEN (eps / eps_1y - 1) * 100 END AS eps_growth_pct,
               free_cash_flow
        FROM base""", close=close, current=current, per_period=per_period)


def market_cap_category(spark: SparkSession, data_dir: str, as_of: str = "2024-06-28") -> DataFrame:
    """True market-cap rank on a date and its size bucket: 1-100 large, 101-250 mid, the rest small."""
    wh = Warehouse(spark, data_dir)
    close, _, current = _valuation_inputs(wh, as_of)
    universe = listed_universe(wh.feeds.security_master, as_of).select("security_id")
    stored = security_version_at(wh.feeds.security_master, as_of).select(
        "security_id", F.col("market_cap_category").alias("stored_category"))
    return spark.sql("""
        WITH caps AS (
            SELECT u.security_id, CAST(p.close AS DOUBLE) * s.shares_outstanding AS market_cap
            FROM {universe} u JOIN {close} p ON u.security_id = p.security_id
            JOIN {current} s ON u.security_id = s.security_id
            WHERE p.close IS NOT NULL AND s.shares_outstanding IS NOT NULL),
        ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY market_cap DESC, security_id) AS INT) AS rank FROM caps)
        SELECT r.security_id, r.market_cap, r.rank,
               CASE WHEN r.rank <= 100 THEN 'LARGECAP' WHEN r.rank <= 250 THEN 'MIDCAP' ELSE 'SMALLCAP' END AS category,
               st.stored_category
        FROM ranked r LEFT JOIN {stored} st ON r.security_id = st.security_id""",
                     universe=universe, close=close, current=current, stored=stored)


# Glossary of statement columns: the canonical term and its synonym text.
METRIC_GLOSSARY = {
    "revenue": ("revenue", "total revenue, revenue from operations, sales"),
    "ebitda": ("ebitda", "operating profit before depreciation"),
    "net_income": ("net income", "net profit, profit after tax, pat"),
    "total_assets": ("total assets", "assets total"),
    "total_liabilities": ("total liabilities", "liabilities total, total debt"),
    "total_equity": ("total equity", "shareholders equity, net worth, book value"),
}


def glossary_cases() -> tuple[str, str]:
    """SQL for the statement column that a cleaned metric name ``n`` means, by its term and by its synonyms."""
    cols = sorted(METRIC_GLOSSARY)
    exact = " ".join(f"WHEN n = '{METRIC_GLOSSARY[c][0]}' THEN '{c}'" for c in cols)
    synonym = " ".join(f"WHEN instr('{METRIC_GLOSSARY[c][1]}', n) > 0 THEN '{c}'" for c in cols)
    return f"CASE {exact} END", f"CASE {synonym} END"


def canonicalize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw metric name to a statement column: exact term first, then the
    alphabetically first column whose synonym text contains the name (case ignored)."""
    exact, synonym = glossary_cases()
    rows = Feeds(spark, data_dir).financial_metrics_long
    return spark.sql(f"""
        WITH names AS (
            SELECT metric_name, replace(lower(trim(metric_name)), '_', ' ') AS n, count(*) AS row_count
            FROM {{m}} GROUP BY metric_name),
        matched AS (SELECT metric_name, row_count, {exact} AS exact_col, {synonym} AS synonym_col FROM names)
        SELECT metric_name, coalesce(exact_col, synonym_col) AS canonical_column,
               CASE WHEN exact_col IS NOT NULL THEN 'exact' WHEN synonym_col IS NOT NULL THEN 'synonym' END
                   AS match_type,
               row_count
        FROM matched""", m=rows)


def widen_financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long metric feed to one statement row per key with one column per measure.

    A name matches a column after trimming, lower-casing and turning each run
    of inner blanks into '_'; the greatest non-NULL value of a key's matching
    rows wins.
    """
    rows = Feeds(spark, data_dir).financial_metrics_long.withColumn(
        "_metric", F.regexp_replace(F.lower(F.trim("metric_name")), " +", "_"))
    matching = rows.filter(F.col("_metric").isin(TRACKED_FINANCIALS))
    wide = matching.groupBy(*fin.STATEMENT_KEY).pivot("_metric", TRACKED_FINANCIALS).agg(F.max("metric_value"))
    return wide.select(*fin.STATEMENT_KEY, *[F.col(c).cast("decimal(18,2)").alias(c) for c in TRACKED_FINANCIALS])


def unpivot_financial_metrics(wide: DataFrame) -> DataFrame:
    """The long form of a widened statement table (NULL measures omitted), for round trips."""
    long = wide.unpivot(fin.STATEMENT_KEY, TRACKED_FINANCIALS, "metric_name", "metric_value")
    return long.filter(F.col("metric_value").isNotNull())


def restatement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far restatements moved each restated quarter's figures.

    Per (security, quarter) published more than once: revenue and net income
    of the first and the latest publication (last delivery of each) and the
    change in percent, NULL unless the first figure is positive.  One
    aggregate per quarter after the pick of each publication's last delivery.
    """
    rows = fin.keyed_statements(Feeds(spark, data_dir).financial_feed)
    per_pub = first_per_key(rows, fin.STATEMENT_KEY, [F.desc("arrived_at"), F.desc("source_file"), F.desc("hash_diff")])
    return spark.sql("""
        SELECT security_id, reporting_period_end, count(*) AS publications,
               min(publication_date) AS first_publication, max(publication_date) AS latest_publication,
               min_by(revenue, publication_date) AS first_revenue, max_by(revenue, publication_date) AS latest_revenue,
               CASE WHEN min_by(revenue, publication_date) > 0
                    THEN (CAST(max_by(revenue, publication_date) AS DOUBLE)
                          / CAST(min_by(revenue, publication_date) AS DOUBLE) - 1) * 100 END AS revenue_drift_pct,
               CASE WHEN min_by(net_income, publication_date) > 0
                    THEN (CAST(max_by(net_income, publication_date) AS DOUBLE)
                          / CAST(min_by(net_income, publication_date) AS DOUBLE) - 1) * 100 END AS net_income_drift_pct
        FROM {p} GROUP BY security_id, reporting_period_end HAVING count(*) > 1""", p=per_pub)
